"""Token ids of whole texts, inside Spark tasks."""

from __future__ import annotations

import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logsift.llm.textscan import IS_SPACE, Texts, texts_of

#: Bytes of distinct pieces whose ids a process remembers; beyond it, it starts anew.
REMEMBERED_BYTES = 20 << 20

#: White space beyond ASCII.
_WIDE_SPACE = "[\u0085\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
#: A run of Latin letters, perhaps after a space: one token, or several merged from its bytes alone.
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏ]+")
_IS_WORD = np.array([i < 128 and chr(i).isalnum() for i in range(256)])
_IS_MARK = np.array([0x20 < i < 0x7F and not chr(i).isalnum() for i in range(256)])
_LOADED: dict[int, Encoder] = {}


def read_tokenizer(path: str) -> str:
    """A tokenizer file's content, small enough to go along with each task."""
    return Path(path).read_text(encoding="utf-8")


def encoder(content: str) -> Encoder:
    """The encoder for a tokenizer file's content, loaded once a process."""
    key = hash(content)
    if key not in _LOADED:
        _LOADED[key] = Encoder(content)
    return _LOADED[key]


class Encoder:
    """Encodes texts piece by piece with a byte-level BPE tokenizer.

    Such a tokenizer merges bytes only inside words, numbers, marks or white
    space, so the ids of a text are those of its pieces (``_piece_starts``).
    Pieces recur, and each distinct one is encoded once.
    """

    def __init__(self, content: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use all cores
        from tokenizers import Tokenizer, pre_tokenizers

        self._tokenizer = Tokenizer.from_str(content)
        self._merge = self._tokenizer.model.tokenize
        in_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._alphabet = {i: in_bytes(chr(i))[0][0] for i in range(0x20, 0x250)}
        own = [re.escape(x.content) for x in self._tokenizer.get_added_tokens_decoder().values()]
        self._unusual = "|".join([_WIDE_SPACE, *own])
        self._forget()

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_string())
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, without special tokens added."""
        ids, offsets = self.joined_ids(texts_of(pa.array(texts, pa.large_string())))
        return [ids[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]

    def joined_ids(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and offsets as those of ``texts``."""
        starts = self._piece_starts(texts)
        pieces = _strings(texts.data, np.append(starts, len(texts.data))).dictionary_encode()
        numbers = self._numbers_of(pieces.dictionary)[pieces.indices.to_numpy()]
        known = pa.LargeListArray.from_arrays(pa.array(self._ends), pa.array(self._ids))
        found = known.take(pa.array(numbers))
        return found.values.to_numpy(), found.offsets.to_numpy()[np.searchsorted(starts, texts.offsets)]

    def _piece_starts(self, texts: Texts) -> np.ndarray:
        """Where pieces start: at places that no token reaches across.

        These are the first and the last character of white space, what follows
        it unless that last one is a space, and marks after a letter or digit.
        White space that ends a text is one piece. In texts with wide spaces or
        the tokenizer's own strings, which are cut out first, only single
        spaces between other ASCII characters count.
        """
        data = texts.data
        if not len(data):
            return np.zeros(0, np.int64)
        edge = np.zeros(len(data) + 1, bool)
        edge[texts.offsets] = True
        space = IS_SPACE[data]
        before, after = np.append(False, space[:-1]), np.append(space[1:], False)
        cut = space & (~before | ~(after | edge[1:]))
        cut[1:] |= before[1:] & ~space[1:] & (data[:-1] != 0x20)
        cut[1:] |= _IS_WORD[data[:-1]] & _IS_MARK[data[1:]]
        unusual = pc.match_substring_regex(_strings(data, texts.offsets), self._unusual).to_numpy(zero_copy_only=False)
        if unusual.any():
            plain = _IS_WORD[data] | _IS_MARK[data]
            single = (data == 0x20) & np.append(False, plain[:-1]) & np.append(plain[1:], False)
            cut = np.where(np.repeat(unusual, np.diff(texts.offsets)), single, cut)
        return np.flatnonzero(cut | edge[:-1])

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Where distinct pieces stand among the remembered ones, once the new ones are learned."""
        numbers = pc.index_in(pieces, self._pieces).fill_null(-1).to_numpy()
        new = numbers < 0
        if self._pieces.nbytes + pieces.nbytes > REMEMBERED_BYTES:
            self._forget()
            new = np.ones(len(pieces), bool)
        numbers = np.where(new, len(self._pieces) - 1 + np.cumsum(new), numbers)
        learned = pieces.filter(pa.array(new))
        ids, sizes = self._encode(learned.to_numpy(zero_copy_only=False).tolist())
        self._pieces = pa.concat_arrays([self._pieces, learned])
        self._ends = np.append(self._ends, self._ends[-1] + np.cumsum(sizes, dtype=np.int64))
        self._ids = np.append(self._ids, np.array(ids, np.int32))
        return numbers

    def _encode(self, pieces: list[str]) -> tuple[list[int], list[int]]:
        """The ids of all pieces, one after another, and how many each has."""
        others = [x for x in pieces if not _LETTERS.fullmatch(x)]
        encoded = dict(zip(others, self._tokenizer.encode_batch_fast(others, add_special_tokens=False), strict=True))
        ids, sizes = [], []
        for piece in pieces:
            if piece in encoded:
                found = encoded[piece].ids
            else:
                found = [token.id for token in self._merge(piece.translate(self._alphabet))]
            ids += found
            sizes.append(len(found))
        return ids, sizes


def _strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Strings that lie one after another in ``data``."""
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
