"""Preparing text corpora for training language models.

Each module holds one operator on DataFrames: searching embeddings, judging
quality, removing near and partial duplicates, finding personal data,
extracting page text, mixing sources, and writing and packing token ids.
"""
