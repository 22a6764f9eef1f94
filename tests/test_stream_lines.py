"""Raw log lines stream through the whole ingest, and previews and de-duplication read back right."""

from __future__ import annotations

from collections import Counter

from logsift.functions.edgar import HEADER
from logsift.streaming import edgar_stream as es

# A made-up EDGAR line for the test.
GOOD = "1.2.3.abc,2024-04-15,10:00:00,500.0,1.0,0001-24-1,a.htm,200.0,10.0,0.0,0.0,0.0,1.0,0.0,"


def test_text_folder_in_timed_mode_stops_and_resumes(spark, tmp_path):
    landing, out, checkpoint = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "checkpoint")
    landing.mkdir()
    (landing / "a.log").write_text(f"{HEADER}\n{GOOD}\n{GOOD}\n")

    def run():
        parsed = es.parse_feed(es.read_text_stream(spark, str(landing)))
        es.ingest_stream(parsed, out, checkpoint, interval="1 second", run_seconds=12)
        assert not spark.streams.active

    run()
    (landing / "b.log").write_text(f"junk\n{GOOD}\n")
    run()
    got = Counter((r["ok"], r["raw"]) for r in es.read_ingested_stream(spark, out, numbered=False).collect())
    assert got == {(False, HEADER): 1, (True, GOOD): 3, (False, "junk"): 1}


def test_dedup_keeps_smallest_number_in_any_order(spark, tmp_path):
    folder = tmp_path / "feed"
    for name, seq in (("a", 9), ("b", 3), ("c", 5)):
        spark.createDataFrame([(seq, None, GOOD)], es.FEED_SCHEMA).coalesce(1).write.parquet(str(folder / name))
    feed = es.read_feed_stream(spark, f"{folder}/*", max_files_per_trigger=1)
    es.dedup_stream(feed, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert [r["seq"] for r in es.read_deduplicated(spark, str(tmp_path / "out")).collect()] == [3]


def test_preview_shows_first_rows_of_each_kind(spark, tmp_path):
    lines = [GOOD, "junk", GOOD, GOOD, GOOD, HEADER]
    feed = es.parse_feed(spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)], es.FEED_SCHEMA))
    es.preview_batch_writer(str(tmp_path))(feed, 0)
    got = {(r["kind"], r["seq"]) for r in es.read_previews(spark, str(tmp_path)).collect()}
    assert got == {("parsed", 0), ("parsed", 1), ("parsed", 2), ("accepted", 0), ("accepted", 2), ("accepted", 3),
                   ("rejected", 1), ("rejected", 5)}


def test_preview_of_plain_lines(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.log").write_text("\n".join([GOOD, "junk", GOOD.replace("200.0", "404.0"), GOOD, GOOD, HEADER]))
    stream = es.parse_feed(es.read_text_stream(spark, str(tmp_path / "landing")))
    query = stream.writeStream.foreachBatch(es.preview_batch_writer(str(tmp_path / "out"))).option(
        "checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start()
    query.awaitTermination()
    got = Counter((r["kind"], r["response_code"], r["seq"]) for r in es.read_previews(spark, str(tmp_path / "out")).collect())
    assert got == {("parsed", 200, None): 1, ("parsed", None, None): 1, ("parsed", 404, None): 1,
                   ("accepted", 200, None): 2, ("accepted", 404, None): 1, ("rejected", None, None): 2}
