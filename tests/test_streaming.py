import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from trendmood.plans import messages, pages
from trendmood.session import run_dir
from trendmood.sources import snapshots as sn
from trendmood.sources.tables import SCHEMAS
from trendmood.streaming import consumer as cs
from trendmood.streaming import jobs
from trendmood.streaming import scoring as sc

UTC = dt.timezone.utc


def _split_records(spark, base, n_files):
    """Copy the stored records into ``n_files`` files so a stream sees several micro-batches."""
    src = run_dir(spark, "record-files")
    messages.records(spark, base).repartition(n_files).write.parquet(src)
    files = sorted(p for p in spark.read.parquet(src).inputFiles())
    return src, files


def _rows(df, *cols):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.select(*cols).collect())


def test_consumer_restart_equals_batch(spark, sf001):
    src, _ = _split_records(spark, sf001, 4)
    staged = run_dir(spark, "record-stream")
    out = run_dir(spark, "consumer")
    df = spark.read.parquet(src)
    parts = df.randomSplit([1.0, 1.0], seed=7)
    parts[0].write.parquet(f"{staged}/a")
    # first run sees one folder, the restart sees the second folder added later
    cs.consume(cs.record_stream(spark, f"{staged}/*", file_name=None, max_files_per_trigger=1), out)
    parts[1].write.parquet(f"{staged}/b")
    cs.consume(cs.record_stream(spark, f"{staged}/*", file_name=None, max_files_per_trigger=1), out)
    live = cs.latest_live(spark, f"{out}/live")
    cols = ["window_start", "window_end", "title", "avg_score", "n_records"]
    assert _rows(live, *cols) == _rows(messages.sliding_sentiment(spark, sf001), *cols)
    assert spark.table("global_temp.topic_sentiment").count() == live.count()
    assert sn.read_snapshot(spark, f"{out}/snapshots").columns == ["window_start", "window_end", "title", "avg_score"]


def test_landing_restart_loses_nothing(spark, sf001):
    src, _ = _split_records(spark, sf001, 3)
    staged = run_dir(spark, "record-stream")
    out = run_dir(spark, "landing")
    df = spark.read.parquet(src)
    a, b = df.randomSplit([1.0, 1.0], seed=3)
    a.write.parquet(f"{staged}/a")
    cs.land_records(cs.record_stream(spark, f"{staged}/*", file_name=None, max_files_per_trigger=1), out)
    b.write.parquet(f"{staged}/b")
    cs.land_records(cs.record_stream(spark, f"{staged}/*", file_name=None, max_files_per_trigger=1), out)
    landed = cs.read_landed(spark, out)
    cols = ["topic", "partition", "offset", "title", "sentiment_score"]
    assert _rows(landed, *cols) == _rows(messages.message_decode(spark, sf001), *cols)
    quarantine = cs.read_quarantine(spark, out)
    assert landed.count() + quarantine.count() == df.count()
    assert quarantine.where("status is null or status = 'ok'").count() == 0
    assert set(landed.columns) >= {"hour", "payload_time"}


def test_watermark_emits_only_finished_windows(spark):
    base = dt.datetime(2024, 1, 1, tzinfo=UTC)
    from trendmood.functions.messages import encode_key, encode_value

    rows = [(0, "a", 0.25), (9, "a", 0.75), (10, "a", 1.0), (29, "b", 0.5), (30, "a", 0.0)]
    recs = spark.createDataFrame([(base + dt.timedelta(seconds=s), t, v, i) for i, (s, t, v) in enumerate(rows)],
                                 "timestamp timestamp, title string, sentiment_score double, offset long")
    recs = recs.select(encode_key(F.col("title")).alias("key"),
                       encode_value(F.col("title"), F.lit("t"), F.col("sentiment_score")).alias("value"),
                       F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "timestamp",
                       F.lit(0).alias("timestampType"))
    src = run_dir(spark, "wm-src")
    recs.coalesce(1).write.parquet(src)
    out = run_dir(spark, "wm")
    cs.watermarked(cs.record_stream(spark, src, file_name=None), out, delay="0 seconds")
    got = {(int((r.window_end.replace(tzinfo=UTC) - base).total_seconds()), r.title)
           for r in spark.read.parquet(f"{out}/windows").collect()}
    assert got == {(10, "a"), (20, "a"), (30, "a"), (30, "b")}


def test_stream_score_equals_batch(spark, sf001):
    streamed = jobs.stream_score(spark, sf001)
    batch = pages.publish_topic_scores(spark, sf001)
    cols = ["hot_page_id", "row_pos", "page_id", "post_pos", "sweep_id", "title", "sentiment_score"]
    assert _rows(streamed, *cols) == _rows(batch, *cols)


@pytest.mark.parametrize("spread", [True, False])
def test_page_stream_restart_does_not_repeat(spark, sf001, spread):
    from trendmood.operators.naive_bayes import SentimentModel

    model = SentimentModel.load(spark, pages.saved_model(spark, sf001))
    topics = pages._topics_with_url(spark, sf001).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", "rank", "title", "url")
    staged = run_dir(spark, "page-stream")
    out = run_dir(spark, "stream-score")
    search = spark.read.parquet(f"{sf001}/search_pages.parquet")
    a, b = search.randomSplit([1.0, 1.0], seed=5)
    a.write.parquet(f"{staged}/a")
    sc.score_stream(sc.page_stream(spark, f"{staged}/*", file_name=None, spread=spread), topics, model, out)
    b.write.parquet(f"{staged}/b")
    sc.score_stream(sc.page_stream(spark, f"{staged}/*", file_name=None, spread=spread), topics, model, out)
    cols = ["hot_page_id", "row_pos", "page_id", "post_pos"]
    got = _rows(sc.read_scored(spark, out), *cols)
    assert got == _rows(pages.topic_posts(spark, sf001), *cols)


def test_replayed_batch_is_read_once(spark):
    from trendmood.sources.fs import one_per_batch

    base = run_dir(spark, "replay")
    rows = spark.createDataFrame([(1, 2, 3, 4, 5, "t", 0.5)], sc.PUBLISHED_SCHEMA)
    rows.write.parquet(f"{base}/scored/b000000000000-aaaa")
    rows.write.parquet(f"{base}/scored/b000000000000-bbbb")  # the same batch written again on replay
    rows.write.parquet(f"{base}/scored/b000000000001-cccc")
    assert len(one_per_batch(spark, f"{base}/scored")) == 2
    assert sc.read_scored(spark, base).count() == 2


def test_memory_sink_and_snapshot_clock(spark, sf001):
    import time

    from trendmood.sources.fs import complete_versions

    out = run_dir(spark, "consumer")
    cs.consume_to_memory(cs.record_stream(spark, sf001), "topic_sentiment_mem", out)
    cols = ["window_start", "window_end", "title", "avg_score", "n_records"]
    assert _rows(spark.table("topic_sentiment_mem"), *cols) == _rows(messages.sliding_sentiment(spark, sf001), *cols)

    live = run_dir(spark, "consumer")
    cs.consume(cs.record_stream(spark, sf001), live)
    snaps = f"{live}/clock-snapshots"
    query = cs.snapshot_clock(spark, f"{live}/live", snaps, live, every="1 second")
    try:
        deadline = time.time() + 60
        while time.time() < deadline and len(complete_versions(spark, snaps, "_SUCCESS")) < 2:
            time.sleep(1)
    finally:
        query.stop()
    assert len(complete_versions(spark, snaps, "_SUCCESS")) >= 2
    # the stored stream ended long ago, so the latest ended window as of now is empty
    assert sn.read_snapshot(spark, snaps).count() == 0


def test_streams_read_tables_stored_as_folders(spark, sf001):
    base = run_dir(spark, "tables")
    for name in ("score_records", "hot_pages", "search_pages"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(3).write.parquet(f"{base}/{name}.parquet")
    cols = ["topic", "partition", "offset", "title", "sentiment_score"]
    landed = _rows(jobs.land_score_records(spark, base), *cols)
    assert landed and landed == _rows(messages.message_decode(spark, sf001), *cols)
    cols = ["title", "burst_start", "burst_end", "n_records", "avg_score"]
    assert _rows(jobs.message_bursts(spark, base), *cols) == _rows(jobs.message_bursts(spark, sf001), *cols)
    cols = ["hot_page_id", "row_pos"]
    assert _rows(jobs.missed_searches(spark, base), *cols) == _rows(jobs.missed_searches(spark, sf001), *cols)


def test_tables_without_records_give_no_rows(spark, tmp_path):
    (tmp_path / "no files" / "score_records.parquet").mkdir(parents=True)
    spark.createDataFrame([], SCHEMAS["score_records"]).write.parquet(f"{tmp_path}/no rows/score_records.parquet")
    for base in (f"{tmp_path}/no files", f"{tmp_path}/no rows"):
        assert jobs.message_bursts(spark, base).columns == ["title", "burst_start", "burst_end", "n_records", "avg_score"]
        assert jobs.message_bursts(spark, base).count() == 0
        assert jobs.land_score_records(spark, base).count() == 0
