"""Streaming jobs on single topics: any split into batches and any restart gives the result of plain Python."""

import collections
import datetime as dt
import math
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.functions.timefmt import floor_time
from trendmood.plans import messages, pages
from trendmood.session import run_dir
from trendmood.sources.fs import complete_versions
from trendmood.streaming import consumer as cs
from trendmood.streaming import jobs
from trendmood.streaming import topics as tp

SECOND = dt.timedelta(seconds=1)


@pytest.fixture(scope="module")
def parts(spark, sf001):
    """The stored records in two folders, newest first, each of several files."""
    staged = run_dir(spark, "staged-records")
    late, early = messages.records(spark, sf001).randomSplit([1.0, 1.0], seed=5)
    return staged, [late.repartition(2), early.repartition(2)]


@pytest.fixture(scope="module")
def decoded(spark, sf001):
    return messages.message_decode(spark, sf001).collect()


def fed(spark, parts, job):
    """Run ``job`` on a stream of the first folder, then again after the second was added."""
    staged, folders = parts
    path = f"{staged}/{job.__name__}"
    for number, part in enumerate(folders):
        part.write.parquet(f"{path}/{number}")
        job(cs.record_stream(spark, f"{path}/*", file_name=None, max_files_per_trigger=1))


def test_bursts_join_when_late_records_fill_the_pause(spark, parts, decoded):
    out = run_dir(spark, "bursts")

    def bursts(stream):
        cs.keep_bursts(stream, out)

    fed(spark, parts, bursts)
    newest = cs.newest_version(spark, f"{out}/bursts", "_SUCCESS")
    got = {(r.title, r.burst_start): (r.burst_end, r.n_records, r.avg_score) for r in spark.read.parquet(f"{out}/bursts/{newest}").collect()}
    by_title, want = collections.defaultdict(list), {}
    for r in decoded:
        by_title[r.title].append((r.timestamp, r.sentiment_score))
    for title, rows in by_title.items():
        rows.sort()
        start = 0
        for i in range(1, len(rows) + 1):
            if i == len(rows) or rows[i][0] - rows[i - 1][0] > 30 * SECOND:
                scores = [s for _, s in rows[start:i]]
                want[title, rows[start][0]] = (rows[i - 1][0], len(scores), math.fsum(scores) / len(scores))
                start = i
    assert set(got) == set(want)
    assert all(got[k][:2] == want[k][:2] and close(got[k][2], want[k][2]) for k in want)


def test_a_pause_of_exactly_thirty_seconds_goes_on(spark):
    rows = [("a", 0, 0.5), ("a", 30_000_000, 0.7), ("a", 60_000_001, 0.1)]
    records = spark.createDataFrame(rows, "title string, at long, sentiment_score double").withColumn("timestamp", F.timestamp_micros("at"))
    assert sorted(r.n_records for r in messages.wn.message_bursts(records).collect()) == [1, 2]


def retry_free(rows):
    """Windows over records without a copy stamped up to two minutes earlier."""
    copies, sums = collections.defaultdict(list), collections.defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        seen = copies[r.copy]
        if not seen or r.timestamp - seen[-1] > 120 * SECOND:
            last = r.timestamp.replace(microsecond=0, second=r.timestamp.second // 10 * 10)
            for back in (0, 10, 20):
                sums[last - back * SECOND, r.title].append(r.sentiment_score)
        seen.append(r.timestamp)
    return sums


def test_retries_count_once_in_the_live_table(spark, parts, sf001):
    out = run_dir(spark, "retry-free")

    def retries(stream):
        tp.keep_retry_free(stream, out)

    fed(spark, parts, retries)
    rows = tp.with_copies(messages.records(spark, sf001)).collect()
    want = retry_free(rows)
    got = {(r.window_start, r.title): r for r in tp.read_retry_free(spark, out).collect()}
    assert {k: r.n_records for k, r in got.items()} == {k: len(s) for k, s in want.items()}
    assert all(close(r.avg_score, math.fsum(want[k]) / len(want[k])) for k, r in got.items())
    assert sum(r.n_records for r in got.values()) < 3 * len(rows)
    once = {(r.window_start, r.title): r.n_records for r in jobs.retry_free_sentiment(spark, sf001).collect()}
    assert once == {k: r.n_records for k, r in got.items()}
    # a batch writes no more windows than its records can change
    sizes = [spark.read.parquet(p).count() for p in tp.one_per_batch(spark, f"{out}/windows")]
    assert len(sizes) > 2 and max(sizes) < len(got)


def test_alerts_are_sent_once_for_turns_and_silences(spark, parts, sf001, decoded):
    out = run_dir(spark, "alerts")

    def moods(stream):
        tp.store_moods(stream, out)

    fed(spark, parts, moods)
    found = tp.judge_moods(tp.stored(spark, out, "moods", tp.BLOCK_SCHEMA))
    sent = [tp.report_once(found, out, "alerts", ["title", "block_start"]).collect() for _ in range(2)]
    assert len(sent[0]) == len(sent[1])
    step = dt.timedelta(minutes=10)
    blocks, latest = collections.defaultdict(list), max(r.timestamp for r in decoded)
    for r in decoded:
        blocks[r.title, r.timestamp.replace(microsecond=0, second=0, minute=r.timestamp.minute // 10 * 10)].append(r.sentiment_score)
    mean = {k: math.fsum(s) / len(s) for k, s in blocks.items()}
    want = {}
    for (title, start), score in mean.items():
        before = [b for t, b in mean if t == title and b < start]
        if before and start + step <= latest and (round(score, 9) >= 0.5) != (round(mean[title, max(before)], 9) >= 0.5):
            want[title, start] = ("turned", score, mean[title, max(before)])
        if (title, start + step) not in mean and start + 2 * step <= latest:
            want[title, start + step] = ("silent", None, score)
    got = {(r.title, r.block_start): (r.kind, r.avg_score, r.previous_score) for r in sent[1]}
    assert got.keys() == want.keys() and len(got) == len(sent[1])
    assert all(got[k][0] == want[k][0] and close(got[k][1], want[k][1]) and close(got[k][2], want[k][2]) for k in want)
    assert jobs.mood_alerts(spark, sf001).count() == len(want)


def test_missed_searches_equal_a_plain_comparison(spark, sf01):
    searches = collections.defaultdict(list)
    pages_ = spark.read.parquet(f"{sf01}/search_pages.parquet").select("sweep_id", "url", "fetched_at").collect()
    for r in pages_:
        searches[r.sweep_id, r.url].append(r.fetched_at)
    hot = spark.read.parquet(f"{sf01}/hot_pages.parquet").select("fetched_at").collect()
    end, wait = min(max(r.fetched_at for r in hot), max(r.fetched_at for r in pages_)), dt.timedelta(minutes=10)
    want = set()
    for r in pages.hot_list(spark, sf01).withColumn("url", pages.search_url(F.col("title"))).collect():
        if r.fetched_at + wait < end and not any(r.fetched_at <= at <= r.fetched_at + wait for at in searches[r.sweep_id, r.url]):
            want.add((r.page_id, r.row_pos, r.sweep_id, r.fetched_at, r["rank"], r.title, r.url))
    out = run_dir(spark, "missed")
    cols = tp.TOPIC_SCHEMA.replace(" long", "").replace(" int", "").replace(" timestamp", "").replace(" string", "").split(", ")
    for _ in range(2):  # the second run finds nothing new
        got = jobs.missed_searches(spark, sf01, out).select(cols).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want) > 0


def test_the_service_writes_snapshots_while_no_records_arrive(spark, sf001):
    out, empty = run_dir(spark, "service"), run_dir(spark, "no-records")
    messages.records(spark, sf001).limit(0).write.parquet(empty)
    queries = jobs.serve_topic_sentiment(spark, cs.record_stream(spark, empty, file_name=None), out, trigger="1 second")
    written = lambda: len(complete_versions(spark, f"{out}/snapshots", "_SUCCESS"))
    try:
        until = time.monotonic() + 60
        while written() < 2 and time.monotonic() < until:
            time.sleep(1)
        assert written() >= 2
    finally:
        for query in queries:
            query.stop()


def test_blocks_start_at_whole_ten_minutes(spark):
    row = spark.range(1).select(floor_time(F.lit(dt.datetime(2025, 9, 1, 8, 19, 59)), tp.BLOCK).alias("t")).first()
    assert row.t == dt.datetime(2025, 9, 1, 8, 10)
