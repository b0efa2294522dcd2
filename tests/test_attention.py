"""Time joins, subtotals, summaries and segmentation against plain Python."""

import collections
import datetime as dt
import itertools
import math
import random

import pytest
import regex
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.operators.segment import most_probable, segment_runs, word_costs
from trendmood.operators.timejoin import latest_before, within_intervals
from trendmood.plans import attention, corpus, messages, pages, topics

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def decoded(spark, sf01):
    return messages.message_decode(spark, sf01).collect()


@pytest.fixture(scope="module")
def lists(spark, sf01):
    return pages.hot_list(spark, sf01).collect()


def cuts(run):
    for marks in itertools.product((0, 1), repeat=len(run) - 1):
        at = [0, *(i + 1 for i, mark in enumerate(marks) if mark), len(run)]
        yield [run[a:b] for a, b in zip(at, at[1:])]


def cheapest(run, costs):
    """Best of all cuts: smallest cost, then the longer first piece that differs."""
    whole = (cut for cut in cuts(run) if all(len(piece) == 1 or piece in costs for piece in cut))
    return min(whole, key=lambda cut: (sum(costs.get(p, costs[""]) for p in cut), [-len(p) for p in cut]))


def test_most_probable_cut_is_the_best_of_all():
    rng = random.Random(4)
    for _ in range(300):
        words = {"".join(rng.choices("甲乙丙丁", k=rng.randrange(1, 5))): rng.randrange(4) for _ in range(12)} | {"": 3}
        run = "".join(rng.choices("甲乙丙丁戊", k=rng.randrange(1, 10)))
        assert most_probable(run, words, 4) == cheapest(run, words)


@pytest.mark.parametrize("max_words", [1000, 0])
def test_frequencies_decide_the_cut(spark, max_words):
    lexicon = spark.createDataFrame([("甲", 5), ("丙", 3), ("甲乙", 2), ("乙丙", 90), ("乙丙", 7), ("a甲", None)], "word string, freq long")
    texts = spark.createDataFrame([("x1 甲乙丙, 甲乙",), ("",), (None,), ("戊",)], "text string")
    got = {r.text: r.tokens for r in segment_runs(texts, "text", lexicon, probable=True, max_words=max_words).collect()}
    assert got == {"x1 甲乙丙, 甲乙": ["x1", "甲", "乙丙", "甲乙"], "": [], None: None, "戊": ["戊"]}


def test_probable_segments_of_the_corpus(spark, sf001):
    lexicon = {r.word: r.cost for r in word_costs(spark.read.parquet(f"{sf001}/lexicon.parquet")).collect()}
    rows = corpus.segment_probable(spark, sf001).collect()
    assert sorted(r.text for r in rows) == sorted(r.text for r in corpus.distinct_texts(spark, sf001).collect())
    checked = 0
    for r in rows:
        tokens = iter(r.tokens)
        for run in regex.findall(r"\p{Han}+|[\p{L}\p{Nd}--\p{Han}]+", r.text, regex.V1):
            pieces = []
            while len("".join(pieces)) < len(run):
                pieces.append(next(tokens))
            assert "".join(pieces) == run
            if len(run) <= 10 and regex.match(r"\p{Han}", run):
                assert pieces == cheapest(run, lexicon)
                checked += 1
        assert next(tokens, None) is None
    assert checked > 300


@pytest.mark.parametrize("block", [7, 3600])
def test_latest_entry_before_each_record(spark, block):
    rng = random.Random(block)
    entries = [(rng.choice("ab"), rng.randrange(100), i) for i in range(40)]
    records = [(rng.choice("abc"), rng.randrange(-5, 120), i) for i in range(200)]
    table = lambda rows: spark.createDataFrame(rows, "title string, at long, n int").select("title", F.timestamp_seconds("at").alias("timestamp"), "n").repartition(3)
    got = {r.n: r.entry and r.entry.n for r in latest_before(table(records), table(entries), "title", "timestamp", [F.col("n")], block=block).collect()}
    want = {n: max(((t, m) for title, t, m in entries if title == key and t <= at), default=(0, None))[1] for key, at, n in records}
    assert got == want


def test_messages_get_the_rank_their_topic_last_had(spark, sf01, decoded, lists):
    by_title = collections.defaultdict(list)
    for r in lists:
        by_title[r.title].append((r.fetched_at, r.page_id, -r.row_pos, r["rank"], r.heat))
    want = collections.Counter()
    for r in decoded:
        at, page, _, rank, heat = max((e for e in by_title[r.title] if e[0] <= r.timestamp), default=(None,) * 5, key=lambda e: e[:3])
        want[(*r, page, at, rank, heat)] += 1
    got = attention.message_ranks(spark, sf01).collect()
    assert collections.Counter(map(tuple, got)) == want and sum(r.hot_page_id is not None for r in got) > 50


@pytest.mark.parametrize("block", [5, 3600])
def test_records_meet_the_intervals_they_fall_in(spark, block):
    spans = [("a", 0, 10), ("a", 10, 30), ("a", 50, None), ("b", 7, 8), ("b", 500, None)]
    rows = [(key, at) for key in "abc" for at in (-1, 0, 7, 8, 9, 10, 29, 30, 49, 50, 99)]
    records = spark.createDataFrame(rows, "title string, at long").select("title", "at", F.timestamp_seconds("at").alias("timestamp"))
    table = spark.createDataFrame(spans, "title string, s long, e long").select("*", F.timestamp_seconds("s").alias("start"), F.timestamp_seconds("e").alias("end"))
    got = within_intervals(records, table, "title", "timestamp", "start", "end", block)
    assert "CartesianProduct" not in got._jdf.queryExecution().toString() and "NestedLoop" not in got._jdf.queryExecution().toString()
    want = sorted((k, at, s) for k, at in rows for key, s, e in spans if k == key and s <= at and (e is None or at < e))
    assert sorted((r.title, r.at, r.s) for r in got.collect()) == want


def test_messages_of_each_spell(spark, sf01, decoded, lists):
    pages_in_order = sorted({(r.fetched_at, r.page_id) for r in lists})
    after = dict(zip((page for _, page in pages_in_order), [at for at, _ in pages_in_order[1:]] + [None]))
    held = collections.defaultdict(list)
    for r in decoded:
        held[r.title].append(r)
    got = attention.spell_messages(spark, sf01).collect()
    ranked = collections.defaultdict(set)
    for r in lists:
        ranked[r.title].add((r.fetched_at, r.page_id))
    starts = 0
    for title, mine in ranked.items():
        runs = [p for i, p in enumerate(pages_in_order) if p in mine and (i == 0 or pages_in_order[i - 1] not in mine)]
        for begin in runs:
            i = pages_in_order.index(begin)
            while i < len(pages_in_order) and pages_in_order[i] in mine:
                last, i = pages_in_order[i], i + 1
            row = next(r for r in got if (r.title, r.first_page_id) == (title, begin[1]))
            scores = [r.sentiment_score for r in held[title] if begin[0] <= r.timestamp and (after[last[1]] is None or r.timestamp < after[last[1]])]
            assert (row.first_seen, row.ended_at, row.n_records) == (begin[0], after[last[1]], len(scores))
            assert close(row.avg_score, math.fsum(scores) / len(scores) if scores else None)
            starts += 1
    assert starts == len(got)


def test_post_changes_are_multiset_differences(spark, sf01, monkeypatch):
    hot = spark.read.parquet(f"{sf01}/hot_pages.parquet")
    sweeps = [r.sweep_id for r in hot.groupBy("sweep_id").agg(F.min("fetched_at").alias("t")).orderBy("t", "sweep_id").collect()]
    a, b, c = sweeps[0], sweeps[1], sweeps[3]
    rows = [("x", a, "p"), ("x", a, "p"), ("x", a, "q"), ("x", c, "p"), ("x", c, ""), ("y", b, "p"), ("z", a, "p"), ("z", b, "p")]
    monkeypatch.setattr(attention, "topic_posts", lambda *_: spark.createDataFrame(rows, "title string, sweep_id long, text string"))
    assert {tuple(r) for r in attention.post_changes(spark, sf01).select("title", "sweep_id", "text", "previous_sweep_id", "change").collect()} == {
        ("x", c, "p", a, -1), ("x", c, "q", a, -1), ("x", c, "", a, 1)}


def test_subtotals_add_up(spark, sf01, decoded):
    want = collections.defaultdict(list)
    for r in decoded:
        hour = r.timestamp.replace(minute=0, second=0, microsecond=0)
        for key in itertools.product((hour, None), (r.title, None)):
            want[key].append(r.sentiment_score)
    got = messages.sentiment_subtotals(spark, sf01).collect()
    assert {(r.hour_start, r.title): r.n_records for r in got} == {key: len(s) for key, s in want.items()} and len(got) == len(want)
    assert all(close(r.avg_score, math.fsum(want[r.hour_start, r.title]) / r.n_records) for r in got)


def test_ranges_from_hourly_summaries(spark, sf01, decoded):
    hours = collections.defaultdict(list)
    for r in decoded:
        hours[r.timestamp.replace(minute=0, second=0, microsecond=0)].append(r)
    got = {(r.range_start, r.range_end): r for r in messages.range_summary(spark, sf01).collect()}
    assert set(got) == {(a, b + HOUR) for a in hours for b in hours if dt.timedelta() <= b - a < 24 * HOUR}
    for (start, end), row in got.items():
        held = [r for hour, rows in hours.items() if start <= hour < end for r in rows]
        scores, titles = sorted(r.sentiment_score for r in held), len({r.title for r in held})
        assert row.n_records == len(held) and abs(row.n_titles - titles) <= 0.05 * titles
        for value, share in ((row.p50, 0.5), (row.p90, 0.9)):
            first, last = scores.index(value) + 1, len(scores) - scores[::-1].index(value)
            wanted, slack = math.ceil(share * len(scores)), 0.01 * len(scores)
            assert first - slack <= wanted <= last + slack


def test_ranked_lists_are_numbered_in_order(spark, sf001):
    ranked, numbers = topics.ranked_lists(spark, sf001)
    rows = [r.list for r in numbers.orderBy("list_no").collect()]
    assert rows == sorted(rows) and len(rows) == ranked.select("list").distinct().count()
