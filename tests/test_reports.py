"""Report queries recomputed in plain Python from the rows of the queries they build on."""

from collections import Counter, defaultdict

import duckdb
import pytest

from tests.conftest import close
from tests.test_messages import py_decode
from trendmood.plans import messages, model, pages


@pytest.fixture(scope="module")
def published(spark, sf001):
    return pages.publish_topic_scores(spark, sf001).collect()


def test_repeated_posts(spark, sf01):
    posts = [r for r in pages.page_posts(spark, sf01).collect() if r.text != ""]
    by_text = defaultdict(list)
    for r in posts:
        by_text[r.text].append(r)
    want = {t: (len(rs), len({r.page_id for r in rs}), len({r.sweep_id for r in rs}))
            for t, rs in by_text.items() if len(rs) >= 2}
    got = {r.text: (r.n_posts, r.n_pages, r.n_sweeps) for r in pages.repeated_posts(spark, sf01).collect()}
    assert got == want and got


def test_positive_share(spark, sf001, published):
    groups = defaultdict(list)
    for r in published:
        groups[r.title].append(r.sentiment_score)
    got = {r.title: r for r in pages.positive_share(spark, sf001).collect()}
    assert set(got) == set(groups)
    for title, scores in groups.items():
        pos = sum(1 for s in scores if s > 0.5)
        assert (got[title].n_posts, got[title].n_positive) == (len(scores), pos)
        assert close(got[title].positive_share, pos / len(scores))


def test_sweep_topic_sentiment(spark, sf001, published):
    by_topic = defaultdict(list)
    for r in published:
        by_topic[(r.hot_page_id, r.row_pos)].append(r.sentiment_score)
    topics = pages.hot_topics(spark, sf001).collect()
    got = {(r.hot_page_id, r.row_pos): r for r in pages.sweep_topic_sentiment(spark, sf001).collect()}
    assert len(got) == len(topics)
    for t in topics:
        row, scores = got[(t.page_id, t.row_pos)], by_topic.get((t.page_id, t.row_pos), [])
        assert (row.title, row.rank, row.heat, row.n_posts) == (t.title, t.rank, t.heat, len(scores))
        if scores:
            assert close(row.mean_score, sum(scores) / len(scores))
            assert close(row.positive_share, sum(s > 0.5 for s in scores) / len(scores))
        else:
            assert row.mean_score is None and row.positive_share is None


def test_unseen_term_share(spark, sf001):
    from pyspark.sql import functions as F

    vocab = {r.term for r in model.vocabulary(spark, sf001).collect()}
    tp = pages.topic_posts(spark, sf001).select("title", "text").withColumn("label", F.lit(0)).withColumn(
        "split", F.lit("x")).withColumn("doc_id", F.lit("x"))
    from trendmood.plans.corpus import stop_words, with_terms

    rows = with_terms(tp, stop_words(spark, sf001)).collect()
    n, unseen = Counter(), Counter()
    for r in rows:
        n[r.title] += len(r.terms)
        unseen[r.title] += sum(1 for t in r.terms if t not in vocab)
    got = {r.title: r for r in pages.unseen_term_share(spark, sf001).collect()}
    assert set(got) == {r.title for r in rows}
    for title in got:
        assert (got[title].n_terms, got[title].n_unseen) == (n[title], unseen[title])
        assert got[title].unseen_share == (None if n[title] == 0 else pytest.approx(unseen[title] / n[title]))


def test_leaderboard_history(spark, sf001):
    windows = defaultdict(list)
    for r in messages.sliding_sentiment(spark, sf001).collect():
        windows[r.window_end].append((r.avg_score, r.title))
    want = {}
    for end, rows in windows.items():
        ordered = sorted(rows, key=lambda x: (-x[0], x[1].encode("utf-32-be")))
        for pos, (_, title) in enumerate(ordered, 1):
            want[(end, title)] = pos
    got = {(r.window_end, r.title): r.position for r in messages.leaderboard_history(spark, sf001).collect()}
    assert got == want


def test_approx_vocabulary_size_within_five_percent(spark, sf01):
    exact = model.vocabulary(spark, sf01).count()
    approx = model.approx_vocabulary_size(spark, sf01).collect()[0].distinct_terms
    assert abs(approx - exact) <= 0.05 * exact


def test_top_polar_terms(spark, sf001):
    terms = defaultdict(dict)
    for r in model.nb_terms(spark, sf001).collect():
        terms[r.term][r.label] = r.log_prob
    got = model.top_polar_terms(spark, sf001).collect()
    for label in (0, 1):
        ratios = sorted(((v[label] - v[1 - label], t) for t, v in terms.items()),
                        key=lambda x: (-x[0], x[1].encode("utf-32-be")))[:20]
        mine = sorted((r for r in got if r.label == label), key=lambda r: r.position)
        assert [r.term for r in mine] == [t for _, t in ratios]
        assert [r.position for r in mine] == list(range(1, len(ratios) + 1))


def test_decode_quality_counters(spark, sf01):
    raw = duckdb.sql(f"select value from '{sf01}/score_records.parquet'").fetchall()
    import json

    want = defaultdict(lambda: [0, 0, 0, 0])
    for (value,) in raw:
        status, title, score, single = py_decode(value)
        row = want[status]
        row[0] += 1
        if status in ("ok", "bad_score"):
            obj = json.loads(bytes(value).decode())
            obj = json.loads(obj) if isinstance(obj, str) else obj
            row[1] += single
            row[2] += obj.get("title") is None
            row[3] += "sentiment_score" not in obj
    got = {r.status: [r.n_records, r.n_single_encoded, r.n_title_default, r.n_score_default]
           for r in messages.decode_quality(spark, sf01).collect()}
    assert got == dict(want)
