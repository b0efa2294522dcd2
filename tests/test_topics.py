"""Word models, model selection, retraining, topic drivers and spells, against plain Python."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.operators.naive_bayes import SentimentModel, extend, fit_occurrences
from trendmood.operators.windows import topic_sentiment
from trendmood.plans import corpus, model, pages, topics
from trendmood.session import run_dir
from trendmood.streaming import jobs, scoring


@pytest.fixture(scope="module")
def word_model(spark, sf001):
    path = run_dir(spark, "models")
    model.train_model(spark, sf001, "service", "word").save(path)
    return path


def test_multi_character_stop_word_is_removed(spark):
    docs = spark.createDataFrame([("今天天气好",)], "text string")
    lexicon = spark.createDataFrame([("今天",), ("天气",)], "word string")
    stop = spark.createDataFrame([("今天",)], "word string")
    terms = lambda lex: {r.term for r in corpus.term_occurrences(docs, stop, lexicon=lex).collect()}
    assert terms(lexicon) == {"天气", "好"}
    assert terms(None) == {"今", "天", "气", "好"}


def test_a_text_is_segmented_once(spark, sf001):
    lexicon = spark.createDataFrame([("今天",)], "word string")
    for marker in (True, False):
        occ = corpus.training_occurrences(spark, sf001, marker=marker, lexicon=lexicon)
        assert occ._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_loaded_word_model_splits_as_in_training(spark, sf001, word_model):
    loaded = SentimentModel.load(spark, word_model)
    texts = corpus.distinct_texts(spark, sf001)
    fresh = model.train_model(spark, sf001, "service", "word").with_terms(texts)
    assert sorted(map(str, loaded.with_terms(texts).collect())) == sorted(map(str, fresh.collect()))
    assert loaded.terms.where(F.length("term") > 1).where(F.col("term").rlike(r"^\p{IsHan}+$")).count() > 0


def test_extended_model_equals_one_fitted_on_all(spark):
    old = [(1, "good"), (1, None), (0, "bad"), (0, None)]
    new = [(1, "good"), (1, "new"), (1, None)]
    frame = lambda rows: spark.createDataFrame(rows, "label int, term string")
    extended, whole = extend(fit_occurrences(frame(old)), frame(new)), fit_occurrences(frame(old + new))
    assert extended.priors_rows == whole.priors_rows
    assert sorted(extended.terms.collect()) == sorted(whole.terms.collect())


def test_model_selection(spark, sf001):
    out = run_dir(spark, "selected")
    rows = model.model_selection(spark, sf001, out).collect()
    assert len({(r.profile, r.segmentation) for r in rows}) == 6
    best = min(rows, key=lambda r: (-r.accuracy, r.profile, r.segmentation))
    assert [r for r in rows if r.chosen] == [best]
    saved = SentimentModel.load(spark, out)
    assert (saved.profile, saved.settings["segmentation"]) == (best.profile, best.segmentation)
    plain = next(r for r in rows if (r.profile, r.segmentation) == ("service", "character"))
    assert close(plain.accuracy, model.accuracy(spark, sf001).first().accuracy)


def test_topic_drivers_match_plain_python(spark, sf001, word_model):
    loaded = SentimentModel.load(spark, word_model)
    weights = {r.term: r.weight for r in loaded.weights.collect()}
    counts = defaultdict(int)
    for r in loaded.with_terms(pages.topic_posts(spark, sf001)).select("title", "terms").collect():
        for term in r.terms:
            counts[r.title, term] += 1
    sides = defaultdict(list)
    for (title, term), n in counts.items():
        size = round(n * weights.get(term, 0.0), 9)
        if size:
            sides[title, "up" if size > 0 else "down"].append((-abs(size), term, n))
    expected = {(*side, i, term, n) for side, found in sides.items()
                for i, (_, term, n) in enumerate(sorted(found)[:10], 1)}
    got = topics.topic_drivers(spark, sf001, word_model).collect()
    assert expected and {(r.title, r.direction, r.position, r.term, r.n) for r in got} == expected


def test_retrain_impact(spark, sf001):
    path = pages.saved_model(spark, sf001)
    old = SentimentModel.load(spark, path)
    got = {r.title: r for r in topics.retrain_impact(spark, sf001, path).collect()}
    assert SentimentModel.load(spark, path).settings["path"] == old.settings["path"]
    new = SentimentModel.load(spark, f"{path}/candidates")
    assert new.settings["n_docs"] == sum(corpus.documents(spark, sf001, s).count() for s in ("train", "test"))
    keys = ["title", "hot_page_id", "row_pos", "page_id", "post_pos"]
    scores = [{tuple(r[k] for k in keys): r.sentiment_score
               for r in pages.score_posts(m, pages.topic_posts(spark, sf001), keys).collect()} for m in (old, new)]
    by_title = defaultdict(list)
    for key, score in scores[0].items():
        by_title[key[0]].append((score, scores[1][key]))
    assert set(got) == set(by_title)
    for title, pairs in by_title.items():
        row, n = got[title], len(pairs)
        assert row.n_posts == n and row.n_flipped == sum((a > 0.5) != (b > 0.5) for a, b in pairs)
        assert close(row.old_score, math.fsum(a for a, _ in pairs) / n)
        assert close(row.new_score, math.fsum(b for _, b in pairs) / n)


@pytest.mark.parametrize("block", [1, 2, 3, 100])
def test_spells_across_blocks(spark, block):
    lists = {"a": [0, 1, 2, 3, 4, 7, 8], "b": [5], "c": [1, 3, 4, 5, 6]}
    posts = {("a", 1): (2, 0.25), ("a", 3): (1, 0.75), ("c", 5): (4, 0.5)}
    rows = [(n + 100, t, n, 50 - n, *posts.get((t, n), (None, None))) for t, ns in lists.items() for n in ns]
    entries = spark.createDataFrame(
        rows, "page_id long, title string, list_no int, rank int, n_posts long, score double"
    ).withColumn("fetched_at", F.timestamp_seconds("list_no"))
    got = {(r.title, r.first_page_id): (r.n_lists, r.best_rank, r.n_posts, r.first_score, r.last_score)
           for r in topics.spells(entries, block).collect()}
    assert got == {
        ("a", 100): (5, 46, 3, 0.25, 0.75), ("a", 107): (2, 42, 0, None, None), ("b", 105): (1, 45, 0, None, None),
        ("c", 101): (1, 49, 0, None, None), ("c", 103): (4, 44, 4, 0.5, 0.5),
    }


def test_trending_spells_cover_every_entry(spark, sf001):
    rows = topics.trending_spells(spark, sf001).collect()
    on_lists = pages.hot_topics(spark, sf001).select("page_id", "title").distinct().count()
    assert sum(r.n_lists for r in rows) == on_lists
    assert sum(r.n_posts for r in rows) == pages.topic_posts(spark, sf001).count()


def test_service_restarts_and_equals_batch(spark, sf001, word_model):
    """Pages of a sweep arrive in two runs over one checkpoint, a few files at a time."""
    staged, out = run_dir(spark, "pages"), run_dir(spark, "service")
    loaded = SentimentModel.load(spark, word_model)
    parts = {name: spark.read.parquet(f"{sf001}/{name}.parquet").randomSplit([1.0, 1.0], seed=3)
             for name in ("hot_pages", "search_pages")}
    for run, order in enumerate([("search_pages", "hot_pages"), ("hot_pages", "search_pages")]):
        for name in order:
            parts[name][run].write.parquet(f"{staged}/{name}/{run}")
        streams = [scoring.page_stream(spark, f"{staged}/{name}/*", None, 1) for name in parts]
        scoring.publish_stream(scoring.topic_post_stream(*streams), loaded, out)
    fetched = spark.read.parquet(f"{sf001}/search_pages.parquet").select("page_id", "fetched_at")
    scored = pages.score_posts(loaded, pages.topic_posts(spark, sf001).join(fetched, "page_id"), ["title", "fetched_at"])
    expected = topic_sentiment(scored, ts_col="fetched_at")
    live = topic_sentiment(scoring.ms.decoded_messages(scoring.read_published(spark, out)))
    key = lambda df: {(r.window_start, r.title, r.n_records, round(r.avg_score, 9)) for r in df.collect()}
    assert key(expected) and key(live) == key(expected)
    assert key(jobs.live_topic_sentiment(spark, sf001, model_path=word_model)) == key(expected)
