"""Doubtful labels, adaptation, calibration and new words, against plain Python."""

import math
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.operators import new_words as nw
from trendmood.operators.naive_bayes import SentimentModel, cross_weights, fit_counts
from trendmood.plans import corpus, learning, model, pages
from trendmood.session import run_dir
from trendmood.sources.tables import read_table


def plain_model(docs, vocabulary=()):
    """Bias and term weights from ``(terms, weight in class 0, weight in class 1)``."""
    n, tf, vocabulary = [0, 0], [defaultdict(float), defaultdict(float)], set(vocabulary)
    for terms, *shares in docs:
        vocabulary.update(terms)
        for c in (0, 1):
            n[c] += shares[c]
            for term in terms:
                tf[c][term] += shares[c]
    size = [sum(tf[c].values()) + len(vocabulary) for c in (0, 1)]
    weights = {t: math.log((tf[1][t] + 1) / size[1]) - math.log((tf[0][t] + 1) / size[0]) for t in vocabulary}
    return math.log(n[1] / n[0]), weights


def log_odds(fitted, terms):
    return fitted[0] + sum(fitted[1].get(t, 0.0) for t in terms)


def model_terms(spark, base_dir, df):
    return corpus.with_terms(df, corpus.stop_words(spark, base_dir)).collect()


@pytest.mark.parametrize("table", ["sf001", "odd"])
def test_suspect_labels_equal_models_fitted_group_by_group(spark, request, table):
    base_dir = request.getfixturevalue(table)
    rows = model_terms(spark, base_dir, corpus.documents(spark, base_dir, "train"))
    group = lambda text: zlib.crc32(text.encode()) % 5
    fitted = [plain_model([(r.terms, 1 - r.label, r.label) for r in rows if group(r.text) != g]) for g in range(5)]
    terms, expected = {r.text: r.terms for r in rows}, {}
    for (text, label), n in Counter((r.text, r.label) for r in rows).items():
        against = log_odds(fitted[group(text)], terms[text]) * (-1 if label else 1)
        if against > 0.5:
            expected[text, label] = (n, against)
    got = {(r.text, r.label): r for r in learning.suspect_labels(spark, base_dir, least=0.5).collect()}
    assert expected and got.keys() == expected.keys()
    assert all(r.n_docs == expected[k][0] and close(r.contradiction, expected[k][1]) for k, r in got.items())


def test_a_class_known_to_one_group_only_is_refused(spark):
    rows = [(0, 1, 0, None), (0, 1, 0, "bad"), (1, 0, 1, None), (1, 0, 1, "good")]
    with pytest.raises(ValueError):
        cross_weights(spark.createDataFrame(rows, "group int, n0 long, n1 long, term string"), 2)


def test_adaptation_equals_plain_rounds(spark, sf001):
    out = run_dir(spark, "adapted")
    got = learning.adapt_model(spark, sf001, out, rounds=2).orderBy("round").collect()

    train = [(r.terms, 1 - r.label, r.label) for r in model_terms(spark, sf001, corpus.documents(spark, sf001, "train"))]
    posts = [r.terms for r in model_terms(spark, sf001, pages.page_posts(spark, sf001).select("text").distinct())]
    test = model_terms(spark, sf001, corpus.documents(spark, sf001, "test"))
    scores, expected, vocabulary = [None] * len(posts), [], {t for terms in posts for t in terms}
    for _ in range(3):
        learnt = [(terms, 1 - s, s) for terms, s in zip(posts, scores) if s is not None]
        fitted = plain_model(train + learnt, vocabulary)
        scores = [1 / (1 + math.exp(-log_odds(fitted, terms))) for terms in posts]
        right = [(log_odds(fitted, r.terms) > 0) == (r.label == 1) for r in test]
        expected.append((sum(right) / len(right), sum(scores) / len(scores)))
    assert [r.round for r in got] == [0, 1, 2]
    assert all(close(r.accuracy, a) and close(r.mean_score, m, 1e-8) for r, (a, m) in zip(got, expected))

    saved = SentimentModel.load(spark, out)
    right = model.predictions(saved, spark, sf001).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert close(right, max(r.accuracy for r in got))


def test_adaptation_moves_terms_once(spark, sf001, monkeypatch):
    """Learning from scored texts moves the scores to the terms, never the terms themselves."""
    plans = []

    def noted(counts):
        plans.append(counts._jdf.queryExecution().executedPlan().toString())
        return fit_counts(counts)

    monkeypatch.setattr(learning, "fit_counts", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        learning.adapt_model(spark, sf001, rounds=1)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moved = re.findall(r"Exchange hashpartitioning\(text_no[^)]*\), ENSURE_REQUIREMENTS", plans[1])
    assert len(plans) == 2 and len(moved) == 1


def plain_steps(points):
    """The closest never falling function, by joining neighbours that fall."""
    labels = defaultdict(list)
    for x, label in points:
        labels[x].append(label)
    blocks = []
    for x in sorted(labels):
        blocks.append([[x], sum(labels[x]), len(labels[x])])
        while len(blocks) > 1 and blocks[-2][1] * blocks[-1][2] >= blocks[-1][1] * blocks[-2][2]:
            xs, total, n = blocks.pop()
            blocks[-1] = [blocks[-1][0] + xs, blocks[-1][1] + total, blocks[-1][2] + n]
    return {x: total / n for xs, total, n in blocks for x in xs}


def test_calibration_is_the_closest_rising_function(spark):
    random = np.random.default_rng(5)
    x = np.round(random.normal(0, 2, 600), 1)
    points = [(float(v), int(random.random() < 1 / (1 + math.exp(-v)))) for v in x]
    steps = learning.calibration(spark.createDataFrame(points, "x double, label int").repartition(7))
    expected = plain_steps(points)
    asked = [-99.0, 99.0] + [v + d for v in expected for d in (0.0, 0.04)]
    frame = spark.createDataFrame([(v,) for v in asked], "x double")
    for r in frame.select("x", learning.calibrated(spark, F.col("x"), *steps).alias("y")).collect():
        assert close(r.y, expected[max((v for v in expected if v <= r.x), default=min(expected))])


def test_calibration_without_test_rows_is_null(spark):
    steps = learning.calibration(spark.createDataFrame([], "x double, label int"))
    assert spark.range(1).select(learning.calibrated(spark, F.lit(0.5), *steps)).first()[0] is None


def test_calibrated_sentiment(spark, sf001):
    path = pages.saved_model(spark, sf001)
    steps = plain_steps([(round(r.log_odds, 9), r.label) for r in model.nb_predict(spark, sf001).collect()])
    loaded, titles = SentimentModel.load(spark, path), defaultdict(list)
    posts = loaded.score(loaded.with_terms(pages.topic_posts(spark, sf001)), "terms", ["title"])
    for r in posts.collect():
        below = max((v for v in steps if v <= round(r.log_odds, 9)), default=min(steps))
        titles[r.title].append((r.score, steps[below]))
    got = learning.calibrated_sentiment(spark, sf001, path).collect()
    assert len(got) == len(titles) > 0
    for r in got:
        raw, better = zip(*titles[r.title])
        assert r.n_posts == len(raw) and close(r.raw_score, sum(raw) / len(raw))
        assert close(r.calibrated_score, sum(better) / len(better))


def plain_words(texts, min_count, min_cohesion, min_freedom):
    counts, sides = Counter(), (defaultdict(Counter), defaultdict(Counter))
    han = re.compile(r"[〇㐀-䶿一-鿿\U00020000-\U0002ebef]")
    for text in texts:
        chars = [""] + [c if han.match(c) else "" for c in text] + [""]
        for i in range(1, len(chars) - 1):
            for size in range(1, 5):
                if not all(chars[i:i + size]) or i + size >= len(chars):
                    break
                word = "".join(chars[i:i + size])
                counts[word] += 1
                sides[0][word][chars[i - 1]] += 1
                sides[1][word][chars[i + size]] += 1
    total, out = sum(n for w, n in counts.items() if len(w) == 1), {}
    for word, n in counts.items():
        if len(word) > 1 and n >= min_count:
            cohesion = min(math.log(n * total / (counts[word[:k]] * counts[word[k:]])) for k in range(1, len(word)))
            freedom = min(-sum(m / n * math.log(m / n) for m in side[word].values()) for side in sides)
            if cohesion >= min_cohesion and freedom >= min_freedom:
                out[word] = (n, cohesion, freedom)
    return out


def test_new_words_equal_a_plain_count(spark, sf001):
    out = run_dir(spark, "lexicon")
    bounds = (4, 1.003, 0.503)
    got = {r.word: r for r in learning.new_words(spark, sf001, out, *bounds).collect()}
    lexicon = {r.word for r in read_table(spark, sf001, "lexicon").collect()}
    texts = [r.text for r in pages.page_posts(spark, sf001).select("text").distinct().collect()]
    expected = {w: v for w, v in plain_words(texts, *bounds).items() if w not in lexicon}
    assert expected and got.keys() == expected.keys()
    for word, (n, cohesion, freedom) in expected.items():
        assert got[word].n == n and close(got[word].cohesion, cohesion) and close(got[word].freedom, freedom)
    saved = {(r.word, r.freq) for r in spark.read.parquet(out).collect()}
    assert {(w, v[0]) for w, v in expected.items()} <= saved
    assert spark.read.parquet(out).count() == read_table(spark, sf001, "lexicon").count() + len(expected)


def test_strings_of_rare_characters_and_empty_texts(spark):
    # made-up text with characters beyond the first 65,536 code points
    texts = spark.createDataFrame([("𠀀𠀁a𠀀𠀁",), ("",), (None,), ("abc",)], "text string")
    figures = {r.word: (r.n, r.freedom) for r in nw.string_figures(nw.string_neighbours(texts)).collect()}
    assert figures == {"𠀀": (2, 0.0), "𠀁": (2, 0.0), "𠀀𠀁": (2, 0.0)}
