import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import close
from trendmood.operators import metrics as mt
from trendmood.operators.naive_bayes import SentimentModel, fit
from trendmood.operators.ordering import exclusive_running_sum, sorted_index
from trendmood.plans import model
from trendmood.plans.corpus import model_documents
from trendmood.session import run_dir


@pytest.fixture(scope="module")
def hand_model(spark):
    docs = spark.createDataFrame(
        [(1, ["good", "good", "day"]), (1, ["good", "film"]), (0, ["bad", "day"])], "label int, terms array<string>"
    )
    return fit(docs)


def test_hand_case_probabilities(hand_model):
    p = {(r.term, r.label): math.exp(r.log_prob) for r in hand_model.terms.collect()}
    expected = {("bad", 1): 1 / 9, ("day", 1): 2 / 9, ("film", 1): 2 / 9, ("good", 1): 4 / 9,
                ("bad", 0): 2 / 6, ("day", 0): 2 / 6, ("film", 0): 1 / 6, ("good", 0): 1 / 6}
    assert set(p) == set(expected)
    for k, v in expected.items():
        assert close(p[k], v)
    priors = {r.label: math.exp(r.log_prior) for r in hand_model.priors.collect()}
    assert close(priors[1], 2 / 3) and close(priors[0], 1 / 3)


def test_hand_case_scores(spark, hand_model):
    docs = spark.createDataFrame([("a", ["good"]), ("b", ["bad"]), ("c", []), ("d", ["unseen"])],
                                 "doc_id string, terms array<string>")
    got = {r.doc_id: (r.score, r.prediction) for r in hand_model.score(docs, "terms", ["doc_id"]).collect()}
    assert close(got["a"][0], 16 / 19) and got["a"][1] == 1
    assert close(got["b"][0], 2 / 5) and got["b"][1] == 0
    assert close(got["c"][0], 2 / 3) and close(got["d"][0], 2 / 3)


def test_fit_rejects_bad_labels(spark):
    with pytest.raises(ValueError):
        fit(spark.createDataFrame([(1, ["a"]), (2, ["b"])], "label int, terms array<string>"))
    with pytest.raises(ValueError):
        fit(spark.createDataFrame([(1, ["a"])], "label int, terms array<string>"))


def test_term_probabilities_sum_to_one(spark, sf001):
    terms = model.nb_terms(spark, sf001)
    sums = terms.groupBy("label").agg(F.sum(F.exp("log_prob")).alias("s")).collect()
    assert len(sums) == 2 and all(close(r.s, 1.0, rel=1e-9) for r in sums)


def test_predictions_match_brute_force(spark, sf001):
    """Naive Bayes recomputed in plain Python from the same term lists."""
    train = [(r.label, list(r.terms)) for r in model_documents(spark, sf001, "train").collect()]
    test = [(r.doc_id, r.label, list(r.terms)) for r in model_documents(spark, sf001, "test").collect()]
    n_docs = Counter(lbl for lbl, _ in train)
    counts = defaultdict(Counter)
    for lbl, ts in train:
        counts[lbl].update(ts)
    vocab = set(counts[0]) | set(counts[1])
    tot = {c: sum(counts[c].values()) for c in (0, 1)}
    w = {t: math.log((counts[1][t] + 1) / (tot[1] + len(vocab))) - math.log((counts[0][t] + 1) / (tot[0] + len(vocab)))
         for t in vocab}
    bias = math.log(n_docs[1] / n_docs[0])
    expected = Counter()
    for doc_id, lbl, ts in test:
        lo = bias + sum(w[t] for t in ts if t in w)
        expected[(doc_id, lbl, round(lo, 6), 1 if lo > 0 else 0)] += 1
    got = Counter((r.doc_id, r.label, round(r.log_odds, 6), r.prediction) for r in model.nb_predict(spark, sf001).collect())
    assert got == expected
    assert model.corpus_shape(spark, sf001).collect()[0].n_terms == len(vocab)


def test_saved_model_scores_like_fitted(spark, sf001):
    fitted = model.train_model(spark, sf001)
    path = run_dir(spark, "models")
    fitted.save(path)
    loaded = SentimentModel.load(spark, path)
    a = {(r.doc_id, round(r.log_odds, 9)) for r in model.predictions(fitted, spark, sf001).collect()}
    b = {(r.doc_id, round(r.log_odds, 9)) for r in model.predictions(loaded, spark, sf001).collect()}
    assert a == b and loaded.settings["profile"] == "service"


PAIRS = [(1, 1, 0.9), (1, 1, 0.8), (1, 0, 0.3), (0, 0, 0.2), (0, 1, 0.8)]


def test_metrics_hand_case(spark):
    pairs = spark.createDataFrame(PAIRS, "label int, prediction int, score double")
    rep = {r["class"]: r for r in mt.class_report(pairs).collect()}
    assert close(rep["1"].precision, 2 / 3) and close(rep["1"].recall, 2 / 3) and rep["1"].support == 3
    assert close(rep["0"].f1, 1 / 2) and rep["0"].support == 2
    assert close(rep["macro avg"].f1, 7 / 12) and close(rep["weighted avg"].f1, 3 / 5)
    acc = mt.accuracy(pairs).collect()[0]
    assert (acc.n, acc.n_correct) == (5, 3) and close(acc.accuracy, 3 / 5)
    assert close(mt.auc_from_predictions(pairs).collect()[0].auc, 7 / 12)
    cm = {(r.label, r.prediction): r.n for r in mt.confusion_matrix(pairs).collect()}
    assert cm == {(0, 0): 1, (0, 1): 1, (1, 0): 1, (1, 1): 2}


def test_auc_from_scores_matches_pair_count(spark, sf001):
    preds = model.nb_predict(spark, sf001).collect()
    pos = [r.score for r in preds if r.label == 1]
    neg = [r.score for r in preds if r.label == 0]
    good = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    got = mt.auc_from_scores(spark.createDataFrame(preds)).collect()[0].auc
    assert close(got, good / (len(pos) * len(neg)))
    ties = spark.createDataFrame(PAIRS, "label int, prediction int, score double")
    # positives 0.9, 0.8, 0.3 against negatives 0.2, 0.8: 4.5 of 6 pairs, the tie counting half
    assert close(mt.auc_from_scores(ties).collect()[0].auc, 4.5 / 6)


def test_sorted_index_is_dense_and_ordered(spark):
    words = spark.createDataFrame([(w,) for w in ["b", "a", "é", "Z", "好", "aa"]], "term string")
    got = sorted((r["index"], r["term"]) for r in sorted_index(words, "term").collect())
    assert [t for _, t in got] == sorted(["b", "a", "é", "Z", "好", "aa"])
    assert [i for i, _ in got] == list(range(6))


@pytest.mark.parametrize("n_rows,n_parts", [(0, 4), (3, 16), (500, 7)])
def test_exclusive_running_sum_matches_brute_force(spark, n_rows, n_parts):
    rng = random.Random(n_rows)
    keys = rng.sample(range(-10_000, 10_000), n_rows)
    # null and negative values as well as positive ones; a null adds nothing to later sums
    rows = [(k, rng.choice([None, -3, 0, 1, 2, 50])) for k in keys]
    df = spark.createDataFrame(rows, "k int, v int")
    got = {r.k: r.below for r in exclusive_running_sum(df, "k", "v", "below", n_parts).collect()}
    expected, total = {}, 0
    for k, v in sorted(rows):
        expected[k] = total
        total += v or 0
    assert got == expected


def test_vectorize_keeps_documents_without_known_terms(spark, sf001):
    rows = model.vectorize(spark, sf001).collect()
    test_ids = {r.doc_id for r in model_documents(spark, sf001, "test").collect()}
    assert {r.doc_id for r in rows} == test_ids
    assert all((r.term is None) == (r.tf == 0) for r in rows)


def test_term_counts_of_hand_made_files(spark, tmp_path):
    lines = {"train_lines": ["1,1,good good day", "2,0,bad day the", "2,0,bad"], "test_lines": ["3,1,good new day day", "4,0,new"],
             "stopword_lines": ["the"]}
    for name, rows in lines.items():
        spark.createDataFrame([(row,) for row in rows], "line string").write.parquet(f"{tmp_path}/{name}.parquet")
    counts = lambda df: {(int(r.doc_id), r.term, r.tf) for r in df.collect()}
    assert counts(model.term_counts(spark, str(tmp_path))) == {(1, "good", 2), (1, "day", 1), (2, "bad", 2), (2, "day", 1)}
    assert counts(model.vectorize(spark, str(tmp_path))) == {(3, "good", 1), (3, "day", 2), (4, None, 0)}


def test_auc_agrees_with_mllib(spark, sf001):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    preds = model.nb_predict(spark, sf001).select(F.col("label").cast("double").alias("label"),
                                                  F.col("score").alias("raw"))
    ours = mt.auc_from_scores(preds.withColumnRenamed("raw", "score")).collect()[0].auc
    theirs = BinaryClassificationEvaluator(rawPredictionCol="raw", labelCol="label",
                                           metricName="areaUnderROC").evaluate(preds)
    assert close(ours, theirs, rel=1e-6)


def test_vectorizer_terms_keep_presegmented_words(spark):
    from trendmood.functions.text import vectorizer_terms

    df = spark.createDataFrame([("天气 很好 [good] a Day",)], "t string")
    assert df.select(vectorizer_terms(F.col("t"))).collect()[0][0] == ["天气", "很好", "[good]", "a", "day"]


def test_training_job_runs_twice_into_one_folder(spark, sf001):
    out = run_dir(spark, "training")
    first = {(r.term, r.label, r.n) for r in model.train_sentiment_model(spark, sf001, out).collect()}
    second = {(r.term, r.label, r.n) for r in model.train_sentiment_model(spark, sf001, out).collect()}
    assert first == second
    reports = spark.read.parquet(f"{out}/runs/*/report/accuracy").collect()
    assert len(reports) == 2 and reports[0].accuracy == reports[1].accuracy


def test_term_counts_move_texts_and_not_terms(spark, sf001, monkeypatch):
    whole = sorted(model.term_counts(spark, sf001).collect())
    monkeypatch.setattr(model, "COUNTED_BYTES", 1000)
    counts = model.term_counts(spark, sf001)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    dealt = [line for line in plan.splitlines() if "Exchange hashpartitioning(doc_id" in line]
    assert len(dealt) == 1 and "term" not in dealt[0]
    assert counts.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism  # more tasks for a larger table
    assert sorted(counts.collect()) == whole
