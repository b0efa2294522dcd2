"""Model jobs: vocabulary, Naive Bayes fit, scoring, evaluation, persistence and training.

Training documents are the usable training lines (label 0 or 1); their terms follow
``plans.corpus.term_occurrences`` (service cleaning unless stated). The vocabulary comes from training
documents only; test documents add nothing.
"""

from __future__ import annotations

import itertools
import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendmood.operators import metrics as mt
from trendmood.functions import text as tx
from trendmood.operators.naive_bayes import SentimentModel, fit_occurrences
from trendmood.operators.ordering import sorted_index
from trendmood.plans.corpus import corpus_lines, documents, stop_words, term_occurrences, training_occurrences
from trendmood.session import materialize, run_dir
from trendmood.sources import corpus as cp
from trendmood.sources.fs import stored_bytes
from trendmood.sources.tables import read_table, table_path

#: Stored training lines whose terms one task counts per document (some 35,000 lines).
COUNTED_BYTES = 2 << 20
PREDICT_COLUMNS = ["doc_id", "label", "log_odds", "score", "prediction"]


SEGMENTATIONS = ("character", "word")


def train_model(spark: SparkSession, base_dir: str, profile: str = "service",
                segmentation: str = "character") -> SentimentModel:
    """Fit the sentiment model on the training documents of ``base_dir``, with Han text split into
    characters or into words of the ``lexicon`` table."""
    lexicon = read_table(spark, base_dir, "lexicon", spread_out=False) if segmentation == "word" else None
    occ = training_occurrences(spark, base_dir, keep=("label",), marker=True, profile=profile, lexicon=lexicon)
    return fit_occurrences(occ, profile=profile, lexicon=lexicon)


def predictions(model: SentimentModel, spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every test document (repeats stay separate rows)."""
    test = model.with_terms(documents(spark, base_dir, "test"))
    return model.score(test, "terms", ["doc_id", "label"]).select(*PREDICT_COLUMNS)


# ---- vocabulary and matrix -------------------------------------------------------------------

def vocabulary_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_occurrences(spark, base_dir, keep=()).distinct()


def vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct training terms, indexed from 0 in code-point order."""
    return sorted_index(vocabulary_terms(spark, base_dir), "term", "term_index")


def term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of each term in each training document (rows sharing an id add up).

    Documents are dealt to tasks before they are split into terms, so that only their texts are moved. The
    number of tasks follows the size of the table, and the counts that one task holds do not grow with it.
    """
    size = stored_bytes(spark, table_path(base_dir, "train_lines"))
    tasks = max(spark.sparkContext.defaultParallelism, -(-size // COUNTED_BYTES))
    docs = documents(spark, base_dir, "train").select("doc_id", "text").repartition(tasks, "doc_id")
    occ = term_occurrences(docs, stop_words(spark, base_dir), keep=("doc_id",))
    return occ.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))


def corpus_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training matrix shape: documents (repeats and empty ones included) by vocabulary size."""
    n_docs = documents(spark, base_dir, "train").agg(F.count(F.lit(1))).scalar()
    n_terms = vocabulary_terms(spark, base_dir).agg(F.count(F.lit(1))).scalar()
    return spark.range(1).select(n_docs.alias("n_docs"), n_terms.alias("n_terms"))


def approx_vocabulary_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of the vocabulary size (relative standard error 1%)."""
    terms = training_occurrences(spark, base_dir, keep=())
    return terms.agg(F.approx_count_distinct("term", rsd=0.01).cast("double").alias("distinct_terms"))


# ---- model ------------------------------------------------------------------------------------

def nb_priors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class priors of the fitted model."""
    return train_model(spark, base_dir).priors


def nb_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class term probabilities of the fitted model (add-one smoothing)."""
    return train_model(spark, base_dir).terms


def top_polar_terms(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` terms with the largest log-probability ratio for each class.

    Each class is a distributed top-k (each partition keeps its own best ``k``), so the
    vocabulary is never ordered in one task.
    """
    weights = train_model(spark, base_dir).weights
    parts = []
    for label, sign in ((0, -1.0), (1, 1.0)):
        ratio = (F.col("weight") * sign).alias("log_ratio")
        top = weights.select("term", ratio).orderBy(F.col("log_ratio").desc(), F.col("term").asc()).limit(k)
        parts.append(top.select(F.lit(label).alias("label"), "term", "log_ratio"))
    both = parts[0].unionByName(parts[1])
    pos = F.row_number().over(Window.partitionBy("label").orderBy(F.col("log_ratio").desc(), F.col("term").asc()))
    return both.select("label", pos.cast("int").alias("position"), "term", "log_ratio")


def vectorize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test documents as term counts over the training vocabulary; unseen terms are ignored.

    A document without known terms gives one row with a null term, from the marker row that every
    document carries through the counts. Occurrences are counted before they meet the vocabulary,
    which keeps frequent terms from crowding one task.
    """
    occ = training_occurrences(spark, base_dir, keep=("doc_id",), marker=True, split="test")
    counts = occ.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    known = counts.join(vocabulary_terms(spark, base_dir).withColumn("_known", F.lit(1)), "term", "left")
    n_known = F.count("_known").over(Window.partitionBy("doc_id"))
    rows = known.where("_known = 1 or term is null").withColumn("_n_known", n_known)
    return rows.where("_known = 1 or _n_known = 0").select(
        "doc_id", "term", F.when(F.col("term").isNull(), 0).otherwise(F.col("tf")).cast("long").alias("tf")
    )


def nb_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-odds, positive probability and predicted label of every test document."""
    return predictions(train_model(spark, base_dir), spark, base_dir)


def model_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Save the fitted model as tables, load it back and score the test documents with it."""
    path = run_dir(spark, "models")
    train_model(spark, base_dir).save(path)
    loaded = SentimentModel.load(spark, path)
    return predictions(loaded, spark, base_dir)


# ---- evaluation -------------------------------------------------------------------------------

def class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support on the test documents."""
    return mt.class_report(nb_predict(spark, base_dir))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Test documents counted by true and predicted label."""
    return mt.confusion_matrix(nb_predict(spark, base_dir))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of test documents predicted correctly."""
    return mt.accuracy(nb_predict(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """AUC from hard 0/1 predictions and from scores."""
    preds = materialize(nb_predict(spark, base_dir), "predictions")
    hard = mt.auc_from_predictions(preds).scalar()
    soft = mt.auc_from_scores(preds).scalar()
    return spark.range(1).select(hard.alias("auc_prediction"), soft.alias("auc_score"))


def evaluation_metrics(preds: DataFrame) -> DataFrame:
    """Accuracy, AUC of hard predictions and F1 means as ``metric, value`` rows."""
    report = mt.class_report(preds).where(F.col("class").isin("macro avg", "weighted avg")).select(
        F.when(F.col("class") == "macro avg", "macro_f1").otherwise("weighted_f1").alias("metric"),
        F.col("f1").alias("value"),
    )
    acc = mt.accuracy(preds).select(F.lit("accuracy").alias("metric"), F.col("accuracy").alias("value"))
    auc = mt.auc_from_predictions(preds).select(F.lit("roc_auc").alias("metric"), F.col("auc").alias("value"))
    return acc.unionByName(auc).unionByName(report)


def notebook_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Evaluation with the notebook cleaning profile: fit on train, save, then metrics on test."""
    model = train_model(spark, base_dir, profile="notebook")
    model.save(run_dir(spark, "models-notebook"))
    return evaluation_metrics(predictions(model, spark, base_dir))


def model_selection(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Compare the models of every cleaning profile, on characters and on dictionary words, by their
    accuracy on the test file, and save the best one under ``out``.

    Equal accuracies go to the first by profile, then segmentation. The driver holds one row of
    figures per model.
    """
    models, figures = {}, []
    for profile, segmentation in itertools.product(sorted(tx.CLEAN_PROFILES), SEGMENTATIONS):
        model = train_model(spark, base_dir, profile, segmentation)
        preds = materialize(predictions(model, spark, base_dir).select("label", "prediction"), "predictions")
        macro = mt.class_report(preds).where(F.col("class") == "macro avg").select("f1")
        accuracy, macro_f1 = mt.accuracy(preds).select("accuracy").crossJoin(macro).first()
        models[profile, segmentation] = model
        figures.append((profile, segmentation, model.settings["vocabulary_size"], accuracy, macro_f1))
    best = min(figures, key=lambda row: (-(row[3] or 0.0), row[:2]))
    models[best[:2]].save(out or run_dir(spark, "models-selected"))
    return spark.createDataFrame(
        [(*row, row is best) for row in figures],
        "profile string, segmentation string, n_terms long, accuracy double, macro_f1 double, chosen boolean",
    )


def train_sentiment_model(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole training job.

    Reads both corpus files and the stop-word file, writes the quarantine of unusable lines,
    fits the model on the training documents, saves it as a new complete version under
    ``out_dir/model``, evaluates it on the test documents and writes the report. Each run keeps its
    quarantine and report under ``out_dir/runs/<run>``, so the job can run again into the same
    folder. Returns the saved term table.
    """
    out = out_dir or run_dir(spark, "training")
    run = f"{out}/runs/{time.strftime('%Y%m%d%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"
    rejects = [cp.corpus_rejects(corpus_lines(spark, base_dir, s), s) for s in ("train", "test")]
    rejects[0].unionByName(rejects[1]).write.parquet(f"{run}/rejects")
    model = train_model(spark, base_dir, "service")
    model.save(f"{out}/model")
    loaded = SentimentModel.load(spark, f"{out}/model")
    preds = materialize(predictions(loaded, spark, base_dir), "predictions")
    mt.class_report(preds).coalesce(1).write.parquet(f"{run}/report/class_report")
    mt.accuracy(preds).coalesce(1).write.parquet(f"{run}/report/accuracy")
    return loaded.terms
