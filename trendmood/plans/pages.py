"""Jobs over stored crawl pages: hot-list entries, posts, crawl audits, topic history, and the
producer job that scores every post of every ranked topic and publishes one message per post.

HTML is read on the executors (``mapInArrow`` over the page table, only the needed columns
selected first); everything after extraction -- joins, grouping, scoring -- is DataFrame work.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendmood.operators.naive_bayes import SentimentModel
from trendmood.plans.corpus import stop_words, term_occurrences
from trendmood.plans.model import train_model, vocabulary_terms
from trendmood.session import materialize, run_dir, ship_with_functions
from trendmood.sources import html_pages as hp
from trendmood.sources import messages as ms
from trendmood.sources.fs import complete_versions
from trendmood.sources.tables import read_table

# Search pages are stored under the search URL of their topic: prefix + form-encoded title + suffix.
SEARCH_PREFIX = "https://s.trend.invalid/search?q=%23"
SEARCH_SUFFIX = "%23&Refer=top"

def extract(pages: DataFrame, kind: str, keys: tuple[str, ...]) -> DataFrame:
    """Run one HTML extractor over a page table on the executors."""
    ship_with_functions(hp)
    _, fields_schema = hp.EXTRACTORS[kind]
    key_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pages.select(*keys).schema.fields)
    return pages.select(*keys, "html").mapInArrow(hp.mapper(kind, keys), f"{key_schema}, {fields_schema}")


def form_encode(text: Column) -> Column:
    """UTF-8 form encoding: letters, digits and . - _ ~ kept, space as +, other bytes as %XX."""
    return F.replace(F.replace(F.url_encode(text), F.lit("*"), F.lit("%2A")), F.lit("%7E"), F.lit("~"))


def search_url(title: Column, prefix: str = SEARCH_PREFIX, suffix: str = SEARCH_SUFFIX) -> Column:
    """The stored search-page URL of a topic title."""
    return F.concat(F.lit(prefix), form_encode(title), F.lit(suffix))


def parse_heat(heat_text: Column) -> Column:
    """Heat figure as a long, null unless the text is an integer."""
    return F.when(heat_text.rlike(r"\A[+-]?[0-9]+\z"), heat_text.try_cast("long"))


# ---- hot list ---------------------------------------------------------------------------------

def hot_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked entries with their page's sweep and fetch time."""
    pages = read_table(spark, base_dir, "hot_pages")
    rows = extract(pages, "hot", ("page_id", "sweep_id", "fetched_at"))
    return rows.withColumn("heat", parse_heat(F.col("heat_text")))


def hot_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rank, title, heat and link of every ranked entry of every stored hot-list page."""
    return hot_list(spark, base_dir).select(
        "page_id", "sweep_id", "row_pos", "rank", "title", "heat_text", "heat", "href"
    )


def lead_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first row of each hot-list page, pinned or not."""
    return extract(read_table(spark, base_dir, "hot_pages"), "lead", ("page_id",))


def topic_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hot-list entries that show a heat figure, numbered in page order."""
    return extract(read_table(spark, base_dir, "hot_pages"), "numbered", ("page_id",))


# ---- search pages -----------------------------------------------------------------------------

def posts(spark: SparkSession, base_dir: str) -> DataFrame:
    pages = read_table(spark, base_dir, "search_pages")
    return extract(pages, "posts", ("page_id", "sweep_id", "url"))


def page_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of every stored search page, either layout, full text preferred."""
    return posts(spark, base_dir).select("page_id", "sweep_id", "post_pos", "text")


def search_page_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Layout, cards, usable posts and full-text posts of every stored search page."""
    pages = read_table(spark, base_dir, "search_pages")
    return extract(pages, "audit", ("page_id", "sweep_id", "status")).select(
        "page_id", "sweep_id", "status", "layout", "n_cards", "n_posts", "n_full"
    )


def _topics_with_url(spark: SparkSession, base_dir: str) -> DataFrame:
    return hot_topics(spark, base_dir).withColumn("url", search_url(F.col("title")))


def topic_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each ranked topic joined to the posts of its search page from the same sweep."""
    topics = _topics_with_url(spark, base_dir).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", "rank", "title", "url"
    )
    found = posts(spark, base_dir).select("page_id", "sweep_id", "url", "post_pos", "text")
    return topics.join(found, ["sweep_id", "url"]).select(
        "hot_page_id", "row_pos", "sweep_id", "rank", "title", "page_id", "post_pos", "text"
    )


def unmatched_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ranked topics without a search page in their sweep, and search pages without a topic."""
    topics = materialize(_topics_with_url(spark, base_dir), "topics")
    pages = read_table(spark, base_dir, "search_pages").select("page_id", "sweep_id", "url")
    no_page = topics.join(pages.select("sweep_id", "url"), ["sweep_id", "url"], "left_anti").select(
        F.lit("topic_without_page").alias("kind"), "sweep_id", "page_id", "rank", "title", "url"
    )
    no_topic = pages.join(topics.select("sweep_id", "url"), ["sweep_id", "url"], "left_anti").select(
        F.lit("page_without_topic").alias("kind"), "sweep_id", "page_id",
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("title"), "url",
    )
    return no_page.unionByName(no_topic)


def repeated_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post texts collected more than once across cards, pages, topics or sweeps."""
    return (
        page_posts(spark, base_dir).where(F.col("text") != "")
        .groupBy("text")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.count_distinct("page_id").alias("n_pages"),
             F.count_distinct("sweep_id").alias("n_sweeps"))
        .where(F.col("n_posts") >= 2)
    )


# ---- topic history ----------------------------------------------------------------------------

def sweep_summary(topics: DataFrame) -> DataFrame:
    """Per title, what a batch of sweeps says about it, in a form that merges idempotently."""
    latest = F.struct(F.col("fetched_at"), F.col("page_id"), (-F.col("row_pos")).alias("neg_pos"),
                      F.col("rank"))
    return topics.groupBy("title").agg(
        F.min("fetched_at").alias("first_seen"),
        F.max("fetched_at").alias("last_seen"),
        F.array_sort(F.collect_set("sweep_id")).alias("sweeps"),
        F.min("rank").alias("best_rank"),
        F.max(latest).alias("latest"),
        F.max("heat").alias("max_heat"),
    )


def merge_history(history: DataFrame, update: DataFrame) -> DataFrame:
    """Upsert ``update`` into ``history`` by title. Every field is a min, max or set union, so
    the merge is order-independent and merging the same sweep twice changes nothing."""
    h, u = history.alias("h"), update.alias("u")

    def pick(fn, name):
        return fn(F.col(f"h.{name}"), F.col(f"u.{name}")).alias(name)

    return h.join(u, "title", "full_outer").select(
        "title",
        pick(F.least, "first_seen"), pick(F.greatest, "last_seen"),
        F.array_sort(F.array_union(F.coalesce("h.sweeps", F.array().cast("array<bigint>")),
                                   F.coalesce("u.sweeps", F.array().cast("array<bigint>")))).alias("sweeps"),
        pick(F.least, "best_rank"), pick(F.greatest, "latest"), pick(F.greatest, "max_heat"),
    )


def history_view(history: DataFrame) -> DataFrame:
    return history.select(
        "title", "first_seen", "last_seen", F.size("sweeps").cast("long").alias("n_sweeps"),
        "best_rank", F.col("latest.rank").alias("last_rank"), "max_heat",
    )


HISTORY_SCHEMA = (
    "title string, first_seen timestamp, last_seen timestamp, sweeps array<bigint>, best_rank int, "
    "latest struct<fetched_at: timestamp, page_id: bigint, neg_pos: int, rank: int>, max_heat bigint"
)


def upsert_history(spark: SparkSession, path: str, topics: DataFrame) -> str:
    """Merge a batch of sweeps (hot_list rows) into the topic table at ``path``, as a new version."""
    versions = complete_versions(spark, path, "_SUCCESS")
    current = (spark.read.schema(HISTORY_SCHEMA).parquet(f"{path}/{versions[0]}") if versions
               else spark.createDataFrame([], HISTORY_SCHEMA))
    merged = merge_history(current, sweep_summary(topics))
    target = f"{path}/v={len(versions):08d}-{uuid.uuid4().hex[:8]}"
    merged.write.parquet(target)
    return target


def hot_list_history(spark: SparkSession, base_dir: str, path: str | None = None) -> DataFrame:
    """One row per topic ever ranked: first and last sighting, sweeps, best and latest rank,
    peak heat. The sweeps of ``base_dir`` are merged into the latest version of the topic table at
    ``path`` and stored as its next version; without ``path`` a new table is started."""
    target = upsert_history(spark, path or run_dir(spark, "topic-history"), hot_list(spark, base_dir))
    return history_view(spark.read.schema(HISTORY_SCHEMA).parquet(target))


# ---- producer ---------------------------------------------------------------------------------

def score_posts(model: SentimentModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Positive-sentiment probability of each row's ``text`` (terms outside the vocabulary,
    stop words included, are ignored)."""
    return model.score(model.with_terms(rows), "terms", keep).withColumnRenamed("score", "sentiment_score")


PUBLISHED_COLUMNS = ["hot_page_id", "row_pos", "page_id", "post_pos", "sweep_id", "title", "sentiment_score"]


def publish_scores(spark: SparkSession, topic_rows: DataFrame, model: SentimentModel, out_dir: str,
                   fmt: str = "parquet", **sink_options) -> DataFrame:
    """Score topic posts with a loaded model, store them and publish one message per row."""
    scored = score_posts(model, topic_rows, PUBLISHED_COLUMNS[:-1]).select(*PUBLISHED_COLUMNS)
    scored.write.parquet(f"{out_dir}/scored")
    stored = spark.read.parquet(f"{out_dir}/scored")
    records = ms.to_records(stored, ts=F.current_timestamp())
    ms.write_messages(records, fmt, f"{out_dir}/messages" if fmt != "kafka" else None, **sink_options)
    return stored


def saved_model(spark: SparkSession, base_dir: str, segmentation: str = "character") -> str:
    """Train the service model on ``base_dir`` and save it; returns the model folder."""
    path = run_dir(spark, "models")
    train_model(spark, base_dir, "service", segmentation).save(path)
    return path


def publish_topic_scores(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The producer job: every post of every ranked topic scored by the saved model and
    published as a message keyed by title. Without ``model_path`` a model is trained first."""
    model = SentimentModel.load(spark, model_path or saved_model(spark, base_dir))
    return publish_scores(spark, topic_posts(spark, base_dir), model, run_dir(spark, "published"))


def scored_topic_posts(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """The posts of every ranked topic with their scores; nothing is published."""
    model = SentimentModel.load(spark, model_path or saved_model(spark, base_dir))
    return score_posts(model, topic_posts(spark, base_dir), PUBLISHED_COLUMNS[:-1])


def positive_share(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Share of each topic's posts labelled positive (score above 0.5)."""
    return scored_topic_posts(spark, base_dir, model_path).groupBy("title").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count(F.when(F.col("sentiment_score") > 0.5, 1)).alias("n_positive"),
    ).withColumn("positive_share", F.col("n_positive") / F.col("n_posts"))


def sweep_topic_sentiment(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Per sweep and ranked topic: rank, heat, posts, mean score and positive share."""
    scored = scored_topic_posts(spark, base_dir, model_path).groupBy("hot_page_id", "row_pos").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.avg("sentiment_score").alias("mean_score"),
        F.avg(F.when(F.col("sentiment_score") > 0.5, 1.0).otherwise(0.0)).alias("positive_share"),
    )
    topics = hot_topics(spark, base_dir).select(
        F.col("page_id").alias("hot_page_id"), "row_pos", "sweep_id", "rank", "title", "heat"
    )
    return topics.join(scored, ["hot_page_id", "row_pos"], "left").select(
        "hot_page_id", "row_pos", "sweep_id", "rank", "title", "heat",
        F.coalesce("n_posts", F.lit(0)).alias("n_posts"), "mean_score", "positive_share",
    )


def unseen_term_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per topic, the share of post-term occurrences outside the model vocabulary."""
    terms = term_occurrences(topic_posts(spark, base_dir).select("title", "text"), stop_words(spark, base_dir),
                             keep=("title",), marker=True)
    vocab = vocabulary_terms(spark, base_dir).withColumn("_known", F.lit(True))
    return (
        terms.join(vocab, "term", "left")
        .groupBy("title")
        .agg(F.count("term").alias("n_terms"),
             F.count(F.when(F.col("term").isNotNull() & F.col("_known").isNull(), 1)).alias("n_unseen"))
        .withColumn("unseen_share", F.try_divide(F.col("n_unseen").cast("double"), F.col("n_terms")))
    )
