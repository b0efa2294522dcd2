"""Score messages: decode and encode the JSON payload carried in a record's ``value`` bytes.

A message value is normally the JSON text of an object ``{title, time, sentiment_score}``
encoded once more as a JSON string. Decoding parses the value; when that yields a string, its
content is parsed again. Both steps use ``try_parse_json`` (a variant), whose type tags tell a
number from a string and a missing member from a JSON null, so the whole decode stays in the JVM
with one parse per level; intermediate values are bound once per row (see ``_bind``).

Decoding rules (defaults for missing members; malformed input is dropped instead of failing the
stream):

* title: absent or null gives ``""``; a string is kept exactly; an integer gives its digits;
  any other type makes the record malformed.
* sentiment_score: absent gives 0.5; a finite number is kept; a string holding only a decimal
  number (white space around allowed) gives that number; anything else is a bad score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_SCORE = 0.5

# A string score must be a plain decimal number, optionally signed, with white space around.
_DECIMAL = r"(?U)^[\s\x{1c}-\x{1f}]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[\s\x{1c}-\x{1f}]*$"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_NUMBER_TYPES = _INTEGER_TYPES + ("FLOAT", "DOUBLE")

def allow_duplicate_keys(spark: SparkSession) -> None:
    """JSON objects with a repeated member keep its last value, as Python's json module does."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _is_decimal_type(t: Column, integral: bool) -> Column:
    if integral:
        return t.rlike(r"^DECIMAL\([0-9]+,0\)$")
    return t.startswith("DECIMAL(")


def _bind(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns computed once per row.

    A one-element ``inline`` is a generator: the optimizer neither merges it into later
    projections nor pushes later filters below it, so an expensive expression (a JSON parse)
    referenced by several later expressions is still evaluated once.
    """
    return df.select("*", F.inline(F.array(F.struct(*[e.alias(k) for k, e in exprs.items()]))))


def _listed(text: str) -> Column:
    """The text parsed as the content of a JSON array."""
    return F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit("]")))


def _only_value(text: str, listed: str) -> Column:
    """The one value that the text holds; null if there is more to it.

    The variant parser ignores what follows a complete value. Inside an array, trailing text breaks
    the parse or adds an element, except a bracket that closes the array early; inside an object
    that bracket breaks the parse.
    """
    closed = ~F.col(text).contains("]") | F.try_parse_json(F.concat(F.lit('{"v":'), F.col(text), F.lit("}"))).isNotNull()
    alone = F.try_variant_get(listed, "$[1]", "variant").isNull()
    return F.when(alone & closed, F.try_variant_get(listed, "$[0]", "variant"))


DECODED_FIELDS = ("status", "title", "sentiment_score", "payload_time", "single_encoded",
                  "title_default", "score_default")


def decode(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add the decoded payload of ``value_col`` as columns.

    ``status`` is ok, no_value, malformed or bad_score; ``title`` and ``sentiment_score`` are
    null unless it is ok; ``payload_time`` is the time member when it is a string;
    ``single_encoded`` says the object came from the first parse; ``title_default`` that the
    title was absent or null; ``score_default`` that the score was absent.
    """
    allow_duplicate_keys(df.sparkSession)
    value = F.col(value_col)
    staged = _bind(df, _text=F.try_validate_utf8(value.cast("string")))
    staged = _bind(staged, _parsed=_listed("_text"))
    staged = _bind(staged, _first=_only_value("_text", "_parsed"))
    outer_string = F.schema_of_variant("_first") == "STRING"
    inner_text = F.variant_get("_first", "$", "string")
    staged = _bind(staged, _outer=outer_string, _inner=F.when(outer_string, inner_text).otherwise(F.col("_text")))
    staged = _bind(staged, _parsed_inner=F.when(F.col("_outer"), _listed("_inner")))
    staged = _bind(
        staged,
        _obj=F.when(F.col("_outer"), _only_value("_inner", "_parsed_inner")).otherwise(F.col("_first")),
    )
    staged = _bind(
        staged,
        _is_obj=F.coalesce(F.schema_of_variant("_obj").startswith("OBJECT"), F.lit(False)),
        _tv=F.try_variant_get("_obj", "$.title", "variant"),
        _sv=F.try_variant_get("_obj", "$.sentiment_score", "variant"),
        _timev=F.try_variant_get("_obj", "$.time", "variant"),
    )
    staged = _bind(
        staged,
        _tt=F.schema_of_variant("_tv"),
        _st=F.schema_of_variant("_sv"),
        _stext=F.try_variant_get("_sv", "$", "string"),
        _payload_time=F.when(F.schema_of_variant("_timev") == "STRING", F.try_variant_get("_timev", "$", "string")),
    )
    tt, st, stext = F.col("_tt"), F.col("_st"), F.col("_stext")
    title_default = F.col("_tv").isNull() | (tt == "VOID")
    # The variant parser stores 5.0 like a whole decimal; only then is the member's own text read
    # again (a rare branch) to tell a float from an integer too large for a long.
    raw_title = F.from_json(F.col("_inner"), "title string").getField("title")
    # An integer beyond 38 digits is stored as a double; its digits come from the text as well.
    whole_decimal = (_is_decimal_type(tt, integral=True) | tt.isin("FLOAT", "DOUBLE")) & raw_title.rlike(r"\A-?[0-9]+\z")
    title_text = F.when(tt.isin("FLOAT", "DOUBLE"), raw_title).otherwise(F.try_variant_get("_tv", "$", "string"))
    title_usable = title_default | (tt == "STRING") | tt.isin(*_INTEGER_TYPES) | whole_decimal
    score_default = F.col("_sv").isNull()
    numeric = st.isin(*_NUMBER_TYPES) | _is_decimal_type(st, integral=False)
    string_number = (st == "STRING") & stext.rlike(_DECIMAL)
    raw = F.when(numeric | string_number,
                 F.regexp_replace(stext, r"(?U)[\s\x{1c}-\x{1f}]", "").try_cast("double"))
    staged = _bind(
        staged,
        _title_default=title_default,
        _title=F.when(title_default, F.lit("")).otherwise(title_text),
        _title_usable=F.coalesce(title_usable, F.lit(False)),
        _score_default=score_default,
        _score=F.when(score_default, F.lit(DEFAULT_SCORE)).when(
            raw.isNotNull() & ~F.isnan(raw) & (F.abs(raw) < F.lit(float("inf"))), raw),
    )
    no_value = value.isNull() | (F.length(value) == 0)
    malformed = ~F.col("_is_obj") | ~F.col("_title_usable")
    status = (F.when(no_value, F.lit("no_value")).when(malformed, F.lit("malformed"))
              .when(F.col("_score").isNull(), F.lit("bad_score")).otherwise(F.lit("ok")))
    staged = _bind(staged, status=status)
    parsed = ~no_value & ~malformed
    ok = F.col("status") == "ok"
    return staged.select(
        *[c for c in df.columns],
        "status",
        F.when(ok, F.col("_title")).alias("title"),
        F.when(ok, F.col("_score")).alias("sentiment_score"),
        F.when(parsed, F.col("_payload_time")).alias("payload_time"),
        (parsed & ~F.col("_outer")).alias("single_encoded"),
        (parsed & F.col("_title_default")).alias("title_default"),
        (parsed & F.col("_score_default")).alias("score_default"),
    )


def json_string(text: Column) -> Column:
    """The JSON text of a string value, quotes included."""
    as_array = F.to_json(F.array(text))
    return as_array.substr(F.lit(2), F.length(as_array) - 2)


def message_time(ts: Column, offset: str = "+08:00") -> Column:
    """Format a record time as the producer's local wall clock, ``yyyy-MM-dd HH:mm:ss``.

    The text is built from the time since 1970, so the session's time zone has no part in it.
    """
    hours, minutes = (int(offset[0] + part) for part in offset[1:].split(":"))
    seconds = (F.unix_micros(ts).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    since = F.make_dt_interval(F.lit(0), F.lit(hours), F.lit(minutes), seconds)
    return F.substring((F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since).cast("string"), 1, 19)


def encode_key(title: Column) -> Column:
    """Record key: the JSON text of the title, as UTF-8 bytes."""
    return json_string(title).cast("binary")


def encode_value(title: Column, time_text: Column, score: Column) -> Column:
    """Record value: the JSON object ``{title, time, sentiment_score}`` encoded twice."""
    payload = F.to_json(F.struct(title.alias("title"), time_text.alias("time"), score.alias("sentiment_score")))
    return json_string(payload).cast("binary")
