"""Words that Han text uses as units, found by how firmly their characters hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONGEST = 4
_GAP = " "  # stands for everything that is not a Han character, the ends of a text included


def string_neighbours(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Count ``word, side, neighbour, n``: for every string of one to four Han characters, the characters
    directly before it (side 0) and after it (side 1). Nulls and texts without Han characters give nothing."""
    spaced = F.concat(F.lit(_GAP), F.regexp_replace(text_col, r"\P{IsHan}+", _GAP), F.lit(_GAP))
    chars = texts.select(F.regexp_extract_all(spaced, F.lit("."), 0).alias("_chars"))
    # each place takes only its own surroundings along, so that rows stay small in very long texts
    around = F.transform("_chars", lambda c, i: F.struct(
        F.get("_chars", i - 1).alias("before"), F.slice("_chars", i + 1, LONGEST + 1).alias("ahead")))
    places = chars.select(F.explode_outer(around).alias("p")).select("p.*").where(F.get("ahead", F.lit(0)) != _GAP)
    words = places.select("before", "ahead", F.explode(F.array(*map(F.lit, range(1, LONGEST + 1)))).alias("size")).select(
        F.array_join(F.slice("ahead", F.lit(1), F.col("size")), "").alias("word"), "size", "before",
        F.get("ahead", F.col("size")).alias("after")).where((F.char_length("word") == F.col("size")) & ~F.contains("word", F.lit(_GAP)))
    sides = F.array(F.struct(F.lit(0).alias("side"), F.col("before").alias("neighbour")),
                    F.struct(F.lit(1).alias("side"), F.col("after").alias("neighbour")))
    return words.select("word", F.inline(sides)).groupBy("word", "side", "neighbour").agg(F.count(F.lit(1)).alias("n"))


def string_figures(neighbours: DataFrame) -> DataFrame:
    """``word, n, freedom`` from ``string_neighbours``: the number of places, and the smaller entropy of
    the characters before and after them."""
    of_side = lambda side, value: F.sum(F.when(F.col("side") == side, value))
    spread = F.col("n") * F.log("n")
    entropy = lambda side: F.log("places") - F.col(f"spread{side}") / F.col("places")
    sums = neighbours.groupBy("word").agg(
        of_side(0, F.col("n")).alias("places"), of_side(0, spread).alias("spread0"), of_side(1, spread).alias("spread1"))
    return sums.select("word", F.col("places").alias("n"), F.least(entropy(0), entropy(1)).alias("freedom"))


def cohesive(figures: DataFrame, n_chars: int, min_count: int, min_cohesion: float, min_freedom: float) -> DataFrame:
    """The strings of two or more characters in ``figures`` that reach all three bounds, with their ``cohesion``:
    how much more often they occur than their parts would meet by chance, for the most likely way to cut them.

    ``figures`` must hold every string with at least ``min_count`` places; a part is at least as frequent as the whole.
    """
    free = figures.where((F.char_length("word") > 1) & (F.col("n") >= min_count) & (F.col("freedom") >= min_freedom))
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.char_length("word") - 1)).alias("at")).select(
        "word", "n", "freedom", F.left("word", F.col("at")).alias("head"),
        F.substring("word", F.col("at") + 1, F.lit(LONGEST)).alias("tail"))
    part = lambda name: figures.select(F.col("word").alias(name), F.col("n").alias(f"n_{name}"))
    firm = F.log(F.col("n") * F.lit(float(n_chars)) / (F.col("n_head").cast("double") * F.col("n_tail")))
    joined = cuts.join(part("head"), "head").join(part("tail"), "tail")
    return joined.groupBy("word", "n", "freedom").agg(F.min(firm).alias("cohesion")).where(F.col("cohesion") >= min_cohesion)
