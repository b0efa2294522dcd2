"""Stored tables: reading inputs and keeping intermediate results in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trendmood.llm import pieces
from trendmood.session import materialize, ship_with_functions

ship_with_functions(pieces)

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{table}.parquet")


@contextmanager
def _shuffles_freed(spark: SparkSession):
    """Let Spark delete a job's shuffle files as soon as its result is written."""
    before = spark.conf.get(_CLEANUP, None)
    spark.conf.set(_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(_CLEANUP)
        else:
            spark.conf.set(_CLEANUP, before)


def keep(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and continue from the written copy.

    The copy cuts the lineage, so a lost executor never causes the work before it to run again,
    and the shuffle files behind it are freed at once.
    """
    with _shuffles_freed(df.sparkSession):
        kept = materialize(df, label)
    kept._kept_in = kept.inputFiles()[:1]
    return kept


def free(*kept: DataFrame) -> None:
    """Delete tables written by ``keep`` that nothing reads any more."""
    for df in kept:
        for file in df._kept_in:
            spark = df.sparkSession
            folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(file).getParent()
            folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        df._kept_in = []


def mapped(df: DataFrame, source: str, target: str, kind: str, make: Callable[[], Callable[[list], list]]) -> DataFrame:
    """``df`` with a column ``target`` of type ``kind``, computed in Python from ``source``.

    ``make`` runs once per task and returns the function that turns a list of values into a list
    of results. An existing column of that name is replaced.
    """
    rest = df.drop(target)
    place = rest.columns.index(source)
    schema = StructType([*rest.schema.fields, *StructType.fromDDL(f"`{target}` {kind}").fields])
    arrow = to_arrow_type(schema.fields[-1].dataType)

    def run(batches):
        apply = make()
        for whole in batches:
            for at in range(0, len(whole), 2000):  # results of so many rows are held at a time
                batch = whole.slice(at, 2000)
                made = pa.array(apply(batch.column(place).to_pylist()), arrow)
                yield pa.RecordBatch.from_arrays([*batch.columns, made], names=[*batch.schema.names, target])
                del batch, made
                pieces.return_memory()

    return rest.mapInArrow(run, schema)


def partitions(spark: SparkSession) -> int:
    """How many partitions a shuffle of a whole table is dealt to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
