"""Small file-system helpers over Hadoop's FileSystem API, so they work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of a file, or of all files in a folder."""
    fs, jpath = _fs(spark, path)
    return int(fs.getContentSummary(jpath).getLength())


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def one_per_batch(spark: SparkSession, path: str, marker: str = "_SUCCESS") -> list[str]:
    """Complete sub-folders named ``<batch>-<suffix>``, one per batch, in batch order.

    A micro-batch replayed after a failure writes a second folder for the same batch with the
    same rows; readers take one of them, so nothing is counted twice and nothing is deleted.
    """
    chosen: dict[str, str] = {}
    for name in complete_versions(spark, path, marker):
        chosen.setdefault(name.split("-", 1)[0], name)
    return [f"{path}/{chosen[b]}" for b in sorted(chosen)]


def complete_versions(spark: SparkSession, path: str, marker: str) -> list[str]:
    """Sub-folders of ``path`` that hold ``marker`` (a file written last), newest name first."""
    names = [n for n in child_dirs(spark, path) if not n.startswith(("_", "."))]
    return [n for n in sorted(names, reverse=True) if exists(spark, f"{path}/{n}/{marker}")]


def newest_version(spark: SparkSession, path: str, marker: str) -> str | None:
    """The newest complete sub-folder of ``path``; older ones are not looked at."""
    names = (n for n in reversed(child_dirs(spark, path)) if not n.startswith(("_", ".")))
    return next((n for n in names if exists(spark, f"{path}/{n}/{marker}")), None)


def delete(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)
