"""Session helpers: the shared work folder and unique run folders beneath it."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    It is the checkpoint folder the cluster names in ``spark.checkpoint.dir``. Every executor must
    be able to reach it, so a driver-local temporary folder is never substituted.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = sc.getConf().get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor can reach"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def ship_with_functions(module) -> None:
    """Send ``module``'s code along with the Python functions that use it.

    Functions from a module registered here are pickled by value, so executors run them without
    the package being installed on the workers. Such modules import only the standard library,
    numpy and pandas.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def materialize(df, label: str):
    """Compute ``df`` once and continue from the stored copy.

    The rows are written as parquet to a new folder under the shared work folder and read back,
    which cuts the lineage (a lost executor does not recompute the plan) and gives later joins
    the table's real size.
    """
    spark = df.sparkSession
    path = run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
