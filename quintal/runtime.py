"""Session-level helpers: table paths and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of one parquet table inside a folder of tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table by name from a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def reuse(df: DataFrame) -> DataFrame:
    """Materialise a small intermediate that several branches of one job read.

    Each branch would otherwise prune the intermediate differently and scan
    the source again. A reliable checkpoint writes it once to the shared
    checkpoint folder, which also survives lost executors.
    """
    return df.checkpoint(eager=True)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Jobs that cut lineage, keep stream state or publish files write below this
    folder, because every executor can reach it. The setting is read from the
    session; it is never invented here, so a misconfigured cluster fails loudly
    instead of writing to one machine's local disk.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at storage shared by all executors"
        )
    return configured


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    return os.path.join(shared_dir(spark), "quintal", job, uuid.uuid4().hex)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python-side writers can use the path."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def ship_with_tasks(module_name: str) -> None:
    """Pickle a module's functions by value when Spark sends them to Python workers.

    Functions run by ``mapInPandas``/``applyInPandas`` are otherwise pickled by
    reference and need the package installed on every executor; by value they
    travel with the task.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def read_parquet_if_exists(spark: SparkSession, path: str, schema: str | None = None,
                           recursive: bool = False):
    """Parquet data at ``path``, or None when nothing has been written there yet.

    ``recursive`` reads every file below ``path``, for folders of per-run
    subfolders that are not ``key=value`` partitions.
    """
    try:
        reader = spark.read.schema(schema) if schema else spark.read
        if recursive:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(path)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
