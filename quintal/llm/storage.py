"""Intermediate tables of the corpus jobs, written once to shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from quintal.runtime import new_run_dir


class RunTables:
    """Parquet tables of one run, in a fresh folder below the shared checkpoint folder.

    A stored table cuts the lineage: losing an executor later costs only the
    tasks that were running, never the passes over the corpus before them.
    """

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.path = new_run_dir(spark, job)

    def store(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as table ``name`` and return what was written."""
        path = os.path.join(self.path, name)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
