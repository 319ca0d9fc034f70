"""Versions of a set of tables, of which readers always see one complete set."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.runtime import read_parquet_if_exists

PUBLISHED = "scope string, version string, number long"


class Snapshots:
    """Tables below one folder, published together.

    A run writes all its tables into a version folder of its own and publishes
    them with one small marker file at the end. A run that stops halfway leaves
    the last version in place, and readers never see tables of two runs. Parts
    that are republished on their own, such as one week's report, have a
    ``scope`` each. Old versions stay until their owner deletes them.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def begin(self) -> str:
        """The name of a new version."""
        return uuid.uuid4().hex

    def path(self, version: str, table: str) -> str:
        return os.path.join(self.root, "versions", version, table)

    def _markers(self) -> DataFrame | None:
        return read_parquet_if_exists(self.spark, os.path.join(self.root, "published"), PUBLISHED)

    def publish(self, version: str, scope: str = "") -> None:
        """Make a version the one that readers of its scope see."""
        markers = self._markers()
        last = None if markers is None else markers.agg(F.max("number")).first()[0]
        marker = self.spark.createDataFrame([(scope, version, (last or 0) + 1)], PUBLISHED)
        marker.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "published"))

    def latest(self, scope: str = "") -> str | None:
        """The version published last, or None."""
        markers = self._markers()
        if markers is None:
            return None
        return markers.where(F.col("scope") == scope).agg(F.max_by("version", F.struct("number", "version"))).first()[0]

    def read(self, table: str, scope: str = "", schema: str | None = None) -> DataFrame | None:
        """A table of the version published last, or None if there is none."""
        version = self.latest(scope)
        return None if version is None else read_parquet_if_exists(self.spark, self.path(version, table), schema)
