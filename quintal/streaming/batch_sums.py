"""Partial sums of a stream's batches, kept in files and merged now and then."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quintal.runtime import read_parquet_if_exists

MERGE_EVERY = 16


class BatchSums:
    """Tables of partial sums, one folder a batch.

    A replayed batch overwrites its own folder. Every ``merge_every`` batches all
    sums so far are merged into one folder, and a marker written last tells
    readers to start from there. So neither a trigger's work nor its number of
    files grows with the number of batches, and a merge that stops halfway is
    ignored.
    """

    def __init__(self, spark: SparkSession, path: str, merge_every: int = MERGE_EVERY):
        self.spark, self.path, self.merge_every = spark, path, merge_every

    def add(self, batch_id: int, sums: dict[str, tuple[DataFrame, Callable[[DataFrame], DataFrame]]]) -> dict[str, DataFrame]:
        """Store a batch's sums and return those of all batches up to it.

        ``sums`` has for each table the batch's part and the function that merges
        parts. Returned tables may hold several rows for one key.
        """
        for name, (part, _) in sums.items():
            part.write.mode("overwrite").parquet(os.path.join(self.path, name, f"batch={batch_id}"))
        found = {name: self._read(name, part, batch_id) for name, (part, _) in sums.items()}
        if (batch_id + 1) % self.merge_every == 0 and self._merged_to(batch_id) < batch_id:
            for name, (_, merge) in sums.items():
                merge(found[name]).write.mode("overwrite").parquet(os.path.join(self.path, name, f"merged={batch_id}"))
            self.spark.createDataFrame([(batch_id,)], "batch long").coalesce(1).write.mode("append").parquet(
                os.path.join(self.path, "merges"))
            found = {name: self._read(name, part, batch_id) for name, (part, _) in sums.items()}
        return found

    def _merged_to(self, batch_id: int) -> int:
        merges = read_parquet_if_exists(self.spark, os.path.join(self.path, "merges"), "batch long")
        last = None if merges is None else merges.where(F.col("batch") <= batch_id).agg(F.max("batch")).first()[0]
        return -1 if last is None else last

    def _read(self, name: str, part: DataFrame, batch_id: int) -> DataFrame:
        start = self._merged_to(batch_id)
        folders = [f"batch={k}" for k in range(start + 1, batch_id + 1)] + [f"merged={start}"] * (start >= 0)
        return self.spark.read.schema(part.schema).parquet(*(os.path.join(self.path, name, f) for f in folders))
