"""A filter of fixed size that tells which rows may have a partner in another table."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quintal.runtime import ship_with_tasks

ship_with_tasks(__name__)

FILTER_BITS = 24


class HashFilter:
    """One bit for each of 2**24 hash classes (2 MB), set if a key of the table falls into it.

    A key of the table always passes, others rarely while the table has well
    under 2**24 keys. Beyond that the filter lets more through, which costs
    shuffle but never a match, as an exact join follows.
    """

    def __init__(self, keys: DataFrame, column: str):
        cell = F.pmod(F.col(column), F.lit(1 << FILTER_BITS))
        words = (keys.select(F.floor(cell / 32).cast("int").alias("word"),
                             F.call_function("shiftleft", F.lit(1).cast("long"), (cell % 32).cast("int")).alias("bit"))
                 .groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas())
        packed = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
        packed[words["word"].to_numpy(int)] = words["bits"].to_numpy(np.int64).astype(np.uint32)
        self.bits = np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool) if len(words) else None

    def __getstate__(self) -> dict:
        return {"packed": None if self.bits is None else np.packbits(self.bits)}

    def __setstate__(self, state: dict) -> None:
        packed = state["packed"]
        self.bits = None if packed is None else np.unpackbits(packed).view(bool)

    def __bool__(self) -> bool:
        return self.bits is not None

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Which 64-bit keys may be in the table."""
        if self.bits is None:
            return np.zeros(len(keys), bool)
        return self.bits[keys.view(np.uint64) & np.uint64((1 << FILTER_BITS) - 1)]

    def keep(self, df: DataFrame, column: str) -> DataFrame:
        """The rows whose key may be in the table."""
        return df.where(self._passes(df, column))

    def leave_out(self, df: DataFrame, column: str) -> DataFrame:
        """The other rows, whose key isn't in the table."""
        return df.where(~self._passes(df, column))

    def _passes(self, df: DataFrame, column: str) -> F.Column:
        held = df.sparkSession.sparkContext.broadcast(self)

        @F.pandas_udf("boolean")
        def passes(keys: pd.Series) -> pd.Series:
            return pd.Series(held.value.may_hold(keys.to_numpy(np.int64)))

        return passes(column)
