"""The week dimension: catalog, previous observed week, selection and slices.

The catalog has one row per ISO week that holds ledger rows, so it is bounded
by the calendar span of the data (52 rows a year), not by the row count. The
windows over it run in one partition on purpose; everything that touches
ledger rows stays partitioned by week or key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quintal.functions import dates
from quintal.runtime import reuse

WEEK_COLUMNS = ["iso_year", "iso_week", "week_label", "week_start"]


def with_week_fields(df: DataFrame) -> DataFrame:
    """ISO year, week and label from ``week_start``.

    Aggregations group by the Monday alone and add these afterwards, on one row
    per week instead of one per ledger row.
    """
    ws = F.col("week_start")
    return df.withColumns({
        "iso_year": dates.iso_year(ws), "iso_week": dates.iso_week(ws),
        "week_label": dates.week_label_of(ws)})


def week_catalog(ledger: DataFrame) -> DataFrame:
    """Every ISO week present in the unfiltered ledger, newest first (position 1)."""
    weeks = with_week_fields(ledger.select("week_start").distinct()).select(*WEEK_COLUMNS)
    return weeks.withColumn(
        "position", F.row_number().over(Window.orderBy(F.col("week_start").desc())).cast("int"))


def previous_observed_week(catalog: DataFrame) -> DataFrame:
    """Each catalog week with the next-older catalog week (gaps skipped, never filled)."""
    w = Window.orderBy("week_start")
    return catalog.select(
        *WEEK_COLUMNS,
        F.lag("week_label").over(w).alias("prev_week_label"),
        F.lag("week_start").over(w).alias("prev_week_start"),
    )


def next_observed_week(catalog: DataFrame) -> DataFrame:
    """Map each catalog week to the week that uses it as its base (week_start -> next_week_start)."""
    w = Window.orderBy("week_start")
    return catalog.select(
        "week_start",
        F.lead("week_start").over(w).alias("next_week_start"),
    ).filter(F.col("next_week_start").isNotNull())


def resolve_week(catalog: DataFrame, week: str | None = None) -> DataFrame:
    """One row for the requested label (default: the newest week) and its base week."""
    weeks = previous_observed_week(catalog)
    if week is None:
        return weeks.orderBy(F.col("week_start").desc()).limit(1)
    return weeks.filter(F.col("week_label") == F.lit(week))


@dataclass(frozen=True)
class ChosenWeek:
    """A resolved report week, bound on the driver like any report parameter."""

    week_label: str
    week_start: object
    prev_week_label: str | None
    prev_week_start: object | None


def choose_week(catalog: DataFrame, week: str | None = None) -> ChosenWeek | None:
    """Resolve the report week to literals (one small row), or None when absent."""
    rows = resolve_week(catalog, week).take(1)
    if not rows:
        return None
    r = rows[0]
    return ChosenWeek(r["week_label"], r["week_start"], r["prev_week_label"],
                      r["prev_week_start"])


def rows_of_week(filtered: DataFrame, week_start) -> DataFrame:
    """Filtered rows of one week (none when ``week_start`` is None)."""
    if week_start is None:
        return filtered.filter(F.lit(False))
    return filtered.filter(F.col("week_start") == F.lit(week_start))


def week_gaps(catalog: DataFrame) -> DataFrame:
    """Mondays strictly inside the catalog's span that hold no ledger row."""
    catalog = reuse(catalog.select("week_start"))
    span = catalog.agg(F.min("week_start").alias("lo"), F.max("week_start").alias("hi"))
    mondays = span.filter(F.datediff("hi", "lo") >= 14).select(
        F.explode(F.sequence(F.date_add("lo", 7), F.date_sub("hi", 7),
                             F.expr("INTERVAL 7 DAYS"))).alias("week_start"))
    gaps = mondays.join(catalog.select("week_start"), "week_start", "left_anti")
    return gaps.select("week_start", dates.week_label_of(F.col("week_start")).alias("week_label"))


def week_labels(ledger: DataFrame) -> DataFrame:
    """Each distinct delivery date with its ISO week fields and printed range."""
    d = F.col("delivery_date")
    start = dates.week_start(d)
    return ledger.select("delivery_date").distinct().select(
        "delivery_date",
        dates.iso_year(d).alias("iso_year"),
        dates.iso_week(d).alias("iso_week"),
        dates.week_label_of(d).alias("week_label"),
        start.alias("week_start"),
        F.date_add(start, 6).alias("week_end"),
        dates.week_range(start).alias("week_range"),
    )
