"""Interval merging for spells: runs of consecutive hours from `first_hour` to `last_hour`, inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import hours_between


def _outage_before(window: WindowSpec) -> Column:
    previous_end = F.max("last_hour").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return hours_between(previous_end, "first_hour") - 1


def _merge_intervals(
    intervals: DataFrame, keys: Sequence[str], window: WindowSpec
) -> DataFrame:
    starts_spell = F.col("outage_hours") > 0
    return (
        intervals.withColumn("spell", F.count_if(starts_spell).over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_hour").alias("first_hour"),
            F.max("last_hour").alias("last_hour"),
            F.max(F.when(starts_spell, F.col("outage_hours"))).alias("outage_hours"),
        )
        .withColumn("n_hours", hours_between("first_hour", "last_hour") + 1)
        .select(*keys, "first_hour", "last_hour", "n_hours", "outage_hours")
    )


def merge_spells(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent or overlapping intervals, adding each spell's `n_hours` and preceding `outage_hours`.

    `keys` should include a time period to bound the window partition size.
    """
    window = Window.partitionBy(*keys).orderBy("first_hour")
    return _merge_intervals(
        intervals.withColumn("outage_hours", _outage_before(window)), keys, window
    )


def merge_across_periods(
    spells: DataFrame, keys: Sequence[str], period: str
) -> DataFrame:
    """Merge per-period spells across period boundaries.

    Only a period's first and last spells can cross a boundary, so only those enter the window partitioned by `keys`.
    """
    is_last = F.col("first_hour") == F.max("first_hour").over(
        Window.partitionBy(*keys, period)
    )
    flagged = spells.withColumn("at_edge", F.col("outage_hours").isNull() | is_last)
    window = Window.partitionBy(*keys).orderBy("first_hour")
    edges = flagged.filter("at_edge").withColumn(
        "outage_hours", F.coalesce("outage_hours", _outage_before(window))
    )
    return _merge_intervals(edges, keys, window).unionByName(
        flagged.filter(~F.col("at_edge")).drop("at_edge", period)
    )
