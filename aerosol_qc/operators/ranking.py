"""Top-k, maxima and row numbers per group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.values import ColumnOrName
from aerosol_qc.operators.joins import with_group_stats
from aerosol_qc.session import materialize
from aerosol_qc.species import HOUR_KEY


def top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the top k rows of each group, with the row number in `place`.

    Spark also applies the `row_number` limit before the shuffle, so each task shuffles at most k rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def flag_top_k(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[ColumnOrName],
    k: int,
    flag: str,
) -> DataFrame:
    """Flag the station-hours in the top k of their group."""
    top_rows = top_k(rows, keys, order, k).select(*HOUR_KEY, F.lit(True).alias(flag))
    return rows.join(top_rows, list(HOUR_KEY), "left").fillna({flag: False})


def drop_top_k(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Drop the top k station-hours of each group."""
    return rows.join(
        top_k(rows, keys, order, k).select(*HOUR_KEY), list(HOUR_KEY), "left_anti"
    )


def rows_at_max(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return all rows where `column` equals the group maximum, with the number of tied rows in `n_tied`."""
    max_rows = (
        with_group_stats(rows, keys, _peak=F.max(column))
        .filter(F.col(column) == F.col("_peak"))
        .drop("_peak")
    )
    return with_group_stats(max_rows, keys, n_tied=F.count("*"))


def number_rows(
    rows: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a one-based row number per group as `place`. Scales to groups of any size.

    Rows are range-partitioned, numbered within each partition and offset by the row counts of preceding partitions.
    Partition boundaries are sampled, so the data is materialized to keep the counts and row numbers consistent.
    """
    partitioned = materialize(
        rows.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("_range")
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .count()
        .select(
            *keys,
            "_range",
            (F.sum("count").over(cumulative_window) - F.col("count")).alias("_offset")
        )
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(*keys, "_range").orderBy(*order)
    )
    return partitioned.join(offsets, [*keys, "_range"]).select(
        *rows.columns, row_number.alias("place")
    )
