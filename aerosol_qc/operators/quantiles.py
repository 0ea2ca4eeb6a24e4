"""Exact order statistics for groups of any size.

Spark's `percentile` collects all distinct values of a group in one task, so it is only used for small groups. For
large groups, a histogram first locates the few narrow value ranges that contain a target rank, and only the values
in those ranges are sorted. A range that is still too large for one task is split again.

A ranges table has one row per range, with the group keys and group size `n`, the range's min and max (`low`, `high`),
its value count (`size`) and the count of smaller values in the group (`below`).
"""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.operators.groups import apply_by_group_size
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.session import materialize

BUCKETS_PER_DOUBLING = 16
MAX_RANGE_VALUES = 1_000_000
RANGE_PARTS = 1024


def percentile_names(percents: Iterable[int]) -> dict[str, float]:
    """Convert integer percentiles to a mapping of column name to quantile, e.g. `[5]` to `{"p05": 0.05}`."""
    return {f"p{percent:02d}": percent / 100 for percent in percents}


def exact_percentiles(
    rows: DataFrame,
    keys: Sequence[str],
    column: str,
    shares: Mapping[str, float],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Compute the count `n` and the named, linearly interpolated percentiles of a column's non-null values per group.

    Keys must not be null. The input is scanned at least twice, so materialize it first if it is expensive to compute.
    """

    def small_group_percentiles(values: DataFrame) -> DataFrame:
        percentiles = F.percentile(
            column, [float(quantile) for quantile in shares.values()]
        )
        aggregated = values.groupBy(*keys).agg(
            F.count("*").alias("n"), percentiles.alias("_at")
        )
        return aggregated.selectExpr(
            *keys, "n", *[f"_at[{i}] AS {name}" for i, name in enumerate(shares)]
        )

    large_group_percentiles = partial(
        distributed_percentiles, keys=keys, column=column, shares=shares
    )
    return apply_by_group_size(
        rows.filter(F.col(column).isNotNull()),
        keys,
        small_group_percentiles,
        large_group_percentiles,
        sizes,
    )


def distributed_percentiles(
    rows: DataFrame, keys: Sequence[str], column: str, shares: Mapping[str, float]
) -> DataFrame:
    """Compute `exact_percentiles` for groups that are known to be large."""
    if not all(0 <= quantile <= 1 for quantile in shares.values()):
        raise ValueError(
            f"percentiles are given as shares from 0 to 1, not {list(shares.values())}"
        )
    ranks, exprs = {}, []
    for name, quantile in shares.items():
        position = f"(n - 1) * {quantile!r}D"
        lower = f"{name}_lower"
        upper = f"{name}_upper"
        ranks |= {
            lower: F.expr(f"floor({position})"),
            upper: F.expr(f"ceil({position})"),
        }
        exprs.append(
            f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} % 1)) AS {name}"
        )
    return order_statistics(rows, keys, column, ranks).selectExpr(*keys, "n", *exprs)


def order_statistics(
    rows: DataFrame, keys: Sequence[str], column: str, ranks: Mapping[str, Column]
) -> DataFrame:
    """Return each group's count `n` and its values at the named ranks. Ranks are zero-based and may reference `n`."""
    values = rows.filter(F.col(column).isNotNull()).select(
        *keys, F.col(column).cast("double").alias("_value")
    )
    values = values.withColumn("_bucket", _log_bucket(F.col("_value")))
    first_rank = F.col("below")
    last_rank = F.col("below") + F.col("size") - 1
    contains_rank = {
        name: rank.between(first_rank, last_rank) for name, rank in ranks.items()
    }
    contains_any_rank = reduce(operator.or_, contains_rank.values())

    ranges = _histogram(values, keys)
    has_oversized_ranges = True
    while has_oversized_ranges:
        ranges = materialize(ranges.filter(contains_any_rank))
        has_oversized_ranges = not ranges.filter(_is_oversized_range()).isEmpty()
        ranges = _split_ranges(ranges, values, keys)
    agg_exprs = [
        F.max(F.when(condition, F.col("low"))).alias(name)
        for name, condition in contains_rank.items()
    ]
    return ranges.filter(contains_any_rank).groupBy(*keys, "n").agg(*agg_exprs)


def _log_bucket(value: Column) -> Column:
    """Return the value's signed log-scale bucket. The offset is 1075 because a double's minimum exponent is -1074."""
    magnitude = F.rint((F.log2(F.abs(value)) + 1075) * BUCKETS_PER_DOUBLING)
    return F.coalesce(F.signum(value) * magnitude, F.lit(0.0))


def _is_oversized_range() -> Column:
    return (F.col("size") > MAX_RANGE_VALUES) & (F.col("low") < F.col("high"))


def _range_aggregates() -> list[Column]:
    return [
        F.min("_value").alias("low"),
        F.max("_value").alias("high"),
        F.count("*").alias("size"),
    ]


def _count_below(*partition_cols: str) -> Column:
    return F.sum("size").over(
        Window.partitionBy(*partition_cols).orderBy("low")
    ) - F.col("size")


def _histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one range per bucket. Doubles map to fewer than 70,000 buckets, which bounds the window partition size."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    buckets = values.groupBy(*keys, "_bucket").agg(*_range_aggregates())
    return buckets.withColumns(
        {"below": _count_below(*keys), "n": F.sum("size").over(window)}
    )


def _split_ranges(
    ranges: DataFrame, values: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Split oversized ranges into equal-width subranges, and all others into one range per distinct value."""
    value = F.col("_value")
    low = F.col("low")
    high = F.col("high")
    subrange = F.when(
        _is_oversized_range(),
        F.rint(F.try_divide(value - low, high - low) * RANGE_PARTS),
    ).otherwise(value)
    return (
        Lookup(ranges, [*keys, "_bucket"])
        .join(values, "inner")
        .filter(value.between(low, high))
        .groupBy(*keys, "_bucket", "n", "below", subrange.alias("_part"))
        .agg(*_range_aggregates())
        .withColumn("below", F.col("below") + _count_below(*keys, "below"))
        .drop("_part")
    )
