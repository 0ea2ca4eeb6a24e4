"""Centred second moments of column pairs, used for correlation and linear regression.

A moments table has `n`, `mean_x`, `mean_y`, the sums of squared deviations `sxx` and `syy`, and the sum of cross
products `sxy`. The sum of squares of a constant column is exactly zero, with no floating-point error.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.values import ColumnOrName, as_column, safe_divide
from aerosol_qc.operators.series import filter_complete_rows
from aerosol_qc.species import STATION

PARTIAL_MOMENTS = f"{STATION} bigint, x int, y int, n bigint, mean_x double, mean_y double, sxx double, syy double, sxy double"
MIN_RELATIVE_VARIANCE = 1e-4


def moments(
    rows: DataFrame,
    keys: Sequence[str],
    x: ColumnOrName,
    y: ColumnOrName,
    min_range: float = 0,
) -> DataFrame:
    """Compute the moments of x and y per group, over rows where both are non-null.

    A column whose range is below `min_range` is treated as constant.
    """

    def sum_of_squares(name: str) -> Column:
        value_range = F.max(name) - F.min(name)
        return F.when(
            (value_range > 0) & (value_range >= min_range), F.var_pop(name) * n
        ).otherwise(0.0)

    pairs = filter_complete_rows(
        rows.select(*keys, as_column(x).alias("_x"), as_column(y).alias("_y")),
        ["_x", "_y"],
    )
    n = F.count("*")
    return pairs.groupBy(*keys).agg(
        n.alias("n"),
        F.avg("_x").alias("mean_x"),
        F.avg("_y").alias("mean_y"),
        sum_of_squares("_x").alias("sxx"),
        sum_of_squares("_y").alias("syy"),
        (F.covar_pop("_x", "_y") * n).alias("sxy"),
    )


def pairwise_moments(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-station moments for each co-occurring column pair `x` < `y`, over rows where both are non-null.

    Exploding each hour into pairs would multiply the row count by several hundred. Instead, each Arrow batch is
    aggregated map-side with matrix operations, and only the partial moments are shuffled and merged.
    """
    names = sorted(columns)
    by_station = series.selectExpr(STATION, *names).sortWithinPartitions(STATION)
    partials = by_station.mapInArrow(
        partial(_reduce_batches, names=names), PARTIAL_MOMENTS
    )
    window = Window.partitionBy(STATION, "x", "y")
    n = F.col("n")
    pooled_means = {
        f"centre_{v}": F.sum(n * F.col(f"mean_{v}")).over(window)
        / F.sum(n).over(window)
        for v in "xy"
    }
    dx, dy = (F.col(f"mean_{v}") - F.col(f"centre_{v}") for v in "xy")

    def between_batch_sum_sq(mean_col: str, deviation: Column) -> Column:
        return F.when(
            F.min(mean_col) < F.max(mean_col), F.sum(n * deviation * deviation)
        ).otherwise(0.0)

    pooled = (
        partials.withColumns(pooled_means)
        .groupBy(STATION, "x", "y")
        .agg(
            F.sum(n).alias("n"),
            F.max("centre_x").alias("mean_x"),
            F.max("centre_y").alias("mean_y"),
            (F.sum("sxx") + between_batch_sum_sq("mean_x", dx)).alias("sxx"),
            (F.sum("syy") + between_batch_sum_sq("mean_y", dy)).alias("syy"),
            F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
        )
    )
    return pooled.withColumns({v: F.get(F.lit(names), v) for v in "xy"})


def _reduce_batches(
    batches: Iterator[pa.RecordBatch], names: list[str]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = np.array(
            [batch[name].to_numpy(zero_copy_only=False) for name in names], dtype=float
        )
        stations, start_indices = np.unique(
            batch[STATION].to_numpy(), return_index=True
        )
        partials = map(
            _partial_moments, stations, np.split(values, start_indices[1:], axis=1)
        )
        yield from pa.concat_tables(partials).combine_chunks().to_batches()


def _partial_moments(station: int, values: np.ndarray) -> pa.Table:
    """Compute one station's partial moments for all column pairs using matrix products.

    Entry (i, j) describes column i over the rows where column j is also non-null. Pairs whose variance is small
    relative to their squared offset from the column mean are recomputed separately to avoid catastrophic cancellation.
    This also gives a constant column an exact mean and exactly zero variance.
    """
    not_null = ~np.isnan(values)
    col_means = np.nansum(values, axis=1, keepdims=True) / np.maximum(
        not_null.sum(axis=1, keepdims=True), 1
    )
    offsets = np.where(not_null, values - col_means, 0.0)
    indicators = not_null.astype(float)
    n = indicators @ indicators.T
    raw_sum_sq = offsets**2 @ indicators.T
    mean_offsets = offsets @ indicators.T / np.maximum(n, 1)
    means = col_means + mean_offsets
    sum_sq = raw_sum_sq - n * mean_offsets**2
    cross_products = offsets @ offsets.T - n * mean_offsets * mean_offsets.T

    is_unstable = sum_sq <= MIN_RELATIVE_VARIANCE * raw_sum_sq
    for i in np.flatnonzero((is_unstable & (n > 0)).any(axis=1)):
        j = np.flatnonzero(is_unstable[i] & (n[i] > 0))
        mask = not_null[i] & not_null[j]
        (means[i, j], dx), (means[j, i], dy) = _deviations(
            values[[i] * len(j)], mask
        ), _deviations(values[j], mask)
        sum_sq[i, j], sum_sq[j, i] = (dx * dx).sum(axis=1), (dy * dy).sum(axis=1)
        cross_products[i, j] = cross_products[j, i] = (dx * dy).sum(axis=1)

    x, y = np.nonzero(np.triu(n, 1))
    return pa.table(
        {
            STATION: np.full(len(x), station),
            "x": x.astype(np.int32),
            "y": y.astype(np.int32),
            "n": n[x, y].astype(np.int64),
            "mean_x": means[x, y],
            "mean_y": means[y, x],
            "sxx": sum_sq[x, y],
            "syy": sum_sq[y, x],
            "sxy": cross_products[x, y],
        }
    )


def _deviations(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and the deviations from it, over the values where `mask` is true.

    Values are shifted by the first selected value for numerical stability.
    """
    first_value = values[np.arange(len(values)), mask.argmax(axis=1)]
    offsets = np.where(mask, values - first_value[:, None], 0.0)
    mean_offset = offsets.sum(axis=1) / mask.sum(axis=1)
    return first_value + mean_offset, np.where(
        mask, offsets - mean_offset[:, None], 0.0
    )


def symmetrize_moments(pairs: DataFrame) -> DataFrame:
    """Add a row with x and y swapped for each pair in a pairwise moments table."""
    swap_map = {"x": "y", "mean_x": "mean_y", "sxx": "syy"}
    swap_map |= {right: left for left, right in swap_map.items()}
    swapped = F.struct(
        *[F.col(swap_map.get(name, name)).alias(name) for name in pairs.columns]
    )
    return pairs.select(F.inline(F.array(F.struct(*pairs.columns), swapped)))


def pearson() -> Column:
    """Return the Pearson correlation from a moments table, or null if either column is constant."""
    r = safe_divide("sxy", F.sqrt("sxx") * F.sqrt("syy"))
    return r / F.greatest(F.abs(r), F.lit(1.0))


def correlations(series: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each station's correlation matrix in long format, using pairwise deletion for nulls."""
    return pairwise_moments(series, columns).select(
        STATION, "x", "y", "n", pearson().alias("r")
    )
