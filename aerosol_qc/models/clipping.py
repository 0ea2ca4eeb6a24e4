"""Linear regression with iterative sigma clipping of outliers."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.values import alias_columns, safe_divide
from aerosol_qc.models.points import GROUP, Points, coordinates, sort_by_time
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.operators.regression import RESIDUAL_TOLERANCE, fit_lines
from aerosol_qc.session import materialize
from aerosol_qc.species import HOUR_KEY, STATION, TIME

CLIPPED_SCHEMA = (
    f"{STATION} bigint, {TIME} timestamp_ntz, y double, expected double, removed_in int"
)
MIN_ROWS = 3


def sigma_clip(points: Points, num_sigmas: float, max_iterations: int) -> DataFrame:
    """Fit a line to each group's (x, y) points, clip outliers, and repeat until convergence or `max_iterations`.

    Returns each hour's `y`, the iteration that clipped it (`removed_in`), and the final fitted value (`expected`).
    """
    if max_iterations < 1:
        raise ValueError("at least one pass is needed")
    return points.by_size(
        small=lambda group: _clip_locally(group, num_sigmas, max_iterations),
        schema=CLIPPED_SCHEMA,
        large=lambda large_groups: _clip_distributed(
            large_groups.rows, num_sigmas, max_iterations
        ),
    )


def _clip_locally(group: pa.Table, num_sigmas: float, max_iterations: int) -> pa.Table:
    group = sort_by_time(group)
    x, y = coordinates(group).T
    expected = np.full(len(x), np.nan)
    removed_in = np.zeros(len(x), dtype=np.int32)
    for iteration in range(1, max_iterations + 1):
        is_inlier = removed_in == 0
        if is_inlier.sum() < MIN_ROWS or not np.ptp(x[is_inlier]):
            break
        dx = x - x[is_inlier].mean()
        y_mean = y[is_inlier].mean()
        expected = (
            y_mean
            + dx * (dx * (y - y_mean))[is_inlier].sum() / (dx * dx)[is_inlier].sum()
        )
        is_outlier = is_inlier & (
            np.abs(y - expected)
            > num_sigmas * (y - expected)[is_inlier].std(ddof=1) + RESIDUAL_TOLERANCE
        )
        if not is_outlier.any():
            break
        removed_in[is_outlier] = iteration
    return pa.table(
        {
            **{key: group[key] for key in HOUR_KEY},
            "y": y,
            "expected": pa.array(expected, mask=np.isnan(expected)),
            "removed_in": pa.array(removed_in, mask=removed_in == 0),
        }
    )


def _clip_distributed(
    df: DataFrame, num_sigmas: float, max_iterations: int
) -> DataFrame:
    """Identify clipped points from a small per-group history of fits and thresholds, without rewriting the points."""
    x, y = F.col("point")[0], F.col("point")[1]
    outlier_flags = F.expr(
        "transform(limits, (limit, i) -> abs(point[1] - (intercepts[i] + slopes[i] * point[0])) > limit)"
    )
    removed_in = F.nullif(F.array_position(outlier_flags, True), F.lit(0)).cast("int")
    threshold = (
        num_sigmas * F.sqrt(safe_divide("rss", F.col("n") - 1)) + RESIDUAL_TOLERANCE
    )
    fit_columns = {
        "intercepts": F.col("intercept"),
        "slopes": F.col("slope"),
        "limits": threshold,
        "sizes": F.col("n"),
    }
    has_fewer_inliers = F.col("n") < F.element_at("sizes", -1)
    history_updates = {
        name: F.when(has_fewer_inliers, F.array_append(name, column)).otherwise(
            F.col(name)
        )
        for name, column in fit_columns.items()
    }

    def fit(inliers: DataFrame) -> DataFrame:
        return fit_lines(inliers, [GROUP], x, y, MIN_ROWS).filter(
            F.col("slope").isNotNull()
        )

    initial_fits = fit(df).select(
        GROUP, *[F.array(column).alias(name) for name, column in fit_columns.items()]
    )
    history = Lookup(materialize(initial_fits), [GROUP])
    for iteration in range(1, max_iterations):
        fits = fit(
            history.join(df, "inner").filter(
                (F.size("sizes") == iteration) & removed_in.isNull()
            )
        )
        updated_history = Lookup(
            materialize(
                history.table.join(fits, GROUP, "left").select(
                    GROUP, *alias_columns(history_updates)
                )
            ),
            [GROUP],
        )
        if updated_history.size == history.size:
            break
        history = updated_history
    expected = F.element_at("intercepts", -1) + F.element_at("slopes", -1) * x
    return history.join(df).select(
        *HOUR_KEY,
        *alias_columns({"y": y, "expected": expected, "removed_in": removed_in}),
    )
