"""Per-group least-squares regression, computed in closed form from aggregates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.values import ColumnOrName, as_column, safe_divide
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.moments import moments, pearson
from aerosol_qc.operators.series import filter_complete_rows

MAX_SQUARED_CORRELATION = 1 - 1e-9
RESIDUAL_TOLERANCE = 1e-9


def with_lines(
    pair_moments: DataFrame, min_rows: int = 3, allow_flat: bool = True
) -> DataFrame:
    """Add the linear fit of y on x to a moments table: `intercept`, `slope`, `r2` and `rss` (residual sum of squares).

    These are null if there are fewer than `min_rows` rows, x is constant, or y is constant and `allow_flat` is false.
    """
    can_fit = (
        (F.col("n") >= min_rows)
        & (F.col("sxx") > 0)
        & ((F.col("syy") > 0) | F.lit(allow_flat))
    )
    slope = F.when(can_fit, safe_divide("sxy", "sxx"))
    return pair_moments.withColumns(
        {
            "intercept": F.col("mean_y") - slope * F.col("mean_x"),
            "slope": slope,
            "r2": F.when(can_fit, pearson() ** 2),
            "rss": F.when(
                can_fit, F.greatest(F.col("syy") - slope * F.col("sxy"), F.lit(0.0))
            ),
        }
    )


def fit_lines(
    rows: DataFrame,
    keys: Sequence[str],
    x: ColumnOrName,
    y: ColumnOrName,
    min_rows: int = 3,
    allow_flat: bool = True,
) -> DataFrame:
    """Fit a linear regression of y on x per group, over rows where both are non-null."""
    fits = with_lines(moments(rows, keys, x, y), min_rows, allow_flat)
    return fits.select(*keys, "n", "intercept", "slope", "r2", "rss")


def predict_from_line(x: ColumnOrName) -> Column:
    """Predict y from x using the `intercept` and `slope` columns already joined to the row."""
    return F.col("intercept") + F.col("slope") * as_column(x)


def fit_planes(
    rows: DataFrame, keys: Sequence[str], y: str, u: str, v: str, min_rows: int = 3
) -> DataFrame:
    """Regress y on two predictors per group, returning `n`, `intercept` and a `b_<predictor>` column for each.

    The coefficients are null if there are fewer than `min_rows` rows, or if the predictors are constant or collinear.
    """
    var_u = F.var_pop(u)
    var_v = F.var_pop(v)
    cov_uv = F.covar_pop(u, v)
    cov_uy = F.covar_pop(u, y)
    cov_vy = F.covar_pop(v, y)
    can_fit = (
        (F.count("*") >= min_rows)
        & (F.min(u) < F.max(u))
        & (F.min(v) < F.max(v))
        & (cov_uv * cov_uv <= MAX_SQUARED_CORRELATION * var_u * var_v)
    )
    determinant = F.when(can_fit, var_u * var_v - cov_uv * cov_uv)
    b_u = safe_divide(cov_uy * var_v - cov_vy * cov_uv, determinant)
    b_v = safe_divide(cov_vy * var_u - cov_uy * cov_uv, determinant)
    return (
        filter_complete_rows(rows, [y, u, v])
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n"),
            (F.avg(y) - b_u * F.avg(u) - b_v * F.avg(v)).alias("intercept"),
            b_u.alias(f"b_{u}"),
            b_v.alias(f"b_{v}"),
        )
    )


def predict_from_plane(u: str, v: str) -> Column:
    """Predict y from u and v using the `fit_planes` coefficients already joined to the row."""
    return F.col("intercept") + F.col(f"b_{u}") * F.col(u) + F.col(f"b_{v}") * F.col(v)


def flag_residual_outliers(
    rows: DataFrame, keys: Sequence[str], x: str, y: str, num_stddevs: float
) -> DataFrame:
    """Add the predicted y (`expected`), the group's `residual_std` and a `suspect` flag for residual outliers.

    The standard deviation is computed directly from the residuals, which stays accurate for near-perfect fits.
    """
    fits = fit_lines(rows, keys, x, y).select(*keys, "intercept", "slope")
    residual = F.col(y) - predict_from_line(x)
    fit_stats = (
        join_small(rows, fits, keys)
        .groupBy(*fits.columns)
        .agg(F.stddev_samp(residual).alias("residual_std"))
    )
    is_outlier = (
        F.abs(residual) > num_stddevs * F.col("residual_std") + RESIDUAL_TOLERANCE
    )
    return join_small(rows, fit_stats, keys).select(
        *rows.columns,
        predict_from_line(x).alias("expected"),
        "residual_std",
        is_outlier.alias("suspect"),
    )
