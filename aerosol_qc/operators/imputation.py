"""Imputation of missing values from related measures, using per-station regressions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.chemistry import carbon_ratios
from aerosol_qc.functions.rules import passes_carbon_rules
from aerosol_qc.functions.values import round_thousandths
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.moments import symmetrize_moments, pairwise_moments
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.operators.regression import (
    fit_lines,
    fit_planes,
    predict_from_line,
    predict_from_plane,
    with_lines,
)
from aerosol_qc.operators.series import filter_complete_rows, filter_missing_rows
from aerosol_qc.species import CARBON_VIEW, HOUR_KEY, STATION

# Pairs of measures correlated strongly enough to impute either one from the other.
RELATED_MEASURES = (
    ("pm25", "nh4"),
    ("pm25", "so4"),
    ("pm25", "no3"),
    ("cl_ion", "k_ion"),
    ("so4", "no3"),
    ("nh4", "so4"),
    ("mg_ion", "k_ion"),
)


def fill_sulfate(df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Impute missing `so4` from `nh4`, rounded to three decimals. It stays null if the station has no unique fit."""
    models = fit_lines(training_df, [STATION], "nh4", "so4", min_rows=2).select(
        STATION, "intercept", "slope"
    )
    imputed = F.coalesce("so4", round_thousandths(predict_from_line("nh4")))
    return (
        join_small(df, models, [STATION]).withColumn("so4", imputed).select(*df.columns)
    )


def fill_nitrate(
    df: DataFrame, training_df: DataFrame, overwrite: bool = False
) -> DataFrame:
    """Impute missing `no3` from `nh4` and `so4`, rounded to three decimals. `overwrite` replaces measured values too."""
    models = fit_planes(training_df, [STATION], "no3", "nh4", "so4").drop("n")
    estimate = round_thousandths(predict_from_plane("nh4", "so4"))
    imputed = estimate if overwrite else F.coalesce("no3", estimate)
    return (
        join_small(df, models, [STATION]).withColumn("no3", imputed).select(*df.columns)
    )


def estimate_elemental_carbon(series: DataFrame) -> DataFrame:
    """Estimate missing `ec` by regressing total carbon share on organic share in hours that pass the carbon rules."""
    ratios = carbon_ratios()
    valid_df = filter_complete_rows(series, CARBON_VIEW).filter(passes_carbon_rules())
    models = fit_lines(valid_df, [STATION], ratios["oc_pm25"], ratios["ocec_pm25"])
    estimate = predict_from_line(ratios["oc_pm25"]) * F.col("pm25") - F.col("oc")
    return join_small(
        filter_missing_rows(series, ["ec"], ["oc", "pm25"]), models, [STATION]
    ).select(
        *HOUR_KEY,
        F.coalesce("n", F.lit(0)).alias("n_fit"),
        F.when(estimate > 0, estimate).alias("ec_estimate"),
    )


def estimate_from_correlated(
    series: DataFrame,
    training_df: DataFrame,
    pairs: Sequence[tuple[str, str]] = RELATED_MEASURES,
    min_rows: int = 10,
) -> DataFrame:
    """Estimate each missing value from the best-correlated related measure that is present in the same hour."""
    directed = [*pairs, *[(second, first) for first, second in pairs]]
    measures = sorted({name for pair in pairs for name in pair})
    models = (
        with_lines(
            symmetrize_moments(pairwise_moments(training_df, measures)),
            min_rows,
            allow_flat=False,
        )
        .filter(
            F.col("r2").isNotNull()
            & F.concat_ws(" ", "y", "x").isin([" ".join(pair) for pair in directed])
        )
        .select(
            STATION,
            F.col("y").alias("measure"),
            F.col("x").alias("partner"),
            "intercept",
            "slope",
            "r2",
        )
    )
    stack_args = ", ".join(
        f"'{target}', '{predictor}', if(`{target}` IS NULL, `{predictor}`, NULL)"
        for target, predictor in directed
    )
    long_df = series.selectExpr(
        *HOUR_KEY,
        f"stack({len(directed)}, {stack_args}) AS (measure, partner, partner_value)",
    )
    candidates = join_small(
        filter_complete_rows(long_df, ["partner_value"]),
        models,
        [STATION, "measure", "partner"],
        "inner",
    )
    best = top_k(
        candidates, [*HOUR_KEY, "measure"], [F.round("r2", 9).desc(), "partner"], 1
    )
    estimate = round_thousandths(predict_from_line("partner_value"))
    return best.select(
        *HOUR_KEY, "measure", "partner", "r2", estimate.alias("estimate")
    )
