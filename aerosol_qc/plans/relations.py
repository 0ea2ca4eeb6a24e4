"""Relationships between species: correlations, regressions, mass closure and regression-based imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry
from aerosol_qc.functions.rules import passes_carbon_rules
from aerosol_qc.functions.values import all_non_null, safe_divide
from aerosol_qc.models.clipping import sigma_clip
from aerosol_qc.models.points import Points
from aerosol_qc.operators import imputation, regression
from aerosol_qc.operators.joins import join_small, with_group_stats
from aerosol_qc.operators.moments import (
    correlations,
    symmetrize_moments,
    moments,
    pairwise_moments,
    pearson,
)
from aerosol_qc.operators.sampling import with_test_flag
from aerosol_qc.operators.series import filter_complete_rows, melt, filter_missing_rows
from aerosol_qc.session import materialize, output_folder
from aerosol_qc.sources.tables import (
    read_complete,
    read_series,
    read_variables,
    write_table,
)
from aerosol_qc.species import (
    CARBON_VIEW,
    HOUR_KEY,
    ION_VIEW,
    IONS,
    METAL_VIEW,
    SNA,
    STATION,
    TIME,
)

__all__ = [
    "ion_correlations",
    "metal_correlations",
    "strict_carbon_correlations",
    "station_regressions",
    "pairwise_fit_lines",
    "nitrate_regression",
    "ion_mass_closure",
    "iterative_mass_closure",
    "ion_daily_trend_agreement",
    "ion_gap_filling",
    "ion_gap_filling_error",
    "ec_gap_filling",
    "partner_gap_filling",
]

MIN_DAILY_HOURS = 3
MIN_DAILY_RANGE = 1e-9


def ion_correlations(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = (*ION_VIEW, "ionic", "sna", "acid_eq", "nh4_eq"),
) -> DataFrame:
    """Compute per-station correlations between particle mass, ions, ion totals and charge equivalents."""
    return correlations(read_variables(spark, data_dir, variables), variables)


def metal_correlations(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = (*METAL_VIEW, "total"),
) -> DataFrame:
    """Compute per-station correlations between the metals, their total and particle mass.

    Uses pairwise-complete observations, since very few rows contain every metal.
    """
    return correlations(read_variables(spark, data_dir, variables), variables)


def strict_carbon_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between carbon, particle mass and their ratios for hours that pass all carbon rules."""
    ratios = chemistry.carbon_ratios()
    valid_rows = read_complete(spark, data_dir, CARBON_VIEW).filter(
        passes_carbon_rules()
    )
    return correlations(valid_rows.withColumns(ratios), [*CARBON_VIEW, *ratios])


def station_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-station linear regressions: ammonium on acids, silicon on calcium, and organic on elemental carbon."""
    metals = chemistry.metals_in_micrograms()
    is_valid_carbon = all_non_null(CARBON_VIEW) & passes_carbon_rules()
    models = {
        "ion": (chemistry.acid_equivalents(), chemistry.ammonium_equivalents()),
        "crust": (metals["ca"], metals["si"]),
        "carbon": (F.when(is_valid_carbon, F.col("ec")), F.col("oc")),
    }
    points = [
        F.struct(F.lit(name).alias("model"), x.alias("x"), y.alias("y"))
        for name, (x, y) in models.items()
    ]
    pairs = read_series(spark, data_dir, (*CARBON_VIEW, *SNA, "ca", "si")).select(
        STATION, F.inline(F.array(*points))
    )
    return regression.fit_lines(pairs, [STATION, "model"], "x", "y", allow_flat=False)


def pairwise_fit_lines(
    spark: SparkSession,
    data_dir: str,
    variables: Sequence[str] = ("pm25", *SNA, "sna", "ionic"),
) -> DataFrame:
    """Fit a linear regression per station and ordered variable pair, by default for PM2.5, the main ions and totals."""
    pairs = symmetrize_moments(
        pairwise_moments(read_variables(spark, data_dir, variables), variables)
    )
    return regression.with_lines(pairs, allow_flat=False).select(
        STATION, "x", "y", "n", "intercept", "slope", "r2"
    )


def nitrate_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress nitrate on ammonium and sulfate per station and network-wide (reported with a null station code)."""
    scopes = F.explode(F.array(F.col(STATION).cast("string"), F.lit("network")))
    rows = read_series(spark, data_dir, SNA, required=ION_VIEW).select(
        scopes.alias("scope"), *SNA
    )
    coefficients = regression.fit_planes(
        rows, ["scope"], "no3", "nh4", "so4", min_rows=4
    )
    residual = F.col("no3") - regression.predict_from_plane("nh4", "so4")
    return (
        join_small(rows, coefficients, ["scope"])
        .groupBy(*coefficients.columns)
        .agg(F.sqrt(F.avg(residual * residual)).alias("rmse"))
        .select(
            F.col("scope").try_cast("bigint").alias(STATION),
            "n",
            "intercept",
            "b_nh4",
            "b_so4",
            "rmse",
        )
    )


def _ion_masses(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_rows = read_complete(spark, data_dir, ("pm25", *IONS))
    return complete_rows.select(
        *HOUR_KEY, "pm25", chemistry.total_mass(IONS).alias("ionic")
    )


def ion_mass_closure(
    spark: SparkSession, data_dir: str, deviations: float = 3.0
) -> DataFrame:
    """Flag hours with outlying residuals in each station's regression of total ion mass on PM2.5."""
    masses = _ion_masses(spark, data_dir)
    return regression.flag_residual_outliers(
        masses, [STATION], "pm25", "ionic", deviations
    ).drop("pm25")


def iterative_mass_closure(
    spark: SparkSession, data_dir: str, deviations: float = 3.0, max_passes: int = 10
) -> DataFrame:
    """Regress total ion mass on PM2.5 with iterative sigma clipping, so large outliers cannot mask smaller ones."""
    points = Points.of(_ion_masses(spark, data_dir), ["pm25", "ionic"])
    return sigma_clip(points, deviations, max_passes).withColumnRenamed("y", "ionic")


def ion_daily_trend_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily ratio and correlation of total ion mass and PM2.5, so divergent days can be reviewed."""
    masses = _ion_masses(spark, data_dir).withColumn(
        "obs_date", F.col(TIME).cast("date")
    )
    daily_moments = moments(
        masses, [STATION, "obs_date"], "pm25", "ionic", MIN_DAILY_RANGE
    )
    baseline_share = safe_divide(
        F.sum(F.col("n") * F.col("mean_y")), F.sum(F.col("n") * F.col("mean_x"))
    )
    return with_group_stats(
        daily_moments, [STATION], usual_share=baseline_share
    ).select(
        STATION,
        "obs_date",
        "n",
        F.col("mean_x").alias("mean_pm25"),
        F.col("mean_y").alias("mean_ionic"),
        safe_divide("mean_y", "mean_x").alias("ion_share"),
        "usual_share",
        F.when(F.col("n") >= MIN_DAILY_HOURS, pearson()).alias("r"),
    )


def _split_complete_ions(series: DataFrame, test_share: float, seed: int) -> DataFrame:
    flagged = with_test_flag(
        filter_complete_rows(series, ION_VIEW).select(*HOUR_KEY, *SNA), test_share, seed
    )
    return materialize(
        flagged.withColumn("role", F.when(F.col("is_test"), "test").otherwise("train"))
    )


def ion_gap_filling(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 0,
    overwrite_nitrate: bool = False,
) -> DataFrame:
    """Impute missing sulfate from ammonium, then missing nitrate from both, and write the result to `filled_ions`.

    `role` is 'gap' for rows selected for imputation, 'train' for complete rows used to fit the models, and 'test' for
    held-out complete rows. The written table also flags which values are imputed.
    """
    series = read_series(spark, data_dir, ION_VIEW, required=["nh4"], reread=True)
    complete_rows = _split_complete_ions(series, test_share, seed)
    train_rows = complete_rows.filter(F.col("role") == "train")
    gaps = filter_missing_rows(series, ["so4"]).select(
        *HOUR_KEY, *SNA, F.lit("gap").alias("role")
    )
    gaps = gaps.withColumn(
        "no3_replaced", F.col("no3").isNull() | F.lit(overwrite_nitrate)
    )
    imputed = imputation.fill_nitrate(
        imputation.fill_sulfate(gaps, train_rows), train_rows, overwrite_nitrate
    )
    rows = complete_rows.unionByName(imputed, allowMissingColumns=True).select(
        *HOUR_KEY,
        "role",
        "nh4",
        F.col("so4").alias("so4_filled"),
        F.col("no3").alias("no3_filled"),
        ((F.col("role") == "gap") & F.col("so4").isNotNull()).alias("so4_imputed"),
        (F.col("no3_replaced").eqNullSafe(True) & F.col("no3").isNotNull()).alias(
            "no3_imputed"
        ),
    )
    return write_table(rows, output_folder(spark, output_dir), "filled_ions").drop(
        "so4_imputed", "no3_imputed"
    )


def ion_gap_filling_error(
    spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 0
) -> DataFrame:
    """Evaluate ion imputation error per station by masking sulfate and nitrate in the test set.

    `bias` and `rmse` are the mean and root mean square of the errors (imputed minus measured).
    """
    complete_rows = _split_complete_ions(
        read_complete(spark, data_dir, ION_VIEW, reread=True), test_share, seed
    )
    train_rows, test_rows = (
        complete_rows.filter(F.col("role") == role) for role in ("train", "test")
    )
    ions = ("so4", "no3")
    masked = test_rows.withColumns(
        {"measured": F.struct(*ions), **dict.fromkeys(ions, F.lit(None).cast("double"))}
    )
    imputed = imputation.fill_nitrate(
        imputation.fill_sulfate(masked, train_rows), train_rows
    )
    errors = melt(
        imputed.withColumns({ion: F.col(ion) - F.col("measured")[ion] for ion in ions}),
        [STATION],
        ions,
    )
    return errors.groupBy(STATION, "measure").agg(
        F.count("*").alias("n_test"),
        F.avg("value").alias("bias"),
        F.sqrt(F.avg(F.col("value") ** 2)).alias("rmse"),
    )


def ec_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing elemental carbon using the strong correlation between the organic and total carbon fractions."""
    return imputation.estimate_elemental_carbon(
        read_series(spark, data_dir, CARBON_VIEW, required=["pm25", "oc"])
    )


def partner_gap_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing ions and PM2.5 from the best-correlated measure available in the same hour."""
    series = read_series(spark, data_dir, ION_VIEW)
    return imputation.estimate_from_correlated(
        series, filter_complete_rows(series, ION_VIEW)
    )
