"""Rule-based quality control of particle mass, ions, carbon and metals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry, rules
from aerosol_qc.operators import checks
from aerosol_qc.operators.profile import rule_pass_rates
from aerosol_qc.operators.review import review_flagged_values
from aerosol_qc.operators.series import melt, with_changes
from aerosol_qc.session import output_folder
from aerosol_qc.sources.tables import (
    read_complete,
    read_series,
    read_station_months,
    read_variables,
    overwrite_month_partitions,
    write_table,
)
from aerosol_qc.species import (
    CARBON,
    CARBON_VIEW,
    HOUR_KEY,
    ION_VIEW,
    MEASURES,
    METAL_VIEW,
    METALS,
    MONTH,
    PM,
    SNA,
    STATION,
)

__all__ = [
    "pm_quality_control",
    "ion_quality_control",
    "carbon_quality_control",
    "metal_quality_control",
    "publish_cleaned_series",
    "rule_retention",
    "contextual_validity_review",
    "charge_balance",
    "clean_dust_balance",
    "sulfate_jump_mask",
    "station_threshold_jumps",
    "sna_neighbour_spikes",
    "metal_isolated_spikes",
    "frozen_instrument_runs",
    "metal_limit_exceedances",
    "carbon_bounded_steps",
]

RULED_MEASURES = PM + SNA + CARBON + METALS


def pm_quality_control(
    spark: SparkSession, series_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check particle mass for abnormal size ratios and sudden jumps, and write the result to `pm_checked`."""
    checked = checks.check_pm(read_series(spark, series_dir, PM))
    return write_table(checked, output_folder(spark, output_dir), "pm_checked")


def ion_quality_control(
    spark: SparkSession,
    series_dir: str,
    output_dir: str | None = None,
    exempt_clean_or_dusty: bool = False,
) -> DataFrame:
    """Check the hourly acid-ammonium ion balance, and write the result to `ions_checked`."""
    checked = checks.check_ions(
        read_series(spark, series_dir, ION_VIEW), exempt_clean_or_dusty
    )
    return write_table(checked, output_folder(spark, output_dir), "ions_checked")


def carbon_quality_control(
    spark: SparkSession, series_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the four carbon rules to every complete hour, and write the result to `carbon_checked`."""
    checked = checks.check_carbon(read_complete(spark, series_dir, CARBON_VIEW))
    return write_table(checked, output_folder(spark, output_dir), "carbon_checked")


def metal_quality_control(
    spark: SparkSession, series_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the metals against their limits and against PM2.5, and write the result to `metals_checked`."""
    checked = checks.check_metals(read_series(spark, series_dir, ("pm25", *METALS)))
    return write_table(checked, output_folder(spark, output_dir), "metals_checked")


def publish_cleaned_series(
    spark: SparkSession, series_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the particle, ion, carbon and metal masks, and overwrite the month partitions of `cleaned_series`."""
    cleaned = checks.clean_series(read_station_months(spark, series_dir))
    return overwrite_month_partitions(
        cleaned, output_folder(spark, output_dir), "cleaned_series"
    ).drop(MONTH)


def rule_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hours that pass, fail or cannot be evaluated, per station and rule."""
    return rule_pass_rates(
        read_series(spark, data_dir, RULED_MEASURES), [STATION], rules.hourly_rules()
    )


def contextual_validity_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assess the validity of flagged ion, carbon and metal values using daily air conditions and neighbouring hours."""
    return review_flagged_values(read_station_months(spark, data_dir, RULED_MEASURES))


def charge_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly anion and cation charge equivalents and their ratio."""
    charges = read_variables(spark, data_dir, ["ae", "ce", "ae_ce"]).drop(MONTH)
    return charges.withColumn("below_two", F.col("ae_ce") < rules.MAX_CHARGE_RATIO)


def clean_dust_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ion balance results per station and air regime; only 'ordinary' and 'unknown' hours can be rejected."""
    is_enforced = F.col("regime").isin("ordinary", "unknown")
    return (
        read_series(spark, data_dir, PM + SNA)
        .groupBy(STATION, rules.air_regime().alias("regime"))
        .agg(
            F.count("*").alias("n_hours"),
            *rules.rule_result_counts(rules.is_ion_balanced()),
        )
        .withColumn("n_rejected", F.when(is_enforced, F.col("n_fail")).otherwise(0))
    )


def sulfate_jump_mask(
    spark: SparkSession, data_dir: str, set_aside_either: bool = False
) -> DataFrame:
    """Mask sulfate values that jump from the previous row, after excluding hours that are both clean and dusty.

    With `set_aside_either`, exclude hours that are either clean or dusty.
    """
    is_excluded = (
        rules.is_clean_or_dusty() if set_aside_either else rules.is_clean_and_dusty()
    )
    return checks.mask_sulfate_jumps(
        read_series(spark, data_dir, PM + SNA), is_excluded
    )


def station_threshold_jumps(
    spark: SparkSession, data_dir: str, share: float = 0.9
) -> DataFrame:
    """Flag jumps in the main ions that exceed the `share` quantile of the station's changes."""
    return checks.jumps_above_percentile(
        read_series(spark, data_dir, PM + SNA), SNA, share
    )


def sna_neighbour_spikes(
    spark: SparkSession, data_dir: str, limit: float = rules.MAX_SNA_CHANGE
) -> DataFrame:
    """Find sulfate, nitrate and ammonium values that differ from both neighbours by more than `limit`."""
    return checks.find_neighbour_spikes(read_series(spark, data_dir, SNA), SNA, limit)


def metal_isolated_spikes(
    spark: SparkSession, data_dir: str, limit: float = rules.MAX_SNA_CHANGE
) -> DataFrame:
    """Find single-hour spikes and dips that deviate from each metal's trend."""
    return checks.find_isolated_spikes(
        read_station_months(spark, data_dir, METALS), METALS, limit
    )


def frozen_instrument_runs(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = MEASURES,
    min_hours: int = 6,
) -> DataFrame:
    """Find instrument flatlines (the same value in consecutive hours), which no other rule detects."""
    return checks.find_flatlines(
        read_station_months(spark, data_dir, measures), measures, min_hours
    )


def metal_limit_exceedances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's out-of-range metal values, and those that dust or clean air may explain."""
    series = read_series(spark, data_dir, METAL_VIEW).withColumns(
        {
            "clean": rules.is_clean(),
            "dusty": rules.is_dusty(),
            **chemistry.metals_in_micrograms(),
        }
    )
    low, high = rules.metal_limits("measure")
    values = melt(series, [STATION, "clean", "dusty"], METALS)
    flagged = values.withColumns(
        {"below": F.col("value") < low, "above": F.col("value") > high}
    )
    is_below = F.col("below")
    is_above = F.col("above")
    return flagged.groupBy(STATION, "measure").agg(
        F.count_if(~is_below & ~is_above).alias("n_within"),
        F.count_if(is_below).alias("n_below"),
        F.count_if(is_above).alias("n_above"),
        F.count_if(is_below & F.col("clean")).alias("n_below_clean"),
        F.count_if(is_above & F.col("dusty")).alias("n_above_dust"),
    )


def carbon_bounded_steps(
    spark: SparkSession, data_dir: str, limit: float = rules.MAX_CARBON_STEP
) -> DataFrame:
    """Compute row-to-row carbon changes, excluding each station's extreme hours.

    The `*_step` columns keep only the changes within `limit`.
    """
    rows = checks.drop_extreme_carbon(read_complete(spark, data_dir, CARBON_VIEW))
    steps = [
        rules.bounded_step(f"{name}_diff", limit).alias(f"{name}_step")
        for name in CARBON
    ]
    return with_changes(rows, CARBON).select(
        *HOUR_KEY, *[f"{name}_diff" for name in CARBON], *steps
    )
