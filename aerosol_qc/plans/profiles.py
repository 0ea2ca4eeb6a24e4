"""Data profiling for the hourly series: completeness, value distributions and extreme values."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry, rules
from aerosol_qc.functions.hours import hours_between
from aerosol_qc.functions.values import all_non_null, alias_columns, safe_divide, within
from aerosol_qc.operators import episodes, profile, ranking, sampling
from aerosol_qc.operators.checks import EXTREME_CARBON_HOURS, organic_carbon_desc
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.quantiles import percentile_names, distributed_percentiles
from aerosol_qc.operators.series import (
    family_gaps,
    select_family,
    in_episode,
    melt,
    filter_missing_rows,
    values_with_neighbours,
    with_adjacent,
)
from aerosol_qc.session import materialize, output_folder
from aerosol_qc.sources.sheets import export_csv, read_export
from aerosol_qc.sources.tables import read_complete, read_series, read_variables
from aerosol_qc.species import (
    CARBON,
    CARBON_VIEW,
    FAMILY_VIEWS,
    FILE_LABELS,
    HOUR_KEY,
    ION_VIEW,
    IONS,
    MEASURES,
    METALS,
    PM,
    SNA,
    STATION,
    TIME,
)

__all__ = [
    "monthly_data_capture",
    "incomplete_rows",
    "sulfate_gap_hours",
    "ion_missing_patterns",
    "measure_completeness",
    "fullest_stations",
    "complete_row_gaps",
    "measure_summary",
    "derived_quantity_summary",
    "rule_ratio_summary",
    "step_size_percentiles",
    "network_quantiles",
    "approx_monthly_percentiles",
    "mean_composition",
    "carbon_box_stats",
    "measure_histograms",
    "carbon_density_grid",
    "metal_values_in_range",
    "pollution_episode",
    "pollution_episode_drilldown",
    "top_carbon_hours",
    "peak_hours",
    "review_sample",
    "export_complete_ion_rows",
]

STATION_MEASURE = (STATION, "measure")


def monthly_data_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hours with data, hours recorded as invalid and unrecorded hours per station and month."""
    return profile.monthly_capture(read_series(spark, data_dir), MEASURES)


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the station-hours in which a species family is incomplete, with the missing measures."""
    return family_gaps(read_series(spark, data_dir))


def sulfate_gap_hours(
    spark: SparkSession,
    data_dir: str,
    missing: Sequence[str] = ("so4",),
    present: Sequence[str] = ("nh4",),
) -> DataFrame:
    """List ion rows matching a null pattern: by default, sulfate is missing and ammonium is available to impute it."""
    return filter_missing_rows(
        select_family(read_series(spark, data_dir, ION_VIEW, required=present), "ion"),
        missing,
        present,
    )


def ion_missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one ion or particle mass measure is missing while another is available to impute it."""
    return profile.missing_patterns(
        read_series(spark, data_dir, ION_VIEW), [STATION], ION_VIEW
    )


def measure_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completeness of each measure per station."""
    return profile.completeness(read_series(spark, data_dir), [STATION], MEASURES)


def fullest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations by complete hours per species family, to help select stations for analysis and training."""
    count_exprs = {
        family: F.count_if(all_non_null(columns))
        for family, columns in FAMILY_VIEWS.items()
    }
    counts = (
        read_series(spark, data_dir)
        .groupBy(STATION)
        .agg(F.count("*").alias("n_rows"), *alias_columns(count_exprs))
        .unpivot([STATION, "n_rows"], list(count_exprs), "family", "n_complete")
        .select(STATION, "family", "n_rows", "n_complete")
    )
    return ranking.number_rows(
        counts, ["family"], [F.col("n_complete").desc(), STATION]
    )


def complete_row_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hours between consecutive complete ion observations at each station."""
    complete_rows = read_complete(spark, data_dir, ION_VIEW)
    lagged = with_adjacent(complete_rows, []).withColumn(
        "prev_time", F.col("previous")[TIME]
    )
    return lagged.select(
        *HOUR_KEY, "prev_time", hours_between("prev_time", TIME).alias("gap_hours")
    )


def measure_summary(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 25, 50, 70, 75, 80, 85, 90, 95, 99),
) -> DataFrame:
    """Compute summary statistics per station and measure, with metals in ug/m3."""
    series = read_series(spark, data_dir, reread=True).withColumns(
        chemistry.metals_in_micrograms()
    )
    return profile.describe(
        melt(series, [STATION], MEASURES, keep_nulls=True), STATION_MEASURE, percents
    )


def derived_quantity_summary(
    spark: SparkSession,
    data_dir: str,
    quantities: Sequence[str] = (
        "coarse",
        "fine_share",
        *chemistry.ION_TOTALS,
        "acid_eq",
        "nh4_eq",
        "ae",
        "ce",
    ),
    percents: Sequence[int] = (50, 80, 90, 95, 99),
) -> DataFrame:
    """Compute per-station summary statistics for coarse mass, ion totals and charge equivalents."""
    series = materialize(read_variables(spark, data_dir, quantities))
    return profile.describe(
        melt(series, [STATION], quantities, "quantity"), [STATION, "quantity"], percents
    )


def rule_ratio_summary(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (5, 10, 50, 80, 85, 90, 95, 97, 99),
) -> DataFrame:
    """Compute per-station summary statistics for the ratios used in QC rules, to calibrate their thresholds."""
    quantities = {
        **chemistry.derived_quantities("pm_ratio", "balance", "ae_ce"),
        **{
            name: F.when(all_non_null(CARBON_VIEW), value)
            for name, value in chemistry.carbon_ratios().items()
        },
    }
    ratios = materialize(
        read_series(spark, data_dir, ION_VIEW + CARBON).select(
            STATION, *alias_columns(quantities)
        )
    )
    return profile.describe(
        melt(ratios, [STATION], list(quantities), "quantity"),
        [STATION, "quantity"],
        percents,
    )


def step_size_percentiles(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = PM + SNA,
    percents: Sequence[int] = (5, 10, 20, 30, 40, 50, 80, 90, 95, 97, 99),
) -> DataFrame:
    """Compute percentiles of row-to-row changes in particle mass and the main ions, to calibrate jump thresholds."""
    step_exprs = {
        "absolute": F.abs(F.col("value") - F.col("prev_value")),
        "relative": rules.relative_change("value", "prev_value"),
    }
    lagged = values_with_neighbours(read_series(spark, data_dir, measures), measures)
    steps = melt(
        materialize(lagged.select(*STATION_MEASURE, *alias_columns(step_exprs))),
        STATION_MEASURE,
        list(step_exprs),
        "kind",
    )
    return profile.describe(steps, [*STATION_MEASURE, "kind"], percents).drop(
        "std", "minimum"
    )


def network_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of every measure over all stations and hours, with metals in ug/m3."""
    series = read_series(spark, data_dir, reread=True).withColumns(
        chemistry.metals_in_micrograms()
    )
    return distributed_percentiles(
        melt(series, [], MEASURES), ["measure"], "value", percentile_names(percents)
    )


def approx_monthly_percentiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 50, 90, 95, 99)
) -> DataFrame:
    """Estimate network-wide percentiles of every measure, per month and overall ('all'), in a single pass."""
    return profile.approx_percentiles(read_series(spark, data_dir), MEASURES, percents)


def mean_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's mean ion and metal composition, in ug/m3 and as fractions of the family total."""
    measures = IONS + METALS
    series = read_series(spark, data_dir, measures).withColumns(
        chemistry.metals_in_micrograms()
    )
    means = (
        melt(series, [STATION], measures)
        .groupBy(*STATION_MEASURE)
        .agg(F.count("*").alias("n"), F.avg("value").alias("mean"))
        .withColumn(
            "family", F.when(F.col("measure").isin(*IONS), "ion").otherwise("metal")
        )
    )
    share = safe_divide(
        "mean", F.sum("mean").over(Window.partitionBy(STATION, "family"))
    )
    return means.select(*STATION_MEASURE, "family", "n", "mean", share.alias("share"))


def carbon_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the quartiles, whiskers and outlier counts of organic and elemental carbon at each station."""
    series = read_series(spark, data_dir, CARBON, reread=True)
    return profile.box_stats(melt(series, [STATION], CARBON), STATION_MEASURE)


def measure_histograms(
    spark: SparkSession,
    data_dir: str,
    measures: Sequence[str] = (*CARBON_VIEW, "ca", "si", "fe"),
    bins: int = 10,
) -> DataFrame:
    """Compute per-station histograms of the main particle, carbon and crustal measures, in their stored units."""
    return profile.histogram(
        melt(read_series(spark, data_dir, measures), [STATION], measures),
        STATION_MEASURE,
        bins,
    )


def carbon_density_grid(
    spark: SparkSession, data_dir: str, bins: int = 10
) -> DataFrame:
    """Count normal and abnormal hours in a 2D histogram of OC against EC, as an alternative to a scatter plot."""
    binned = profile.with_bins(
        read_complete(spark, data_dir, CARBON_VIEW), [STATION], CARBON, bins
    )
    return binned.groupBy(
        STATION, rules.carbon_label().alias("label"), "oc_bin", "ec_bin"
    ).agg(F.count("*").alias("n"))


def metal_values_in_range(
    spark: SparkSession,
    data_dir: str,
    metal: str = "sn",
    low: float = 0.0,
    high: float = 1.0,
) -> DataFrame:
    """Return one metal's values in ug/m3 strictly between `low` and `high`, so that spikes don't obscure the trend."""
    if metal not in METALS:
        raise ValueError(f"unknown metal {metal!r}; choose from {', '.join(METALS)}")
    value = chemistry.metals_in_micrograms()[metal].alias("value")
    values = read_complete(spark, data_dir, [metal]).select(
        *HOUR_KEY, F.lit(metal).alias("measure"), value
    )
    return values.filter(within("value", low, high, inclusive=False))


def pollution_episode(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 2, 20),
    end: datetime = datetime(2019, 2, 28),
) -> DataFrame:
    """Compare hourly PM2.5 and carbon strictly between `start` and `end` with station means outside that period."""
    measures = ("pm25", *CARBON)
    rows = read_complete(spark, data_dir, CARBON_VIEW)
    is_episode = in_episode(start, end)
    baseline = (
        rows.filter(~is_episode)
        .groupBy(STATION)
        .agg(*[F.avg(name).alias(f"usual_{name}") for name in measures])
    )
    factors = [
        safe_divide(name, f"usual_{name}").alias(f"{name}_factor") for name in measures
    ]
    return join_small(rows.filter(is_episode), baseline, [STATION]).select(
        *HOUR_KEY, *measures, *factors
    )


def pollution_episode_drilldown(
    spark: SparkSession, data_dir: str, limit: float = rules.POLLUTED_PM25
) -> DataFrame:
    """Find episodes of consecutive polluted days per station and compute species enrichment relative to PM2.5.

    A day is polluted if its mean PM2.5 exceeds `limit`. An `enrichment` above 1 means the species rose more than
    PM2.5, which may indicate the source of the episode.
    """
    return episodes.episode_enrichment(read_series(spark, data_dir), MEASURES, limit)


def top_carbon_hours(
    spark: SparkSession, data_dir: str, strict_count: int = 5
) -> DataFrame:
    """Rank each station's highest organic carbon hours in three lists.

    'all' holds the top hours overall, 'trimmed' the top hours after excluding those, and 'strict' the top hours that
    pass all carbon rules.
    """
    rows = read_complete(spark, data_dir, CARBON_VIEW)
    count = EXTREME_CARBON_HOURS
    top_rows = ranking.top_k(
        rows, [STATION], organic_carbon_desc(), 2 * count
    ).withColumns(
        {
            "list_name": F.when(F.col("place") <= count, "all").otherwise("trimmed"),
            "place": (F.col("place") - 1) % count + 1,
        }
    )
    top_valid = ranking.top_k(
        rows.filter(rules.passes_carbon_rules()),
        [STATION],
        organic_carbon_desc(),
        strict_count,
    )
    rankings = top_rows.unionByName(top_valid.withColumn("list_name", F.lit("strict")))
    return rankings.select(STATION, "list_name", "place", TIME, "oc", "ec", "pm25")


def peak_hours(
    spark: SparkSession, data_dir: str, measures: Sequence[str] = CARBON_VIEW
) -> DataFrame:
    """Find every hour in which a station reached its maximum of particle mass or carbon."""
    values = melt(read_series(spark, data_dir, measures), HOUR_KEY, measures)
    return ranking.rows_at_max(values, STATION_MEASURE, "value").select(
        *values.columns, "n_tied"
    )


def review_sample(
    spark: SparkSession, data_dir: str, count: int = 5, seed: int = 0
) -> DataFrame:
    """Return each station's first hours and a reproducible random sample of its hours for manual review."""
    series = read_series(spark, data_dir, CARBON_VIEW)
    head = sampling.first_hours(series, count).withColumn("kind", F.lit("head"))
    sample = sampling.sample_hours(series, count, seed).withColumn(
        "kind", F.lit("random")
    )
    return head.unionByName(sample).select(*HOUR_KEY, "kind", *CARBON_VIEW)


def export_complete_ion_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export complete ion observations, including outliers, to CSV for forecasting and read the export back."""
    rows = read_complete(spark, data_dir, ION_VIEW).select(*HOUR_KEY, "pm25", *IONS)
    path = export_csv(
        rows, output_folder(spark, output_dir), "complete_ion_rows", FILE_LABELS
    )
    return read_export(spark, path, like=rows)
