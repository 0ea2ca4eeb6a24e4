"""Quality checks for each species family, applied to the hourly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions import chemistry, rules
from aerosol_qc.functions.hours import add_hours
from aerosol_qc.functions.values import (
    all_non_null,
    nullify_where,
    exceeds_with_tolerance,
    count_non_null,
    alias_columns,
)
from aerosol_qc.operators.joins import join_small
from aerosol_qc.operators.quantiles import exact_percentiles
from aerosol_qc.operators.ranking import drop_top_k, flag_top_k
from aerosol_qc.operators.series import (
    filter_complete_rows,
    values_with_neighbours,
    with_adjacent,
    with_changes,
    with_month,
)
from aerosol_qc.operators.spells import merge_across_periods, merge_spells
from aerosol_qc.session import materialize
from aerosol_qc.species import (
    CARBON_VIEW,
    HOUR_KEY,
    ION_VIEW,
    IONS,
    MEASURES,
    METALS,
    MONTH,
    PM,
    SNA,
    STATION,
    TIME,
)

# Number of highest organic carbon values per station to exclude from training as outliers.
EXTREME_CARBON_HOURS = 6


def check_pm(series: DataFrame) -> DataFrame:
    """Compute PM size ratios and step changes, plus PM2.5 masked by each of the two jump rules."""
    return with_changes(series, PM).select(
        *HOUR_KEY,
        *alias_columns(chemistry.derived_quantities("pm_ratio", "coarse")),
        (~rules.is_pm_consistent()).alias("inconsistent"),
        *[f"{name}_diff" for name in PM],
        *[f"{name}_change" for name in PM],
        *[
            rules.bounded_step(f"{name}_diff", rules.MAX_PM_STEP).alias(f"{name}_step")
            for name in PM
        ],
        nullify_where(F.col("pm25_diff") > rules.MAX_PM25_RISE, "pm25").alias(
            "pm25_by_rise"
        ),
        nullify_where(F.col("pm25_change") > rules.MAX_PM25_CHANGE, "pm25").alias(
            "pm25_by_change"
        ),
    )


def check_ions(series: DataFrame, exempt_clean_or_dusty: bool = False) -> DataFrame:
    """Compute ion totals and the acid-ammonium balance, nulling the SNA total where the balance check fails.

    The balance is not expected to hold in clean or dusty air, so `exempt_clean_or_dusty` leaves those hours unmasked.
    """
    quantities = chemistry.derived_quantities(
        *chemistry.ION_TOTALS, "acid_eq", "nh4_eq", "balance"
    )
    is_rejected = ~rules.is_ion_balanced()
    if exempt_clean_or_dusty:
        is_rejected &= ~rules.is_clean_or_dusty()
    return series.select(
        *HOUR_KEY,
        count_non_null(IONS).alias("n_ions"),
        *alias_columns(quantities),
        rules.is_ion_balanced().alias("balance_ok"),
        nullify_where(is_rejected, quantities["sna"]).alias("sna_checked"),
        all_non_null(ION_VIEW).alias("complete"),
    )


def organic_carbon_desc() -> list[Column]:
    """Return sort keys for descending organic carbon, breaking ties by earliest hour."""
    return [F.col("oc").desc(), F.col(TIME)]


def drop_extreme_carbon(df: DataFrame) -> DataFrame:
    """Drop each station's top `EXTREME_CARBON_HOURS` rows by organic carbon. Expects complete carbon rows."""
    return drop_top_k(df, [STATION], organic_carbon_desc(), EXTREME_CARBON_HOURS)


def check_carbon(series: DataFrame) -> DataFrame:
    """Evaluate carbon ratios and rules for each complete hour, nulling organic carbon where its share is too high."""
    complete_df = filter_complete_rows(series, CARBON_VIEW)
    return flag_top_k(
        complete_df, [STATION], organic_carbon_desc(), EXTREME_CARBON_HOURS, "extreme"
    ).select(
        *HOUR_KEY,
        *alias_columns(chemistry.carbon_ratios()),
        *alias_columns(rules.carbon_rules()),
        rules.passes_carbon_rules().alias("is_strict"),
        nullify_where(rules.is_oc_share_too_high(), "oc").alias("oc_checked"),
        "extreme",
    )


def check_metals(series: DataFrame) -> DataFrame:
    """Convert metals to micrograms per cubic metre, and add their total and out-of-range count.

    All individual metal values are set to null in hours where the total exceeds PM2.5.
    """
    converted_df = series.withColumns(
        {"total": chemistry.metal_total(), **chemistry.metals_in_micrograms()}
    )
    is_abnormal = F.col("abnormal")
    return converted_df.withColumn("abnormal", F.col("pm25") < F.col("total")).select(
        *HOUR_KEY,
        "pm25",
        count_non_null(METALS).alias("n_metals"),
        "total",
        "abnormal",
        rules.count_metals_out_of_range().alias("n_beyond"),
        *[nullify_where(is_abnormal, metal).alias(metal) for metal in METALS],
    )


def mask_sulfate_jumps(series: DataFrame, is_excluded: Column) -> DataFrame:
    """Compute relative SNA changes and mask sulfate at a loose and a strict threshold. Excluded hours get nulls."""
    changes = {f"{name}_change": F.col(f"{name}_change") for name in SNA}
    masked = {
        "so4_by_40": nullify_where(F.col("so4_change") > rules.MAX_SNA_CHANGE, "so4"),
        "so4_by_31": nullify_where(
            F.col("so4_change") > rules.STRICT_MAX_SULFATE_CHANGE, "so4"
        ),
    }
    output_cols = {
        name: nullify_where(F.col("set_aside"), value)
        for name, value in (changes | masked).items()
    }
    flagged_df = with_changes(series, SNA).withColumn("set_aside", is_excluded)
    return flagged_df.select(*HOUR_KEY, "set_aside", *alias_columns(output_cols))


def jumps_above_percentile(
    series: DataFrame, measures: Sequence[str], quantile: float
) -> DataFrame:
    """Return relative changes above `quantile` for their station and measure, excluding clean-and-dusty hours."""
    change = rules.relative_change("value", "prev_value")
    changes = materialize(
        values_with_neighbours(series, measures, keep=PM)
        .filter(~rules.is_clean_and_dusty() & change.isNotNull())
        .select(*HOUR_KEY, "measure", "value", change.alias("rel_change"))
    )
    keys = [STATION, "measure"]
    with_threshold = join_small(
        changes,
        exact_percentiles(changes, keys, "rel_change", {"threshold": quantile}),
        keys,
    )
    return with_threshold.filter(
        exceeds_with_tolerance("rel_change", "threshold")
    ).select(*changes.columns, "threshold")


def find_neighbour_spikes(
    series: DataFrame, measures: Sequence[str], threshold: float = rules.MAX_SNA_CHANGE
) -> DataFrame:
    """Find values that differ from both adjacent rows by more than `threshold`, relative to the value itself."""
    return values_with_neighbours(series, measures).filter(
        rules.is_spike("value", "prev_value", "next_value", threshold)
    )


def find_isolated_spikes(
    series: DataFrame, measures: Sequence[str], threshold: float = rules.MAX_SNA_CHANGE
) -> DataFrame:
    """Find spikes above both neighbours ('high') or below both ('low'), which excludes monotonic ramps."""
    value = F.col("value")
    neighbours = ("prev_value", "next_value")
    direction = F.when(value > F.greatest(*neighbours), "high").when(
        value < F.least(*neighbours), "low"
    )
    spikes = find_neighbour_spikes(series, measures, threshold).filter(
        direction.isNotNull()
    )
    return spikes.select(
        *HOUR_KEY, "measure", direction.alias("direction"), "value", *neighbours
    )


def find_flatlines(
    series: DataFrame, measures: Sequence[str], min_hours: int
) -> DataFrame:
    """Find runs of a constant value lasting at least `min_hours` consecutive hours (and never fewer than two)."""
    keys = [STATION, "measure", "value"]
    repeats = values_with_neighbours(series, measures, max_gap_hours=1).filter(
        F.col("value") == F.col("prev_value")
    )
    intervals = with_month(repeats).withColumns(
        {"first_hour": add_hours(TIME, -1), "last_hour": F.col(TIME)}
    )
    runs = merge_across_periods(merge_spells(intervals, [*keys, MONTH]), keys, MONTH)
    return runs.filter(F.col("n_hours") >= min_hours).drop("outage_hours")


def _apply_masks(df: DataFrame, previous_pm25: Column) -> DataFrame:
    """Apply all masks, recording the number of nulled values in `n_blanked` and the originals in struct `blanked`."""
    masks = {
        "_pm_rose": (rules.pm25_jump_rules("pm25", previous_pm25)["by_rise"], ["pm25"]),
        "_unbalanced": (~rules.is_ion_balanced(), SNA),
        "_oc_too_large": (rules.is_oc_share_too_high(), ["oc"]),
        "_metals_too_heavy": (rules.metals_exceed_mass(), METALS),
    }
    flags = {flag: condition for flag, (condition, _) in masks.items()}
    flag_by_col = {name: flag for flag, (_, names) in masks.items() for name in names}
    masked = F.struct(
        *[
            F.expr(f"if({flag}, {name}, NULL) AS {name}")
            for name, flag in flag_by_col.items()
        ]
    )
    n_masked = (F.col("_n_before") - count_non_null(MEASURES)).alias("n_blanked")
    return (
        df.withColumns({**flags, "_n_before": count_non_null(MEASURES)})
        .withColumns(
            {"blanked": masked}
            | {
                name: nullify_where(F.col(flag), name)
                for name, flag in flag_by_col.items()
            }
        )
        .select(*HOUR_KEY, MONTH, n_masked, *MEASURES, "blanked")
    )


def clean_series(series: DataFrame) -> DataFrame:
    """Return all 41 measures with every family's masks applied. Each mask is evaluated on the unmasked values."""
    return _apply_masks(with_adjacent(series, ["pm25"]), F.col("previous.pm25")).drop(
        "blanked"
    )


def clean_months(series: DataFrame) -> DataFrame:
    """Apply the `clean_series` masks to each month independently, keeping the removed values in `blanked`."""
    return _apply_masks(
        with_month(series),
        F.lag("pm25").over(Window.partitionBy(STATION, MONTH).orderBy(TIME)),
    )
