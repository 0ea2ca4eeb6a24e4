"""Distribution and completeness profiling. `values` arguments use the long format returned by `series.melt`."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import hours_in_month, month_key, parse_hour_key
from aerosol_qc.functions.rules import rule_result_counts
from aerosol_qc.functions.values import count_non_null, equal_width_bin, safe_divide
from aerosol_qc.operators.joins import join_small, with_group_stats
from aerosol_qc.operators.quantiles import exact_percentiles, percentile_names
from aerosol_qc.operators.series import melt, with_month
from aerosol_qc.session import materialize
from aerosol_qc.species import MEASURES, MONTH, STATION, TIME

WHISKER_IQR_FACTOR = 1.5
FENCE_TOLERANCE = 1e-9

# At this size, a KLL sketch has a normalized rank error below 0.0007 with 99% confidence.
SKETCH_SIZE = 4096


def describe(
    values: DataFrame, keys: Sequence[str], percents: Sequence[int] = (25, 50, 75)
) -> DataFrame:
    """Compute the count, mean, sample standard deviation, min, max and exact percentiles per group.

    Groups that contain only nulls are included in the output.
    """
    quantiles = percentile_names(percents)
    is_constant = (F.count("value") > 1) & (F.min("value") == F.max("value"))
    stats = materialize(
        values.groupBy(*keys).agg(
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.when(is_constant, 0.0).otherwise(F.stddev_samp("value")).alias("std"),
            F.min("value").alias("minimum"),
            F.max("value").alias("maximum"),
        )
    )
    percentiles = exact_percentiles(values, keys, "value", quantiles, sizes=stats).drop(
        "n"
    )
    summary = stats.join(percentiles, list(keys), "left")
    return summary.select(*keys, "n", "mean", "std", "minimum", *quantiles, "maximum")


def approx_percentiles(
    series: DataFrame, measures: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per measure and `period`: each month, plus 'all' from the merged monthly sketches."""
    quantiles = percentile_names(percents)
    sketch_exprs = ", ".join(
        f"'{m}', count(`{m}`), kll_sketch_agg_double(`{m}`, {SKETCH_SIZE})"
        for m in measures
    )
    merged_sketch = F.kll_merge_agg_double("sketch", SKETCH_SIZE)
    estimates = F.kll_sketch_get_quantile_double(
        merged_sketch, F.lit(list(quantiles.values()))
    )
    return (
        with_month(series)
        .groupBy(MONTH)
        .agg(F.expr(f"stack({len(measures)}, {sketch_exprs}) AS (measure, n, sketch)"))
        .filter(F.col("n") > 0)
        .withColumn("period", F.explode(F.array(MONTH, F.lit("all"))))
        .groupBy("measure", "period")
        .agg(F.sum("n").alias("n"), estimates.alias("estimates"))
        .select(
            "measure",
            "period",
            "n",
            *[F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def box_stats(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute box plot statistics: quartiles, whiskers (min and max within the IQR fences) and outlier counts."""
    quartiles = exact_percentiles(
        values, keys, "value", {"q1": 0.25, "median": 0.5, "q3": 0.75}
    )
    value = F.col("value")
    fence_offset = WHISKER_IQR_FACTOR * (F.col("q3") - F.col("q1"))
    is_low_outlier = value < F.col("q1") - fence_offset - FENCE_TOLERANCE
    is_high_outlier = value > F.col("q3") + fence_offset + FENCE_TOLERANCE
    inlier = F.when(~is_low_outlier & ~is_high_outlier, value)
    return (
        join_small(values, quartiles, keys)
        .groupBy(*quartiles.columns)
        .agg(
            F.min(inlier).alias("whisker_low"),
            F.max(inlier).alias("whisker_high"),
            F.count_if(is_low_outlier).alias("n_low"),
            F.count_if(is_high_outlier).alias("n_high"),
        )
    )


def with_bins(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str], num_bins: int
) -> DataFrame:
    """Add each column's per-group min and max (`_low`, `_high`) and equal-width bin index (`_bin`)."""
    min_exprs = {f"{name}_low": F.min(name) for name in columns}
    max_exprs = {f"{name}_high": F.max(name) for name in columns}
    bin_exprs = {
        f"{name}_bin": equal_width_bin(name, f"{name}_low", f"{name}_high", num_bins)
        for name in columns
    }
    return with_group_stats(rows, keys, **min_exprs, **max_exprs).withColumns(bin_exprs)


def histogram(values: DataFrame, keys: Sequence[str], num_bins: int) -> DataFrame:
    """Return the edges and counts of each group's non-empty equal-width bins."""
    low = F.col("value_low")
    span = F.col("value_high") - F.col("value_low")
    bin_index = F.col("value_bin")
    return (
        with_bins(values, keys, ["value"], num_bins)
        .groupBy(*keys, "value_bin", "value_low", "value_high")
        .agg(F.count("*").alias("n"))
        .select(
            *keys,
            bin_index.alias("bin"),
            (low + bin_index * span / num_bins).alias("bin_low"),
            (low + (bin_index + 1) * span / num_bins).alias("bin_high"),
            "n",
        )
    )


def completeness(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute null counts, non-null counts and the non-null fraction per group and column."""
    counts = rows.groupBy(*keys).agg(
        F.count("*").alias("n_rows"), *[F.count(name).alias(name) for name in columns]
    )
    return counts.unpivot(
        [*keys, "n_rows"], list(columns), "measure", "n_present"
    ).select(
        *keys,
        "measure",
        "n_rows",
        "n_present",
        (F.col("n_rows") - F.col("n_present")).alias("n_missing"),
        safe_divide("n_present", "n_rows").alias("present_share"),
    )


def missing_patterns(
    rows: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """For each ordered column pair, count the rows where the first is null, and those where only the first is null.

    Rows are aggregated by null pattern first, so only distinct patterns are exploded into column pairs.
    """
    not_null_flags = [F.col(name).isNotNull().alias(name) for name in columns]
    not_null_map = F.map_from_arrays(F.lit(list(columns)), F.array(*columns))
    hours_missing = F.when(~F.col("has_first"), F.col("count")).otherwise(0)
    return (
        rows.groupBy(*keys, *not_null_flags)
        .count()
        .select("*", F.explode(not_null_map).alias("missing_measure", "has_first"))
        .select("*", F.explode(not_null_map).alias("present_measure", "has_second"))
        .filter(F.col("missing_measure") != F.col("present_measure"))
        .groupBy(*keys, "missing_measure", "present_measure")
        .agg(
            F.sum(hours_missing).alias("n_missing"),
            F.sum(hours_missing * F.col("has_second").cast("int")).alias("n_fillable"),
        )
        .withColumn("fillable_share", safe_divide("n_fillable", "n_missing"))
    )


def rule_pass_rates(
    rows: DataFrame, keys: Sequence[str], rules: Mapping[str, Column]
) -> DataFrame:
    """Compute pass, fail and unknown counts and the pass rate per group and rule."""
    rule_counts = [
        F.struct(F.lit(name).alias("rule_name"), *rule_result_counts(f"_{name}"))
        for name in rules
    ]
    return (
        rows.withColumns({f"_{name}": predicate for name, predicate in rules.items()})
        .groupBy(*keys)
        .agg(F.array(*rule_counts).alias("tallies"))
        .select(*keys, F.inline("tallies"))
        .withColumn(
            "kept_share",
            safe_divide(
                "n_pass", F.col("n_pass") + F.col("n_fail") + F.col("n_unknown")
            ),
        )
    )


def monthly_capture(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Count measured, invalid and unrecorded hours per month, from each station's first month to its last."""
    monthly_counts = (
        with_month(series)
        .groupBy(STATION, MONTH)
        .agg(
            F.trunc(F.min(TIME).cast("date"), "month").alias("first_day"),
            F.count("*").alias("n_rows"),
            F.count_if(count_non_null(measures) > 0).alias("n_measured"),
        )
    )
    bounds = monthly_counts.groupBy(STATION).agg(
        F.min("first_day").alias("opened"), F.max("first_day").alias("closed")
    )
    month_span = (
        (F.year("closed") - F.year("opened")) * 12
        + F.month("closed")
        - F.month("opened")
    )
    month_start = F.add_months("opened", "age")
    calendar = bounds.withColumn(
        "age", F.explode(F.sequence(F.lit(0), month_span))
    ).select(
        STATION,
        month_key(month_start).alias(MONTH),
        hours_in_month(month_start).alias("n_hours"),
    )
    return (
        calendar.join(monthly_counts, [STATION, MONTH], "left")
        .fillna(0, ["n_rows", "n_measured"])
        .select(
            STATION,
            MONTH,
            "n_hours",
            "n_measured",
            (F.col("n_rows") - F.col("n_measured")).alias("n_blank"),
            (F.col("n_hours") - F.col("n_rows")).alias("n_absent"),
            safe_divide("n_measured", "n_hours").alias("capture"),
        )
    )


def cleaning_effect(cleaned: DataFrame) -> DataFrame:
    """Compute statistics before and after cleaning, and the data capture rate, per station, month and measure.

    `cleaned` is the output of `checks.clean_months`.
    """
    keys = [STATION, MONTH]
    masked_cols = cleaned.schema["blanked"].dataType.names
    valid_values = melt(cleaned, keys, MEASURES).withColumn("kept", F.col("value"))
    masked_values = melt(
        cleaned.filter(F.col("n_blanked") > 0).select(*keys, "blanked.*"),
        keys,
        masked_cols,
    )
    month_start = parse_hour_key(F.concat(MONTH, F.lit("0100")))
    return (
        valid_values.unionByName(masked_values, allowMissingColumns=True)
        .groupBy(*keys, "measure")
        .agg(
            F.count("value").alias("n_raw"),
            F.count("kept").alias("n_kept"),
            F.avg("value").alias("mean_raw"),
            F.max("value").alias("max_raw"),
            F.avg("kept").alias("mean_kept"),
            F.max("kept").alias("max_kept"),
            (F.count("kept") / hours_in_month(month_start)).alias("capture"),
        )
    )
