"""Pollution episodes: maximal runs of consecutive days on which a station's mean PM2.5 exceeds a threshold.

Hourly rows are pre-aggregated within the existing station-month partitioning. Only the aggregates are shuffled across
months, so neither a long series nor a long episode ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.functions.values import safe_divide
from aerosol_qc.operators.joins import join_small
from aerosol_qc.session import materialize
from aerosol_qc.species import MONTH, STATION, TIME

# Round daily means so that floating-point summation order cannot push them over the threshold.
DAY_MEAN_DECIMALS = 6

RUN_KEY = [STATION, MONTH, "run"]
EPISODE_KEY = [STATION, "first_day", "last_day"]


def _sums_by_run(
    series: DataFrame, measures: Sequence[str], threshold: float
) -> DataFrame:
    """Count and sum each measure per `run` of polluted days within a month. All other days have a null `run`."""
    sums = ", ".join(
        f"struct('{name}' AS measure, count({name}) AS n, sum({name}) AS total)"
        for name in measures
    )
    daily_df = series.groupBy(
        STATION, MONTH, F.col(TIME).cast("date").alias("day")
    ).agg(
        (F.round(F.avg("pm25"), DAY_MEAN_DECIMALS) > threshold).alias("polluted"),
        F.expr(f"array({sums})").alias("sums"),
    )
    row_number = F.row_number().over(
        Window.partitionBy(STATION, MONTH, "polluted").orderBy("day")
    )
    return (
        daily_df.withColumn(
            "run", F.when(F.col("polluted"), F.dayofmonth("day") - row_number)
        )
        .select(*RUN_KEY, "day", F.inline("sums"))
        .filter(F.col("n") > 0)
        .groupBy(*RUN_KEY, "measure")
        .agg(
            F.sum("n").alias("n"),
            F.sum("total").alias("total"),
            F.min("day").alias("from"),
            F.max("day").alias("to"),
        )
    )


def _map_runs_to_episodes(sums: DataFrame) -> DataFrame:
    """Map each run to its episode. Every polluted day has PM2.5 data, so the PM2.5 rows give the run's date range."""
    runs = sums.filter(F.col("run").isNotNull() & (F.col("measure") == "pm25"))
    window = Window.partitionBy(STATION).orderBy("from")
    is_contiguous = F.datediff("from", F.lag("to").over(window)).eqNullSafe(1)
    with_start = runs.withColumn(
        "first_day", F.max(F.when(~is_contiguous, F.col("from"))).over(window)
    )
    return with_start.select(
        *RUN_KEY,
        "first_day",
        F.max("to").over(Window.partitionBy(STATION, "first_day")).alias("last_day"),
    )


def episode_enrichment(
    series: DataFrame, measures: Sequence[str], threshold: float
) -> DataFrame:
    """Compute the enrichment of each measure observed in each episode. `measures` must include PM2.5.

    `factor` is the episode `mean` divided by `usual_mean`, the station's baseline outside all episodes. `enrichment` is
    `factor` divided by the PM2.5 factor. Both are null if the baseline is missing. A day without PM2.5 ends an episode.
    """
    sums = materialize(_sums_by_run(series, measures, threshold))
    mean = F.sum("total") / F.sum("n")
    baseline = (
        sums.filter(F.col("run").isNull())
        .groupBy(STATION, "measure")
        .agg(mean.alias("usual_mean"))
    )
    episode_sums = sums.join(_map_runs_to_episodes(sums), RUN_KEY)
    means = episode_sums.groupBy(*EPISODE_KEY, "measure").agg(
        F.sum("n").alias("n"), mean.alias("mean")
    )
    factors = join_small(means, baseline, [STATION, "measure"]).withColumn(
        "factor", safe_divide("mean", "usual_mean")
    )
    pm25_factor = F.max(F.when(F.col("measure") == "pm25", F.col("factor"))).over(
        Window.partitionBy(*EPISODE_KEY)
    )
    enrichment = safe_divide("factor", pm25_factor).alias("enrichment")
    return factors.select(
        *EPISODE_KEY, "measure", "n", "mean", "usual_mean", "factor", enrichment
    )
