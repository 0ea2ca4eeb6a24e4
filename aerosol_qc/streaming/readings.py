"""Streaming jobs over incoming readings. The station list and the catalog are read from the data directory."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.chemistry import sna_balance
from aerosol_qc.functions.hours import add_hours
from aerosol_qc.functions.rules import is_ion_balanced, pm25_jump_rules
from aerosol_qc.functions.values import positive_or_null, translate
from aerosol_qc.operators.assembly import accepted_readings
from aerosol_qc.operators.groups import Transform
from aerosol_qc.operators.series import filter_complete_rows
from aerosol_qc.operators.spells import merge_across_periods, merge_spells
from aerosol_qc.operators.stations import build_station_lookup
from aerosol_qc.sources.tables import read_catalog, read_table
from aerosol_qc.species import HOUR_KEY, SNA, STATION, TIME, Catalog
from aerosol_qc.streaming.view import (
    PARTITION_COLUMNS,
    PERIOD,
    FileStreamSource,
    MaterializedView,
    reduce_by,
)

__all__ = [
    "follow_hourly_values",
    "follow_station_activity",
    "follow_pm_jump_alerts",
    "follow_ion_balance",
    "follow_service_spells",
]

LATENESS_THRESHOLD = timedelta(hours=24)


def _build_acceptance_filter(
    spark: SparkSession, data_dir: str, catalog: Catalog
) -> Transform:
    stations = build_station_lookup(read_table(spark, data_dir, "station_list"))
    return lambda readings: accepted_readings(readings, stations, catalog)


def _lookup_catalog_field(catalog: Catalog, field: str) -> Column:
    value_by_id = {
        parameter.parameterid: getattr(parameter, field)
        for parameter in catalog.parameters
    }
    return translate("parameterid", value_by_id).alias(field)


def follow_hourly_values(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally maintain `hourly_values`, with one value per station, hour and parameter.

    Most values come from a single reading, so batches skip pre-aggregation and are aggregated with the stored rows.
    """
    catalog = read_catalog(spark, data_dir)
    filter_accepted = _build_acceptance_filter(spark, data_dir, catalog)
    keys = [*HOUR_KEY, "parameterid"]

    def summarise(readings: DataFrame) -> DataFrame:
        value = positive_or_null("value").alias("value")
        count = F.lit(1).cast("bigint").alias("n_readings")
        return filter_accepted(readings).select(*keys, value, count)

    def combine(df: DataFrame) -> DataFrame:
        aggregated_df = reduce_by(df, keys, {"value": "max", "n_readings": "sum"})
        return aggregated_df.select(
            *keys,
            _lookup_catalog_field(catalog, "measure"),
            "value",
            "n_readings",
            *PARTITION_COLUMNS
        )

    view = MaterializedView("hourly_values", "readings", TIME, summarise, combine)
    return view.follow(spark, feed, output_dir)


def follow_station_activity(
    spark: SparkSession, feed: FileStreamSource, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily counts of total, approved and late readings per station in `daily_activity`."""

    def summarise(readings: DataFrame) -> DataFrame:
        return readings.groupBy(
            STATION, F.col("lst").cast("date").alias("obs_date")
        ).agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.count_if(F.col("qccode") == 0).alias("n_approved"),
            F.count_if(
                F.col("received_at") > F.col("lst") + F.lit(LATENESS_THRESHOLD)
            ).alias("n_late"),
            F.max("lst").alias("last_lst"),
        )

    def combine(df: DataFrame) -> DataFrame:
        sums = dict.fromkeys(["n_rows", "n_values", "n_approved", "n_late"], "sum")
        return reduce_by(df, [STATION, "obs_date"], sums | {"last_lst": "max"})

    view = MaterializedView(
        "daily_activity", "readings", "obs_date", summarise, combine
    )
    return view.follow(spark, feed, output_dir)


def follow_pm_jump_alerts(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Raise alerts on hour-over-hour PM2.5 jumps, and update or retract them when late readings arrive.

    Each reading contributes to `pm25` for its own hour and to `prev_pm25` for the next, so every row of `pm_jumps`
    contains all inputs for its two flags. The alerts are the rows in which either flag is set.
    """
    filter_accepted = _build_acceptance_filter(
        spark, data_dir, read_catalog(spark, data_dir).only("pm25")
    )

    def summarise(readings: DataFrame) -> DataFrame:
        offset = F.col("hours_ahead")
        value = F.col("value")
        return (
            filter_accepted(readings)
            .filter(value > 0)
            .withColumn("hours_ahead", F.explode(F.lit([0, 1])))
            .groupBy(STATION, add_hours(TIME, offset).alias(TIME))
            .agg(
                F.max(F.when(offset == 0, value)).alias("pm25"),
                F.max(F.when(offset == 1, value)).alias("prev_pm25"),
            )
        )

    def combine(df: DataFrame) -> DataFrame:
        hourly_max_df = reduce_by(df, HOUR_KEY, {"pm25": "max", "prev_pm25": "max"})
        return hourly_max_df.withColumns(pm25_jump_rules("pm25", "prev_pm25"))

    hourly_df = MaterializedView(
        "pm_jumps", "readings", TIME, summarise, combine
    ).follow(spark, feed, output_dir)
    return hourly_df.filter(F.col("by_rise") | F.col("by_change"))


def follow_ion_balance(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Validate each hour's ion balance in `ion_balance` once sulfate, nitrate and ammonium have all arrived."""
    catalog = read_catalog(spark, data_dir).only(*SNA)
    filter_accepted = _build_acceptance_filter(spark, data_dir, catalog)

    def summarise(readings: DataFrame) -> DataFrame:
        max_exprs = [
            F.max(
                F.when(
                    F.col("parameterid").isin(catalog.only(ion).ids),
                    positive_or_null("value"),
                )
            )
            for ion in SNA
        ]
        return (
            filter_accepted(readings)
            .groupBy(*HOUR_KEY)
            .agg(*[expr.alias(ion) for ion, expr in zip(SNA, max_exprs)])
        )

    def combine(df: DataFrame) -> DataFrame:
        hourly_max_df = reduce_by(df, HOUR_KEY, dict.fromkeys(SNA, "max"))
        return hourly_max_df.withColumns(
            {"balance": sna_balance(), "balance_ok": is_ion_balanced()}
        )

    hourly_df = MaterializedView(
        "ion_balance", "readings", TIME, summarise, combine
    ).follow(spark, feed, output_dir)
    return filter_complete_rows(hourly_df, SNA)


def follow_service_spells(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Track continuous reporting intervals (spells) and the outages between them, per station and instrument family.

    `service_spells` is updated after every batch. Its state table splits intervals at period boundaries, so a late
    reading only updates the state for its own period.
    """
    catalog = read_catalog(spark, data_dir)
    filter_accepted = _build_acceptance_filter(spark, data_dir, catalog)
    keys = [STATION, "family"]

    def summarise(readings: DataFrame) -> DataFrame:
        hourly_df = filter_accepted(readings).select(
            STATION,
            _lookup_catalog_field(catalog, "family"),
            F.col(TIME).alias("first_hour"),
        )
        return hourly_df.distinct().withColumn("last_hour", F.col("first_hour"))

    def combine(df: DataFrame) -> DataFrame:
        return merge_spells(df, [*keys, *PARTITION_COLUMNS])

    def publish(state_df: DataFrame) -> DataFrame:
        return merge_across_periods(state_df, keys, PERIOD)

    view = MaterializedView(
        "service_spells",
        "readings",
        "first_hour",
        summarise,
        combine,
        publish,
        across_times=True,
    )
    return view.follow(spark, feed, output_dir)
