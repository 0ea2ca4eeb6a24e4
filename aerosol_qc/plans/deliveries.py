"""Incremental upserts of newly delivered readings and hour files into existing tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import month_key
from aerosol_qc.functions.values import positive_or_null
from aerosol_qc.operators.assembly import (
    accepted_readings,
    choose_own_methods,
    parameter_values,
)
from aerosol_qc.operators.series import with_month
from aerosol_qc.operators.stations import build_station_lookup
from aerosol_qc.plans.ingestion import load_hour_files
from aerosol_qc.session import materialize, output_folder, scratch_folder
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.hour_files import parse_hour_files
from aerosol_qc.sources.merging import BUCKET, MergedTable, with_bucket
from aerosol_qc.sources.tables import (
    read_catalog,
    read_series,
    read_table,
    table_path,
    write_table,
)
from aerosol_qc.species import COORDINATES, HOUR_KEY, MEASURES, MONTH

__all__ = ["upsert_late_readings", "merge_hours_into_series"]


def upsert_late_readings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert readings, including late-arriving ones, into a wide station-hour table in one batch per arrival month.

    The `station_hours` table keeps the maximum value of every parameter, including each carbon method. The merge
    is therefore idempotent and independent of delivery order, and a better method still takes precedence if it
    arrives late. Subsequent runs list the files in `readings` and read only new or modified ones.
    """
    catalog = read_catalog(spark, data_dir)
    stations = build_station_lookup(read_table(spark, data_dir, "station_list"))
    path = table_path(output_folder(spark, output_dir), "station_hours")
    marker_folder = Folder(spark, f"{path}/_files")
    input_folder = Folder(spark, data_dir)
    source = read_table(spark, data_dir, "readings")
    processed = set(marker_folder.names())
    new_files = {
        version: uri
        for uri in source.inputFiles()
        if (version := input_folder.version(uri)) not in processed
    }
    readings = spark.read.schema(source.schema).parquet(
        *map(unquote, new_files.values())
    )
    agg_exprs = [
        *parameter_values(catalog),
        F.max("received_at").alias("last_received"),
    ]
    arrival_month = month_key("received_at").alias("arrival")
    updates = (
        accepted_readings(readings, stations, catalog)
        .groupBy(arrival_month, *HOUR_KEY)
        .agg(*agg_exprs)
    )
    updates = with_bucket(with_month(updates))
    table = MergedTable(spark, path, updates.drop("arrival").schema, [MONTH, BUCKET])
    if new_files:
        scratch = Folder(spark, scratch_folder(spark))
        staged = write_table(updates, scratch.path, "split", split_by="arrival")
        for month, delivery_id in _delivery_ids_by_month(staged).items():
            if not table.holds(delivery_id):
                table.merge(
                    staged.filter(F.col("arrival") == month).drop("arrival"),
                    _merge_by_max,
                    delivery_id,
                )
        scratch.remove("split.parquet")
    for version in new_files:
        marker_folder.mark(version)
    return choose_own_methods(table.read(), catalog, keep=["last_received"])


def _delivery_ids_by_month(deliveries: DataFrame) -> dict[str, str]:
    """Map each arrival month, in ascending order, to a deterministic ID based on a checksum of its rows."""
    checksums = deliveries.groupBy("arrival").agg(
        F.hex(F.bit_xor(F.xxhash64(F.to_json(F.struct("*")))))
    )
    return {
        month: f"{month}-{checksum}" for month, checksum in sorted(checksums.collect())
    }


def _merge_by_max(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    keys = [*HOUR_KEY, MONTH, BUCKET]
    max_exprs = [
        F.expr(f"max(`{name}`) AS `{name}`")
        for name in stored.columns
        if name not in keys
    ]
    return stored.unionByName(delivered).groupBy(*keys).agg(*max_exprs)


def merge_hours_into_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    delivery_dir: str | None = None,
) -> DataFrame:
    """Upsert delivered hour files into the stored series, keyed by station and hour.

    The first run in an output directory initializes `merged_series` from the series; every run then merges the hour
    files in `delivery_dir` (default: `data_dir`). `origin` is 'kept' or 'replaced' for rows in the initial load and
    'added' for rows inserted by a delivery, so replaying a delivery is idempotent.
    """
    series = with_bucket(
        read_series(spark, data_dir, COORDINATES + MEASURES)
    ).withColumn("origin", F.lit("kept"))
    path = table_path(output_folder(spark, output_dir), "merged_series")
    table = MergedTable(spark, path, series.schema, [MONTH, BUCKET])
    table.load_once(series)
    updates = parse_hour_files(
        load_hour_files(spark, delivery_dir or data_dir), read_catalog(spark, data_dir)
    )
    updates = updates.withColumns(
        {name: positive_or_null(name) for name in MEASURES}
    ).drop("file_path")
    table.merge(materialize(with_bucket(with_month(updates))), _upsert_hours)
    return table.read().select(*HOUR_KEY, "origin", *COORDINATES, *MEASURES)


def _upsert_hours(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    initial_keys = stored.filter(F.col("origin") != "added").select(
        *HOUR_KEY, F.lit("replaced").alias("origin")
    )
    upserts = delivered.join(initial_keys, list(HOUR_KEY), "left").fillna(
        {"origin": "added"}
    )
    return stored.join(delivered, list(HOUR_KEY), "left_anti").unionByName(upserts)
