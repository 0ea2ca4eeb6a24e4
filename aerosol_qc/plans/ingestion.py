"""The main ingestion pipeline: raw readings -> hour files -> station files -> hourly series."""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import parse_hour_text
from aerosol_qc.functions.rules import is_ion_balanced, rule_result_counts
from aerosol_qc.functions.values import positive_or_null
from aerosol_qc.operators import assembly
from aerosol_qc.operators.joins import Lookup
from aerosol_qc.operators.series import invalid_lines, series_from_lines, with_month
from aerosol_qc.operators.stations import (
    deduplicate_stations,
    build_station_lookup,
    stations_from_readings,
)
from aerosol_qc.session import materialize, output_folder, estimate_partitions
from aerosol_qc.sources import hour_files, station_files
from aerosol_qc.sources.merging import MergedTable
from aerosol_qc.sources.progress import run_steps
from aerosol_qc.sources.sheets import read_station_list
from aerosol_qc.sources.tables import (
    SCHEMAS,
    has_table,
    list_months_with_readings,
    read_catalog,
    read_months,
    read_readings,
    read_table,
    table_path,
    overwrite_month_partitions,
    write_table,
)
from aerosol_qc.species import (
    FAMILY_LABELS,
    HOUR_KEY,
    MEASURES,
    MONTH,
    STATION,
    TIME,
    Catalog,
)

__all__ = [
    "assemble_hour_files",
    "regroup_station_files",
    "load_station_series",
    "hour_files_to_series",
    "readings_to_series",
    "merge_family_feeds",
    "readings_to_balance_report",
    "hour_file_header_audit",
]


def load_hour_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `hour_files` table in `source_dir`, falling back to the raw files in that directory."""
    if has_table(spark, source_dir, "hour_files"):
        return read_table(spark, source_dir, "hour_files")
    return hour_files.read_hour_files(spark, source_dir)


def _resolve_stations(
    readings: DataFrame, data_dir: str, station_list: str | None
) -> DataFrame:
    spark = readings.sparkSession
    if station_list is None:
        return read_table(spark, data_dir, "station_list")
    if station_list == "reporting":
        return materialize(stations_from_readings(readings))
    return read_station_list(spark, station_list)


def assemble_hour_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    station_list: str | None = None,
    method_scope: str = "network",
    merge: str = "max",
) -> DataFrame:
    """Pivot raw readings into one wide file per hour covering every listed station, and return the file contents.

    `months` are `yyyyMM` and default to all months with readings. `station_list` is a CSV path that overrides the
    table in `data_dir`, or 'reporting' for all stations found in those months. A single pass over their readings
    writes the `hours_to_file` staging table; the months are then exported to `hour_files/yyyyMM` in parallel. An
    interrupted run resumes with its unfinished months.
    """
    folder = output_folder(spark, output_dir)
    catalog = read_catalog(spark, data_dir)
    readings = read_readings(spark, data_dir, months)
    months = (
        list_months_with_readings(spark, data_dir)
        if months is None
        else sorted(set(months))
    )

    def assemble_hours() -> None:
        stations = _resolve_stations(readings, data_dir, station_list)
        hourly = assembly.assemble_hourly(
            readings, stations, catalog, months, method_scope, merge
        )
        write_table(with_month(hourly), folder, "hours_to_file", split_by=MONTH)

    def write_month(month: str) -> None:
        hourly = read_months(
            spark, folder, "hours_to_file", SCHEMAS["hourly_series"], [month]
        )
        hour_files.write_hour_files(hourly, catalog, f"{folder}/hour_files", month)

    stages = [
        {"assemble": assemble_hours},
        {month: partial(write_month, month) for month in months},
    ]
    run_steps(
        spark,
        folder,
        "assemble_hour_files",
        stages,
        settings=[data_dir, station_list, method_scope, merge],
    )
    return hour_files.read_complete_hour_files(
        spark, [f"{folder}/hour_files/{month}" for month in months]
    )


def regroup_station_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    header: bool = False,
    yearly: bool = False,
) -> DataFrame:
    """Regroup hour files into one time-ordered file per station, and return the file contents.

    `start` and `end` are optional inclusive bounds on the hour. `yearly` writes a separate file for each year.
    """
    catalog = read_catalog(spark, source_dir)
    rows = hour_files.parse_hour_files(
        load_hour_files(spark, source_dir), catalog, start, end
    )
    path = station_files.write_station_files(
        rows, catalog, output_folder(spark, output_dir), header, yearly
    )
    written = station_files.replace_sentinels_with_null(
        station_files.read_station_files(spark, path, header)
    )
    return written.select(
        STATION, parse_hour_text("time_text").alias(TIME), *hour_files.NUMERIC_COLUMNS
    )


def load_station_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate station files and load them into `hourly_series`, the typed table used by downstream analyses.

    `source_dir` contains either headerless station files or a `station_series` table of their lines. Lines without
    a valid timestamp are quarantined in `rejected_lines` for review.
    """
    folder = output_folder(spark, output_dir)
    lines = station_files.read_station_lines(spark, source_dir)
    write_table(invalid_lines(lines), folder, "rejected_lines")
    return overwrite_month_partitions(series_from_lines(lines), folder, "hourly_series")


def _upsert_series(hours: DataFrame, folder: str) -> DataFrame:
    """Upsert rows into `hourly_series`, keyed by station and hour, and return the updated table."""
    hours = with_month(hours).selectExpr(*HOUR_KEY, MONTH, *hour_files.NUMERIC_COLUMNS)
    table = MergedTable(
        hours.sparkSession, table_path(folder, "hourly_series"), hours.schema, [MONTH]
    )
    table.merge(
        materialize(hours),
        lambda stored, new: stored.join(new, list(HOUR_KEY), "left_anti").unionByName(
            new
        ),
    )
    return table.read()


def hour_files_to_series(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert an archive of hour files into `hourly_series` for analysis, preserving all other existing rows."""
    rows = hour_files.parse_hour_files(
        load_hour_files(spark, source_dir), read_catalog(spark, source_dir)
    )
    series = rows.withColumns({name: positive_or_null(name) for name in MEASURES})
    return _upsert_series(series, output_folder(spark, output_dir))


def readings_to_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    method_scope: str = "station",
) -> DataFrame:
    """Upsert raw readings directly into `hourly_series`, for networks too large for intermediate text files.

    Only hours with an accepted reading produce a row, and by default the best carbon method is selected per station.
    All other existing rows are preserved.
    """
    stations = read_table(spark, data_dir, "station_list")
    catalog = read_catalog(spark, data_dir)
    accepted = assembly.accepted_readings(
        read_readings(spark, data_dir, months), build_station_lookup(stations), catalog
    )
    measures = assembly.conform_measures(
        assembly.hourly_measures(accepted, catalog, method_scope)
    )
    with_coordinates = Lookup(deduplicate_stations(stations), [STATION]).join(measures)
    return _upsert_series(with_coordinates, output_folder(spark, output_dir))


def merge_family_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_dirs: Sequence[str] = (),
    months: Sequence[str] | None = None,
    method_scope: str = "network",
) -> DataFrame:
    """Merge the particle mass, ion, carbon and metal feeds into one row per station and hour present in any feed.

    Each `feed_dirs` entry is `FAMILY=FOLDER` and overrides `data_dir` for that family's readings. Rows record their
    source feeds. Overwrites the affected month partitions of `merged_feeds` and returns the full table.
    """
    folders = dict.fromkeys(FAMILY_LABELS, data_dir) | dict(
        entry.split("=", 1) for entry in feed_dirs
    )
    stations = build_station_lookup(read_table(spark, data_dir, "station_list"))
    catalog = read_catalog(spark, data_dir)

    def read_feed(family: Catalog, folder: str) -> DataFrame:
        accepted = assembly.accepted_readings(
            read_readings(spark, folder, months), stations, family
        )
        return assembly.hourly_measures(accepted, family, method_scope)

    families = {name: catalog.family(name) for name in folders}
    feeds = {
        name: read_feed(family, folders[name])
        for name, family in families.items()
        if family.parameters
    }
    merged = with_month(assembly.merge_feeds(feeds))
    return overwrite_month_partitions(
        merged, output_folder(spark, output_dir), "merged_feeds"
    ).drop(MONTH)


def readings_to_balance_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a monthly ion balance report from raw readings, counting hours that pass, fail or cannot be checked.

    Runs three stages that each write a table: `assembled_hours`, `assembled_series` sorted by station and time,
    and `balance_report`. An interrupted run skips its completed stages on restart.
    """
    folder = output_folder(spark, output_dir)

    def read_stage_output(name: str) -> DataFrame:
        return spark.read.schema(SCHEMAS["hourly_series"]).parquet(
            table_path(folder, name)
        )

    def assemble_hours() -> None:
        readings = read_readings(spark, data_dir)
        stations = read_table(spark, data_dir, "station_list")
        catalog = read_catalog(spark, data_dir)
        months = list_months_with_readings(spark, data_dir)
        hourly = assembly.assemble_hourly(readings, stations, catalog, months)
        write_table(with_month(hourly), folder, "assembled_hours", split_by=MONTH)

    def repartition_series() -> None:
        hourly = read_stage_output("assembled_hours")
        num_partitions = estimate_partitions(
            spark, hourly.count() * len(hourly.columns)
        )
        series = hourly.repartition(
            num_partitions, STATION, MONTH
        ).sortWithinPartitions(MONTH, *HOUR_KEY)
        write_table(series, folder, "assembled_series", split_by=MONTH)

    def write_balance_report() -> None:
        aggs = F.count("*").alias("n_hours"), *rule_result_counts(is_ion_balanced())
        write_table(
            read_stage_output("assembled_series").groupBy(STATION, MONTH).agg(*aggs),
            folder,
            "balance_report",
        )

    stages = [
        {"assemble": assemble_hours},
        {"regroup": repartition_series},
        {"check": write_balance_report},
    ]
    run_steps(spark, folder, "readings_to_balance_report", stages, settings=[data_dir])
    return spark.read.parquet(table_path(folder, "balance_report"))


def hour_file_header_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect hour files with schema drift, where reading by position would assign values to the wrong species."""
    return hour_files.audit_headers(
        load_hour_files(spark, source_dir), read_catalog(spark, source_dir)
    )
