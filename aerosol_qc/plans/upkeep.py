"""Data maintenance jobs: month-end close and repair of corrupt station files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.operators import assembly, checks, profile, repair
from aerosol_qc.operators.series import with_month
from aerosol_qc.operators.stations import deduplicate_stations
from aerosol_qc.session import materialize, output_folder, estimate_partitions
from aerosol_qc.sources import station_files
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.merging import BUCKET, MergedTable, replace_months, with_bucket
from aerosol_qc.sources.sheets import read_station_list, archive_files
from aerosol_qc.sources.tables import (
    has_table,
    list_months_with_readings,
    read_catalog,
    read_readings,
    read_table,
    table_path,
)
from aerosol_qc.species import MONTH, STATION

__all__ = ["close_months", "repair_station_files"]


def close_months(
    spark: SparkSession,
    archive_dir: str,
    station_list: str | None = None,
    output_dir: str | None = None,
    months: Sequence[str] | None = None,
    lists_dir: str | None = None,
) -> DataFrame:
    """Assemble, clean and publish archived months, and report what cleaning changed at each station.

    `months` are in `yyyyMM` format and default to all archived months; a month with no data produces no rows. Only
    the selected months are read, and no rule crosses a month boundary, so they can be closed in any order. Each month
    overwrites its own partition of `closed_series` and `closing_report`. The station list and catalog tables are read
    from `lists_dir`, which defaults to `archive_dir`. `station_list` is an optional CSV file that overrides the
    station list table.
    """
    folder = output_folder(spark, output_dir)
    lists_dir = lists_dir or archive_dir
    stations = (
        read_station_list(spark, station_list)
        if station_list
        else read_table(spark, lists_dir, "station_list")
    )
    catalog = read_catalog(spark, lists_dir)
    months = list_months_with_readings(spark, archive_dir, months)
    raw = assembly.assemble_hourly(
        read_readings(spark, archive_dir, months), stations, catalog, months
    )
    n_hours = assembly.station_hour_grid(deduplicate_stations(stations), months).count()
    series = with_month(raw).repartition(
        estimate_partitions(spark, n_hours * len(raw.columns)), STATION, MONTH
    )
    published = replace_months(
        checks.clean_months(series), folder, "closed_series", months
    )
    return replace_months(
        profile.cleaning_effect(published), folder, "closing_report", months
    )


def _quarantine(malformed_lines: DataFrame, stations: DataFrame, folder: str) -> None:
    """Replace the given stations' rows in `quarantined_lines` with `malformed_lines`."""
    lines = with_bucket(malformed_lines)
    repaired = stations.select(F.col(STATION).alias("repaired"))

    def replace_station_rows(existing: DataFrame) -> DataFrame:
        return existing.join(
            repaired, F.col(STATION).eqNullSafe(F.col("repaired")), "left_anti"
        ).unionByName(lines)

    table = MergedTable(
        lines.sparkSession,
        table_path(folder, "quarantined_lines"),
        lines.schema,
        [BUCKET],
    )
    table.revise(
        with_bucket(stations).select(BUCKET).distinct().collect(), replace_station_rows
    )


def repair_station_files(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite corrupt station files as one clean `<code>.txt` per station, and report line counts by outcome.

    Accepts the same source as `load_station_series` and does not modify it. Valid lines are deduplicated by station
    and hour and written to `repaired_files`; lines that are too short or have an invalid timestamp are written to
    `quarantined_lines`. A rerun overwrites both outputs only for the stations it processes. If a station no longer
    has any valid lines, its previous file is archived. The hour range and value count in the result are read back
    from the written files.
    """
    folder = output_folder(spark, output_dir)
    path = f"{folder}/repaired_files"
    if not has_table(spark, source_dir, "station_series") and Folder(
        spark, source_dir
    ).encloses(Folder(spark, path)):
        raise ValueError(
            f"the repaired files would lie among the damaged ones in {source_dir}"
        )
    validated = repair.validate_lines(
        station_files.read_station_lines(spark, source_dir)
    )
    counts = materialize(repair.count_outcomes(validated)).withColumn(
        "file_name", station_files.file_name()
    )
    has_file = F.col("n_kept") > 0

    _quarantine(repair.get_malformed_lines(validated), counts, folder)
    station_files.write_files_by_code(repair.deduplicate_valid_lines(validated), path)
    archive_files(counts.filter(~has_file).select("file_name"), path)

    report = counts.withColumn("file_name", F.when(has_file, F.col("file_name")))
    return (
        report.join(station_files.describe_files(spark, path), "file_name", "left")
        .fillna({"n_values": 0})
        .select(
            STATION,
            "file_name",
            "n_bad_time",
            "n_short",
            "n_repeat",
            "n_kept",
            "first_hour",
            "last_hour",
            "n_values",
        )
    )
