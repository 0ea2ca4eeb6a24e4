"""Schemas, readers and writers for the Parquet tables in a data directory, each stored as `NAME.parquet`."""

import operator
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosol_qc.functions.chemistry import QUANTITIES, derived_quantities
from aerosol_qc.functions.hours import (
    in_time_range,
    month_key,
    month_bounds,
    months_in_range,
)
from aerosol_qc.operators.series import filter_complete_rows, series_from_lines
from aerosol_qc.session import apply_runtime_settings, materialize, estimate_partitions
from aerosol_qc.sources.folders import Folder
from aerosol_qc.species import (
    COORDINATES,
    HOUR_KEY,
    MEASURES,
    MONTH,
    STATION,
    Catalog,
    Parameter,
    standard_catalog,
)

_NUMERIC_FIELDS = ", ".join(f"{name} double" for name in COORDINATES + MEASURES)
_READINGS_SCHEMA = "lst timestamp_ntz, stationcode string, parameterid bigint, value double, qccode bigint, received_at timestamp_ntz"

ARCHIVE_TABLE = "monthly_readings"
SCHEMAS = {
    "readings": _READINGS_SCHEMA,
    ARCHIVE_TABLE: f"{_READINGS_SCHEMA}, {MONTH} string",
    "hour_files": "file_path string, content string",
    "station_series": f"time_text string, stationcode bigint, {_NUMERIC_FIELDS}",
    "hourly_series": f"stationcode bigint, obs_time timestamp_ntz, {_NUMERIC_FIELDS}, month_key string",
    "station_list": "stationcode bigint, longitude double, latitude double",
    "site_register": "stationcode string, statecode string, name string",
    "site_sheet": "unique_code string, position_name string",
    "species_catalog": (
        "parameterid bigint, family string, measure string, file_label string, method_name string, method_rank int"
    ),
    "parameter_names": "parameterid bigint, name string",
    "qc_codes": "qccode bigint, name string",
}

MAX_CATALOG_ROWS = 1000

MAX_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
MAX_MONTH_WRITERS = 24


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def has_table(spark: SparkSession, folder: str, name: str) -> bool:
    return Folder(spark, table_path(folder, name)).exists()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with the schema declared for it in `SCHEMAS`."""
    apply_runtime_settings(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Raise if a declared column is missing from a table or has the wrong type; a plain read would yield nulls."""
    actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in StructType.fromDDL(SCHEMAS[name])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"{name} does not match its schema: {'; '.join(mismatches)}")


def read_catalog(spark: SparkSession, data_dir: str) -> Catalog:
    """Read the species catalog, falling back to the standard catalog if the table does not exist."""
    if not has_table(spark, data_dir, "species_catalog"):
        return standard_catalog()
    rows = (
        read_table(spark, data_dir, "species_catalog")
        .select(*Parameter._fields)
        .take(MAX_CATALOG_ROWS + 1)
    )
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(
            f"a species catalog may hold at most {MAX_CATALOG_ROWS} parameters"
        )
    return Catalog(tuple(sorted(Parameter(*row) for row in rows)))


def read_series(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = MEASURES,
    required: Sequence[str] = (),
    reread: bool = False,
) -> DataFrame:
    """Read the given columns of the hourly series, keeping only rows that have all `required` measures.

    Scans the `hourly_series` table if it exists. Otherwise derives the series from the raw lines in
    `station_series`; set `reread` to materialize that result for reuse across several Spark jobs.
    """
    if has_table(spark, data_dir, "hourly_series"):
        return filter_complete_rows(
            read_table(spark, data_dir, "hourly_series"), required
        ).select(*HOUR_KEY, MONTH, *columns)
    series = series_from_lines(
        read_table(spark, data_dir, "station_series"), columns, required
    )
    return materialize(series) if reread else series


def read_station_months(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = MEASURES
) -> DataFrame:
    """Read the hourly series partitioned by station and month, for window functions over many columns.

    The partition count scales with the data size. Each row is counted three times because it will also carry the
    values of the previous and next rows.
    """
    has_hourly_series = has_table(spark, data_dir, "hourly_series")
    rows = read_table(
        spark, data_dir, "hourly_series" if has_hourly_series else "station_series"
    )
    output_columns = [*HOUR_KEY, MONTH, *columns]
    num_partitions = estimate_partitions(spark, 3 * rows.count() * len(output_columns))
    if has_hourly_series:
        return rows.select(*output_columns).repartition(num_partitions, STATION, MONTH)
    return series_from_lines(rows, columns, tasks=num_partitions)


def read_complete(
    spark: SparkSession, data_dir: str, measures: Sequence[str], reread: bool = False
) -> DataFrame:
    """Read the hourly rows in which all of the given measures are present."""
    return read_series(spark, data_dir, measures, required=measures, reread=reread)


def read_variables(
    spark: SparkSession, data_dir: str, names: Sequence[str]
) -> DataFrame:
    """Return the hourly series of the given measures and derived quantities, reading only the measures needed."""
    if unknown := set(names) - {*MEASURES, *QUANTITIES}:
        raise ValueError(
            f"{', '.join(sorted(unknown))}: neither a measure nor one of {', '.join(QUANTITIES)}"
        )
    derived_names = [name for name in names if name in QUANTITIES]
    required_columns = {
        *names,
        *[measure for name in derived_names for measure in QUANTITIES[name].measures],
    }
    series = read_series(
        spark,
        data_dir,
        [measure for measure in MEASURES if measure in required_columns],
    )
    return series.withColumns(derived_quantities(*derived_names)).selectExpr(
        *HOUR_KEY, MONTH, *names
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty."""
    return spark.sql(
        f"SELECT inline(CAST(array() AS array<{schema.simpleString()}>)) LIMIT 0"
    )


def read_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: Sequence[str]
) -> DataFrame:
    """Read the given partitions, skipping missing ones. Unlike a filter, this avoids listing other partitions."""
    table_dir = Folder(spark, path)
    partition_paths = [
        f"{path}/{partition}" for partition in partitions if table_dir.exists(partition)
    ]
    if not partition_paths:
        return empty_dataframe(spark, schema)
    return (
        spark.read.schema(schema)
        .option("basePath", path)
        .parquet(*partition_paths)
        .selectExpr(*schema.names)
    )


def read_months(
    spark: SparkSession, folder: str, name: str, schema: str, months: Sequence[str]
) -> DataFrame:
    """Read the given months of a table partitioned by month."""
    partitions = [f"{MONTH}={month}" for month in sorted(set(months))]
    return read_partitions(
        spark, table_path(folder, name), StructType.fromDDL(schema), partitions
    )


def _read_with_schema_of(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Read a table with the schema of the DataFrame it was written from, which works even if the table is empty."""
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(table_path(folder, name))
        .selectExpr(*rows.columns)
    )


def overwrite_writer(rows: DataFrame) -> DataFrameWriter:
    """Return a writer that overwrites its entire target, regardless of the session's partition overwrite mode."""
    return rows.write.mode("overwrite").option("partitionOverwriteMode", "static")


def write_table(
    rows: DataFrame, folder: str, name: str, split_by: str | None = None
) -> DataFrame:
    """Overwrite an entire table and return its new contents."""
    overwrite_writer(rows).parquet(table_path(folder, name), partitionBy=split_by)
    return _read_with_schema_of(rows, folder, name)


def overwrite_month_partitions(rows: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite only the month partitions present in `rows` and return the full updated table."""
    writer = rows.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path(folder, name), mode="overwrite", partitionBy=MONTH)
    return _read_with_schema_of(rows, folder, name)


def write_reading_archive(readings: DataFrame, folder: str) -> None:
    """Overwrite the archive partitions for the months present in `readings`.

    Each task keeps one file writer open per month to avoid Spark's default sort of the task's input. It falls back to
    sorting only above `MAX_MONTH_WRITERS`, or above the limit already configured on the session.
    """
    conf = readings.sparkSession.conf
    with ExitStack() as cleanup:
        if conf.get(MAX_WRITERS_SETTING, None) is None:
            conf.set(MAX_WRITERS_SETTING, MAX_MONTH_WRITERS)
            cleanup.callback(conf.unset, MAX_WRITERS_SETTING)
        overwrite_month_partitions(
            readings.withColumn(MONTH, month_key("lst")), folder, ARCHIVE_TABLE
        )


def read_reading_archive(
    spark: SparkSession,
    folder: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read archived readings, optionally filtered to `start <= lst < end`. Only partitions in range are scanned."""
    if (start is None) != (end is None):
        raise ValueError("a time range needs both its start and its end")
    if start is None:
        return read_table(spark, folder, ARCHIVE_TABLE)
    readings = read_months(
        spark,
        folder,
        ARCHIVE_TABLE,
        SCHEMAS[ARCHIVE_TABLE],
        months_in_range(start, end),
    )
    return readings.filter(in_time_range("lst", start, end))


def read_readings(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> DataFrame:
    """Read the readings for the given `yyyyMM` months, or for all months by default.

    If the `monthly_readings` archive exists, only those partitions are scanned. Otherwise `readings` is filtered.
    """
    has_archive = has_table(spark, data_dir, ARCHIVE_TABLE)
    if months is None:
        return read_table(
            spark, data_dir, ARCHIVE_TABLE if has_archive else "readings"
        ).drop(MONTH)
    month_filters = [in_time_range("lst", *month_bounds(month)) for month in months]
    if has_archive:
        return read_months(
            spark, data_dir, ARCHIVE_TABLE, SCHEMAS[ARCHIVE_TABLE], months
        ).drop(MONTH)
    return read_table(spark, data_dir, "readings").filter(
        reduce(operator.or_, month_filters, F.lit(False))
    )


def list_months_with_readings(
    spark: SparkSession, data_dir: str, months: Sequence[str] | None = None
) -> list[str]:
    """Return the sorted months that have readings, optionally restricted to `months`.

    If the archive exists, the months are taken from its partition paths without scanning the data.
    """
    readings = read_readings(spark, data_dir, months)
    if has_table(spark, data_dir, ARCHIVE_TABLE):
        return sorted(
            {
                path.split("/")[-2].removeprefix(f"{MONTH}=")
                for path in readings.inputFiles()
            }
        )
    return sorted(
        month for (month,) in readings.select(month_key("lst")).distinct().collect()
    )
