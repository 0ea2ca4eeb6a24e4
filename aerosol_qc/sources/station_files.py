"""Readers and writers for station files: one CSV per station, with one line per hour and 45 positional columns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import format_hour_text, parse_hour_text
from aerosol_qc.functions.values import (
    count_non_null,
    decode_sentinel,
    encode_sentinel,
    positive_or_null,
)
from aerosol_qc.sources.hour_files import NUMERIC_COLUMNS, expected_header
from aerosol_qc.sources.sheets import write_lines, write_named_files
from aerosol_qc.sources.tables import SCHEMAS, has_table, read_table
from aerosol_qc.species import MEASURES, STATION, TIME, Catalog

FOLDER = "station_files"


def _format_line() -> Column:
    return F.concat_ws(
        ",", format_hour_text(TIME), STATION, *map(encode_sentinel, NUMERIC_COLUMNS)
    ).alias("line")


def file_name() -> Column:
    """Build the station file name that analysts expect: `<code>.txt`."""
    return F.concat(F.col(STATION).cast("string"), F.lit(".txt"))


def write_station_files(
    series: DataFrame,
    catalog: Catalog,
    folder: str,
    header: bool = False,
    yearly: bool = False,
) -> str:
    """Overwrite the `station_files` directory with one time-ordered file per station and return its path.

    The format requires one file per station, so a single task writes each station. Lines are formatted before the
    shuffle, so that task only has to sort (which can spill to disk) and write the text. With `yearly`, each
    station-year gets its own file, which caps a file at 8,784 lines.
    """
    path = f"{folder}/{FOLDER}"
    file_key = F.concat_ws("_", STATION, F.year(TIME)) if yearly else F.col(STATION)
    lines = series.select(file_key.alias("station"), TIME, _format_line())
    labels = ["time", *expected_header(catalog)] if header else None
    write_lines(lines, path, file_column="station", order=TIME, header=labels)
    return path


def write_files_by_code(series: DataFrame, path: str) -> None:
    """Write or overwrite each station's headerless, time-ordered file as `file_name`, leaving other files intact."""
    write_named_files(
        series.select(file_name().alias("file"), TIME, _format_line()), path, order=TIME
    )


def read_station_files(
    spark: SparkSession, folder: str, header: bool = False
) -> DataFrame:
    """Recursively read all station files in a directory. Malformed numbers and missing fields become null."""
    schema = SCHEMAS["station_series"]
    return spark.read.csv(
        folder, schema=schema, header=header, encoding="UTF-8", recursiveFileLookup=True
    )


def read_station_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read the `station_series` table, falling back to the headerless station files in the directory."""
    if has_table(spark, source_dir, "station_series"):
        return read_table(spark, source_dir, "station_series")
    return read_station_files(spark, source_dir)


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first hour, last hour and number of valid measurements for each `file_name` in a directory."""
    lines = read_station_files(spark, folder).select(
        "_metadata.file_name", "time_text", *MEASURES
    )
    parsed_df = lines.withColumns(
        {TIME: parse_hour_text("time_text")}
        | {name: positive_or_null(name) for name in MEASURES}
    )
    return parsed_df.groupBy("file_name").agg(
        F.min(TIME).alias("first_hour"),
        F.max(TIME).alias("last_hour"),
        F.sum(count_non_null(MEASURES)).alias("n_values"),
    )


def replace_sentinels_with_null(lines: DataFrame) -> DataFrame:
    """Replace missing-value sentinels with null in the numeric columns of station file rows."""
    return lines.withColumns({name: decode_sentinel(name) for name in NUMERIC_COLUMNS})
