"""Hour files: one CSV with a header per hour, named `obs_com_YYYYMMDDHH.txt`, with one line per station.

Older files have schema drift, so fields are resolved by column name rather than by position.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import hour_key, timestamp_ntz_literal, parse_hour_key
from aerosol_qc.functions.values import (
    SENTINEL,
    ColumnOrName,
    decode_sentinel,
    encode_sentinel,
    within,
)
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.sheets import write_named_files
from aerosol_qc.species import (
    COORDINATES,
    FILE_LABELS,
    HOUR_KEY,
    MEASURES,
    STATION,
    TIME,
    Catalog,
)

FILE_NAME_FORMAT = "obs_com_%s.txt"
FILE_NAME_PATTERN = r"(?:\A|/)obs_com_([0-9]{10})\.txt\z"
STATION_CELL_PATTERN = r"\A[0-9]{1,18}\z"
DECIMAL_CELL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

NUMERIC_COLUMNS = COORDINATES + MEASURES


def expected_header(catalog: Catalog) -> list[str]:
    """Return the column names of a complete hour file, in order."""
    return [STATION, *COORDINATES, *(FILE_LABELS | catalog.labels).values()]


def parse_file_hour(path: ColumnOrName) -> Column:
    """Parse the hour from a file name, returning null if it is not a valid hour file name."""
    return parse_hour_key(F.regexp_extract(path, FILE_NAME_PATTERN, 1))


def as_hour_files(text_files: DataFrame) -> DataFrame:
    """Select `file_path` and `content` from a batch or streaming DataFrame of whole text files."""
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return text_files.select(path.alias("file_path"), F.col("value").alias("content"))


def read_hour_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read every file under `folder` into `file_path` and `content` columns."""
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"there is no folder of hour files at {folder}")
    return as_hour_files(
        spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    )


def _split_lines(files: DataFrame) -> DataFrame:
    text = F.replace(F.coalesce("content", F.lit("")), F.lit("\r\n"), F.lit("\n"))
    lines = files.withColumn("lines", F.split(text, "\n")).drop("content")
    header_line = F.col("lines")[0]
    return lines.withColumns(
        {
            "header": F.when(header_line != "", F.split(header_line, ",")).otherwise(
                F.array()
            ),
            "lines": F.slice("lines", 2, F.size("lines")),
        }
    )


def parse_hour_files(
    files: DataFrame,
    catalog: Catalog,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Parse hour files into one row per station and hour, from `start` to `end` inclusive.

    Deduplication keeps the first line from the `file_path` that sorts first. Column positions are resolved once per
    file, and numeric fields are cast only after deduplication.
    """
    if start and end and start > end:
        raise ValueError(f"the range from {start} to {end} is reversed")
    positions = F.array(
        *[F.array_position("header", name) for name in expected_header(catalog)]
    )
    # Append a comma so a position past the last field yields an empty string, as position 0 (missing column) does.
    station_code = F.expr(
        "substring_index(substring_index(concat(line, ','), ',', positions[0]), ',', -1)"
    )
    in_range = within(
        TIME, start and timestamp_ntz_literal(start), end and timestamp_ntz_literal(end)
    )
    lines = (
        _split_lines(
            files.withColumn(TIME, parse_file_hour("file_path")).filter(in_range)
        )
        .select(
            "file_path", TIME, positions.cast("array<int>").alias("positions"), "lines"
        )
        .select(
            "file_path",
            TIME,
            "positions",
            F.posexplode("lines").alias("line_number", "line"),
        )
        .withColumn(
            STATION,
            F.regexp_extract(station_code, STATION_CELL_PATTERN, 0).try_cast("bigint"),
        )
        .filter(F.col(STATION).isNotNull())
    )
    fields = {
        name: f"get(cells, positions[{i}] - 1)"
        for i, name in enumerate(NUMERIC_COLUMNS, start=1)
    }
    cast_exprs = [
        f"if({field} RLIKE r'{DECIMAL_CELL_PATTERN}', double({field}), NULL) AS {name}"
        for name, field in fields.items()
    ]
    return (
        top_k(lines, HOUR_KEY, ["file_path", "line_number"], 1)
        .withColumn("cells", F.split("line", ","))
        .selectExpr(*HOUR_KEY, "file_path", *cast_exprs)
        .withColumns({name: decode_sentinel(name) for name in NUMERIC_COLUMNS})
    )


def audit_headers(files: DataFrame, catalog: Catalog) -> DataFrame:
    """Compare each file's header with the expected one, and count lines whose field count differs from their header."""
    expected = F.lit(expected_header(catalog))
    header = F.col("header")
    lines = F.array_remove("lines", "")
    ragged_lines = F.filter(
        lines, lambda line: F.size(F.split(line, ",")) != F.size(header)
    )
    return _split_lines(files).select(
        "file_path",
        F.size(header).alias("n_columns"),
        F.size(F.array_except(expected, header)).alias("n_missing"),
        F.size(F.filter(header, lambda name: ~F.array_contains(expected, name))).alias(
            "n_unknown"
        ),
        (header == expected).alias("in_order"),
        F.size(lines).cast("long").alias("n_lines"),
        F.size(ragged_lines).cast("long").alias("n_ragged"),
    )


def write_hour_files(
    hourly: DataFrame, catalog: Catalog, folder: str, month: str
) -> None:
    """Write or overwrite one file per hour of `hourly` in the month's subdirectory, each with the complete header."""
    line = F.concat_ws(",", STATION, *map(encode_sentinel, NUMERIC_COLUMNS))
    lines = hourly.select(
        F.format_string(FILE_NAME_FORMAT, hour_key(TIME)).alias("file"),
        STATION,
        line.alias("line"),
    )
    header = expected_header(catalog)
    write_named_files(
        lines,
        f"{folder}/{month}",
        order=STATION,
        header=header,
        n_cells=hourly.count() * len(header),
    )


def read_complete_hour_files(spark: SparkSession, folders: list[str]) -> DataFrame:
    """Read files written by `write_hour_files`. Their schema is fixed, so large files can be read in splits."""
    cast_exprs = [
        f"double(nullif(cells[{i}], '{SENTINEL}')) AS {name}"
        for i, name in enumerate(NUMERIC_COLUMNS, start=1)
    ]
    return (
        spark.read.text(folders)
        .filter(~F.col("value").startswith(STATION))
        .select(
            parse_file_hour("_metadata.file_name").alias(TIME),
            F.split("value", ",").alias("cells"),
        )
        .selectExpr(f"bigint(cells[0]) AS {STATION}", TIME, *cast_exprs)
    )
