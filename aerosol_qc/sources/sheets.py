"""Readers and writers for UTF-8 CSV with headers: exports for other teams and manually maintained lists."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.operators.stations import parse_station_code
from aerosol_qc.session import shuffle_partitions, estimate_partitions
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.tables import overwrite_writer
from aerosol_qc.species import COORDINATES, STATION

# Use RFC 4180 quoting and disable whitespace trimming so that any name round-trips unchanged.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Read only unquoted empty fields as null. By default, quoted empty strings would become null too.
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\0"}

SITE_SHEET_LABELS = {
    "unique_code": "UniqueCode",
    "position_name": "Position",
    STATION: "Stationcode",
}


def export_csv(
    rows: DataFrame, folder: str, name: str, labels: Mapping[str, str] | None = None
) -> str:
    """Overwrite a CSV export, renaming columns according to `labels`, and return its path."""
    path = f"{folder}/{name}.csv"
    header = [(labels or {}).get(column, column) for column in rows.columns]
    rows.toDF(*header).write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return path


def write_lines(
    lines: DataFrame,
    path: str,
    file_column: str,
    order: str,
    header: Sequence[str] | None,
) -> None:
    """Overwrite a directory with one sorted file of preformatted `line` values per value of `file_column`.

    The CSV writer rejects column names that differ only in case, so lines are written as a single column whose name
    is the full header.
    """
    num_partitions = shuffle_partitions(lines.sparkSession)
    sorted_lines = lines.repartition(num_partitions, file_column).sortWithinPartitions(
        file_column, order
    )
    output_df = sorted_lines.select(
        file_column, F.col("line").alias(",".join(header or ["line"]))
    )
    writer = (
        overwrite_writer(output_df)
        .partitionBy(file_column)
        .option("maxRecordsPerFile", 0)
    )
    writer.csv(path, header=header is not None, sep="\t", encoding="UTF-8")


def _text_by_file(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and concatenated lines for each run of consecutive rows with the same `file`."""
    for batch in batches:
        file_runs = pc.run_end_encode(batch["file"])
        chunks = pc.binary_join(
            pa.ListArray.from_arrays(
                [0, *file_runs.run_ends.to_pylist()], batch["line"]
            ),
            "",
        )
        yield from zip(
            file_runs.values.to_pylist(), (chunk.as_buffer() for chunk in chunks)
        )


def _in_tasks(rows: DataFrame, act: Callable[[Iterator[pa.RecordBatch]], None]) -> None:
    """Call `act` on each partition's Arrow batches for its side effects, which must be idempotent."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        act(batches)
        yield from ()

    rows.mapInArrow(process_partition, rows.schema).write.format("noop").mode(
        "overwrite"
    ).save()


def write_named_files(
    lines: DataFrame,
    path: str,
    order: str,
    header: Sequence[str] | None = None,
    n_cells: int = 0,
) -> None:
    """Write sorted, preformatted `line` values to the files named in the `file` column.

    Spark's built-in writers cannot set file names. Each file is written under a hidden temporary name and then
    renamed, so a failed or retried task never exposes a partial file. `n_cells`, the total number of fields across
    all lines, scales the partition count with the data size.
    """
    target_uri = Folder(lines.sparkSession, path).uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> None:
        fs, folder = FileSystem.from_uri(target_uri)
        for name, chunks in groupby(_text_by_file(batches), itemgetter(0)):
            temp_path = f"{folder}/.{uuid.uuid4().hex}"
            with fs.open_output_stream(temp_path) as stream:
                if header:
                    stream.write(f"{','.join(header)}\n".encode())
                stream.writelines(text for _, text in chunks)
            fs.move(temp_path, f"{folder}/{name}")

    Folder(lines.sparkSession, path).create()
    sorted_lines = lines.repartition(
        estimate_partitions(lines.sparkSession, n_cells), "file"
    ).sortWithinPartitions("file", order)
    _in_tasks(
        sorted_lines.select("file", F.concat("line", F.lit("\n")).alias("line")),
        write_partition,
    )


def archive_files(names: DataFrame, path: str) -> None:
    """Move the files listed in `file_name` to a new subdirectory of `_replaced`, skipping any that do not exist."""
    target_uri = Folder(names.sparkSession, path).uri()
    archive_dir = f"_replaced/{uuid.uuid4().hex}"

    def move_files(batches: Iterator[pa.RecordBatch]) -> None:
        fs, folder = FileSystem.from_uri(target_uri)
        for batch in batches:
            for file_info in fs.get_file_info(
                [f"{folder}/{name}" for name in batch["file_name"].to_pylist()]
            ):
                if file_info.is_file:
                    fs.create_dir(f"{folder}/{archive_dir}")
                    fs.move(
                        file_info.path, f"{folder}/{archive_dir}/{file_info.base_name}"
                    )

    _in_tasks(names, move_files)


def read_export(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a CSV export with the schema of `like`. Multiline parsing is only needed for string columns."""
    has_string_columns = "string" in dict(like.dtypes).values()
    return spark.read.options(**READ_OPTIONS).csv(
        path, schema=like.schema, multiLine=has_string_columns
    )


def _read_sheet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.options(**READ_OPTIONS).csv(path, multiLine=True)


def read_station_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a station list with columns in any order, dropping extra columns and rows without a numeric code."""
    coordinates = [F.col(name).try_cast("double").alias(name) for name in COORDINATES]
    return (
        _read_sheet(spark, path)
        .select(parse_station_code(STATION).alias(STATION), *coordinates)
        .dropna(subset=STATION)
    )


def read_site_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read the `UniqueCode` and `Position` columns of a local site sheet."""
    columns = [
        F.col(SITE_SHEET_LABELS[name]).alias(name)
        for name in ("unique_code", "position_name")
    ]
    return _read_sheet(spark, path).select(*columns)
