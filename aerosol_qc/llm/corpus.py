"""Spark helpers shared by the corpus operators: document keys and scratch tables for intermediate results."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.session import scratch_folder
from aerosol_qc.sources.folders import Folder

DOCUMENT_KEY = ["id_order", "text_hash"]
MAX_DOC_ID = 2**63 - 1
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to valid UTF-8, with null as "". Spark strings allow any bytes, but Arrow and tokenizers don't."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def id_and_text_columns() -> list[Column]:
    return [F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")]


def document_key_columns() -> list[Column]:
    """Return the non-null `DOCUMENT_KEY` columns used to identify and sort documents."""
    return [
        F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID)).alias("id_order"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    ]


def row_as_struct() -> Column:
    """Pack all input columns into a `row` struct to avoid name collisions with an operator's own columns."""
    return F.struct("*").alias("row")


@contextmanager
def eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files as soon as a write finishes, instead of at the next JVM garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_value)


class Scratch:
    """Tables in a new folder under `spark.checkpoint.dir`. They cut lineage and outlive any executor.

    Unlike checkpoints they are columnar and have a size that the planner can see. As a context manager, it removes
    its tables at the end.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = Folder(spark, scratch_folder(spark))
        self._tables = 0

    def store(self, frame: DataFrame) -> DataFrame:
        self._tables += 1
        path = f"{self._folder.path}/{self._tables}"
        with eager_shuffle_cleanup(self._spark):
            frame.write.parquet(path, compression="zstd")
        return self._spark.read.schema(frame.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        self._folder.remove("")


def store(frame: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table. The table is not deleted, because the result reads from it lazily."""
    return Scratch(frame.sparkSession).store(frame)
