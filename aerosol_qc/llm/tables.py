"""Readers for the corpus tables in a data directory, and conventions for holdout folds and tokenizer files."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.sources.tables import table_path

NUM_FOLDS = 5
UNLABELLED_FOLD = 0
PACKING_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def in_fold(fold: int) -> Column:
    """Return whether a row is in the given fold, based on the CRC-32 of its id as a string. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS).eqNullSafe(fold)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality, excluding the fold held out to evaluate the classifier."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((F.col("quality") == 1) & ~in_fold(UNLABELLED_FOLD)).select(
        "doc_id"
    )


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
