"""Convert raw documents into packed training sequences: `spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR`.

Each stage reads the previous stage's output, and all but the last preserve the input columns. See `aerosol_qc.llm` for
how null ids and texts, duplicate rows and extra columns are handled.
"""

import argparse
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.llm import packing, quality, simhash, substring_dedup
from aerosol_qc.llm.corpus import eager_shuffle_cleanup
from aerosol_qc.llm.tables import (
    PACKING_TOKENIZER,
    read_corpus_table,
    resolve_tokenizer_path,
    read_trusted_ids,
)
from aerosol_qc.session import build_session, output_folder
from aerosol_qc.sources.progress import run_steps
from aerosol_qc.sources.tables import write_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier using the trusted labels in `sf_dir`, and drop the documents it rejects."""
    return quality.filter_by_quality(
        docs, quality.train_quality_model(docs, read_trusted_ids(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of SimHash near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove substrings of 100+ bytes that duplicate earlier text. Keep all rows and update `n_chars` if present."""
    deduped_df = substring_dedup.remove_duplicate_text(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences. Return a row per chunk with its token ids and position."""
    return packing.unpack_pieces(
        packing.pack_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`. Each writes a table named after it, which the next stage reads.

    Resuming an interrupted run with the same `output_dir` skips the completed stages.
    """
    output_path = output_folder(spark, output_dir)
    tables = [(sf_dir, "documents"), *[(output_path, name) for name, _ in STAGES]]

    def run_stage(
        name: str, stage: Callable[..., DataFrame], source: tuple[str, str]
    ) -> None:
        result_df = stage(spark, read_corpus_table(spark, *source), sf_dir)
        with eager_shuffle_cleanup(spark):
            write_table(result_df, output_path, name)

    steps = [
        {name: partial(run_stage, name, stage, source)}
        for (name, stage), source in zip(STAGES, tables)
    ]
    run_steps(spark, output_path, "corpus_pipeline", steps, settings=[sf_dir])
    return read_corpus_table(spark, *tables[-1])


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="the folder for the tables of the stages")
    given = parser.parse_args()
    run(build_session(), given.data_dir, given.output_dir)
