"""Near-duplicate detection with SimHash (Charikar, 2002). Groups are connected components of similar fingerprints."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from aerosol_qc.llm.components import connected_components
from aerosol_qc.llm.corpus import (
    DOCUMENT_KEY,
    Scratch,
    document_key_columns,
    id_and_text_columns,
    store,
    row_as_struct,
)
from aerosol_qc.llm.pigeonring import BITS, find_hamming_edges
from aerosol_qc.llm.ragged import (
    to_list_array,
    lengths_to_offsets,
    owners,
    concat_ranges,
    rebatch,
    find_run_offsets,
)
from aerosol_qc.llm.words import split_words

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
TEXT_BYTES_PER_BATCH = 2**18
SHINGLES_PER_BATCH = 2**14


def fingerprint_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash, setting the bits that are set in more than half of its shingles' XXH64 hashes.

    A text with at least one but fewer than `shingle_words` words is treated as a single shingle.
    """
    words, offsets = split_words(pc.ascii_lower(texts).cast(pa.string()))
    joined_words = (
        pc.binary_join(to_list_array(words, np.array([0, len(words)])), " ")[0]
        .as_buffer()
        .to_pybytes()
    )
    word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
    widths = np.minimum(np.diff(offsets), shingle_words)
    shingle_counts = np.where(widths > 0, np.diff(offsets) - widths + 1, 0)
    first_words = concat_ranges(offsets[:-1], shingle_counts)
    starts = word_starts[first_words]
    stops = word_starts[first_words + np.repeat(widths, shingle_counts)] - 1
    bit_counts = np.zeros((len(texts), BITS), np.int64)
    shingle_to_text = owners(lengths_to_offsets(shingle_counts))
    chunk_offsets = find_run_offsets(
        shingle_to_text, np.arange(len(first_words)) // SHINGLES_PER_BATCH
    ).tolist()
    for chunk in map(slice, chunk_offsets, chunk_offsets[1:]):
        shingles = map(slice, starts[chunk].tolist(), stops[chunk].tolist())
        hashes = np.array(
            [xxh64_intdigest(joined_words[shingle], SEED) for shingle in shingles],
            "<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS)
        bit_counts[shingle_to_text[chunk.start]] += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > shingle_counts[:, None]).view("<i8")


def _fingerprint_rows(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", TEXT_BYTES_PER_BATCH):
        yield batch.drop_columns("text").append_column(
            "fingerprint", fingerprint_texts(batch["text"], shingle_words)
        )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group near duplicates, returning each row's document key, `doc_id`, `fingerprint`, `component_id` and `is_first`.

    Groups are the connected components formed by linking fingerprints that differ in at most `max_distance` bits.
    `component_id` is the group's minimum id, or null if all its ids are null, and `is_first` marks rows with the
    group's minimum document key. Text is ASCII-lowercased and split on ASCII whitespace. Texts without words have
    fingerprint zero and therefore share a group.
    """
    fingerprinted = documents.select(
        *document_key_columns(), *id_and_text_columns()
    ).mapInArrow(
        partial(_fingerprint_rows, shingle_words),
        "id_order long, text_hash long, doc_id long, fingerprint long",
    )
    doc_key = F.struct(*DOCUMENT_KEY)
    first_doc = F.min("first").alias("first")
    with Scratch(documents.sparkSession) as scratch:
        rows = scratch.store(fingerprinted)
        candidates = rows.withColumn("first", F.struct(doc_key.alias("key"), "doc_id"))
        fingerprints = scratch.store(candidates.groupBy("fingerprint").agg(first_doc))
        roots = connected_components(
            find_hamming_edges(fingerprints, max_distance), scratch
        )
        roots, root = roots.withColumnRenamed("node", "fingerprint"), F.coalesce(
            "parent", "fingerprint"
        ).alias("root")
        canonical_docs = scratch.store(
            fingerprints.join(roots, "fingerprint", "left").groupBy(root).agg(first_doc)
        )
        grouped = (
            rows.join(roots, "fingerprint", "left")
            .select("*", root)
            .join(canonical_docs, "root", "left")
        )
        return store(
            grouped.select(
                *rows.columns,
                F.col("first.doc_id").alias("component_id"),
                (doc_key == F.col("first.key")).alias("is_first")
            )
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `group_near_duplicates` group, choosing the minimum id and preserving all columns."""
    canonical_keys = (
        group_near_duplicates(documents, shingle_words, max_distance)
        .filter("is_first")
        .select(*DOCUMENT_KEY)
    )
    tie_breaker = F.to_json(F.col("row").dropFields("text"))
    row_num = F.row_number().over(
        Window.partitionBy(*DOCUMENT_KEY).orderBy(tie_breaker)
    )
    deduped = (
        documents.select(*document_key_columns(), row_as_struct())
        .withColumn("copy", row_num)
        .filter("copy = 1")
    )
    return deduped.join(canonical_keys.distinct(), DOCUMENT_KEY, "left_semi").select(
        "row.*"
    )
