"""I-Match fingerprints (Chowdhury et al., 2002) with randomised lexicons (Kolcz et al., 2004).

The lexicon contains the terms whose inverse document frequency (IDF) lies in a band: frequent terms are uninformative,
and rare ones are mostly noise. A signature is the hash of a text's sorted, distinct terms from one random subset of the
lexicon. The first subset is the whole lexicon and each later one is sampled at a lower rate, so the more two texts
differ, the fewer of their signatures match.

A large duplicate cluster makes all terms of its text frequent, leaving none in the band. If a text has more frequent
terms than in-band terms, its rarest frequent terms are therefore included too, until half of the combined total is
used. They are added one at a time, so a small edit changes few of them, regardless of the cluster size.
"""

import math
import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_hexdigest

from aerosol_qc.llm.corpus import store, text_or_empty, row_as_struct
from aerosol_qc.llm.counting import sum_by_key
from aerosol_qc.llm.ragged import (
    to_list_array,
    owners,
    rebatch,
    find_run_offsets,
    splitmix64,
    argsort_rows,
)
from aerosol_qc.llm.words import dictionary_encode_words, hash_strings

NUM_SUBSETS = 64
SAMPLING_DECAY = 0.87
IDF_BAND = (math.log(10), math.log(10_000))
BROADCAST_TERMS = 4_000_000
SIGNATURE_DIGITS = 8
NO_SIGNATURE = b"0" * SIGNATURE_DIGITS
TEXT_BYTES_PER_BATCH = 2**19
TERMS_PER_BATCH = 2**20


@dataclass(frozen=True)
class Lexicon:
    """A materialized table of `term` hashes, excluding terms above the IDF band, and its row count.

    The `crowd` column is 0 for in-band terms and holds the document frequency for more frequent terms.
    """

    known: DataFrame
    size: int

    @property
    def terms(self) -> DataFrame:
        """The terms within the IDF band."""
        return self.known.filter(F.col("crowd") == 0).select("term")


def _extract_term_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted term hashes, and the text and hash indices of the sorted, distinct (text, term) pairs."""
    words = dictionary_encode_words(texts)
    terms = pc.utf8_lower(pc.ascii_trim(words.distinct, string.punctuation))
    hashes, word_to_term = np.unique_inverse(hash_strings(terms).view(np.int64))
    is_nonempty = pc.binary_length(terms).to_numpy() > 0
    pairs = np.sort(
        (owners(words.offsets) << 32 | word_to_term[words.codes])[
            is_nonempty[words.codes]
        ]
    )
    pairs = pairs[find_run_offsets(pairs)[:-1]]
    return hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    partial_counts = [np.zeros((2, 0), np.int64)]
    for batch in rebatch(batches, "text", TEXT_BYTES_PER_BATCH):
        hashes, _, term_idx = _extract_term_sets(batch["text"])
        partial_counts.append(
            np.stack([hashes, np.bincount(term_idx, minlength=len(hashes))])
        )
        if sum(counts.shape[1] for counts in partial_counts) > TERMS_PER_BATCH:
            yield pa.record_batch(
                list(sum_by_key(np.hstack(partial_counts), 1)),
                names=["term", "documents"],
            )
            del partial_counts[1:]
    yield pa.record_batch(
        list(sum_by_key(np.hstack(partial_counts), 1)), names=["term", "documents"]
    )


def build_lexicon(
    documents: DataFrame, idf_band: tuple[float, float] = IDF_BAND
) -> Lexicon:
    """Build a lexicon of the terms whose IDF, `ln(row count / document frequency)`, lies within `idf_band`.

    A term is a lowercased word with surrounding ASCII punctuation stripped. More frequent terms are kept as a fallback.
    """
    texts = documents.select(text_or_empty().alias("text"))
    counts_by_term = texts.mapInArrow(
        _count_document_frequencies, "term long, documents long"
    ).groupBy("term")
    doc_freqs_df = counts_by_term.agg(F.sum("documents").alias("documents"))
    idf = F.log(F.try_divide(F.lit(texts.count()), F.col("documents")))
    fallback_freq = F.when(idf < idf_band[0], F.col("documents")).otherwise(0)
    lexicon_df = store(
        doc_freqs_df.filter(idf <= idf_band[1]).select(
            "term", fallback_freq.alias("crowd")
        )
    )
    return Lexicon(lexicon_df, lexicon_df.count())


def _signature_term_mask(text: np.ndarray, doc_freqs: np.ndarray) -> np.ndarray:
    """Return a mask of the (text, term) pairs to include in signatures.

    Each text drops its frequent terms, most frequent first, but at most half of all its terms. For each pair, `text`
    holds the text index and `doc_freqs` the term's document frequency (0 for in-band terms).
    """
    frequent_idx = np.flatnonzero(doc_freqs)
    frequent_idx = frequent_idx[
        argsort_rows(text[frequent_idx], doc_freqs[frequent_idx])
    ]
    text_idx = text[frequent_idx]
    mask = np.ones(len(text), bool)
    rank = np.bincount(text_idx).cumsum()[text_idx] - np.arange(len(frequent_idx))
    mask[frequent_idx] = rank > np.bincount(text)[text_idx] // 2
    return mask


def _compute_fingerprints(
    hashes: np.ndarray,
    text: np.ndarray,
    term_idx: np.ndarray,
    doc_freqs: np.ndarray,
    text_hashes: np.ndarray,
) -> pa.Array:
    """Compute one fingerprint per text from the `_extract_term_sets` pairs whose term is in the lexicon.

    For each pair, `text` holds the text index, `term_idx` the index into `hashes`, and `doc_freqs` the term's document
    frequency (0 for in-band terms).
    """
    mask = _signature_term_mask(text, doc_freqs)
    text, term_idx = text[mask], term_idx[mask]
    signatures = np.full(
        (len(text_hashes), NUM_SUBSETS), NO_SIGNATURE, f"S{SIGNATURE_DIGITS}"
    )
    signatures[:, 0] = [
        f"{text_hash & 0xFFFFFFFF:08x}" for text_hash in text_hashes.tolist()
    ]
    for subset, multiplier in enumerate(splitmix64(np.arange(NUM_SUBSETS)) | 1):
        in_subset = (
            hashes.view(np.uint64) * multiplier
            <= int(SAMPLING_DECAY**subset * 2**64) - 1
        )
        pair_idx = np.flatnonzero(in_subset.take(term_idx))
        offsets, term_bytes = (
            find_run_offsets(text[pair_idx]),
            hashes[term_idx[pair_idx]].astype("<i8").tobytes(),
        )
        byte_offsets = (8 * offsets).tolist()
        digests = [
            xxh32_hexdigest(term_bytes[start:end], subset)
            for start, end in zip(byte_offsets, byte_offsets[1:])
        ]
        signatures[text[pair_idx[offsets[:-1]]], subset] = digests
    return pa.array(
        signatures.view(f"S{SIGNATURE_DIGITS * NUM_SUBSETS}").ravel(), pa.binary()
    ).view(pa.string())


def _make_batched_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap `func` in an Arrow UDF that bounds memory use by rebatching on its first argument, the text column."""

    @F.arrow_udf(return_type)
    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        input_batch = pa.record_batch(
            list(columns), names=[str(i) for i in range(len(columns))]
        )
        return pa.concat_arrays(
            [
                func(*batch.columns)
                for batch in rebatch([input_batch], "0", TEXT_BYTES_PER_BATCH)
            ]
        )

    return apply_in_batches


def _fingerprint_by_broadcast(
    rows: DataFrame, lexicon: Lexicon, texts: dict[str, Column]
) -> DataFrame:
    table = lexicon.known.toArrow().sort_by("term")
    broadcast_lexicon = rows.sparkSession.sparkContext.broadcast(
        (table["term"].to_numpy(), table["crowd"].to_numpy())
    )

    def fingerprint_batch(texts: pa.Array, text_hashes: pa.Array) -> pa.Array:
        hashes, text_idx, term_idx = _extract_term_sets(texts)
        lexicon_hashes, doc_freqs = broadcast_lexicon.value
        positions = np.searchsorted(lexicon_hashes, hashes)
        found = np.searchsorted(lexicon_hashes, hashes, "right") > positions
        pair_mask = found[term_idx]
        text_idx = text_idx[pair_mask]
        term_idx = (np.cumsum(found) - 1)[term_idx[pair_mask]]
        return _compute_fingerprints(
            hashes[found],
            text_idx,
            term_idx,
            doc_freqs[positions[found]][term_idx],
            text_hashes.to_numpy(),
        )

    fingerprint_udf = _make_batched_udf(fingerprint_batch, "string")
    return rows.withColumns(
        {name: fingerprint_udf(text, F.xxhash64(text)) for name, text in texts.items()}
    )


def _fingerprint_by_join(
    rows: DataFrame, lexicon: Lexicon, texts: dict[str, Column]
) -> DataFrame:
    def extract_terms(texts: pa.Array) -> pa.Array:
        hashes, text_idx, term_idx = _extract_term_sets(texts)
        return to_list_array(
            hashes[term_idx], np.searchsorted(text_idx, np.arange(len(texts) + 1))
        )

    @F.arrow_udf("string")
    def fingerprint_udf(terms: pa.Array, text_hashes: pa.Array) -> pa.Array:
        flat_hashes, doc_freqs = (
            field.to_numpy() for field in terms.flatten().flatten()
        )
        hashes, term_idx = np.unique_inverse(flat_hashes)
        return _compute_fingerprints(
            hashes,
            terms.value_parent_indices().to_numpy(),
            term_idx,
            doc_freqs,
            text_hashes.to_numpy(),
        )

    for name, text in texts.items():
        digest, terms = F.unhex(F.md5(text)).alias("digest"), _make_batched_udf(
            extract_terms, "array<long>"
        )(text)
        matched_df = rows.select(digest, F.explode(terms).alias("term")).join(
            lexicon.known, "term"
        )
        sorted_terms = F.sort_array(F.collect_set(F.struct("term", "crowd")))
        terms_df = store(matched_df.groupBy("digest").agg(sorted_terms.alias("terms")))
        joined_df = rows.select(
            row_as_struct(), digest, F.xxhash64(text).alias("text_hash")
        ).join(terms_df, "digest", "left")
        fingerprints_df = joined_df.select(
            "row", fingerprint_udf("terms", "text_hash").alias("fingerprint")
        )
        rows = fingerprints_df.select(
            F.col("row").withField(name, F.col("fingerprint")).alias("row")
        ).select("row.*")
    return rows


def add_fingerprints(
    rows: DataFrame, lexicon: Lexicon, **text_columns: str
) -> DataFrame:
    """Add or replace a hexadecimal fingerprint column for each text column, e.g. `fingerprint="text"`.

    Identical texts have identical fingerprints. A text with no lexicon terms, such as an empty or null text, falls back
    to its own hash and so matches only identical texts. A lexicon larger than `BROADCAST_TERMS` is joined instead of
    broadcast.
    """
    strategy = (
        _fingerprint_by_broadcast
        if lexicon.size <= BROADCAST_TERMS
        else _fingerprint_by_join
    )
    return strategy(
        rows,
        lexicon,
        {name: text_or_empty(column) for name, column in text_columns.items()},
    )


def estimate_similarity(left: str, right: str) -> Column:
    """Estimate the fraction (0 to 1) of signature terms that two texts share, given their fingerprint columns.

    For a shared fraction `s`, about `log(1 - s) / log(SAMPLING_DECAY)` signatures match. Identical fingerprints give 1.
    """

    def signatures_match(subset: Column) -> Column:
        fingerprints = (F.col(name).cast("binary") for name in (left, right))
        left_sig, right_sig = (
            F.substring(fp, subset * SIGNATURE_DIGITS + 1, SIGNATURE_DIGITS)
            for fp in fingerprints
        )
        return (left_sig == right_sig) & (left_sig != NO_SIGNATURE)

    num_matches = F.size(
        F.filter(F.sequence(F.lit(0), F.lit(NUM_SUBSETS - 1)), signatures_match)
    )
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(
        1 - F.pow(SAMPLING_DECAY, num_matches)
    )
