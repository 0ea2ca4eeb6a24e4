"""N-best SentencePiece encoding of whole texts for subword regularisation (Kudo, 2018), and decoding back to text.

A segmentation's score is the sum of its pieces' log probabilities. For a BPE model these are estimated from the merge
order, so the best segmentation usually, but not always, matches standard BPE output. Texts get a leading space, as in
SentencePiece, and are not normalised, so every segmentation decodes losslessly to the original text.
"""

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerosol_qc.llm.corpus import id_and_text_columns
from aerosol_qc.llm.piece_lattice import (
    Lattice,
    PieceVocabulary,
    find_best_paths,
    build_lattice,
    find_n_best_paths,
)
from aerosol_qc.llm.ragged import (
    bytes_to_arrow,
    arrow_to_bytes,
    to_list_array,
    lengths_to_offsets,
    rebatch,
    sums,
)
from aerosol_qc.llm.words import EncodedWords

SPACE = ord(" ")
IDS_TYPE = pa.list_(pa.int32())
EDIT_TYPE = pa.struct({"start": pa.int32(), "stop": pa.int32(), "ids": IDS_TYPE})
ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(EDIT_TYPE)})
)
ENCODED_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "ids": IDS_TYPE,
        "score": pa.float64(),
        "alternatives": ALTERNATIVES_TYPE,
    }
)


def _pretokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into words, keeping their leading spaces.

    Pieces never cross word boundaries, so a text's lattice is the concatenation of its word lattices.
    """
    data, offsets = arrow_to_bytes(texts)
    is_nonempty = np.diff(offsets) > 0
    data = np.insert(data, offsets[:-1][is_nonempty], SPACE)
    offsets = offsets + lengths_to_offsets(is_nonempty)
    is_word_start = np.append(data == SPACE, True)
    is_word_start[1:] &= data != SPACE
    is_word_start[offsets] = True
    word_starts = np.flatnonzero(is_word_start)
    encoded = bytes_to_arrow(data, word_starts).dictionary_encode()
    return EncodedWords(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(word_starts, offsets),
    )


def _find_alternative_segmentations(
    lattice: Lattice,
    words: np.ndarray,
    score_gaps: np.ndarray,
    offsets: np.ndarray,
    best_score: float,
    k: int,
) -> list[tuple]:
    """Return up to `k` next-best segmentations of a text as (score, edits) pairs.

    Only the `k` words with the smallest score gap between their best and second-best paths can change.
    """
    candidates = (
        np.sort(np.argpartition(score_gaps, k)[:k])
        if len(words) > k
        else np.arange(len(words))
    )
    spans = list(
        zip(
            (offsets[candidates] - offsets[0]).tolist(),
            (offsets[candidates + 1] - offsets[0]).tolist(),
        )
    )
    (_, best_path), *alternatives = find_n_best_paths(lattice, words[candidates], k + 1)
    return [
        (
            best_score - gap,
            [
                (*span, ids)
                for span, ids, best_ids in zip(spans, path, best_path)
                if ids != best_ids
            ],
        )
        for gap, path in alternatives
    ]


def _encode(
    vocabulary: PieceVocabulary, trie: tuple, texts: pa.Array, n_best: int
) -> list:
    words = _pretokenize(texts)
    if not len(words.codes):
        return [
            pa.array([[]] * len(texts), IDS_TYPE),
            [0.0] * len(texts),
            [[]] * len(texts),
        ]
    lattice = build_lattice(vocabulary, trie, *arrow_to_bytes(words.distinct))
    ids, id_offsets, score_gaps = find_best_paths(lattice)
    ids_per_word = to_list_array(ids, id_offsets).take(words.codes)
    offsets, score_gaps = ids_per_word.offsets.to_numpy(), score_gaps[words.codes]
    scores = sums(lattice.forward[lattice.ends][words.codes], words.offsets)
    alternatives = [
        _find_alternative_segmentations(
            lattice,
            words.codes[start:stop],
            score_gaps[start:stop],
            offsets[start:],
            score,
            n_best - 1,
        )
        for start, stop, score in zip(words.offsets, words.offsets[1:], scores.tolist())
    ]
    return [
        to_list_array(ids_per_word.flatten(), offsets[words.offsets]),
        scores,
        alternatives,
    ]


def _decode(piece_bytes: pa.Array, ids: pa.Array) -> pa.Array:
    data, offsets = arrow_to_bytes(piece_bytes.take(ids.flatten()).fill_null(b""))
    text_bytes = bytes_to_arrow(
        data, offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())]
    )
    texts = [
        text.decode(errors="replace").removeprefix(" ")
        for text in text_bytes.to_pylist()
    ]
    return pa.array(
        texts, pa.string(), mask=ids.is_null().to_numpy(zero_copy_only=False)
    )


def encode_documents(
    documents: DataFrame, model_file: str, n_best: int = 4, verify: bool = False
) -> DataFrame:
    """Return each row's `doc_id`, the `ids` and `score` of its best segmentation and up to `n_best - 1` `alternatives`.

    Alternatives are ordered best first, each stored as a score and the `edits` that replace `ids[start:stop]`; use
    `explode_segmentations` to expand them. An empty text has no ids and no alternatives. With `verify`, an extra
    `round_trip` column indicates whether the ids decode back to the original text.
    """
    if n_best < 1:
        raise ValueError("at least one segmentation must be asked for")
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        Path(model_file).read_bytes()
    )
    schema = (
        ENCODED_SCHEMA.append(pa.field("round_trip", pa.bool_()))
        if verify
        else ENCODED_SCHEMA
    )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = PieceVocabulary(model_broadcast.value)
        trie = vocabulary.trie()
        piece_bytes = pa.array(vocabulary.spellings)
        for batch in rebatch(batches, "text"):
            ids, *other_columns = _encode(vocabulary, trie, batch["text"], n_best)
            check_columns = (
                [pc.equal(_decode(piece_bytes, ids), batch["text"])] if verify else []
            )
            yield pa.record_batch(
                [batch["doc_id"], ids, *other_columns, *check_columns], schema=schema
            )

    return documents.select(*id_and_text_columns()).mapInArrow(
        encode_partition, from_arrow_schema(schema)
    )


def explode_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode `encode_documents` output into one row per segmentation: `doc_id`, 1-based `rank`, `score` and `ids`."""
    best = F.struct("score", F.array().alias("edits"))
    ranked_df = encoded_df.select(
        "doc_id",
        "ids",
        F.posexplode(F.concat(F.array(best), "alternatives")).alias("at", "path"),
    )

    def apply_edit(ids: Column, edit: Column) -> Column:
        return F.concat(
            F.slice(ids, 1, edit["start"]),
            edit["ids"],
            F.slice(ids, edit["stop"] + 1, F.size(ids)),
        )

    ids = F.aggregate(F.reverse("path.edits"), "ids", apply_edit)
    return ranked_df.select(
        "doc_id", (F.col("at") + 1).alias("rank"), "path.score", ids.alias("ids")
    )


def decode_ids(ids: Column | str, model_file: str) -> Column:
    """Decode piece id arrays to text, preserving nulls. Control pieces are dropped and invalid UTF-8 becomes U+FFFD."""
    piece_bytes = pa.array(PieceVocabulary(Path(model_file).read_bytes()).spellings)

    @F.arrow_udf("string")
    def decode(id_arrays: pa.Array) -> pa.Array:
        return _decode(piece_bytes, id_arrays)

    return decode(ids)
