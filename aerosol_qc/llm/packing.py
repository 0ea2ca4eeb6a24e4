"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece with a length in `(capacity / (k + 1), capacity / k]` belongs to size class `k`, and a sequence of that class
holds exactly `k` pieces. No sort or shuffle is needed: each task packs its own sequences, keeping one open per class.
Plain harmonic packing wastes up to half a sequence on padding, so documents are split to nearly fill their slots.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerosol_qc.llm.corpus import id_and_text_columns
from aerosol_qc.llm.ragged import rebatch
from aerosol_qc.llm.token_ids import TextEncoder

ID_TYPE = np.dtype("<u4")
SEQUENCES_PER_BATCH = 256

PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
SEQUENCE_SCHEMA = pa.schema(
    {
        "sequence_id": pa.int64(),
        "size_class": pa.int32(),
        "token_ids": pa.binary(),
        "pieces": pa.list_(PIECE_TYPE),
    }
)


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def part(self, start: int, stop: int | None = None) -> "Piece":
        return self._replace(start=self.start + start, ids=self.ids[start:stop].copy())


def compute_piece_lengths(
    num_tokens: int, capacity: int, max_padding_ratio: float
) -> list[int]:
    """Split a document's length into full slots, largest first, until the remainder nearly fills its own slot."""
    lengths = [capacity] * (num_tokens // capacity)
    remaining = num_tokens % capacity
    while remaining:
        size_class = capacity // remaining
        within_padding_limit = (
            capacity // size_class - remaining <= max_padding_ratio * num_tokens
        )
        lengths.append(
            remaining if within_padding_limit else capacity // (size_class + 1)
        )
        remaining -= lengths[-1]
    return lengths


def _pack_sequentially(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    sequence, remaining = [], capacity
    for piece in pieces:
        if len(piece.ids) >= remaining:
            yield [*sequence, piece.part(0, remaining)]
            piece = piece.part(remaining)
            sequence = []
            remaining = capacity
        if len(piece.ids):
            sequence.append(piece)
            remaining -= len(piece.ids)
    if sequence:
        yield sequence


def pack_by_size_class(
    pieces: Iterable[Piece], capacity: int
) -> Iterator[tuple[int | None, list[Piece]]]:
    """Yield (size class, sequence) pairs. Sequences left open at the end are repacked sequentially with class None."""
    open_sequences = defaultdict(list)
    for piece in pieces:
        size_class = capacity // len(piece.ids)
        open_sequences[size_class].append(piece)
        if len(open_sequences[size_class]) == size_class:
            yield size_class, open_sequences.pop(size_class)
    remaining_pieces = (
        piece
        for size_class in sorted(open_sequences)
        for piece in open_sequences[size_class]
    )
    for sequence in _pack_sequentially(remaining_pieces, capacity):
        yield None, sequence


def _concat_and_pad_ids(pieces: list[Piece], capacity: int, pad_id: int) -> bytes:
    length = sum(len(piece.ids) for piece in pieces)
    padding = np.full(
        0 if length.bit_count() == 1 else capacity - length, pad_id, ID_TYPE
    )
    return np.concatenate(
        [*(piece.ids for piece in pieces), padding], dtype=ID_TYPE
    ).tobytes()


def _build_piece_metadata(pieces: list[Piece]) -> list[tuple]:
    offsets = accumulate((len(piece.ids) for piece in pieces), initial=0)
    return [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = 2048,
    eos_id: int = 1,
    pad_id: int = 0,
    max_padding_ratio: float = 0.01,
) -> DataFrame:
    """Pack documents into sequences with `sequence_id`, `size_class`, `token_ids` (little-endian uint32) and `pieces`.

    Every row is tokenized and terminated with `eos_id`, including empty texts, duplicates and rows with a null id. The
    unused space in a document's slots is at most `max_padding_ratio` of its length; a higher ratio means fewer splits.
    Sequences are padded to `capacity` unless their length is a power of two. Their ids are unique but not consecutive.
    """
    tokenizer_json = documents.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for batch in rebatch(batches, "text"):
            encoder = encoder or TextEncoder(tokenizer_json.value)
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
            ):
                document = Piece(
                    doc_id, len(ids) + 1, 0, np.append(ids, np.uint32(eos_id))
                )
                start = 0
                for length in compute_piece_lengths(
                    document.doc_tokens, capacity, max_padding_ratio
                ):
                    yield document.part(start, start + length)
                    start += length

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = enumerate(
            pack_by_size_class(split_documents(batches), capacity),
            TaskContext.get().partitionId() << 32,
        )
        while sequence_batch := list(islice(sequences, SEQUENCES_PER_BATCH)):
            rows = [
                (
                    sequence_id,
                    size_class,
                    _concat_and_pad_ids(pieces, capacity, pad_id),
                    _build_piece_metadata(pieces),
                )
                for sequence_id, (size_class, pieces) in sequence_batch
            ]
            yield pa.record_batch(list(zip(*rows)), schema=SEQUENCE_SCHEMA)

    return documents.select(*id_and_text_columns()).mapInArrow(
        pack_partition, from_arrow_schema(SEQUENCE_SCHEMA)
    )


def unpack_pieces(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its document and sequence offsets and its slice of `token_ids`."""
    pieces_df = sequences.select("sequence_id", "token_ids", F.inline("pieces"))
    id_width = ID_TYPE.itemsize
    start_byte = (F.col("offset") * id_width + 1).cast("int")
    num_bytes = (F.col("length") * id_width).cast("int")
    return pieces_df.withColumn(
        "token_ids", F.substring("token_ids", start_byte, num_bytes)
    )
