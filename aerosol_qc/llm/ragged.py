"""NumPy helpers for ragged arrays: variable-length sequences stored as one flat array with offsets."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 2 * 2**20
GOLDEN_RATIO = 0x9E3779B97F4A7C15


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty sequence."""
    totals = np.zeros(len(offsets) - 1, np.result_type(values, np.int64))
    non_empty = offsets[:-1] < offsets[1:]
    totals[non_empty] = np.add.reduceat(
        values, offsets[:-1][non_empty], dtype=totals.dtype
    )
    return totals


def argsort_rows(*columns: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort rows of 64-bit integers, compared as unsigned.

    A plain sort is several times faster than `argsort`, so this uses an LSD radix sort that packs each digit and its
    row index into one 64-bit word.
    """
    index_bits = len(columns[0]).bit_length()
    digits = []
    used_bits = 64
    for column in reversed(columns):
        values = column.view(np.uint64)
        bits_left = int(values.max(initial=1)).bit_length()
        while bits_left > 0:
            if used_bits == 64:
                digits = [*digits, np.uint64(0)]
                used_bits = index_bits
            width = min(bits_left, 64 - used_bits)
            digits[-1], used_bits, bits_left = (
                digits[-1] | values << used_bits,
                used_bits + width,
                bits_left - width,
            )
            values = values >> width if bits_left else values
    order = None
    for digit in digits:
        packed = digit if order is None else digit[order]
        packed |= np.arange(len(packed), dtype=np.uint64)
        packed.sort()
        packed &= (1 << index_bits) - 1
        order = packed.view(np.int64) if order is None else order[packed.view(np.int64)]
    return order


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 output function, a well-mixed, invertible 64-bit hash."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ mixed >> 31


def hash_columns(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Combine columns of 64-bit integers into one 64-bit hash per row."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = hashes * GOLDEN_RATIO + column.view(np.uint64)
    return splitmix64(hashes)


def arrow_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and offsets of an Arrow string or binary array. The array must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_arrow(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat bytes and offsets. Inverse of `arrow_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def slice_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copy byte slices, which may overlap, into an Arrow binary array."""
    return bytes_to_arrow(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def rebatch(
    batches: Iterable[pa.RecordBatch], column: str, target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows by size, ending each batch with the row that brings a string or binary column to `target_bytes`."""
    pending, pending_bytes = [], 0
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch[column]).fill_null(0).to_numpy() + 64
        )
        start = 0
        while start < len(batch):
            stop = min(
                int(
                    np.searchsorted(
                        byte_offsets, byte_offsets[start] + target_bytes - pending_bytes
                    )
                ),
                len(batch),
            )
            pending.append(batch.slice(start, stop - start))
            pending_bytes += byte_offsets[stop] - byte_offsets[start]
            start = stop
            if pending_bytes >= target_bytes:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)
