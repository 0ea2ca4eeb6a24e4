"""Suffix sorting for repetitive text using prefix-free parsing (Boucher et al., 2019).

A trigger is a short string whose rolling hash is below a threshold. Each phrase runs from one trigger to the end of
the next, so no phrase suffix is a proper prefix of another. Text suffixes can therefore be ordered by their phrase
suffixes, with ties broken by the following suffixes of the parse. Only the dictionary of distinct phrases and the
parse are suffix-sorted, and for repetitive text both are much smaller than the input.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerosol_qc.llm.ragged import (
    GOLDEN_RATIO,
    arrow_to_bytes,
    slice_bytes,
    owners,
    concat_ranges,
    find_run_offsets,
    argsort_rows,
)

TRIGGER_BYTES = 4
TRIGGER_SPACING = 16
HASH_BASE = GOLDEN_RATIO
COMPARISONS_PER_BATCH = 2**14


class PrefixFreeParse(NamedTuple):
    """Texts parsed into dictionary-encoded phrases.

    Phrase `j` is `dictionary[codes[j]]` and starts at byte `starts[j]`. `offsets` delimits each text's phrases.
    """

    dictionary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray


def rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash, modulo 2**64, of each `width`-byte window. Only the high bits are well mixed."""
    byte_hashes = data.astype(np.uint64)
    byte_hashes += 1
    byte_hashes *= HASH_BASE
    hashes, hashed_width = byte_hashes, 1
    for bit in f"{width:b}"[1:]:
        for tail, tail_width in [(hashes, hashed_width), (byte_hashes, 1)][
            : 1 + int(bit)
        ]:
            hashes = hashes[:-tail_width] * pow(HASH_BASE, tail_width, 2**64)
            hashes += tail[hashed_width:]
            hashed_width += tail_width
    return hashes


def parse_texts(data: np.ndarray, offsets: np.ndarray) -> PrefixFreeParse:
    """Split non-empty texts into phrases at triggers. The first and last phrases extend to the text boundaries."""
    is_phrase_start = np.zeros(len(data), bool)
    hashes = rolling_hashes(data, TRIGGER_BYTES)
    is_phrase_start[: len(hashes)] = hashes < 2**64 // TRIGGER_SPACING
    is_phrase_start[np.maximum(offsets[1:, None] - np.arange(1, TRIGGER_BYTES), 0)] = (
        False
    )
    is_phrase_start[offsets[:-1]] = True
    starts = np.flatnonzero(is_phrase_start)
    phrase_offsets = np.searchsorted(starts, offsets)
    ends = np.roll(starts, -1) + TRIGGER_BYTES
    ends[phrase_offsets[1:] - 1] = offsets[1:]
    encoded = slice_bytes(data, starts, ends - starts).dictionary_encode()
    return PrefixFreeParse(
        encoded.dictionary, encoded.indices.to_numpy(), starts, phrase_offsets
    )


def compute_suffix_ranks(
    symbols: np.ndarray, offsets: np.ndarray, depth: int
) -> np.ndarray:
    """Compute the 1-based inverse suffix array of multiple sequences by prefix doubling to at least `depth` symbols.

    Suffixes stop at sequence boundaries. Suffixes that are equal over the compared prefix share a rank.
    """
    size = len(symbols)
    tied = slots = np.arange(size)
    suffix_lengths = np.repeat(offsets[1:], np.diff(offsets)) - tied
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    width = max((63 - size.bit_length()) // symbol_bits, 1)
    padded = np.pad(symbols.astype(np.int64) + 1, (0, width))
    keys = np.zeros(size, np.int64)
    for step in range(width):
        keys <<= symbol_bits
        keys |= padded[step : step + size]
    keys &= -1 << symbol_bits * np.maximum(width - suffix_lengths, 0)
    ranks = np.zeros(size + 1, np.int64)
    while True:
        order = argsort_rows(keys)
        tied = tied[order]
        group_offsets = find_run_offsets(keys[order])
        group_sizes = np.diff(group_offsets)
        ranks[tied] = np.repeat(slots[group_offsets[:-1]] + 1, group_sizes)
        unresolved = np.flatnonzero(
            np.repeat(group_sizes > 1, group_sizes) & (suffix_lengths[tied] >= width)
        )
        if width >= depth or not len(unresolved):
            return ranks[:-1]
        tied, slots = tied[unresolved], slots[unresolved]
        keys = ranks[tied] * (size + 1) + ranks[tied + width] * (
            suffix_lengths[tied] > width
        )
        width *= 2


def argsort_suffixes(
    data: np.ndarray, offsets: np.ndarray, positions: np.ndarray, depth: int
) -> np.ndarray:
    """Return the indices that sort the suffixes at `positions` by their first `depth` bytes."""
    parse = parse_texts(data, offsets)
    dictionary_bytes, dictionary_offsets = arrow_to_bytes(parse.dictionary)
    dictionary_ranks = compute_suffix_ranks(dictionary_bytes, dictionary_offsets, depth)
    entry_starts = dictionary_offsets[parse.codes]
    next_parse_ranks = np.roll(
        compute_suffix_ranks(dictionary_ranks[entry_starts], parse.offsets, depth), -1
    )
    next_parse_ranks[parse.offsets[1:] - 1] = 0
    phrase_indices = owners(np.append(parse.starts, len(data)))[positions]
    phrase_suffix_ranks = dictionary_ranks[
        (entry_starts - parse.starts)[phrase_indices] + positions
    ]
    return argsort_rows(
        phrase_suffix_ranks * (len(parse.codes) + 1) + next_parse_ranks[phrase_indices]
    )


def _find_equal_window_runs(
    data: np.ndarray, positions: np.ndarray, width: int
) -> np.ndarray:
    """Return the offsets of runs in `positions` whose `width`-byte windows are identical."""
    windows = np.ndarray(len(data) - width + 1, f"V{width}", data, strides=(1,))
    boundary_masks = [[True]]
    for start in range(0, len(positions), COMPARISONS_PER_BATCH):
        batch = windows[positions[start : start + COMPARISONS_PER_BATCH + 1]]
        strings = pa.Array.from_buffers(
            pa.binary(width), len(batch), [None, pa.py_buffer(batch.view(np.uint8))]
        )
        boundary_masks.append(
            pc.not_equal(strings[1:], strings[:-1]).to_numpy(zero_copy_only=False)
        )
    return np.flatnonzero(np.concatenate([*boundary_masks, [True]]))


def flag_duplicate_windows(
    data: np.ndarray, offsets: np.ndarray, source_starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask, in text order, of the `width`-byte windows that also occur at an earlier source position.

    Every text must contain at least one window. Its window `i` has source position `source_starts[text] + i`.
    """
    window_counts = np.diff(offsets) - width + 1
    positions = concat_ranges(offsets[:-1], window_counts)
    order = argsort_suffixes(data, offsets, positions, width)
    runs = _find_equal_window_runs(data, positions[order], width)
    source_positions = concat_ranges(source_starts, window_counts)[order]
    is_duplicate = np.empty(len(order), bool)
    is_duplicate[order] = source_positions > np.repeat(
        np.minimum.reduceat(source_positions, runs[:-1]), np.diff(runs)
    )
    return is_duplicate
