"""Compact feature vectors for text classifiers: relative word frequencies by shape, length, ending and hash bucket."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from aerosol_qc.llm.ragged import arrow_to_bytes, owners, find_run_offsets
from aerosol_qc.llm.words import dictionary_encode_words, hash_strings

LENGTH_LIMITS = (1, 2, 3, 5, 7, 10, 15, 30)
SHAPES = ("lower", "capital", "title", "upper", "numeric", "other")
WORD_BUCKETS = 64
NUM_REPETITION_FEATURES = 4
NUM_FEATURES = (
    len(LENGTH_LIMITS)
    + 1
    + len(SHAPES)
    + len(string.punctuation)
    + 1
    + WORD_BUCKETS
    + NUM_REPETITION_FEATURES
    + 1
)

# Smoothing term added to the word count, so that very short texts do not get extreme frequencies.
WORD_PSEUDO_COUNT = 2


def _classify_word_shapes(words: pa.Array) -> np.ndarray:
    is_title = pc.utf8_is_title(words)
    is_upper = pc.utf8_is_upper(words)
    masks = [
        pc.utf8_is_lower(words),
        pc.and_(is_title, is_upper),
        is_title,
        is_upper,
        pc.match_substring_regex(words, "[0-9]"),
    ]
    return np.select(
        [mask.to_numpy(zero_copy_only=False) for mask in masks],
        range(len(masks)),
        len(masks),
    )


def _classify_words(words: pa.Array) -> list[tuple[np.ndarray, int]]:
    """Return (class per word, number of classes) for length, shape, trailing punctuation and hash bucket."""
    data, offsets = arrow_to_bytes(words)
    punctuation_codes = np.zeros(256, np.int64)
    punctuation_codes[list(string.punctuation.encode())] = np.arange(
        1, len(string.punctuation) + 1
    )
    return [
        (
            np.searchsorted(LENGTH_LIMITS, pc.utf8_length(words).to_numpy()),
            len(LENGTH_LIMITS) + 1,
        ),
        (_classify_word_shapes(words), len(SHAPES)),
        (punctuation_codes[data[offsets[1:] - 1]], len(string.punctuation) + 1),
        (
            (hash_strings(pc.ascii_lower(words)) % WORD_BUCKETS).astype(np.int64),
            WORD_BUCKETS,
        ),
    ]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return `NUM_FEATURES` values in [0, 1] for each text, computed over the full text."""
    words = dictionary_encode_words(texts)
    text_indices = owners(words.offsets)
    counts = [
        np.bincount(
            text_indices * num_classes + classes[words.codes],
            minlength=len(texts) * num_classes,
        ).reshape(-1, num_classes)
        for classes, num_classes in _classify_words(words.distinct)
    ]
    text_word_keys = text_indices << 32 | words.codes
    for lag in (1, 2):
        counts.append(
            np.bincount(
                text_indices[lag:][text_word_keys[lag:] == text_word_keys[:-lag]],
                minlength=len(texts),
            )
        )
    text_word_keys.sort()
    word_counts = np.diff(words.offsets)
    counts.append(
        word_counts
        - np.bincount(
            text_indices[find_run_offsets(text_word_keys)[:-1]], minlength=len(texts)
        )
    )
    counts.append(np.minimum(pc.count_substring(texts, "\n").to_numpy(), word_counts))
    counts.append(np.full(len(texts), WORD_PSEUDO_COUNT))
    return np.column_stack(counts) / (word_counts + WORD_PSEUDO_COUNT)[:, None]
