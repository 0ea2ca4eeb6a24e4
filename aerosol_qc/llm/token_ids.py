"""Token ids of many texts from a `tokenizers` file, paying for each distinct word once where the tokenizer allows."""

import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from aerosol_qc.llm.ragged import (
    bytes_to_arrow,
    arrow_to_bytes,
    to_list_array,
    lengths_to_offsets,
)
from aerosol_qc.llm.words import dictionary_encode_words

WORD_CACHE_SIZE = 500_000
WORDS_PER_CALL = 256

# Words of several kinds and cases, with every kind of ASCII white space.
SPACING_PROBE = (
    " It's  a\tTest, or; is: it?! No...\n12 .\r\n- e\x0b\u0301x\x0cEND a_b c-d e(f) g#1"
)


def _separate_punctuation(texts: pa.Array, marks: set[str]) -> pa.Array:
    """Put a space between a letter and a mark after it, so that "word", "word," and "word." are one word."""
    data, offsets = arrow_to_bytes(texts)
    letter, mark = 1, 2
    kind_of = bytes(
        letter if char in string.ascii_letters else mark * (char in marks)
        for char in map(chr, range(256))
    )
    kinds = np.frombuffer(data.tobytes().translate(kind_of), np.uint8)
    gaps = np.flatnonzero((kinds[:-1] == letter) & (kinds[1:] == mark)) + 1
    return bytes_to_arrow(
        np.insert(data, gaps, ord(" ")), offsets + np.searchsorted(gaps, offsets)
    ).view(pa.string())


class TextEncoder:
    """Encodes texts as the tokenizer does without special tokens.

    A tokenizer that marks word ends and drops white space and case encodes each word alone. For such a one, the ids
    of a bounded number of words are remembered.
    """

    def __init__(self, definition: str):
        # A task has one core, on which the tokenizer's own threads would only wait for each other.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._word_ids = pa.array([], pa.list_(pa.uint32()))
        added = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._marks = set(string.punctuation).difference("'", *added)
        self._word_by_word = False
        if suffix := getattr(self._tokenizer.model, "end_of_word_suffix", None):
            tokens = map(
                self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
            )
            self._ends_word = np.array([token.endswith(suffix) for token in tokens])
            (by_word,) = self._encode_by_word(pa.array([SPACING_PROBE]))
            self._word_by_word = np.array_equal(
                by_word, self._encode_text(SPACING_PROBE)
            )

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of each text."""
        if self._word_by_word:
            return self._encode_by_word(texts)
        return [self._encode_text(text) for text in texts.to_pylist()]

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.uint32,
        )

    def _encode_by_word(self, texts: pa.Array) -> list[np.ndarray]:
        words = dictionary_encode_words(_separate_punctuation(texts, self._marks))
        spelled = words.distinct
        lowered = pc.if_else(
            pc.utf8_is_alpha(spelled), pc.ascii_lower(spelled), spelled
        ).dictionary_encode()
        occurrences = self._ids_of_words(lowered.dictionary).take(
            lowered.indices.take(words.codes)
        )
        return np.split(
            occurrences.flatten().to_numpy(),
            occurrences.offsets.to_numpy()[words.offsets[1:-1]],
        )

    def _ids_of_words(self, words: pa.Array) -> pa.Array:
        places = np.full(len(words), -1)
        found = pc.index_in(self._words, words)
        places[found.drop_null().to_numpy()] = np.flatnonzero(found.is_valid())
        known, known_ids = [self._words], [self._word_ids]
        alphabetic = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        for only_letters in (True, False):
            unknown = np.flatnonzero((places < 0) & (alphabetic == only_letters))
            places[unknown] = sum(map(len, known)) + np.arange(len(unknown))
            known.append(words.take(unknown))
            for first in range(0, len(unknown), WORDS_PER_CALL):
                some = (
                    known[-1]
                    .slice(first, WORDS_PER_CALL)
                    .to_numpy(zero_copy_only=False)
                )
                known_ids.append(self._encode_words(some, only_letters))
        word_ids = pa.concat_arrays(known_ids)
        if len(self._words) < WORD_CACHE_SIZE:
            self._words, self._word_ids = pa.concat_arrays(known), word_ids
        return word_ids.take(places)

    def _encode_words(self, words: np.ndarray, only_letters: bool) -> pa.Array:
        """Words of letters have a word end each, so they can be encoded as one text and told apart afterwards."""
        if only_letters:
            ids = self._encode_text(" ".join(words))
            ends = np.flatnonzero(self._ends_word[ids]) + 1
            if len(ends) == len(words):
                return to_list_array(ids, np.append(0, ends))
        each = [self._encode_text(word) for word in words]
        return to_list_array(
            np.concatenate(each),
            lengths_to_offsets(np.array([len(ids) for ids in each])),
        )
