"""Corpus-wide counts for a Kneser-Ney model, stored as `ShardedHashMap` tables with one shuffle per table.

The vocabulary maps each word to its id and count. The highest-order table maps each n-gram to its count. Lower-order
tables store the continuation count (the number of distinct preceding words, or the raw count if the n-gram starts a
text), followed by statistics on the n-grams that extend it: their total count and how many have counts of 1, 2 and 3+.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.llm.corpus import eager_shuffle_cleanup
from aerosol_qc.llm.counting import (
    BLOCK_SCHEMA,
    sum_consecutive_by_key,
    sum_by_key,
    partition_into_blocks,
    aggregate_shards,
)
from aerosol_qc.llm.hash_arrays import ShardedHashMap, HashMapReader
from aerosol_qc.llm.ragged import hash_columns, rebatch
from aerosol_qc.llm.words import dictionary_encode_words, hash_strings

UNKNOWN, BEGIN, FIRST_WORD = 0, 1, 2
END_HASH = np.uint64(0)
CONTEXT_COLUMNS = 5


class Tokens(NamedTuple):
    """Dictionary-encoded words, with an end token after each text. Token `i` has the hash `hashes[codes[i]]`."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray

    def before(self, values: np.ndarray, fill_value: np.ndarray | int) -> np.ndarray:
        """Lag `values` by one token, using `fill_value` at the start of each text."""
        shifted = np.roll(values, 1, axis=0)
        shifted[self.offsets[:-1]] = fill_value
        return shifted

    def ending_grams(self, ids: np.ndarray, order: int) -> list[np.ndarray]:
        """Return the n-gram ending at each token, as one array per position. Texts are left-padded with `BEGIN`."""
        return (
            [*self.ending_grams(self.before(ids, BEGIN), order - 1), ids]
            if order > 1
            else [ids]
        )


def tokenize(texts: pa.Array) -> Tokens:
    words = dictionary_encode_words(pc.ascii_lower(texts))
    codes = np.insert(words.codes, words.offsets[1:], len(words.distinct))
    return Tokens(
        np.append(hash_strings(words.distinct), END_HASH),
        codes,
        words.offsets + np.arange(len(texts) + 1),
    )


def _emit_word_count_blocks(
    vocabulary: ShardedHashMap, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", vocabulary.batch_bytes):
        tokens = tokenize(batch["text"])
        records = sum_by_key(
            [tokens.hashes.view(np.int64), np.bincount(tokens.codes)], 1
        )
        yield partition_into_blocks(
            records, vocabulary.shard_of(records[0].view(np.uint64))
        )


def _write_vocabulary_shard(
    vocabulary: ShardedHashMap, shard: int, records: np.ndarray
) -> pa.RecordBatch:
    """Write a vocabulary shard, assigning ids by frequency rank within the shard.

    This gives frequent words small ids, which compress well, without a global sort.
    """
    hashes, counts = records
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    vocabulary.write(
        shard,
        hashes.view(np.uint64),
        np.stack([FIRST_WORD + ranks * vocabulary.shards + shard, counts]),
    )
    return pa.record_batch({"tokens": [counts.sum()], "words": [len(counts)]})


def count_words(texts: DataFrame, vocabulary: ShardedHashMap) -> tuple[int, int]:
    """Write the vocabulary and return the total and distinct token counts."""
    blocks = texts.mapInArrow(
        partial(_emit_word_count_blocks, vocabulary), BLOCK_SCHEMA
    )
    sizes_df = aggregate_shards(
        blocks,
        vocabulary.shards,
        1,
        1,
        partial(_write_vocabulary_shard, vocabulary),
        "tokens long, words long",
    )
    with eager_shuffle_cleanup(texts.sparkSession):
        return tuple(sizes_df.agg(F.sum("tokens"), F.sum("words")).first())


def _emit_ngram_count_blocks(
    vocabulary: ShardedHashMap,
    table: ShardedHashMap,
    order: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vocab_reader = HashMapReader(vocabulary)
    for batch in rebatch(batches, "text", table.batch_bytes):
        tokens = tokenize(batch["text"])
        ids = vocab_reader.lookup(tokens.hashes)[:, 0].astype(np.int64)[tokens.codes]
        records = sum_by_key(
            [*tokens.ending_grams(ids, order), np.ones(len(ids), np.int8)], order
        )
        yield partition_into_blocks(
            records, table.shard_of(hash_columns(records[:order]))
        )


def _derive_lower_order_counts(
    records: np.ndarray, stored_records: np.ndarray, order: int
) -> Iterator[np.ndarray]:
    """Yield partial continuation counts by suffix from `records`, then context statistics from `stored_records`.

    The input n-grams must be sorted and distinct.
    """
    weights = np.where(records[1] == BEGIN, records[order], records[order] > 0)
    yield np.pad(
        sum_by_key([*records[1:order], weights], order - 1),
        [(0, CONTEXT_COLUMNS - 1), (0, 0)],
    )
    counts = stored_records[order]
    context_stats = [counts, counts == 1, counts == 2, counts > 2]
    yield sum_consecutive_by_key(
        [*stored_records[: order - 1], np.zeros(len(counts), bool), *context_stats],
        order - 1,
    )


def _write_ngram_shard(
    tables: list[ShardedHashMap], order: int, shard: int, records: np.ndarray
) -> pa.RecordBatch:
    """Write an n-gram shard and return the count blocks for the next lower order.

    An n-gram with more than one `BEGIN` is only a padded form of a shorter n-gram, so it is not stored.
    """
    stored_records = (
        records if order == 1 else records.compress(records[1] != BEGIN, axis=1)
    )
    tables[order - 1].write(
        shard, hash_columns(stored_records[:order]), stored_records[order:]
    )
    if order == 1:
        return partition_into_blocks(records[:, :0], records[0, :0])
    lower_table = tables[order - 2]
    partials = _derive_lower_order_counts(records, stored_records, order)
    return pa.concat_batches(
        [
            partition_into_blocks(
                part, lower_table.shard_of(hash_columns(part[: order - 1]))
            )
            for part in partials
        ]
    )


def count_ngrams(
    texts: DataFrame, vocabulary: ShardedHashMap, tables: list[ShardedHashMap]
) -> None:
    """Write the n-gram `tables`, listed lowest order first. Only the highest order is counted directly from `texts`."""
    blocks = texts.mapInArrow(
        partial(_emit_ngram_count_blocks, vocabulary, tables[-1], len(tables)),
        BLOCK_SCHEMA,
    )
    for order, table in reversed(list(enumerate(tables, 1))):
        blocks = aggregate_shards(
            blocks,
            table.shards,
            order,
            table.columns,
            partial(_write_ngram_shard, tables, order),
            BLOCK_SCHEMA,
        )
    with eager_shuffle_cleanup(texts.sparkSession):
        blocks.write.format("noop").mode("overwrite").save()
