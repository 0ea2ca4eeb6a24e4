"""Tests for the Kneser-Ney language model against a dictionary-based reference implementation."""

import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkFiles

from aerosol_qc.llm import counting, hash_arrays, kneser_ney, queries
from tests.llm import made_up


def tokenize(text: str | None) -> list:
    return [*re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower()), "end"]


class ReferenceModel:
    def __init__(self, texts: list[str | None], order: int):
        self.order = order
        self.followers = defaultdict(Counter)
        self.discounts = {}
        self.words = Counter(token for text in texts for token in tokenize(text))
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            ngrams = {
                ngram: count for ngram, count in counts.items() if len(ngram) == size
            }
            counts.update(ngram[1:] for ngram in ngrams)
            for ngram, count in ngrams.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            n, self.discounts[size] = Counter(ngrams.values()), [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                estimated = [
                    k - (k + 1) * n[1] / (n[1] + 2 * n[2]) * n[k + 1] / n[k]
                    for k in (1, 2, 3)
                ]
                self.discounts[size] = (
                    [0, *estimated] if min(estimated) > 0 else self.discounts[size]
                )
        self.totals = {
            context: (
                successors.total(),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)]
                    for count in successors.values()
                ),
            )
            for context, successors in self.followers.items()
        }

    def grams(self, text: str | None) -> list[tuple]:
        tokens = ("begin", *tokenize(text))
        return [
            tokens[max(stop - self.order, 0) : stop]
            for stop in range(2, len(tokens) + 1)
        ]

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / (len(self.words) + 1)
        )
        if ngram[:-1] not in self.totals:
            return lower_order_prob
        count, (total, discount_mass) = (
            self.followers[ngram[:-1]][ngram[-1]],
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, text: str | None) -> tuple:
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + (len(self.words) + 1) / 2
        unigram_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in counts
        )
        score = sum(math.log10(self.probability(ngram)) for ngram in self.grams(text))
        return pytest.approx(
            (len(counts), sum(map(bool, counts)), unigram_score, score), rel=1e-9
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel([made_up.generate_text(seed, 200) for seed in range(20)], 3)
    for context in [("begin",), (b"ka", b"lo"), (b"unseen", b"mi")]:
        assert sum(
            model.probability((*context, word)) for word in [*model.words, b"unseen"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 4])
def test_sharded_model_scores_match_reference(spark, monkeypatch, tmp_path, order):
    monkeypatch.setattr(kneser_ney, "GRAMS_PER_SHARD", 2000)
    monkeypatch.setattr(kneser_ney, "TEXT_BYTES_PER_WORD_SHARD", 30_000)
    monkeypatch.setattr(counting, "RECORDS_AT_ONCE", 300)
    rows = made_up.edge_case_rows()
    train_rows = [*rows[::2], *made_up.duplicate_and_null_id_rows()]
    kneser_ney.train_language_model(
        made_up.documents(spark, train_rows), order, f"{tmp_path}/the model"
    )
    model = kneser_ney.load_language_model(spark, f"{tmp_path}/the model")
    result = kneser_ney.score_documents(made_up.documents(spark, rows), model).collect()
    reference = ReferenceModel([text for _, text in train_rows], order)
    assert {row.doc_id: row[1:5] for row in result} == {
        doc_id: reference.scores(text) for doc_id, text in rows
    }


def test_shards_and_batches_scale_with_corpus_within_bounds():
    sizes = [0, 100_000, 400_000, 10**9]
    tables = [
        hash_arrays.ShardedHashMap(
            "unused", hash_arrays.choose_shard_count(size, 1000), 1
        )
        for size in sizes
    ]
    assert [table.shards for table in tables] == [1, 101, 257, 500_001]
    assert [table.batch_bytes >> 20 for table in tables] == [2, 2, 2, 8]


def test_model_trained_on_empty_corpus(spark):
    model = kneser_ney.train_language_model(made_up.documents(spark, []))
    assert (
        kneser_ney.score_documents(made_up.documents(spark, []), model).collect() == []
    )
    assert kneser_ney.score_documents(
        made_up.documents(spark, [(None, "a b")]), model
    ).first() == (None, 3, 0, 0, 0, 1)


def test_remote_shards_are_distributed_via_spark_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(hash_arrays, "_is_mounted", lambda folder: False)
    hash_map = hash_arrays.ShardedHashMap(tmp_path.as_uri(), shards=1, columns=2)
    keys = np.random.default_rng(0).integers(2**64, size=999, dtype="u8")
    values = np.stack([np.arange(900), np.arange(900) % 3 * 2**40])
    hash_map.write(0, keys[:900], values)
    hash_map.share(spark)
    assert os.listdir(SparkFiles.get(tmp_path.name)) == ["0.arrow"]
    np.testing.assert_array_equal(
        hash_arrays.HashMapReader(hash_map).lookup(keys).T,
        np.pad(values, [(0, 0), (0, 99)]),
    )


def test_language_model_scores_on_sample_corpus(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    }
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in texts}
    reference = ReferenceModel(
        [text for doc_id, text in texts.items() if not held_out[doc_id]], 3
    )
    result = queries.language_model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in result} == held_out
    for row in result:
        assert (
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        ) == reference.scores(texts[row.doc_id])
        assert row.train_tokens == reference.words.total()
