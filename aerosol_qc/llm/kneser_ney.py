"""An interpolated modified Kneser-Ney language model (Chen and Goodman, 1998), for perplexity filtering.

All n-grams in the training texts are counted in Spark (`ngram_counts`) without pruning. The counts are never collected
to a single machine: training tasks write them as sharded hash maps, which scoring tasks memory-map.
"""

import json
import uuid
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.llm.corpus import id_and_text_columns, text_or_empty
from aerosol_qc.llm.hash_arrays import ShardedHashMap, HashMapReader, choose_shard_count
from aerosol_qc.llm.ngram_counts import (
    BEGIN,
    CONTEXT_COLUMNS,
    Tokens,
    count_ngrams,
    count_words,
    tokenize,
)
from aerosol_qc.llm.ragged import hash_columns, rebatch, sums
from aerosol_qc.session import output_folder
from aerosol_qc.sources.folders import Folder

ORDER = 3
MANIFEST = "model.json"
GRAMS_PER_SHARD = 750_000
TEXT_BYTES_PER_WORD_SHARD = 2**25
FALLBACK_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)
UNIGRAM_PSEUDO_COUNT = 0.5


@dataclass(frozen=True)
class LanguageModel:
    """A lightweight handle to the stored counts. `discounts[order - 1][count]` covers counts of 0, 1, 2 and 3+."""

    vocabulary: ShardedHashMap
    tables: list[ShardedHashMap]
    tokens: int
    words: int
    discounts: np.ndarray
    empty_context: np.ndarray


def load_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the most recently trained model from `folder`."""
    manifest = json.loads(spark.read.text(f"{folder}/{MANIFEST}").first()[0])
    vocabulary, *tables = (
        ShardedHashMap(**spec) for spec in (manifest["vocabulary"], *manifest["tables"])
    )
    smoothing_params = map(np.array, (manifest["discounts"], manifest["empty_context"]))
    for hash_map in (vocabulary, *tables):
        hash_map.share(spark)
    return LanguageModel(
        vocabulary, tables, manifest["tokens"], manifest["words"], *smoothing_params
    )


def estimate_discounts(counts_of_counts: np.ndarray) -> np.ndarray:
    """Estimate discounts from the numbers of n-grams with counts 1 to 4.

    Return `FALLBACK_DISCOUNTS` if any of those numbers is zero or any estimated discount is not positive.
    """
    if counts_of_counts.all():
        base_discount = counts_of_counts[0] / (
            counts_of_counts[0] + 2 * counts_of_counts[1]
        )
        counts = np.arange(1, 4)
        discounts = (
            counts
            - (counts + 1)
            * base_discount
            * counts_of_counts[1:]
            / counts_of_counts[:-1]
        )
        if (discounts > 0).all():
            return np.append(0.0, discounts)
    return np.array(FALLBACK_DISCOUNTS)


def _compute_count_histogram(spark: SparkSession, table: ShardedHashMap) -> np.ndarray:
    """Return the sum of a table's counts, followed by the numbers of n-grams with counts of 1, 2, 3, 4 and 5+."""
    column_names = ["total", "one", "two", "three", "four", "more"]

    def compute_shard_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch["id"].to_pylist()):
            counts = HashMapReader(table).column(shard, 0)
            stats = [counts.sum(), *np.bincount(np.minimum(counts, 5), minlength=6)[1:]]
            yield pa.record_batch([[value] for value in stats], names=column_names)

    shards_df = spark.range(
        table.shards,
        numPartitions=min(table.shards, spark.sparkContext.defaultParallelism),
    )
    histograms_df = shards_df.mapInArrow(
        compute_shard_histograms, ", ".join(f"{name} long" for name in column_names)
    )
    return np.array(histograms_df.groupBy().sum().first())


def train_language_model(
    documents: DataFrame, order: int = ORDER, folder: str | None = None
) -> LanguageModel:
    """Count a model of all rows' texts into a folder, by default a new one under `spark.checkpoint.dir`.

    Tokens are the words between ASCII white space, with A to Z lowered, and one end token per text. Repeated rows
    count each time. A model of no rows knows only the unknown word, and gives every text the probability one.
    """
    if order < 1:
        raise ValueError("the order of a language model is at least one")
    spark = documents.sparkSession
    texts = documents.select(text_or_empty().alias("text"))
    folder = output_folder(spark, folder)
    prefix = f"{Folder(spark, folder).uri()}/{uuid.uuid4().hex}"
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_word_shards = choose_shard_count(text_bytes, TEXT_BYTES_PER_WORD_SHARD)
    vocabulary = ShardedHashMap(
        f"{prefix}-words", num_word_shards, columns=2, tag_bytes=8
    )
    num_tokens, vocab_size = count_words(texts, vocabulary)
    vocabulary.share(spark)
    num_shards = {
        n: choose_shard_count(min(vocab_size**n, num_tokens), GRAMS_PER_SHARD)
        for n in range(1, order + 1)
    }
    tables = [
        ShardedHashMap(
            f"{prefix}-{n}", num_shards[n], 1 if n == order else CONTEXT_COLUMNS
        )
        for n in num_shards
    ]
    count_ngrams(texts, vocabulary, tables)
    for table in tables:
        table.share(spark)
    histograms = [_compute_count_histogram(spark, table) for table in tables]
    discounts = np.array(
        [estimate_discounts(histogram[1:5]) for histogram in histograms]
    )
    empty_context = np.append(histograms[0][:3], histograms[0][3:].sum())
    model = LanguageModel(
        vocabulary, tables, num_tokens, vocab_size, discounts, empty_context
    )
    manifest_df = spark.range(1, numPartitions=1).select(
        F.lit(json.dumps(asdict(model), default=np.ndarray.tolist))
    )
    manifest_df.write.mode("overwrite").text(f"{folder}/{MANIFEST}")
    return model


def _interpolate(
    lower: np.ndarray, counts: np.ndarray, context: np.ndarray, discounts: np.ndarray
) -> np.ndarray:
    """Interpolate discounted counts with the lower-order probabilities, backing off entirely for unseen contexts."""
    total, n1, n2, n3_plus = context.T
    is_unseen = total == 0
    backoff_mass = (
        discounts[1] * n1 + discounts[2] * n2 + discounts[3] * n3_plus + is_unseen
    )
    return (
        counts
        - discounts[np.minimum(counts, 3).astype(np.int64)]
        + backoff_mass * lower
    ) / (total + is_unseen)


def _compute_token_probabilities(
    model: LanguageModel, tables: list[HashMapReader], tokens: Tokens, ids: np.ndarray
) -> np.ndarray:
    """Return each token's probability, given the distinct tokens' ids. Unigrams back off to a uniform distribution."""
    rows = tables[0].lookup(hash_columns([ids]))
    uniform = np.full(len(ids), 1 / (model.words + 1))
    probabilities = _interpolate(
        uniform, rows[:, 0], model.empty_context, model.discounts[0]
    )[tokens.codes]
    rows = rows.take(tokens.codes, axis=0)
    ngrams = tokens.ending_grams(ids[tokens.codes], len(tables))
    for order in range(2, len(tables) + 1):
        begin_context = tables[order - 2].lookup(
            hash_columns(np.full((order - 1, 1), BEGIN))
        )
        contexts = tokens.before(
            rows.astype(np.result_type(rows, begin_context), copy=False), begin_context
        )
        rows = tables[order - 1].lookup(hash_columns(ngrams[-order:]))
        probabilities = _interpolate(
            probabilities, rows[:, 0], contexts[:, 1:], model.discounts[order - 1]
        )
    return probabilities


def _score_rows(
    model: LanguageModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = HashMapReader(model.vocabulary)
    tables = [HashMapReader(table) for table in model.tables]
    smoothed_total = model.tokens + UNIGRAM_PSEUDO_COUNT * (model.words + 1)
    for batch in rebatch(batches, "text", model.tables[-1].batch_bytes):
        tokens = tokenize(batch["text"])
        ids, counts = vocabulary.lookup(tokens.hashes).T.astype(np.int64, order="C")
        unigram_scores = np.log10((counts + UNIGRAM_PSEUDO_COUNT) / smoothed_total)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(tokens.offsets),
                "n_known": sums((counts > 0)[tokens.codes], tokens.offsets),
                "unigram_score": sums(unigram_scores[tokens.codes], tokens.offsets),
                "score": sums(
                    np.log10(_compute_token_probabilities(model, tables, tokens, ids)),
                    tokens.offsets,
                ),
            }
        )


def score_documents(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's `doc_id`, `n_tokens`, `n_known` (in vocabulary), `score` (log10 probability) and `perplexity`.

    `unigram_score` is a baseline: the log10 probability under a unigram model with add-0.5 smoothing. An empty text is
    scored as a single end token, and all out-of-vocabulary words share one probability.
    """
    scores_df = documents.select(*id_and_text_columns()).mapInArrow(
        partial(_score_rows, model),
        "doc_id long, n_tokens long, n_known long, unigram_score double, score double",
    )
    return scores_df.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )
