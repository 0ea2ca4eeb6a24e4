"""Exact top-k inner product search, using one ball tree per shard and a pruning threshold shared across shards.

Vectors are hash-partitioned into shards and queries into blocks. Both hash on ID and vector, so duplicates of either
do not cause skew. Shards are searched in batches of geometrically increasing size. Each query uses its k-th best score
from earlier batches as a threshold, so a shard can prune from its first ball and return only viable candidates.
"""

import math
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.llm.ball_tree import NO_SCORE, TopKSearch
from aerosol_qc.llm.corpus import Scratch, store

# Partitions stay small until all cores are in use, then grow up to a size limit to reduce data replication.
SHARD_VECTORS = 8192
BLOCK_QUERIES = 1024
COMPONENTS_PER_PARTITION = 2**22

WAVE_GROWTH = 8

# Inner products fit in int64 when both vectors have a squared norm below this limit.
MAX_INT64_SQUARED_NORM = 9e18

# On overflow, `score` is clamped and results are ordered by `wide`, an order-preserving encoding of the exact value.
MAX_SCORE = 2**63 - 1
WIDE_SCORE_BYTES = 264
RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.int64(),
        "wide": pa.binary(),
    }
)


def quantize(
    rows: DataFrame,
    scale: float,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Quantize each component to `floor(scale * x)` and return the distinct (`vec_id`, `vector`) pairs.

    Rows are dropped if the ID or vector is null, or if any scaled component is null or non-finite.
    """
    scaled = F.transform(
        vector_column, lambda component: component.cast("double") * scale
    )
    valid_df = rows.filter(
        F.col(id_column).isNotNull() & F.forall(scaled, lambda x: F.abs(x) < math.inf)
    )
    # Large doubles are already integral, and `floor` would clamp them to int64.
    quantized = F.transform(
        scaled,
        lambda x: F.when(F.abs(x) < 2.0**53, F.floor(x).cast("double")).otherwise(x),
    )
    return valid_df.select(
        F.col(id_column).cast("long").alias("vec_id"), quantized.alias("vector")
    ).distinct()


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    columns = [table["vector"].combine_chunks() for table in tables]
    lengths = [column.value_lengths().to_numpy() for column in columns]
    positions = np.arange(max(vector_lengths.max() for vector_lengths in lengths))
    matrices = [np.zeros((len(column), len(positions))) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[positions < row_lengths[:, None]] = column.flatten().to_numpy()
    return matrices


def _search_int64(
    query_ids: np.ndarray,
    queries: np.ndarray,
    thresholds: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    if not len(queries) or not len(vectors):
        return RESULT_SCHEMA.empty_table()
    search = TopKSearch(query_ids, queries.astype(np.int64), thresholds, k)
    search.visit(ids, vectors.astype(np.int64))
    hits = np.nonzero(search.scores != NO_SCORE)
    wide_scores = pa.nulls(len(hits[0]), pa.binary())
    return pa.table(
        [query_ids[hits[0]], search.ids[hits], search.scores[hits], wide_scores],
        schema=RESULT_SCHEMA,
    )


def _search_arbitrary_precision(
    query_ids: np.ndarray,
    queries: np.ndarray,
    ids: np.ndarray,
    vectors: np.ndarray,
    k: int,
) -> pa.Table:
    """Run a brute-force top-k search using arbitrary-precision integers."""
    if not len(queries) or not len(vectors):
        return RESULT_SCHEMA.empty_table()
    to_python_ints = np.frompyfunc(int, 1, 1)
    results = []
    vectors = to_python_ints(vectors)
    for query_id, query in zip(query_ids.tolist(), queries):
        best_products = {}
        for negated_product, vec_id in sorted(
            zip(vectors @ to_python_ints(-query), ids.tolist())
        ):
            best_products.setdefault(vec_id, -negated_product)
        best_products.pop(query_id, None)
        for vec_id, product in islice(best_products.items(), k):
            score = max(-MAX_SCORE - 1, min(product, MAX_SCORE))
            wide_score = (
                None
                if score == product
                else (product + 256**WIDE_SCORE_BYTES // 2).to_bytes(WIDE_SCORE_BYTES)
            )
            results.append(
                {
                    "query_id": query_id,
                    "vec_id": vec_id,
                    "score": score,
                    "wide": wide_score,
                }
            )
    return pa.Table.from_pylist(results, RESULT_SCHEMA)


def _search_shard(k: int, queries: pa.Table, shard: pa.Table) -> pa.Table:
    if not len(queries) or not len(shard):
        return RESULT_SCHEMA.empty_table()
    query_ids = queries["query_id"].to_numpy()
    ids = shard["vec_id"].to_numpy()
    thresholds, (query_vectors, vectors) = queries["floor"].fill_null(
        NO_SCORE
    ).to_numpy(), _to_padded_matrices(queries, shard)
    with np.errstate(over="ignore"):
        query_fits_int64, fits_int64 = (
            np.square(matrix).sum(axis=1) < MAX_INT64_SQUARED_NORM
            for matrix in (query_vectors, vectors)
        )
    return pa.concat_tables(
        [
            _search_int64(
                query_ids[query_fits_int64],
                query_vectors[query_fits_int64],
                thresholds[query_fits_int64],
                ids[fits_int64],
                vectors[fits_int64],
                k,
            ),
            _search_arbitrary_precision(
                query_ids[query_fits_int64],
                query_vectors[query_fits_int64],
                ids[~fits_int64],
                vectors[~fits_int64],
                k,
            ),
            _search_arbitrary_precision(
                query_ids[~query_fits_int64],
                query_vectors[~query_fits_int64],
                ids,
                vectors,
                k,
            ),
        ]
    )


def _choose_partition_count(rows: DataFrame, min_partition_rows: int) -> int:
    row_count, dimensions = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    rows_per_core = row_count // rows.sparkSession.sparkContext.defaultParallelism
    return (
        row_count
        // max(
            min_partition_rows,
            min(rows_per_core, COMPONENTS_PER_PARTITION // (dimensions or 1)),
        )
        + 1
    )


def _part(column: str, num_partitions: int) -> Column:
    return F.pmod(F.xxhash64(column, "vector"), F.lit(num_partitions)).cast("int")


def _explode_range(indices: range) -> Column:
    return F.explode(F.sequence(F.lit(indices[0]), F.lit(indices[-1])))


def _search_shard_batch(
    queries: DataFrame, vectors: DataFrame, blocks: range, shards: range, k: int
) -> DataFrame:
    grouped_queries = queries.withColumn("shard", _explode_range(shards)).groupBy(
        "shard", "block"
    )
    batch_vectors = vectors.filter(
        F.col("shard").between(shards[0], shards[-1])
    ).withColumn("block", _explode_range(blocks))
    return grouped_queries.cogroup(
        batch_vectors.groupBy("shard", "block")
    ).applyInArrow(
        lambda block, shard: _search_shard(k, block, shard),
        "query_id long, vec_id long, score long, wide binary",
    )


def top_inner_products(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Return the top `k` matches by inner product for each query ID, as `query_id`, `rank`, `vec_id` and `score`.

    Both inputs must be in the format returned by `quantize`. Self-matches are excluded and ties go to the smaller ID.
    If there are fewer than `k` candidates, all are returned. Shorter vectors are zero-padded. If an ID has multiple
    vectors, all are searched and the maximum product per ID pair is used. Products that overflow int64 are ranked
    exactly but have a null `score`.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    overflow_sign = F.when(F.col("wide").isNotNull(), F.signum("score")).otherwise(0)
    max_product = F.max(F.struct("score", overflow_sign.alias("beyond"), "wide")).alias(
        "product"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("product"), "vec_id")
    )
    with Scratch(vectors.sparkSession) as scratch:
        vectors = scratch.store(vectors.select("vec_id", "vector"))
        queries = scratch.store(queries.selectExpr("vec_id AS query_id", "vector"))
        num_shards = _choose_partition_count(vectors, SHARD_VECTORS)
        num_blocks = _choose_partition_count(queries, BLOCK_QUERIES)
        vectors = vectors.withColumn("shard", _part("vec_id", num_shards))
        queries = queries.withColumn("block", _part("query_id", num_blocks))
        top_k_df = queries.selectExpr(
            "query_id", "0 AS rank", "0L AS vec_id", "0L AS score", "X'' AS wide"
        ).limit(0)
        shard_batch = range(1)
        while shard_batch:
            thresholds = top_k_df.filter(F.col("rank") == k).selectExpr(
                "query_id", "score AS floor"
            )
            candidates = _search_shard_batch(
                queries.join(thresholds, "query_id", "left"),
                vectors,
                range(num_blocks),
                shard_batch,
                k,
            )
            pairs = (
                candidates.unionByName(top_k_df.drop("rank"))
                .groupBy("query_id", "vec_id")
                .agg(max_product)
            )
            ranked_df = pairs.select(
                "query_id",
                rank.alias("rank"),
                "vec_id",
                "product.score",
                "product.wide",
            )
            shard_batch = range(
                shard_batch.stop, min(shard_batch.stop * WAVE_GROWTH, num_shards)
            )
            top_k_df = (scratch.store if shard_batch else store)(
                ranked_df.filter(F.col("rank") <= k)
            )
    return top_k_df.withColumn(
        "score", F.when(F.col("wide").isNull(), F.col("score"))
    ).drop("wide")
