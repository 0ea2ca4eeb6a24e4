"""Tests for exact top-k vector search against brute-force inner products."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from aerosol_qc.llm import ball_tree, queries, vector_search

VECTORS_SCHEMA = "vec_id long, embedding array<double>, score string"


def search(spark, vectors: list[tuple], k: int) -> list[tuple]:
    quantized = vector_search.quantize(
        spark.createDataFrame([(*row, "other") for row in vectors], VECTORS_SCHEMA), 1
    )
    return sorted(
        vector_search.top_inner_products(
            quantized.filter("vec_id % 5 = 0"), quantized, k
        ).collect()
    )


def test_ties_and_duplicates_across_search_rounds(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    monkeypatch.setattr(ball_tree, "LEAF_VECTORS", 4)
    vectors = np.random.default_rng(0).integers(-3, 4, (400, 4))
    vectors[::3], vectors[10] = vectors[0], 0
    expected = []
    for query_id in range(0, 400, 5):
        scores = vectors @ vectors[query_id]
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:7]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    assert search(spark, list(enumerate((vectors + 0.5).tolist())), 7) == expected


@pytest.mark.parametrize(
    "distinct_ids, stretch",
    [(60, 1), (300, 2**32), (60, 2**600)],
    ids=["ids", "long", "both"],
)
def test_search_handles_duplicate_ids_and_large_norms(
    spark, monkeypatch, distinct_ids, stretch
):
    monkeypatch.setattr(vector_search, "SHARD_VECTORS", 100)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 30)
    vectors = np.random.default_rng(0).integers(-9, 10, (300, 4)).astype(object)
    vectors[::70] *= stretch
    ids = [i % distinct_ids if i % 3 or distinct_ids == 300 else 5 for i in range(300)]
    expected = []
    for query_id in sorted(set(ids) & set(range(0, 300, 5))):
        products = (vectors[np.equal(ids, query_id)] @ vectors.T).max(axis=0)
        scores = {
            vec_id: max(products[np.equal(ids, vec_id)])
            for vec_id in set(ids) - {query_id}
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:7], 1
        ):
            expected.append(
                (
                    query_id,
                    rank,
                    vec_id,
                    scores[vec_id] if abs(scores[vec_id]) < 2**63 else None,
                )
            )
    assert search(spark, list(zip(ids, vectors.astype(float).tolist())), 7) == expected


def test_edge_case_vectors(spark):
    vectors = [
        (0, [2e9 + 1, -1.0]),
        (0, [2e9 + 1, -1.0]),
        (1, [2e9 + 1]),
        (2, []),
        (3, [-1.0, 1.0, 9.0]),
        (3, [5.0]),
        (None, [1.0]),
        (5, None),
        (10, [None]),
        (15, [float("nan")]),
        (20, [float("-inf")]),
        (25, [1e30]),
    ]
    assert search(spark, vectors, 20) == [
        (0, 1, 25, None),
        (0, 2, 1, 2_000_000_001**2),
        (0, 3, 3, 10_000_000_005),
        (0, 4, 2, 0),
        (25, 1, 0, None),
        (25, 2, 1, None),
        (25, 3, 3, None),
        (25, 4, 2, 0),
    ]
    assert search(spark, [], 20) == []


def test_bounds_and_score_threshold_prune_most_inner_products():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (20_000, 3))
    ids = np.arange(len(vectors))
    no_threshold = np.full(50, ball_tree.NO_SCORE)
    baseline = ball_tree.TopKSearch(ids[:50], vectors[:50], no_threshold, 5)
    baseline.visit(ids, vectors)
    with_threshold = ball_tree.TopKSearch(
        ids[:50], vectors[:50], baseline.scores[:, -1], 5
    )
    with_threshold.visit(ids, vectors)
    np.testing.assert_array_equal(with_threshold.ids, baseline.ids)
    assert with_threshold.products < baseline.products < 0.3 * 50 * len(vectors)


def test_query_and_reference_sql_keep_max_score_for_duplicate_id(spark, tmp_path):
    vectors = pa.array([[1, 0], [-1, 0], [2, 0], [1, 1]], pa.list_(pa.float32()))
    embeddings = pa.table({"vec_id": [0, 1, 1, 2], "embedding": vectors})
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = [(0, 1, 1, 2 * 64**2), (0, 2, 2, 64**2)]
    conn = duckdb.connect().register("embeddings", embeddings)
    assert sorted(conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()) == expected
    assert (
        sorted(queries.nearest_embeddings(spark, str(tmp_path)).collect()) == expected
    )


def test_nearest_embeddings_query_matches_reference_sql(spark, sample_dir):
    conn = duckdb.connect()
    conn.sql(f"CREATE VIEW embeddings AS FROM '{sample_dir}/embeddings.parquet'")
    expected = sorted(conn.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall())
    assert sorted(queries.nearest_embeddings(spark, sample_dir).collect()) == expected
