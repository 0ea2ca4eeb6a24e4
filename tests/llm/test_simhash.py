"""Tests for SimHash fingerprints, Hamming edges and connected components against reference implementations."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from aerosol_qc.llm import components, pigeonring, queries, simhash
from aerosol_qc.llm.corpus import Scratch
from tests.llm import made_up


def fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        b" ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_connected_components(
    fingerprints: dict[int, int], max_distance: int = 4
) -> dict[int, int]:
    node_ids = sorted(fingerprints)
    bits = np.array([fingerprints[node_id] % 2**64 for node_id in node_ids], np.uint64)
    adjacency, labels = np.bitwise_count(
        bits[:, None] ^ bits
    ) <= max_distance, np.arange(len(node_ids))
    while not np.array_equal(
        min_labels := np.where(adjacency, labels, len(node_ids)).min(axis=1), labels
    ):
        labels = min_labels
    return {node_id: node_ids[label] for node_id, label in zip(node_ids, labels)}


@pytest.mark.parametrize("distance", range(7))
@pytest.mark.parametrize("fingerprints", [10, 10**4, 10**6, 10**11])
def test_pigeonring_filter_has_no_false_negatives(distance, fingerprints):
    ring = pigeonring.Ring(distance)
    probes = ring.probes(ring.indexed_length(fingerprints))
    chains = ring.chains(range(1, ring.segments + 1))
    rng = random.Random(distance)
    for _ in range(500):
        diff_bits = sum(1 << bit for bit in rng.sample(range(64), distance))
        assert any(
            all(
                (diff_bits & int(masks[start])).bit_count() <= threshold
                for masks, threshold in chains
            )
            for start, mask in probes
            if not diff_bits & mask
        )


def test_components_of_dense_cluster_and_long_chain(spark, monkeypatch):
    monkeypatch.setattr(pigeonring, "BLOCK_ROWS", 40)
    rng, chain = random.Random(0), [2**62 + 12345]
    for _ in range(60):
        chain.append(
            chain[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.choice([4] * 9 + [5])))
        )
    cluster = [
        -1 ^ sum(1 << bit for bit in rng.sample(range(63), 4)) for _ in range(400)
    ]
    values = sorted({*chain, *cluster})
    with Scratch(spark) as scratch:
        df = spark.createDataFrame([(value,) for value in values], "fingerprint long")
        roots = dict(
            components.connected_components(
                pigeonring.find_hamming_edges(df, 4), scratch
            ).collect()
        )
    assert {
        value: roots.get(value, value) for value in values
    } == reference_connected_components(dict(zip(values, values)))


def test_connected_components_merge_across_batches(spark):
    nodes = random.Random(1).sample(range(1000), 90)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    pairs = [*zip(nodes[:79], nodes[1:80]), *combinations(nodes[80:], 2)]
    edges = session.createDataFrame(
        [(max(pair), min(pair)) for pair in pairs], components.EDGE_SCHEMA
    )
    with Scratch(session) as scratch:
        result = sorted(components.connected_components(edges, scratch).collect())
    assert result == sorted(
        (node, min(group))
        for group in (nodes[:80], nodes[80:])
        for node in group
        if node != min(group)
    )


def test_groups_match_brute_force(spark):
    rows = made_up.edge_case_rows()
    expected = {doc_id: fingerprint(text) for doc_id, text in rows}
    result = simhash.group_near_duplicates(made_up.documents(spark, rows)).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in result} == expected
    assert {
        row.doc_id: row.component_id for row in result
    } == reference_connected_components(expected)
    assert all(row.is_first == (row.doc_id == row.component_id) for row in result)


def test_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    rows = made_up.duplicate_and_null_id_rows()
    documents = made_up.documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert sorted((row[:2] for row in deduped_df.collect()), key=str) == sorted(
        [rows[0], rows[2], rows[-1]], key=str
    )


def test_empty_corpus(spark):
    assert simhash.drop_near_duplicates(made_up.documents(spark, [])).collect() == []


def test_near_duplicates_query_matches_reference(spark, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    hashes = {row["doc_id"]: fingerprint(row["text"]) for row in rows}
    expected = [
        (doc_id, f"{hashes[doc_id]:016x}", root)
        for doc_id, root in reference_connected_components(hashes).items()
    ]
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == expected
