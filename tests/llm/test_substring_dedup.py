"""Tests for suffix sorting and substring deduplication against brute-force implementations."""

import hashlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from aerosol_qc.llm import anchors, prefix_free, queries, substring_dedup
from aerosol_qc.llm.ragged import arrow_to_bytes
from tests.llm import made_up

BLOCKS = st.lists(st.binary(min_size=1, max_size=40), min_size=1, max_size=4)
REPETITIVE_TEXTS = BLOCKS.flatmap(
    lambda blocks: st.lists(
        st.lists(st.sampled_from(blocks), min_size=1, max_size=12).map(b"".join),
        min_size=1,
    )
)


def brute_force_dedup(rows: list[tuple], width: int) -> dict[int, tuple[list, bytes]]:
    seen, results = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                removed[start : start + width] = True
            seen.add(data[start : start + width])
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed.__getitem__)
            if is_removed
        ]
        results[doc_id] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed].tobytes()
    return results


@settings(deadline=None)
@given(REPETITIVE_TEXTS, st.sampled_from([3, 20, 1000]))
def test_prefix_free_suffix_sort_matches_naive_sort(texts, depth):
    data, offsets = arrow_to_bytes(pa.array(texts))
    suffixes = [
        text[start : start + depth] for text in texts for start in range(len(text))
    ]
    order = prefix_free.argsort_suffixes(data, offsets, np.arange(len(data)), depth)
    assert [suffixes[position] for position in order] == sorted(suffixes)


def test_duplicate_texts_do_not_grow_dictionary():
    text = made_up.generate_text(0, 500)
    single, repeated = (
        prefix_free.parse_texts(*arrow_to_bytes(pa.array([text] * copies)))
        for copies in (1, 50)
    )
    assert (
        repeated.dictionary.equals(single.dictionary)
        and 20 < len(single.codes) < len(text) / 5
    )


@pytest.mark.parametrize("width, tiny_limits", [(100, False), (100, True), (12, True)])
def test_dedup_matches_brute_force(spark, monkeypatch, width, tiny_limits):
    if tiny_limits:
        monkeypatch.setattr(substring_dedup, "SLAB_BYTES", 1500)
        monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 2000)
        monkeypatch.setattr(anchors, "HOT_IN_BATCH", 4)
        monkeypatch.setattr(anchors, "HOT_IN_CORPUS", 6)
        monkeypatch.setattr(anchors, "WINDOWS_IN_CACHE", 333)
    rows = made_up.edge_case_rows()
    result = substring_dedup.remove_duplicate_bytes(
        made_up.documents(spark, rows), width
    ).collect()
    assert {row.doc_id: (row.spans, row.kept) for row in result} == brute_force_dedup(
        rows, width
    )


def test_text_dedup_respects_utf8_boundaries_and_preserves_columns(spark):
    shared = made_up.generate_text(7, 30)
    documents = made_up.documents(
        spark, [(1, f"é{shared}é"), (2, f"x©{shared}èy"), (3, None), (4, shared)]
    )
    result = substring_dedup.remove_duplicate_text(documents)
    assert result.columns == documents.columns
    assert [row.text for row in result.sort("doc_id").collect()] == [
        f"é{shared}é",
        "xy",
        None,
        "",
    ]


def test_identical_rows_keep_their_text_and_null_ids_sort_last(spark):
    result = substring_dedup.remove_duplicate_bytes(
        made_up.documents(spark, made_up.duplicate_and_null_id_rows())
    ).collect()
    assert len(result) == 6
    assert all(len(row.kept) == (row.n_bytes if row.doc_id else 0) for row in result)


def test_many_duplicates_with_shared_or_distinct_ids(spark):
    first = made_up.generate_text(1, 60)
    second = made_up.generate_text(2, 60)
    rows = [(0, first)] * 20_000 + [(doc_id, second) for doc_id in range(1, 20_000)]
    result = (
        substring_dedup.remove_duplicate_bytes(made_up.documents(spark, rows))
        .groupBy("kept")
        .count()
    )
    assert dict(result.collect()) == {
        first.encode(): 20_000,
        second.encode(): 1,
        b"": 19_998,
    }


def test_empty_corpus(spark):
    assert (
        substring_dedup.remove_duplicate_bytes(made_up.documents(spark, [])).collect()
        == []
    )


def test_repeated_passages_query_matches_brute_force(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ]
    expected = {
        doc_id: (
            sum(stop - start for start, stop in spans),
            len(spans),
            hashlib.sha256(deduped_bytes).hexdigest(),
        )
        for doc_id, (spans, deduped_bytes) in brute_force_dedup(rows, 100).items()
    }
    assert {
        row.doc_id: row[2:]
        for row in queries.repeated_passages(spark, sample_dir).collect()
    } == expected
