"""Tests for the I-Match lexicon and fingerprints against reference term sets."""

import math
import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from aerosol_qc.llm import imatch
from tests.llm import made_up

IDF_RANGE = (math.log(2), math.log(40))


def term_hashes(text: str | None) -> set[int]:
    terms = {
        word.decode().strip(string.punctuation).lower()
        for word in (text or "").encode().split()
    } - {""}
    return {
        int.from_bytes(xxhash.xxh3_64_digest(term.encode()), signed=True)
        for term in terms
    }


@pytest.fixture(scope="module")
def rows():
    return made_up.edge_case_rows() + made_up.duplicate_and_null_id_rows()


@pytest.fixture(scope="module")
def lexicon(spark, rows):
    return imatch.build_lexicon(made_up.documents(spark, rows), IDF_RANGE)


def test_first_signature_hashes_sorted_terms_in_idf_range(spark, rows, lexicon):
    doc_freqs = Counter(term for _, text in rows for term in term_hashes(text))
    expected_terms = {
        term
        for term, count in doc_freqs.items()
        if IDF_RANGE[0] <= math.log(len(rows) / count) <= IDF_RANGE[1]
    }
    assert {term for (term,) in lexicon.terms.collect()} == expected_terms
    result = imatch.add_fingerprints(
        made_up.documents(spark, rows), lexicon, fingerprint="text"
    ).collect()
    assert len(result) == len(rows)
    assert len({(row.text, row.fingerprint) for row in result}) == len(
        {text for _, text in rows}
    )
    for row in result:
        if terms := sorted(term_hashes(row.text) & expected_terms):
            assert row.fingerprint[:8] == xxhash.xxh32_hexdigest(
                np.array(terms, "<i8").tobytes()
            )


def test_joined_and_broadcast_lexicons_give_same_fingerprints(
    spark, rows, lexicon, monkeypatch
):
    documents = made_up.documents(spark, rows)
    broadcast_rows = imatch.add_fingerprints(
        documents, lexicon, signed="text"
    ).collect()
    monkeypatch.setattr(imatch, "BROADCAST_TERMS", 0)
    assert Counter(
        imatch.add_fingerprints(documents, lexicon, signed="text").collect()
    ) == Counter(broadcast_rows)


def test_similarity_approximates_jaccard_index(spark):
    def make_text(pair_id: int, start: int) -> str:
        return " ".join(f"w{pair_id}x{i}" for i in range(start, start + 150))

    pairs = [
        (shift, make_text(pair_id, 0), make_text(pair_id, shift))
        for pair_id in range(60)
        for shift in (0, 17, 50, 150)
    ]
    pairs_df = spark.createDataFrame(
        [*pairs, (-1, None, ""), (-2, "?", "!")],
        "shift long, text string, other string",
    )
    lexicon = imatch.build_lexicon(
        pairs_df.selectExpr("concat_ws(' ', text, other) AS text"), (0, math.inf)
    )
    fingerprints_df = imatch.add_fingerprints(
        pairs_df, lexicon, left="text", right="other"
    )
    means = dict(
        fingerprints_df.withColumn("near", imatch.estimate_similarity("left", "right"))
        .groupBy("shift")
        .avg("near")
        .collect()
    )
    assert [means[shift] for shift in (0, 150, -1, -2)] == [1, 0, 1, 0]
    assert [means[17], means[50]] == pytest.approx([0.8, 0.5], abs=0.07)


@pytest.mark.parametrize(
    "copies, exact, joined",
    [(100, True, False), (100, False, True), (1800, False, False)],
)
def test_near_duplicates_remain_similar_in_large_cluster(
    spark, monkeypatch, copies, exact, joined
):
    # Synthetic corpus: 200 unrelated texts plus a duplicate cluster making up a third or 90% of the rows.
    def make_text(*parts: list[str]) -> str:
        return " ".join(sum(parts, [f"common{i}" for i in range(30)]))

    base, *unrelated = ([f"w{seed}x{i}" for i in range(150)] for seed in range(201))
    cluster = [
        make_text(base) if exact else make_text(base, [f"copy{i}"])
        for i in range(copies)
    ]
    lexicon = imatch.build_lexicon(
        made_up.documents(
            spark, list(enumerate([*cluster, *map(make_text, unrelated)]))
        )
    )
    pairs = [
        (
            kind,
            make_text(base),
            make_text(
                base[:offset], other[:num_replaced], base[offset + num_replaced :]
            ),
        )
        for start, other in enumerate(unrelated[:40])
        for kind, offset, num_replaced in (
            ("word", start, 1),
            ("third", start, 50),
            ("all", 0, 150),
        )
    ]
    if joined:
        monkeypatch.setattr(imatch, "BROADCAST_TERMS", 0)
    pairs_df = spark.createDataFrame(pairs, "kind string, text string, other string")
    fingerprints_df = imatch.add_fingerprints(
        pairs_df, lexicon, left="text", right="other"
    )
    result = fingerprints_df.select(
        "kind", imatch.estimate_similarity("left", "right")
    ).collect()
    similarities = {
        kind: [value for row_kind, value in result if row_kind == kind]
        for kind in ("word", "third", "all")
    }
    assert min(similarities["word"]) > 0.85
    assert 0.25 < np.mean(similarities["third"]) < 0.65
    assert max(similarities["all"]) == 0


def test_empty_corpus(spark):
    documents = made_up.documents(spark, [])
    assert (
        imatch.add_fingerprints(
            documents, imatch.build_lexicon(documents), signed="text"
        ).collect()
        == []
    )
