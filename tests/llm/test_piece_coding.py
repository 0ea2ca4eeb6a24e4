"""Tests for N-best segmentation against a dynamic programming reference, and for round-trip decoding."""

import heapq
import math

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from aerosol_qc.llm import piece_coding, queries
from aerosol_qc.llm.piece_lattice import log_probabilities
from aerosol_qc.llm.tables import PIECE_MODEL, resolve_tokenizer_path
from tests.llm import made_up

FIRST_ORDINARY_PIECE = 259


@pytest.fixture(scope="module")
def processor():
    return SentencePieceProcessor(model_file=resolve_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def score_of_id(processor):
    """Map each ordinary piece id to its Zipf log-probability, rounded to 20 fractional bits."""
    ranks = {
        piece_id: rank
        for rank, piece_id in enumerate(
            range(FIRST_ORDINARY_PIECE, processor.vocab_size()), 1
        )
    }
    total = math.fsum(1 / rank for rank in ranks.values())
    return {
        piece_id: round(-math.log(rank * total) * 2**20) / 2**20
        for piece_id, rank in ranks.items()
    }


@pytest.fixture(scope="module")
def scores(processor, score_of_id):
    return {
        processor.id_to_piece(piece_id).replace("▁", " "): score
        for piece_id, score in score_of_id.items()
    }


def best_scores(text: str, scores: dict[str, float], n_best: int) -> list[float]:
    text, best, fallback_score = (
        f" {text}" if text else "",
        [[0.0]],
        min(scores.values()) - 10,
    )
    for stop in range(1, len(text) + 1):
        suffixes = {start: text[start:stop] for start in range(max(stop - 16, 0), stop)}
        edges = {
            start: scores[suffix]
            for start, suffix in suffixes.items()
            if suffix in scores
        }
        edges.setdefault(stop - 1, fallback_score * len(text[stop - 1].encode()))
        best.append(
            heapq.nlargest(
                n_best,
                (
                    score + weight
                    for start, weight in edges.items()
                    for score in best[start]
                ),
            )
        )
    return best[-1]


@pytest.mark.parametrize("wanted", [1, 6])
def test_n_best_segmentations_match_reference_and_round_trip(
    spark, processor, scores, score_of_id, wanted
):
    rows = made_up.edge_case_rows()
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    fallback_score = min(scores.values()) - 10
    encoded_df = piece_coding.encode_documents(
        made_up.documents(spark, rows), model_path, wanted
    )
    exploded_df = piece_coding.explode_segmentations(encoded_df)
    result = (
        exploded_df.withColumn("text", piece_coding.decode_ids("ids", model_path))
        .sort("rank")
        .collect()
    )
    for doc_id, text in rows:
        paths = [path for path in result if path.doc_id == doc_id]
        assert [path.score for path in paths] == best_scores(text, scores, wanted)
        assert len({tuple(path.ids) for path in paths}) == len(paths)
        for path in paths:
            assert path.text == (text or "") == (processor.decode(path.ids) or "")
            assert path.score == sum(
                fallback_score if processor.is_byte(i) else score_of_id[i]
                for i in path.ids
            )


def test_english_segmentation_matches_sentencepiece_bpe(spark, processor):
    text = "The government said that the development of international education was important for every community."
    encoded_df = piece_coding.encode_documents(
        made_up.documents(spark, [(1, text)]), resolve_tokenizer_path(PIECE_MODEL)
    )
    assert encoded_df.first().ids == processor.encode(text)


def test_log_probabilities_are_preserved_and_merge_ranks_converted():
    log_probs = np.log([0.2, 0.5, 0.3])
    np.testing.assert_allclose(log_probabilities(log_probs), log_probs, atol=1e-6)
    np.testing.assert_allclose(
        np.exp(log_probabilities(np.array([-1e9, -1, -2]))),
        [6 / 11, 3 / 11, 2 / 11],
        atol=1e-6,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None)], made_up.duplicate_and_null_id_rows()]
)
def test_every_input_row_round_trips(spark, rows):
    encoded_df = piece_coding.encode_documents(
        made_up.documents(spark, rows), resolve_tokenizer_path(PIECE_MODEL), verify=True
    )
    assert [row.round_trip for row in encoded_df.collect()] == [True] * len(rows)


def test_decodes_control_pieces_invalid_bytes_and_nulls(spark, processor):
    rows = [
        ([1, *processor.encode("a b"), 2],),
        ([processor.piece_to_id("<0xFF>"), None],),
        (None,),
    ]
    ids_df = spark.createDataFrame(rows, "ids array<int>")
    decoded_df = ids_df.select(
        piece_coding.decode_ids("ids", resolve_tokenizer_path(PIECE_MODEL))
    )
    assert [text for (text,) in decoded_df.collect()] == ["a b", "\ufffd", None]


def test_piece_segmentations_on_sample_corpus(spark, sample_dir):
    result = queries.piece_segmentations(spark, sample_dir).filter(
        "round_trip AND size(alternatives) = 3"
    )
    assert (
        result.count() == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
