"""Tests that harmonic bin packing includes every token exactly once and keeps padding low."""

import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aerosol_qc.llm import packing, queries, token_ids
from aerosol_qc.llm.tables import PACKING_TOKENIZER, resolve_tokenizer_path
from tests.llm import made_up

FRAGMENTS = [*"abE1.,!' \n\t\xa0\u0301\u2003Σİ雪", "'s", "word", "<|endoftext|>"]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))


@pytest.fixture(scope="module", params=[PACKING_TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = Path(resolve_tokenizer_path(request.param)).read_text(
        encoding="utf-8"
    )
    return token_ids.TextEncoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_cached_encoding_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_piece_lengths_respect_max_padding_ratio():
    for num_tokens in range(1, 5000):
        lengths = packing.compute_piece_lengths(num_tokens, 2048, 0.01)
        assert (
            sum(lengths)
            == num_tokens
            <= sum(2048 // (2048 // length) for length in lengths)
            <= 1.01 * num_tokens
        )


@pytest.mark.parametrize("capacity", [100, 2048])
def test_packs_each_document_exactly_once(spark, tokenizer, capacity):
    rows = made_up.edge_case_rows()
    pieces_by_doc = defaultdict(dict)
    documents = made_up.documents(spark, rows)
    sequences = packing.pack_documents(
        documents, resolve_tokenizer_path(PACKING_TOKENIZER), capacity
    ).collect()
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)
    for sequence in sequences:
        ids = np.frombuffer(sequence.token_ids, "<u4").tolist()
        offset = 0
        for piece in sequence.pieces:
            assert piece.offset == offset and sequence.size_class in (
                None,
                capacity // piece.length,
            )
            offset += piece.length
            pieces_by_doc[piece.doc_id][piece.start] = ids[piece.offset : offset]
        assert sequence.size_class in (None, len(sequence.pieces))
        assert len(ids) == (
            offset if offset.bit_count() == 1 else capacity
        ) and not any(ids[offset:])
    actual = {
        doc_id: sum((parts[start] for start in sorted(parts)), [])
        for doc_id, parts in pieces_by_doc.items()
    }
    assert actual == {
        doc_id: [*tokenizer.encode(text or "").ids, 1] for doc_id, text in rows
    }


@pytest.mark.parametrize("rows", [[], made_up.duplicate_and_null_id_rows()])
def test_packs_all_rows_including_duplicate_and_null_ids(spark, tokenizer, rows):
    sequences = packing.pack_documents(
        made_up.documents(spark, rows), resolve_tokenizer_path(PACKING_TOKENIZER)
    )
    lengths = [piece.length for piece in packing.unpack_pieces(sequences).collect()]
    assert sum(lengths) == sum(
        len(tokenizer.encode(text or "").ids) + 1 for _, text in rows
    )


def test_packed_pieces_on_sample_corpus(spark, tokenizer, sample_dir):
    rows = pq.read_table(f"{sample_dir}/documents.parquet").to_pylist()
    ids = {
        row["doc_id"]: np.array([*tokenizer.encode(row["text"]).ids, 1], "<u4")
        for row in rows
    }
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    total_tokens = sum(map(len, ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        assert piece.doc_tokens == len(ids[piece.doc_id])
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.01 * total_tokens / 2048 + 1
    )
