"""Tests that every operator treats invalid UTF-8 bytes as U+FFFD instead of failing."""

import numpy as np
import pytest
from pyspark.sql import DataFrame

from aerosol_qc.llm import (
    chat,
    imatch,
    kneser_ney,
    packing,
    piece_coding,
    quality,
    simhash,
    substring_dedup,
)
from aerosol_qc.llm.tables import PACKING_TOKENIZER, PIECE_MODEL, resolve_tokenizer_path
from aerosol_qc.llm.text_features import NUM_FEATURES
from tests.llm import made_up

# Synthetic, intentionally corrupted text: invalid bytes, a duplicate passage and a truncated final character.
CORRUPTED_TEXT = (
    b"A\xff \xc3 \x80\x80 "
    + made_up.generate_text(0, 30).encode() * 2
    + b" end\xe9\x9b"
)

OPERATORS = {
    "pieces": lambda df: piece_coding.encode_documents(
        df, resolve_tokenizer_path(PIECE_MODEL), verify=True
    ),
    "passages": substring_dedup.remove_duplicate_text,
    "packing": lambda df: packing.pack_documents(
        df, resolve_tokenizer_path(PACKING_TOKENIZER)
    ),
    "simhash": simhash.group_near_duplicates,
    "quality": lambda df: quality.classify_documents(
        df, quality.QualityModel(np.sin(range(NUM_FEATURES + 1)), 0.5)
    ),
    "chat": lambda df: chat.format_conversations(
        df.selectExpr("1 conv_id", "0 turn", "text role", "text")
    ),
    "perplexity": lambda df: kneser_ney.score_documents(
        df, kneser_ney.train_language_model(df, order=1)
    ),
    "fingerprints": lambda df: imatch.add_fingerprints(
        df, imatch.build_lexicon(df, (0, 1)), text="text"
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_invalid_utf8_is_read_as_replacement_characters(spark, name):
    def make_document_df(content: bytes) -> DataFrame:
        return spark.sql(f"SELECT 1L AS doc_id, string(x'{content.hex()}') AS text")

    repaired = CORRUPTED_TEXT.decode(errors="replace").encode()
    actual, expected = (
        OPERATORS[name](make_document_df(content)).collect()
        for content in (CORRUPTED_TEXT, repaired)
    )
    assert actual == expected != []
