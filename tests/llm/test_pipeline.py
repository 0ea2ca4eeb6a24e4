"""End-to-end tests for the corpus pipeline, validating each stage against the previous stage's output."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import made_up
from tests.llm.test_simhash import fingerprint, reference_connected_components
from tests.llm.test_substring_dedup import brute_force_dedup


def test_each_stage_produces_expected_output(spark, sample_dir, tmp_path):
    pieces = corpus_pipeline.run(spark, sample_dir, str(tmp_path)).collect()
    paths = [
        f"{sample_dir}/documents",
        *(f"{tmp_path}/{name}" for name, _ in corpus_pipeline.STAGES[:-1]),
    ]
    tables = [pq.read_table(f"{path}.parquet") for path in paths]
    assert all(table.schema.equals(tables[0].schema) for table in tables)
    raw, filtered, near_deduped, substring_deduped = (
        {row["doc_id"]: row["text"] for row in table.to_pylist()} for table in tables
    )

    labels = pq.read_table(f"{sample_dir}/labels.parquet").to_pylist()
    assert filtered.items() < raw.items()
    assert sum(
        (row["doc_id"] in filtered) == row["quality"] for row in labels
    ) >= 0.95 * len(labels)
    assert set(near_deduped) == set(
        reference_connected_components(
            {doc_id: fingerprint(text) for doc_id, text in filtered.items()}
        ).values()
    )
    expected = brute_force_dedup(list(near_deduped.items()), 100)
    assert (
        substring_deduped
        == {
            doc_id: content.decode(errors="ignore")
            for doc_id, (_, content) in expected.items()
        }
        != near_deduped
    )
    assert all(row["n_chars"] == len(row["text"]) for row in tables[-1].to_pylist())
    assert {piece.doc_id for piece in pieces} == set(substring_deduped)


@pytest.mark.parametrize(
    "rows, documents_left", [([], 0), (made_up.duplicate_and_null_id_rows(), 3)]
)
def test_handles_empty_input_duplicates_and_nulls(
    spark, tmp_path, rows, documents_left
):
    made_up.documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    pq.write_table(
        pa.table({"doc_id": [None, 1], "quality": [1, None]}),
        tmp_path / "labels.parquet",
    )
    assert (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").count()
        == documents_left
    )
