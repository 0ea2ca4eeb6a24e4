"""Tests that the quality classifier detects low-quality text without labelled negative examples."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerosol_qc.llm import pu_learning, quality, queries, tables
from aerosol_qc.llm.text_features import NUM_FEATURES, extract_text_features
from tests.llm import made_up


def generate_noisy_corpus() -> list[tuple[int, str]]:
    """Generate synthetic documents, corrupting every fourth one in one of three ways."""
    corruptions = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: f"{text.split()[0]} " * 50,
    ]
    texts = [made_up.generate_text(seed, 40 + seed % 100) for seed in range(800)]
    return [
        (seed, text if seed % 4 else corruptions[seed % 3](text))
        for seed, text in enumerate(texts)
    ]


def test_features_are_normalised_and_independent_of_batch():
    texts = [text or "" for _, text in made_up.edge_case_rows()]
    features = extract_text_features(pa.array(texts))
    assert (
        features.shape == (len(texts), NUM_FEATURES)
        and 0 <= features.min()
        and features.max() <= 1
    )
    np.testing.assert_array_equal(
        features, np.vstack([extract_text_features(pa.array([text])) for text in texts])
    )


def test_recovers_prior_and_classes_from_partial_positive_labels(spark):
    documents = made_up.documents(spark, generate_noisy_corpus())
    trusted_ids = [(seed,) for seed in range(400) if seed % 4] * 2 + [(None,), (9999,)]
    model = quality.train_quality_model(
        documents, spark.createDataFrame(trusted_ids, "doc_id long")
    )
    filtered_df = quality.filter_by_quality(documents, model)
    assert (
        model.prior == pytest.approx(0.75, abs=0.05)
        and filtered_df.columns == documents.columns
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        seed for seed in range(800) if seed % 4
    ]

    edge_cases = made_up.edge_case_rows() + made_up.duplicate_and_null_id_rows()
    scored = quality.classify_documents(
        made_up.documents(spark, edge_cases), model
    ).collect()
    assert [
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    ] == [True] * len(edge_cases)


def test_weights_minimise_non_negative_pu_risk(spark):
    rng = np.random.default_rng(0)
    prior = 0.4
    ridge = 1e-3
    features = (
        rng.normal(size=(200, 12)) + 2 * (np.arange(200) < 100)[:, None]
    ).astype(np.float16)
    rows = [
        (row.tobytes(), 0 if i < 15 else pu_learning.UNLABELLED)
        for i, row in enumerate(features)
    ]
    examples = (
        spark.createDataFrame(rows, "features binary, fold long").coalesce(1).cache()
    )
    weights = pu_learning.minimise_risk(examples, 13, prior, ridge)

    def compute_risk(weights: np.ndarray) -> tuple[float, float]:
        margins = pu_learning.with_intercept(features) @ weights
        delta = weights - np.eye(13)[0] * np.log(2 / 3)
        negative_risk = (
            np.logaddexp(0, margins).mean()
            - prior * np.logaddexp(0, margins[:15]).mean()
        )
        positive_risk = prior * np.logaddexp(0, -margins[:15]).mean()
        return (
            positive_risk + max(negative_risk, 0) + ridge * delta @ delta / 2,
            negative_risk,
        )

    assert abs(compute_risk(weights)[1]) < 1e-3
    assert all(
        compute_risk(weights + step)[0] > compute_risk(weights)[0] - 1e-4
        for step in rng.normal(0, 0.02, (500, 13))
    )


@pytest.mark.parametrize(
    "rows, trusted",
    [
        ([], 0),
        (made_up.duplicate_and_null_id_rows(), 0),
        (made_up.duplicate_and_null_id_rows(), 2),
    ],
)
def test_keeps_documents_when_training_data_is_insufficient(spark, rows, trusted):
    documents = made_up.documents(spark, rows)
    model = quality.train_quality_model(documents, spark.range(trusted).toDF("doc_id"))
    assert quality.filter_by_quality(documents, model).count() >= sum(
        text is not None for _, text in rows
    )


def test_predicts_held_out_labels_without_leakage(spark, sample_dir):
    held_out = queries.quality_scores(spark, sample_dir).filter("held_out")
    assert held_out.join(tables.read_trusted_ids(spark, sample_dir), "doc_id").isEmpty()
    labelled = held_out.join(
        tables.read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    assert labelled.agg(F.expr("avg(int(predicted = quality))")).first()[0] >= 0.9
