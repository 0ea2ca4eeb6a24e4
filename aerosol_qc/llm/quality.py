"""Document quality classifier trained on trusted positives and the unlabelled crawl, without negative labels."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.llm.corpus import Scratch, id_and_text_columns, text_or_empty
from aerosol_qc.llm.pu_learning import (
    UNLABELLED,
    estimate_prior,
    minimise_risk,
    sigmoid,
    with_intercept,
)
from aerosol_qc.llm.ragged import bytes_to_arrow, rebatch
from aerosol_qc.llm.text_features import NUM_FEATURES, extract_text_features

THRESHOLD = 0.3
TEXT_BYTES_PER_BATCH = 2**20
PRIOR_RANGE = (0.001, 0.999)

# L2 strength is RIDGE_SCALE / sqrt(num_positives), so it shrinks with the standard error of the positives' mean.
RIDGE_SCALE = 0.003


@dataclass(frozen=True)
class QualityModel:
    """Weights for `extract_text_features`, intercept first, and the assumed fraction of high-quality documents."""

    weights: np.ndarray
    prior: float

    def score(self, column: str = "text") -> Column:
        """Return the probability that each text is high quality. The score depends only on the text."""
        weights = self.weights

        @F.arrow_udf("double")
        def probability(texts: pa.Array) -> pa.Array:
            batches = rebatch(
                [pa.record_batch({"text": texts})], "text", TEXT_BYTES_PER_BATCH
            )
            logits = [
                (with_intercept(extract_text_features(batch["text"])) * weights).sum(
                    axis=1
                )
                for batch in batches
            ]
            return pa.array(sigmoid(np.concatenate(logits)))

        return probability(text_or_empty(column))


def _extract_feature_rows(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "text", TEXT_BYTES_PER_BATCH):
        features = (
            extract_text_features(batch["text"])
            .astype(np.float16, order="C")
            .view(np.uint8)
        )
        packed = bytes_to_arrow(
            features.ravel(), np.arange(len(features) + 1) * features.shape[1]
        )
        yield pa.record_batch({"doc_id": batch["doc_id"], "features": packed})


def train_quality_model(
    documents: DataFrame, trusted_ids: DataFrame, prior: float | None = None
) -> QualityModel:
    """Train on all documents, using those whose `doc_id` is in `trusted_ids` as labelled positives.

    Trusted documents should be a representative sample of the high-quality ones. The class `prior` is estimated unless
    provided. Duplicate, null and unmatched ids in `trusted_ids` are ignored. With no trusted documents there is no
    training signal, and the model predicts the prior for every text.
    """
    folds = trusted_ids.select(F.col("doc_id").cast("long")).dropna().distinct()
    folds = folds.withColumn("fold", F.pmod(F.xxhash64("doc_id"), F.lit(2)))
    with Scratch(documents.sparkSession) as scratch:
        features = documents.select(*id_and_text_columns()).mapInArrow(
            _extract_feature_rows, "doc_id long, features binary"
        )
        examples = scratch.store(
            features.join(scratch.store(folds), "doc_id", "left").fillna(
                {"fold": UNLABELLED}
            )
        )
        num_positives = examples.filter(F.col("fold") != UNLABELLED).count()
        if prior is None:
            prior = estimate_prior(examples, NUM_FEATURES + 1) if num_positives else 1.0
        prior = float(np.clip(prior, *PRIOR_RANGE))
        if not num_positives:
            return QualityModel(
                np.append(np.log(prior / (1 - prior)), np.zeros(NUM_FEATURES)), prior
            )
        return QualityModel(
            minimise_risk(
                examples, NUM_FEATURES + 1, prior, RIDGE_SCALE / num_positives**0.5
            ),
            prior,
        )


def classify_documents(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return `doc_id`, `score` and `predicted` (1 if `score >= threshold`, otherwise 0) for each row."""
    scored = documents.select(
        F.col("doc_id").cast("long"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least `threshold`, preserving all columns."""
    return documents.filter(model.score() >= threshold)
