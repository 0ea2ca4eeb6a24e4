"""SVM, naive Bayes and k-NN classifiers with a common interface for per-group training and prediction."""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aerosol_qc.functions.values import alias_columns
from aerosol_qc.models.bayes import bayes_scores, train_bayes
from aerosol_qc.models.neighbours import NeighbourSearch
from aerosol_qc.models.points import GROUP
from aerosol_qc.models.svm import SAMPLE_ROWS, predict_shard, predict_svm, train_svm
from aerosol_qc.operators.joins import join_small
from aerosol_qc.session import union_concurrently
from aerosol_qc.species import HOUR_KEY

KNN_NEIGHBOURS = 5

# Maximum number of training points to broadcast (about 10 MB).
BROADCAST_POINTS = 100_000


def classify_by_svm(
    training: DataFrame,
    points: DataFrame,
    dimensions: int,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Train a Gaussian-kernel SVM and return each point's `margin` and `prediction`."""
    return predict_svm(points, train_svm(training, dimensions, sample_rows))


def classify_by_bayes(
    training: DataFrame, points: DataFrame, dimensions: int
) -> DataFrame:
    """Train multinomial naive Bayes and return each point's per-label scores and `prediction`."""
    joined_df = join_small(
        points, train_bayes(training, [GROUP], dimensions), [GROUP], "inner"
    )
    return joined_df.select(
        *HOUR_KEY, "label", *alias_columns(bayes_scores(dimensions))
    )


def neighbour_vote() -> dict[str, Column]:
    """Build the `votes` (count of `neighbours` labelled 1) and `prediction` (1 on a strict majority) columns."""
    votes = F.size(F.array_remove(F.col("neighbours")["label"], 0))
    return {
        "votes": votes,
        "prediction": (2 * votes > F.size("neighbours")).cast("int"),
    }


def classify_by_knn(
    training: DataFrame, points: DataFrame, dimensions: int, k: int = KNN_NEIGHBOURS
) -> DataFrame:
    """Return each point's `votes` and `prediction` from a majority vote of its k nearest training points."""
    neighbours_df = NeighbourSearch(k, carry=["label"]).join(
        points.select(GROUP, *HOUR_KEY, "point", "label"), training
    )
    return neighbours_df.filter(F.size("neighbours") > 0).select(
        *HOUR_KEY, "label", *alias_columns(neighbour_vote())
    )


CLASSIFIERS = {
    "svm": classify_by_svm,
    "bayes": classify_by_bayes,
    "knn": classify_by_knn,
}


def classify(
    training: DataFrame,
    points: DataFrame,
    dimensions: int,
    models: Sequence[str] = tuple(CLASSIFIERS),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the `label` and `prediction` per point and `model`, skipping groups with no training data."""
    classifiers = CLASSIFIERS | {
        "svm": partial(classify_by_svm, sample_rows=sample_rows)
    }

    def predict(model_name: str) -> DataFrame:
        predictions = classifiers[model_name](training, points, dimensions)
        return predictions.select(
            *HOUR_KEY, "label", F.lit(model_name).alias("model"), "prediction"
        )

    return union_concurrently(points.sparkSession, predict, models)


def with_prediction_columns(rows: DataFrame, predictions: DataFrame) -> DataFrame:
    """Add the output of `classify`, pivoted to one `pred_` column per model. Hours with no prediction get null."""
    columns = [
        F.max(F.when(F.col("model") == name, F.col("prediction"))).alias(f"pred_{name}")
        for name in CLASSIFIERS
    ]
    return rows.join(
        predictions.groupBy(*HOUR_KEY).agg(*columns), list(HOUR_KEY), "left"
    )


def with_pooled_predictions(
    training: DataFrame,
    points: DataFrame,
    dimensions: int,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the `pred_` columns to `points`. All rows of `training` and `points` must belong to the same group.

    A small training set is broadcast along with its models, so `points` is scanned once without a shuffle.
    """
    if not 0 < training.count() <= BROADCAST_POINTS:
        return with_prediction_columns(
            points, classify(training, points, dimensions, sample_rows=sample_rows)
        )
    broadcast_data = points.sparkSession.sparkContext.broadcast(
        (training.toArrow(), train_svm(training, dimensions, sample_rows).toArrow())
    )

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (training_table, svm_model), search = broadcast_data.value, NeighbourSearch(
            KNN_NEIGHBOURS, carry=["label"]
        )
        for batch in map(pa.table, batches):
            neighbours = search.search_batch(batch, training_table)["neighbours"].cast(
                pa.list_(pa.struct({"label": pa.int32()}))
            )
            scored_batch = batch.append_column(
                "pred_svm", predict_shard(batch, svm_model)["prediction"]
            )
            yield from scored_batch.append_column("neighbours", neighbours).to_batches()

    extra_fields = StructType.fromDDL(
        "pred_svm int, neighbours array<struct<label: int>>"
    )
    predictions = points.mapInArrow(
        predict_batches, StructType([*points.schema, *extra_fields])
    )
    return join_small(
        predictions, train_bayes(training, [GROUP], dimensions), [GROUP]
    ).select(
        *points.columns,
        "pred_svm",
        bayes_scores(dimensions)["prediction"].alias("pred_bayes"),
        neighbour_vote()["prediction"].alias("pred_knn"),
    )
