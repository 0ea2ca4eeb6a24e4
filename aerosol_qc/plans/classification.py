"""Train classifiers on carbon rule labels and evaluate how well they generalize across stations.

Each point is a complete carbon hour with eight unscaled features: particle mass, carbon and the four carbon ratios.
Its label is 0 if it passes all carbon rules, else 1. Each station's few extreme hours are excluded from training.

The support vector classifier is fitted on all training rows, but draws its kernel landmarks from a random sample of
about `sample_rows` rows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.chemistry import carbon_ratios
from aerosol_qc.functions.hours import format_hour_text
from aerosol_qc.functions.rules import carbon_label
from aerosol_qc.functions.values import alias_columns
from aerosol_qc.models import bayes, classifiers
from aerosol_qc.models.metrics import accuracy, classification_report, confusion_counts
from aerosol_qc.models.neighbours import NeighbourSearch, kth_squared_distance
from aerosol_qc.models.points import GROUP, as_points
from aerosol_qc.models.svm import SAMPLE_ROWS
from aerosol_qc.operators.checks import drop_extreme_carbon
from aerosol_qc.operators.joins import join_small, with_group_stats
from aerosol_qc.operators.sampling import with_test_flag
from aerosol_qc.session import materialize, output_folder
from aerosol_qc.sources.tables import read_complete, write_table
from aerosol_qc.species import CARBON_VIEW, HOUR_KEY, STATION, TIME

__all__ = [
    "carbon_label_counts",
    "carbon_training_set",
    "carbon_classifier_training",
    "carbon_held_out_accuracy",
    "carbon_cross_station_validation",
    "carbon_bayes_labels",
    "carbon_knn_labels",
    "carbon_svm_labels",
    "carbon_classification_report",
    "leave_one_station_out_validation",
    "approx_network_knn_labels",
]

DIMENSIONS = 8
TEST_SHARE = 0.2


def carbon_points(
    rows: DataFrame, pooled: bool = False, keep: Sequence[str] = ()
) -> DataFrame:
    """Convert complete carbon hours to labelled points for per-station models, or one global model if `pooled`."""
    return as_points(
        rows,
        [*CARBON_VIEW, *carbon_ratios().values()],
        pooled,
        [carbon_label().alias("label"), *keep],
    )


def split_by_most_complete_station(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return training rows from the station with the most complete carbon hours, and all other stations' rows."""
    rows = read_complete(spark, data_dir, CARBON_VIEW, reread=True)
    top_station = (
        rows.groupBy(STATION).count().orderBy(F.col("count").desc(), STATION).take(1)
    )
    is_top_station = F.col(STATION).isin([row[STATION] for row in top_station])
    return materialize(drop_extreme_carbon(rows.filter(is_top_station))), rows.filter(
        ~is_top_station
    )


def _prepare_transfer_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, int]:
    train_df, other_stations = split_by_most_complete_station(spark, data_dir)
    return (
        carbon_points(train_df, pooled=True),
        carbon_points(other_stations, pooled=True),
        DIMENSIONS,
    )


def _split_each_station(
    spark: SparkSession, data_dir: str, test_share: float, seed: int
) -> DataFrame:
    rows = materialize(drop_extreme_carbon(read_complete(spark, data_dir, CARBON_VIEW)))
    features = rows.select(
        *HOUR_KEY,
        *CARBON_VIEW,
        *alias_columns(carbon_ratios()),
        carbon_label().alias("label"),
    )
    return with_test_flag(features, test_share, seed)


def _predict_held_out(rows: DataFrame, sample_rows: int) -> DataFrame:
    train_df = carbon_points(rows.filter(~F.col("is_test")))
    test_df = carbon_points(rows.filter("is_test"))
    return classifiers.classify(train_df, test_df, DIMENSIONS, sample_rows=sample_rows)


def _accuracy_report(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy(STATION, "model").agg(
        F.count("*").alias("n_test"), accuracy()
    )


def _label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy(STATION, "label").agg(F.count("*").alias("n_rows"))


def carbon_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and abnormal carbon hours per station, to check that both classes have enough training data."""
    rows = drop_extreme_carbon(read_complete(spark, data_dir, CARBON_VIEW))
    return _label_counts(rows.withColumn("label", carbon_label()))


def carbon_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = 0,
) -> DataFrame:
    """Write the labelled `carbon_features` table, partitioned by `is_test`, and its `carbon_label_counts`."""
    folder = output_folder(spark, output_dir)
    dataset = write_table(
        _split_each_station(spark, data_dir, test_share, seed),
        folder,
        "carbon_features",
        "is_test",
    )
    write_table(_label_counts(dataset), folder, "carbon_label_counts")
    return dataset


def carbon_classifier_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Train three classifiers per station and predict on that station's test set.

    Writes two reports: `carbon_label_counts`, and `held_out_accuracy` per station and model.
    """
    folder = output_folder(spark, output_dir)
    rows = materialize(_split_each_station(spark, data_dir, test_share, seed))
    predictions = materialize(_predict_held_out(rows, sample_rows))
    write_table(_label_counts(rows), folder, "carbon_label_counts")
    write_table(_accuracy_report(predictions), folder, "held_out_accuracy")
    return classifiers.with_prediction_columns(
        rows.select(*HOUR_KEY, "label", "is_test"), predictions
    )


def carbon_held_out_accuracy(
    spark: SparkSession,
    data_dir: str,
    test_share: float = TEST_SHARE,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Compare the test-set accuracy of the three classifiers at each station."""
    rows = materialize(_split_each_station(spark, data_dir, test_share, seed))
    return _accuracy_report(_predict_held_out(rows, sample_rows))


def carbon_cross_station_validation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_share: float = TEST_SHARE,
    seed: int = 0,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Train three classifiers on the most complete station, and validate on its test set and all other stations.

    Writes the hourly rows to `transferred_predictions`, and a `validation_report` per station, model and label.
    """
    folder = output_folder(spark, output_dir)
    source_station, other_stations = split_by_most_complete_station(spark, data_dir)
    role = F.when(F.col("is_test"), "test").otherwise("train")
    to_points = partial(carbon_points, pooled=True, keep=["role"])
    source_points = materialize(
        to_points(
            with_test_flag(source_station, test_share, seed).withColumn("role", role)
        )
    )
    train_df = source_points.filter("role = 'train'")
    eval_df = source_points.filter("role = 'test'").union(
        to_points(other_stations.withColumn("role", F.lit("other")))
    )
    predicted = classifiers.with_pooled_predictions(
        train_df, eval_df, DIMENSIONS, sample_rows
    )
    hours = predicted.unionByName(train_df, allowMissingColumns=True).drop(
        GROUP, "point"
    )
    result = write_table(hours, folder, "transferred_predictions")
    model_cols = [F.col(f"pred_{name}").alias(name) for name in classifiers.CLASSIFIERS]
    predictions = result.unpivot(
        [STATION, "label"], model_cols, "model", "prediction"
    ).dropna(subset="prediction")
    write_table(
        classification_report(predictions, [STATION, "model"]),
        folder,
        "validation_report",
    )
    return result


def carbon_bayes_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train naive Bayes on the most complete station and classify all other stations' carbon hours."""
    return classifiers.classify_by_bayes(*_prepare_transfer_inputs(spark, data_dir))


def carbon_knn_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all other stations' carbon hours by their five nearest neighbours at the most complete station."""
    return classifiers.classify_by_knn(*_prepare_transfer_inputs(spark, data_dir))


def carbon_svm_labels(
    spark: SparkSession, data_dir: str, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Train an SVM on the most complete station and classify all other stations' carbon hours."""
    return classifiers.classify_by_svm(
        *_prepare_transfer_inputs(spark, data_dir), sample_rows
    )


def carbon_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy, precision, recall and F1 of the most complete station's Bayes and k-NN models at all others."""
    predictions = classifiers.classify(
        *_prepare_transfer_inputs(spark, data_dir), models=["bayes", "knn"]
    )
    return classification_report(predictions, [STATION, "model"])


def leave_one_station_out_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate naive Bayes on carbon hours using leave-one-station-out cross-validation.

    All models are fitted in one pass by subtracting each station's sufficient statistics from the network totals.
    """
    rows = read_complete(spark, data_dir, CARBON_VIEW, reread=True)
    points = carbon_points(rows)
    station_stats = bayes.aggregate_by_label(
        carbon_points(drop_extreme_carbon(rows)), [GROUP], DIMENSIONS
    )
    stat_cols = station_stats.drop(GROUP).columns
    station_stats = materialize(
        points.select(GROUP).distinct().join(station_stats, GROUP, "left").fillna(0)
    )
    train_stats = with_group_stats(
        station_stats, [], **{f"all_{name}": F.sum(name) for name in stat_cols}
    ).select(
        GROUP, *[(F.col(f"all_{name}") - F.col(name)).alias(name) for name in stat_cols]
    )
    return (
        join_small(
            points,
            bayes.build_model_from_totals(train_stats, [GROUP], DIMENSIONS),
            [GROUP],
            "inner",
        )
        .withColumn("prediction", bayes.bayes_scores(DIMENSIONS)["prediction"])
        .groupBy(STATION, "n_train")
        .agg(*confusion_counts(), accuracy())
    )


def approx_network_knn_labels(
    spark: SparkSession, data_dir: str, k: int = 5
) -> DataFrame:
    """Classify each carbon hour by a vote of its `k` nearest neighbours from other stations."""
    points = materialize(
        carbon_points(read_complete(spark, data_dir, CARBON_VIEW), pooled=True)
    )
    with_neighbours = NeighbourSearch(k, exclude=[STATION], carry=["label"]).join(
        points, points
    )
    neighbour_ids = F.transform(
        "neighbours", lambda x: F.concat_ws(" ", x[STATION], format_hour_text(x[TIME]))
    )
    return with_neighbours.filter(F.size("neighbours") == k).select(
        *HOUR_KEY,
        "label",
        neighbour_ids.alias("neighbours"),
        F.sqrt(kth_squared_distance(k)).alias("kth_distance"),
        *alias_columns(classifiers.neighbour_vote()),
    )
