"""Streaming jobs over incoming hour files and station file rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.models.bayes import bayes_scores, train_bayes
from aerosol_qc.operators.ranking import top_k
from aerosol_qc.operators.series import series_from_lines
from aerosol_qc.plans.classification import (
    DIMENSIONS,
    carbon_points,
    split_by_most_complete_station,
)
from aerosol_qc.session import output_folder
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.hour_files import parse_hour_files
from aerosol_qc.sources.tables import read_catalog, table_path, write_table
from aerosol_qc.species import CARBON_VIEW, HOUR_KEY, STATION, TIME
from aerosol_qc.streaming.view import (
    PARTITION_COLUMNS,
    FileStreamSource,
    MaterializedView,
    reduce_by,
)

__all__ = ["follow_hour_files", "follow_carbon_scores"]


def follow_hour_files(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Upsert hour files into `regrouped_series` as they arrive, in any order.

    Station-hours are deduplicated by keeping the row whose file path sorts first.
    """
    catalog = read_catalog(spark, data_dir)
    view = MaterializedView(
        "regrouped_series",
        "hour_files",
        TIME,
        summarise=lambda files: parse_hour_files(files, catalog),
        combine=lambda df: top_k(
            df, [*HOUR_KEY, *PARTITION_COLUMNS], ["file_path"], 1
        ).drop("place"),
    )
    return view.follow(spark, feed, output_dir)


def _load_or_train_carbon_model(
    spark: SparkSession, data_dir: str, folder: str
) -> DataFrame:
    """Load the saved naive Bayes model, first training it on the most complete station if it does not exist.

    The model is trained only once so that scores stay consistent when the stream restarts.
    """
    path = table_path(folder, "carbon_model")
    if not Folder(spark, path).exists("_SUCCESS"):
        train_df, _ = split_by_most_complete_station(spark, data_dir)
        write_table(
            train_bayes(carbon_points(train_df), [], DIMENSIONS), folder, "carbon_model"
        )
    return spark.read.parquet(path)


def follow_carbon_scores(
    spark: SparkSession,
    data_dir: str,
    feed: FileStreamSource,
    output_dir: str | None = None,
) -> DataFrame:
    """Score incoming station-hours with a saved classifier, counting daily alarms and disagreements with the rule.

    The model is trained on the series in the data directory. Alongside the counts, `carbon_alarms` stores bitmasks
    with one bit per hour of the day, so duplicate hours are counted only once.
    """
    folder = output_folder(spark, output_dir)
    model_df = _load_or_train_carbon_model(spark, data_dir, folder)
    model = model_df.first()
    model_literals = {
        field.name: F.lit(model and model[field.name]).cast(field.dataType)
        for field in model_df.schema
    }
    flags = {"hours": "1", "predicted": "prediction", "rule": "label"}

    def summarise(lines: DataFrame) -> DataFrame:
        return (
            carbon_points(series_from_lines(lines, CARBON_VIEW, required=CARBON_VIEW))
            .withColumns(model_literals)
            .filter(F.col("n_train") > 0)
            .withColumn("prediction", bayes_scores(DIMENSIONS)["prediction"])
            .groupBy(STATION, F.col(TIME).cast("date").alias("obs_date"))
            .agg(
                *[
                    F.expr(f"bit_or(shiftleft({flag}, hour({TIME}))) AS {name}_bits")
                    for name, flag in flags.items()
                ]
            )
        )

    def combine(df: DataFrame) -> DataFrame:
        counts = {f"n_{name}": F.bit_count(f"{name}_bits") for name in flags}
        counts["n_disagree"] = F.bit_count(
            F.col("predicted_bits").bitwiseXOR(F.col("rule_bits"))
        )
        daily_df = reduce_by(
            df, [STATION, "obs_date"], {f"{name}_bits": "bit_or" for name in flags}
        )
        return daily_df.withColumns(
            {name: count.cast("bigint") for name, count in counts.items()}
        )

    daily_df = MaterializedView(
        "carbon_alarms", "station_series", "obs_date", summarise, combine
    ).follow(spark, feed, folder)
    return daily_df.drop(*[f"{name}_bits" for name in flags])
