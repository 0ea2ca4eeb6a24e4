"""Classification metrics that compare a `prediction` column with a `label` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.values import ColumnOrName, alias_columns, safe_divide

METRIC_NAMES = ("precision", "recall", "f1")


def accuracy() -> Column:
    """Return an aggregate expression for the fraction of correct predictions."""
    return F.avg((F.col("label") == F.col("prediction")).cast("double")).alias(
        "accuracy"
    )


def confusion_counts(names: Sequence[str] = ("tp", "fp", "fn", "tn")) -> list[Column]:
    """Return aggregate expressions counting true positives, false positives, false negatives and true negatives.

    The positive class is 1.
    """
    outcomes = [(1, 1), (1, 0), (0, 1), (0, 0)]
    return [
        F.count_if(
            (F.col("prediction") == predicted) & (F.col("label") == actual)
        ).alias(name)
        for name, (predicted, actual) in zip(names, outcomes, strict=True)
    ]


def _ratio_or_zero(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    return F.coalesce(safe_divide(numerator, denominator), F.lit(0.0))


def classification_report(predictions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each group's per-class precision, recall, F1 and support, 'macro' and 'weighted' averages, and accuracy.

    A class is included if it occurs as a label or as a prediction. Undefined metrics are reported as 0.
    """

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    is_label = F.col("label") == F.col("class")
    is_predicted = F.col("prediction") == F.col("class")
    class_metrics = (
        predictions.groupBy(*keys, "label", "prediction")
        .count()
        .withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy(*keys, F.col("class").cast("string").alias("class_name"))
        .agg(
            count_where(is_label).alias("support"),
            count_where(is_predicted).alias("predicted"),
            count_where(is_label & is_predicted).alias("correct"),
        )
        .withColumns(
            {
                "precision": _ratio_or_zero("correct", "predicted"),
                "recall": _ratio_or_zero("correct", "support"),
                "f1": _ratio_or_zero(
                    2 * F.col("correct"), F.col("predicted") + F.col("support")
                ),
            }
        )
    )
    total_support = F.sum("support")
    averages = {
        "macro": {metric: F.avg(metric) for metric in METRIC_NAMES},
        "weighted": {
            metric: F.sum(F.col(metric) * F.col("support")) / total_support
            for metric in METRIC_NAMES
        },
    }
    summary_rows = [
        F.struct(
            F.lit(name).alias("class_name"),
            *alias_columns(metrics),
            total_support.alias("support")
        )
        for name, metrics in averages.items()
    ]
    report_rows = F.concat(
        F.collect_list(F.struct("class_name", *METRIC_NAMES, "support")),
        F.array(*summary_rows),
    )
    report = class_metrics.groupBy(*keys).agg(
        report_rows.alias("lines"), (F.sum("correct") / total_support).alias("accuracy")
    )
    return report.select(*keys, F.inline("lines"), "accuracy")
