"""Binary multinomial naive Bayes, built from sufficient statistics that can be added or subtracted across groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerosol_qc.functions.values import alias_columns

LABELS = (0, 1)


def aggregate_by_label(
    training: DataFrame, keys: Sequence[str], dimensions: int
) -> DataFrame:
    """Compute each group's sufficient statistics: the row count and feature sums per label."""
    aggregations = {}
    for label in LABELS:
        aggregations[f"rows_{label}"] = F.count_if(F.col("label") == label)
        aggregations |= {
            f"sum_{label}_{i}": F.expr(f"sum(if(label = {label}, point[{i}], 0))")
            for i in range(dimensions)
        }
    return training.groupBy(*keys).agg(*alias_columns(aggregations))


def build_model_from_totals(
    totals: DataFrame, keys: Sequence[str], dimensions: int, smoothing: float = 1.0
) -> DataFrame:
    """Compute `n_train`, log priors and log feature probabilities per group. An absent label has a null prior."""
    n_train = sum(F.col(f"rows_{label}") for label in LABELS)
    model_columns = {"n_train": n_train}
    for label in LABELS:
        sum_columns = [f"sum_{label}_{i}" for i in range(dimensions)]
        denominator = f"({' + '.join(sum_columns)} + {smoothing * dimensions!r}D)"
        model_columns[f"prior_{label}"] = F.log(F.try_divide(f"rows_{label}", n_train))
        model_columns[f"weights_{label}"] = F.array(
            *[
                F.expr(f"ln(({column} + {smoothing!r}D) / {denominator})")
                for column in sum_columns
            ]
        )
    return totals.filter(n_train > 0).select(*keys, *alias_columns(model_columns))


def train_bayes(training: DataFrame, keys: Sequence[str], dimensions: int) -> DataFrame:
    """Train one naive Bayes model per group of labelled points."""
    return build_model_from_totals(
        aggregate_by_label(training, keys, dimensions), keys, dimensions
    )


def bayes_scores(dimensions: int) -> dict[str, Column]:
    """Build the `score_0`, `score_1` and `prediction` columns for points joined to their model. Ties predict 0."""
    scores = {
        f"score_{label}": F.expr(
            " + ".join(
                [
                    f"prior_{label}",
                    *[f"point[{i}] * weights_{label}[{i}]" for i in range(dimensions)],
                ]
            )
        )
        for label in LABELS
    }
    is_positive = scores["score_1"] > F.coalesce(
        scores["score_0"], F.lit(float("-inf"))
    )
    return scores | {"prediction": F.when(is_positive, 1).otherwise(0)}
