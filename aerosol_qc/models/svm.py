"""Support vector classifier with a Gaussian (RBF) kernel, for labels 0 and 1.

Each group is first fitted in a single task on a random sample, which also supplies the kernel landmarks. If the sample
is smaller than the group, distributed Newton steps refine the model by summing the loss and its derivatives across
all shards. The loss function and convergence criterion are the same for every group size.
"""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.models import hinge
from aerosol_qc.models.points import (
    GROUP,
    Shards,
    apply_to_batches,
    coordinates,
    hash_bucket,
    sort_by_time,
)
from aerosol_qc.operators.joins import join_small
from aerosol_qc.session import materialize
from aerosol_qc.species import HOUR_KEY, STATION, TIME

# `step` is the pending Newton step, or null once the model has converged.
MODELS_SCHEMA = f"{GROUP} bigint, gamma double, sole_label int, landmarks array<double>, weights array<double>, step array<double>"
PARTIAL_SUMS_SCHEMA = f"{MODELS_SCHEMA}, part bigint, sums array<double>"
PREDICTIONS_SCHEMA = (
    f"{STATION} bigint, {TIME} timestamp_ntz, label int, margin double, prediction int"
)

SAMPLE_ROWS = 20_000
LINE_SEARCH_FRACTIONS = (1.0, 0.4, 0.1, 0.0)
CHUNK_ROWS = 2048
SUM_FAN_IN = 32


def train_svm(
    training_df: DataFrame,
    dimensions: int,
    sample_rows: int = SAMPLE_ROWS,
    cost: float = 1.0,
) -> DataFrame:
    """Train one model per group of labelled points, choosing landmarks from up to roughly `sample_rows` points."""
    with_stats = join_small(
        training_df, _compute_group_stats(training_df, dimensions), [GROUP]
    )
    sample = with_stats.filter(hash_bucket("group_size") < sample_rows)
    models = materialize(
        apply_to_batches(
            sample, [GROUP], partial(_fit_sample, cost=cost), MODELS_SCHEMA
        )
    )
    converged, shards = [], None
    for _ in range(hinge.MAX_STEPS):
        pending = models.filter(F.col("step").isNotNull())
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, converged, models).drop("step")
        if shards is None:
            shards = Shards(
                materialize(
                    join_small(training_df, pending.select(GROUP), [GROUP], "left_semi")
                ),
                [GROUP],
            )
        converged.append(models.filter(F.col("step").isNull()))
        models = materialize(_distributed_newton_step(shards, pending, cost))
    raise RuntimeError(f"some classifiers did not settle in {hinge.MAX_STEPS} steps")


def predict_svm(points: DataFrame, models: DataFrame) -> DataFrame:
    """Compute `margin` and `prediction` for points whose group has a model. Single-class models give a null margin."""
    return Shards(points.select(GROUP, *HOUR_KEY, "point", "label"), [GROUP]).apply(
        models, predict_shard, PREDICTIONS_SCHEMA
    )


def _compute_group_stats(training_df: DataFrame, dimensions: int) -> DataFrame:
    """Compute each group's size, its label if single-class, and gamma = 1 / (dimensions * variance of all coordinates).

    The low-order bits of the variance depend on summation order, so gamma is rounded to single precision to keep
    landmark selection reproducible.
    """
    gamma = F.coalesce(
        F.try_divide(F.lit(1 / dimensions), F.var_pop("value")), F.lit(1.0)
    )
    return (
        training_df.withColumn("value", F.explode("point"))
        .groupBy(GROUP)
        .agg(
            (F.count("*") / dimensions).cast("bigint").alias("group_size"),
            gamma.cast("float").cast("double").alias("gamma"),
            F.when(F.min("label") == F.max("label"), F.min("label")).alias(
                "sole_label"
            ),
        )
    )


def _distributed_newton_step(
    shards: Shards, models: DataFrame, cost: float
) -> DataFrame:
    """Run one Newton step, using tree aggregation to limit the number of partial sums each task receives."""
    sums = shards.apply(models, _compute_partial_sums, PARTIAL_SUMS_SCHEMA)
    parts = shards.most_per_key
    while parts > SUM_FAN_IN:
        parts = -(-parts // SUM_FAN_IN)
        regrouped = sums.withColumn("part", F.pmod(F.xxhash64("part"), F.lit(parts)))
        sums = apply_to_batches(
            regrouped, [GROUP, "part"], _merge_partial_sums, PARTIAL_SUMS_SCHEMA
        )
    return apply_to_batches(
        sums,
        [GROUP],
        lambda batch: _update_weights(_merge_partial_sums(batch), cost),
        MODELS_SCHEMA,
    )


def _get_vector(row: pa.Table, name: str) -> np.ndarray:
    return row[name][0].values.to_numpy()


def _with_vectors(row: pa.Table, **vectors: np.ndarray | None) -> pa.Table:
    columns = {
        name: pa.array([vector], pa.list_(pa.float64()))
        for name, vector in vectors.items()
    }
    return pa.table(dict(zip(row.column_names, row.columns)) | columns)


def _feature_map(model: pa.Table) -> hinge.FeatureMap:
    n_landmarks = len(_get_vector(model, "weights")) - 1
    return hinge.FeatureMap(
        _get_vector(model, "landmarks").reshape(n_landmarks, -1),
        model["gamma"][0].as_py(),
    )


def _split_batch(batch: pa.Table) -> list[pa.Table]:
    return [
        batch.slice(start, CHUNK_ROWS) for start in range(0, batch.num_rows, CHUNK_ROWS)
    ]


def _fit_sample(sample: pa.Table, cost: float) -> pa.Table:
    """Fit a model to a sample, scaling the loss up to the full group size."""
    sample = sort_by_time(sample)
    points = coordinates(sample)
    group_size = sample["group_size"][0].as_py()
    gamma = sample["gamma"][0].as_py()
    model = sample.select([GROUP, "gamma", "sole_label"])[:1]
    if sample["sole_label"][0].is_valid:
        return _with_vectors(model, landmarks=None, weights=None, step=None)
    landmarks = hinge.choose_landmarks(
        points, gamma, tolerance=np.clip(4 / (cost * group_size), 1e-6, 1e-3)
    )
    features = hinge.FeatureMap(landmarks, gamma).signed_features(
        points, sample["label"].to_numpy()
    )
    weights = hinge.minimise(features, cost * group_size / sample.num_rows)
    step = None if group_size == sample.num_rows else np.zeros(len(weights))
    return _with_vectors(model, landmarks=landmarks.ravel(), weights=weights, step=step)


def _compute_partial_sums(shard: pa.Table, model: pa.Table) -> pa.Table:
    """Compute a shard's row count, total absolute margin change, and loss and derivatives per line search fraction."""
    part_id = pc.min(shard[TIME]).cast(pa.int64())
    model = model.append_column("part", pa.repeat(part_id, model.num_rows))
    if not model.num_rows:
        return model.append_column("sums", model["weights"])
    feature_map = _feature_map(model)
    weights = _get_vector(model, "weights")
    step = _get_vector(model, "step")
    smoothing = hinge.SMOOTHING_WIDTHS[-1]
    total_change = 0.0
    losses = np.zeros(len(LINE_SEARCH_FRACTIONS))
    derivatives = np.zeros((len(losses), len(weights) + 1, len(weights)))
    for chunk in _split_batch(shard):
        features = feature_map.signed_features(
            coordinates(chunk), chunk["label"].to_numpy()
        )
        slack = 1 - features @ weights
        margin_change = features @ step
        total_change += np.abs(margin_change).sum()
        for i, fraction in enumerate(LINE_SEARCH_FRACTIONS):
            losses[i] += hinge.smoothed_hinge_loss(
                slack - fraction * margin_change, smoothing
            )
            derivatives[i] += hinge.loss_derivatives(
                features, slack - fraction * margin_change, smoothing
            )
    return _with_vectors(
        model,
        sums=np.concatenate(
            [[shard.num_rows, total_change], losses, derivatives.ravel()]
        ),
    )


def _merge_partial_sums(parts: pa.Table) -> pa.Table:
    sums = pc.list_flatten(parts["sums"]).to_numpy().reshape(parts.num_rows, -1)
    return _with_vectors(parts[:1], sums=sums.sum(axis=0))


def _update_weights(totals: pa.Table, cost: float) -> pa.Table:
    """Apply the best fraction of the pending step, then compute the next step unless the margins have converged."""
    weights = _get_vector(totals, "weights")
    step = _get_vector(totals, "step")
    n_trials = len(LINE_SEARCH_FRACTIONS)
    (n_rows, total_change), losses, derivatives = np.split(
        _get_vector(totals, "sums"), [2, 2 + n_trials]
    )
    candidates = [weights + fraction * step for fraction in LINE_SEARCH_FRACTIONS]
    best = np.argmin(
        [
            cost * loss + hinge.l2_penalty(candidate)
            for loss, candidate in zip(losses, candidates)
        ]
    )
    if step.any() and hinge.has_converged(
        total_change / n_rows, hinge.SMOOTHING_WIDTHS[-1]
    ):
        next_step = None
    elif LINE_SEARCH_FRACTIONS[best] == 0:
        next_step = step * LINE_SEARCH_FRACTIONS[best - 1] / 2
    else:
        next_step = hinge.newton_step(
            candidates[best],
            cost * derivatives.reshape(n_trials, -1, len(weights))[best],
        )
    return _with_vectors(
        totals.drop(["part", "sums"]), weights=candidates[best], step=next_step
    )


def predict_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
    """Compute `predict_svm` output for a bounded batch of one group's points. Returns no rows if `model` is empty."""
    if not model.num_rows or not shard.num_rows:
        shard, margins, predictions = shard[:0], pa.nulls(0), pa.nulls(0)
    elif (sole_label := model["sole_label"][0]).is_valid:
        margins = pa.nulls(shard.num_rows)
        predictions = pa.repeat(sole_label, shard.num_rows)
    else:
        feature_map = _feature_map(model)
        weights = _get_vector(model, "weights")
        margins = pa.chunked_array(
            [
                feature_map.margins(coordinates(chunk), weights)
                for chunk in _split_batch(shard)
            ]
        )
        predictions = pc.greater(margins, 0)
    keys = {name: shard[name] for name in (*HOUR_KEY, "label")}
    return pa.table(
        keys
        | {
            "margin": margins.cast(pa.float64()),
            "prediction": predictions.cast(pa.int32()),
        }
    )
