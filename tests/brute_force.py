"""Brute-force reference implementations of the models, written from their definitions to validate the library."""

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tests.comparing import query_shared_ctes

KEY = ["stationcode", "obs_time"]
FEATURES = ["pm10", "pm25", "oc", "ec", "oc_pm25", "ec_pm25", "ocec_pm25", "oc_ec"]


def to_hourly_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas().set_index(KEY, verify_integrity=True).sort_index()


def hours(data_dir: str, query: str) -> pd.DataFrame:
    return query_shared_ctes(query, data_dir).to_pandas().set_index(KEY).sort_index()


def ion_points(data_dir: str) -> pd.DataFrame:
    return hours(
        data_dir,
        "SELECT stationcode, obs_time, acid_eq, nh4 FROM hours WHERE ions_complete",
    )


def carbon_points(data_dir: str) -> pd.DataFrame:
    return hours(
        data_dir,
        "SELECT stationcode, obs_time, oc, ec FROM carbon_hours WHERE oc_place > 6",
    )


def score_per_station(points: pd.DataFrame, score_fn, min_rows: int = 1) -> pd.Series:
    groups = [group for _, group in points.groupby(level=0) if len(group) >= min_rows]
    return pd.concat(
        [pd.Series(score_fn(group.to_numpy()), group.index) for group in groups]
    )


def label_outliers(scores: pd.Series, contamination: float) -> pd.Series:
    threshold = scores.quantile(1 - contamination) if scores.notna().any() else np.nan
    return (scores - threshold > 1e-9 * abs(threshold)).astype(int)


def labels(scores: pd.Series, contamination: float) -> pd.Series:
    return scores.groupby(level=0).transform(label_outliers, contamination)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return sum(
        (left[:, None, axis] - right[None, :, axis]) ** 2
        for axis in range(left.shape[1])
    )


def nearest(sq_distances: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    indices = np.argsort(sq_distances, axis=1, kind="stable")[:, :k]
    return np.sqrt(np.take_along_axis(sq_distances, indices, axis=1)), indices


def nearest_neighbours(points: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    sq_distances = squared_distances(points, points)
    np.fill_diagonal(sq_distances, np.inf)
    return nearest(sq_distances, min(k, len(points) - 1))


def knn_distance(points: np.ndarray) -> np.ndarray:
    return nearest_neighbours(points, 5)[0].mean(axis=1)


def lof(points: np.ndarray, k: int = 20) -> np.ndarray:
    distances, neighbours = nearest_neighbours(points, k)
    density = 1 / (
        np.maximum(distances, distances[neighbours, -1]).mean(axis=1) + 1e-10
    )
    return density[neighbours].mean(axis=1) / density


def abod(points: np.ndarray) -> list[float]:
    scores = []
    for point, neighbours in zip(points, nearest_neighbours(points, 5)[1]):
        offsets = [offset for offset in points[neighbours] - point if offset.any()]
        angles = [
            (a * b).sum() / ((a * a).sum() * (b * b).sum())
            for a, b in combinations(offsets, 2)
        ]
        scores.append(
            np.nan if not angles else 0.0 if len(set(angles)) == 1 else -np.var(angles)
        )
    return scores


def isolation_forest_scores(points: np.ndarray, trees: int = 300) -> np.ndarray:
    rng = np.random.default_rng(0)
    sample_size = min(256, len(points))

    def average_path_length(n: int) -> float:
        return n - 1 if n <= 2 else 2 * (np.log(n - 1) + 0.5772) - 2 * (n - 1) / n

    def traverse(sample: np.ndarray, indices: np.ndarray, depth: int) -> None:
        splittable_axes = np.flatnonzero(np.ptp(sample, axis=0))
        if depth == np.ceil(np.log2(sample_size)) or not len(splittable_axes):
            path_lengths[indices] += depth + average_path_length(len(sample))
            return
        axis = splittable_axes[rng.integers(len(splittable_axes))]
        threshold = rng.uniform(sample[:, axis].min(), sample[:, axis].max())
        traverse(
            sample[sample[:, axis] <= threshold],
            indices[points[indices, axis] <= threshold],
            depth + 1,
        )
        traverse(
            sample[sample[:, axis] > threshold],
            indices[points[indices, axis] > threshold],
            depth + 1,
        )

    path_lengths = np.zeros(len(points))
    for _ in range(trees):
        traverse(
            points[rng.permutation(len(points))[:sample_size]],
            np.arange(len(points)),
            0,
        )
    return 2 ** (-path_lengths / trees / average_path_length(sample_size))


def _solve_dual(
    kernel: np.ndarray,
    target: np.ndarray,
    lower: np.ndarray,
    upper: np.ndarray,
    alpha: np.ndarray,
):
    """Run sequential minimal optimisation on the full kernel matrix; return the coefficients and the intercept."""
    gradient = target - kernel @ alpha
    while True:
        i = np.where(alpha < upper - 1e-12, gradient, -np.inf).argmax()
        j = np.where(alpha > lower + 1e-12, gradient, np.inf).argmin()
        if gradient[i] - gradient[j] < 1e-4:
            return alpha, (gradient[i] + gradient[j]) / 2
        unclipped_step = (gradient[i] - gradient[j]) / max(2 - 2 * kernel[i, j], 1e-12)
        step = min(unclipped_step, upper[i] - alpha[i], alpha[j] - lower[j])
        alpha[i] += step
        alpha[j] -= step
        gradient -= step * (kernel[i] - kernel[j])


def one_class_svm(points: np.ndarray) -> np.ndarray:
    kernel = np.exp(-0.5 * squared_distances(points, points))
    ones = np.ones(len(points))
    alpha, intercept = _solve_dual(kernel, 0 * ones, 0 * ones, ones, ones / 2)
    return -(kernel * alpha).sum(axis=1) - intercept


def svm_margins(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
    points = train_df[FEATURES].to_numpy()
    signs = 2.0 * train_df["label"].to_numpy() - 1
    gamma = 1 / (8 * points.var())
    kernel = np.exp(-gamma * squared_distances(points, points))
    alpha, intercept = _solve_dual(
        kernel, signs, np.minimum(signs, 0), np.maximum(signs, 0), 0 * signs
    )
    return (
        np.exp(-gamma * squared_distances(test_df[FEATURES].to_numpy(), points)) @ alpha
        + intercept
    )


def neighbour_votes(train_df: pd.DataFrame, test_df: pd.DataFrame) -> np.ndarray:
    _, indices = nearest(
        squared_distances(test_df[FEATURES].to_numpy(), train_df[FEATURES].to_numpy()),
        5,
    )
    return train_df["label"].to_numpy()[indices].sum(axis=1)


def predictions(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.DataFrame:
    totals = train_df.groupby("label")[FEATURES].sum() + 1
    weights = np.log(totals.div(totals.sum(axis=1), axis=0))
    scores = test_df[FEATURES] @ weights.T + np.log(train_df["label"].value_counts())
    svm = svm_margins(train_df, test_df) > 0 if len(totals) == 2 else totals.index[0]
    knn = 2 * neighbour_votes(train_df, test_df) > min(5, len(train_df))
    return pd.DataFrame(
        {"pred_svm": svm, "pred_bayes": scores.idxmax(axis=1), "pred_knn": knn},
        test_df.index,
    ).astype(int)
