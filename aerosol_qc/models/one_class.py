"""One-class support vector machine (Schölkopf et al., 2001) with a Gaussian kernel.

The SVM is trained on grid cells, each represented by the mean of its points and weighted by their count. Cell width is
derived from the kernel and `KERNEL_ERROR`, so accuracy does not depend on the number or spread of the points, and the
number of cells grows only with the area they cover.

Groups with too many cells for one task are solved by decomposition (Joachims, 1999), to the same tolerance. Their
cells stay in a DataFrame: each iteration optimises a bounded working set, then Spark updates every cell's gradient
(`K alpha`, stored as `height`) in shards.
"""

import math
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.models.lloyd import group_equal_rows
from aerosol_qc.models.points import (
    GROUP,
    POINT_KEY,
    SCORES_SCHEMA,
    Points,
    Shards,
    apply_to_batches,
    apply_cogrouped,
    to_list_array,
    coordinates,
    to_scores_table,
    squared_distances,
)
from aerosol_qc.operators.joins import Lookup, join_small
from aerosol_qc.session import materialize

SUPPORT_SCHEMA = f"{GROUP} bigint, point array<double>, alpha double, level double"
ALPHA_UPDATES_SCHEMA = f"{GROUP} bigint, cell array<double>, cells bigint, point array<double>, alpha double, settled double"
NU = 0.5

# Upper bound on the average of 1 - K(point, cell mean), the error introduced by the grid.
KERNEL_ERROR = 0.005

# Offsets within a cell are quantized to integer steps, so their sum does not depend on summation order.
CELL_STEPS = 2**16

KERNEL_BATCH_SIZE = 2**16
KERNEL_CACHE_SIZE = 2**23
TOLERANCE = 1e-3
STEPS_PER_CELL = 1000

CELLS_PER_TASK = 20_000
PASSES_PER_SHARD = 100
CELL_KEY = [GROUP, "cell"]


def one_class_scores(
    points: Points, nu: float = NU, gamma: float | None = None
) -> DataFrame:
    """Score each point against its group's decision boundary: positive outside, negative inside.

    The boundary encloses all but a fraction `nu` of the group. `gamma` defaults to 1 / dimensions.
    """
    gamma = gamma or 1 / points.dimensions

    def fit_model(cells: pa.Table) -> pa.Table:
        support_vectors, alpha, rho = _fit(
            coordinates(cells), cells["weight"].to_numpy(), nu, gamma
        )
        constant_columns = {
            GROUP: pa.repeat(cells[GROUP][0], len(alpha)),
            "level": np.full(len(alpha), rho),
        }
        return pa.table(
            {
                "point": to_list_array(support_vectors),
                "alpha": alpha,
                **constant_columns,
            }
        )

    def score_shard(shard: pa.Table, model: pa.Table) -> pa.Table:
        return to_scores_table(
            shard, model["level"][0].as_py() - _batch_kernel_sums(shard, model, gamma)
        )

    def score_large_groups(large: Points) -> DataFrame:
        cells = materialize(_grid_cells(large, gamma))
        cell_counts = Lookup.stored(
            cells.groupBy(GROUP).agg(F.count("*").alias("cells")), [GROUP]
        )
        cells = cell_counts.join(cells)
        rows = cell_counts.join(large.rows.select(*POINT_KEY, "point"))
        fits_in_task = F.col("cells") <= CELLS_PER_TASK
        max_cells = cell_counts.table.agg(F.max("cells")).first()[0] or 0
        models = apply_to_batches(
            cells.filter(fits_in_task), [GROUP], fit_model, SUPPORT_SCHEMA
        )
        scores = Shards(rows.filter(fits_in_task), [GROUP]).apply(
            models, score_shard, SCORES_SCHEMA
        )
        if max_cells <= CELLS_PER_TASK:
            return scores
        support_vectors = _fit_distributed(
            cells.filter(~fits_in_task),
            nu,
            gamma,
            PASSES_PER_SHARD * math.ceil(max_cells / CELLS_PER_TASK),
        )
        return scores.unionByName(
            _score_distributed(rows.filter(~fits_in_task), support_vectors, gamma)
        )

    return points.by_size(
        lambda group: to_scores_table(
            group, score_group(coordinates(group), nu, gamma)
        ),
        SCORES_SCHEMA,
        score_large_groups,
    )


def score_group(
    points: np.ndarray, nu: float = NU, gamma: float | None = None
) -> np.ndarray:
    """Compute `one_class_scores` for a group that fits in a single task."""
    gamma = gamma or 1 / points.shape[1]
    step_size = _grid_step_size(gamma, points.shape[1])
    quantized = np.rint(points / step_size)
    cells = np.rint(quantized / CELL_STEPS) * CELL_STEPS
    order, offsets = group_equal_rows(cells)
    weights = np.diff(offsets, append=len(points))
    means = (
        cells[order[offsets]]
        + np.add.reduceat((quantized - cells)[order], offsets) / weights[:, None]
    ) * step_size
    support_vectors, alpha, rho = _fit(means, weights, nu, gamma)
    return rho - _kernel_sums(points, support_vectors, alpha, gamma)


def _grid_step_size(gamma: float, dimensions: int) -> float:
    return 2 * math.sqrt(KERNEL_ERROR / (gamma * dimensions)) / CELL_STEPS


def _grid_cells(points: Points, gamma: float) -> DataFrame:
    step_size = _grid_step_size(gamma, points.dimensions)
    quantized = {
        f"cell{axis}": F.rint(F.col("point")[axis] / step_size)
        for axis in range(points.dimensions)
    }
    binned = points.rows.withColumns(
        {
            name: F.rint(coord / CELL_STEPS) * CELL_STEPS
            for name, coord in quantized.items()
        }
    )
    means = [
        (F.col(name) + F.sum(coord - F.col(name)) / F.count("*")) * step_size
        for name, coord in quantized.items()
    ]
    cells = binned.groupBy(GROUP, "group_size", *quantized)
    agg_exprs = (
        F.array(*quantized).alias("cell"),
        F.array(*means).alias("point"),
        F.count("*").alias("weight"),
    )
    return cells.agg(*agg_exprs).drop(*quantized)


def _num_shards(size: Column) -> Column:
    return F.ceil(size / CELLS_PER_TASK)


def _with_kernel_sums(
    rows: DataFrame,
    size: Column,
    support_vectors: DataFrame,
    support_size: Column,
    gamma: float,
) -> DataFrame:
    """Add each row's alpha-weighted `kernel_sum` over its group's support vectors.

    Rows must be distinct. `size` and `support_size` are upper bounds on each side's row count per group.
    """

    def assign_shard(df: DataFrame, row_count: Column) -> Column:
        return F.pmod(F.xxhash64(*df.columns), _num_shards(row_count))

    def explode_shards(row_count: Column) -> Column:
        return F.explode(F.sequence(F.lit(0), _num_shards(row_count) - 1))

    def compute_partial_sums(shard: pa.Table, block: pa.Table) -> pa.Table:
        sums = (
            _batch_kernel_sums(shard, block, gamma)
            if len(shard) and len(block)
            else np.zeros(len(shard))
        )
        return shard.drop(["shard", "block"]).append_column("part", pa.array(sums))

    shards = rows.withColumn("shard", assign_shard(rows, size)).withColumn(
        "block", explode_shards(support_size)
    )
    blocks = support_vectors.withColumn("shard", explode_shards(size)).withColumn(
        "block", assign_shard(support_vectors, support_size)
    )
    schema = rows.withColumn("part", F.lit(None).cast("double")).schema
    partial_sums = apply_cogrouped(
        shards, blocks, [GROUP, "shard", "block"], compute_partial_sums, schema
    )
    # Sum in sorted order so floating-point results, and therefore ties between equal points, are deterministic.
    total = F.aggregate(
        F.sort_array(F.collect_list("part")), F.lit(0.0), lambda acc, x: acc + x
    )
    return partial_sums.groupBy(*rows.columns).agg(total.alias("kernel_sum"))


def _with_initial_alpha(cells: DataFrame, nu: float) -> DataFrame:
    """Add each cell's initial `alpha` and its upper bound `cap`, saturating the cells with the fewest points first."""
    by_weight = cells.groupBy(GROUP, "group_size", "weight").agg(
        F.sum("weight").alias("held")
    )
    preceding_weight = F.sum("held").over(
        Window.partitionBy(GROUP).orderBy("weight")
    ) - F.col("held")
    fill_ratio = F.greatest(
        F.least(
            (nu * F.col("group_size") - preceding_weight) / F.col("held"), F.lit(1.0)
        ),
        F.lit(0.0),
    )
    cells = join_small(
        cells,
        by_weight.select(GROUP, "weight", fill_ratio.alias("filled")),
        [GROUP, "weight"],
    )
    upper_bound = F.col("weight") / (nu * F.col("group_size"))
    return cells.withColumns(
        {"cap": upper_bound, "alpha": upper_bound * F.col("filled")}
    ).drop("weight", "filled")


def _select_working_set(cells: DataFrame) -> DataFrame:
    """Select the cells to optimise next.

    Each shard contributes its lowest-gradient cells whose `alpha` can increase and its highest-gradient cells whose
    `alpha` can decrease.
    """
    num_shards = _num_shards(F.col("cells"))
    shard_window = Window.partitionBy(GROUP, "shard")
    increase_window = shard_window.orderBy(
        F.col("alpha") >= F.col("cap"), "height", "cell"
    )
    decrease_window = shard_window.orderBy(
        F.col("alpha") <= 0, F.desc("height"), "cell"
    )
    rank = F.least(
        F.row_number().over(increase_window), F.row_number().over(decrease_window)
    )
    ranked = cells.withColumn(
        "shard", F.pmod(F.xxhash64("cell"), num_shards)
    ).withColumn("place", rank)
    return ranked.filter(F.col("place") <= F.ceil(CELLS_PER_TASK / (2 * num_shards)))


def _fit_distributed(
    cells: DataFrame, nu: float, gamma: float, max_passes: int
) -> DataFrame:
    """Run the distributed equivalent of `_fit` and return the support vectors with their gradients.

    The working set contains the maximal violating pair, so if it needs no updates, all cells have converged.
    """

    def solve_working_set(batch: pa.Table) -> pa.Table:
        batch = batch.take(group_equal_rows(coordinates(batch))[0])
        upper_bounds, prev_alpha, height = (
            batch[name].to_numpy() for name in ("cap", "alpha", "height")
        )
        alpha, _ = _solve_smo(
            coordinates(batch), upper_bounds, prev_alpha, height, gamma
        )
        updates = batch.select([*CELL_KEY, "cells", "point"]).append_column(
            "alpha", [alpha - prev_alpha]
        )
        return updates.append_column("settled", [alpha]).filter(alpha != prev_alpha)

    cells = _with_initial_alpha(cells, nu)
    size = F.col("cells")
    with_sums = _with_kernel_sums(
        cells, size, cells.filter(F.col("alpha") > 0), size, gamma
    )
    cells = materialize(with_sums.withColumnRenamed("kernel_sum", "height"))
    for _ in range(max_passes):
        updates = materialize(
            apply_to_batches(
                _select_working_set(cells),
                [GROUP],
                solve_working_set,
                ALPHA_UPDATES_SCHEMA,
            )
        )
        if updates.isEmpty():
            return cells.filter(F.col("alpha") > 0)
        with_updates = join_small(cells, updates.select(*CELL_KEY, "settled"), CELL_KEY)
        with_sums = _with_kernel_sums(
            with_updates, size, updates, F.lit(CELLS_PER_TASK), gamma
        )
        updated_columns = {
            "alpha": F.coalesce("settled", "alpha"),
            "height": F.col("height") + F.col("kernel_sum"),
        }
        cells = materialize(
            with_sums.withColumns(updated_columns).select(cells.columns)
        )
    raise RuntimeError(f"the one-class machine did not settle in {max_passes} passes")


def _score_distributed(
    rows: DataFrame, support_vectors: DataFrame, gamma: float
) -> DataFrame:
    with_rho = join_small(
        rows,
        support_vectors.groupBy(GROUP).agg(F.max("height").alias("level")),
        [GROUP],
    )
    with_sums = _with_kernel_sums(
        with_rho, F.col("group_size"), support_vectors, F.col("cells"), gamma
    )
    return with_sums.select(
        *POINT_KEY, (F.col("level") - F.col("kernel_sum")).alias("score")
    )


def _batch_kernel_sums(
    batch: pa.Table, support_vectors: pa.Table, gamma: float
) -> np.ndarray:
    order, _ = group_equal_rows(coordinates(support_vectors))
    return _kernel_sums(
        coordinates(batch),
        coordinates(support_vectors)[order],
        support_vectors["alpha"].to_numpy()[order],
        gamma,
    )


def _kernel_sums(
    points: np.ndarray, support_vectors: np.ndarray, alpha: np.ndarray, gamma: float
) -> np.ndarray:
    """Return each point's alpha-weighted kernel sum over the support vectors.

    Unlike a matrix product, a plain sum gives bit-identical results regardless of a point's position in the batch.
    """
    chunks = np.array_split(
        points,
        min(len(points) * len(support_vectors) // KERNEL_BATCH_SIZE + 1, len(points)),
    )
    return np.concatenate(
        [
            (_kernel(chunk, support_vectors, gamma) * alpha).sum(axis=1)
            for chunk in chunks
        ]
    )


def _kernel(left: np.ndarray, right: np.ndarray, gamma: float) -> np.ndarray:
    """Compute the Gaussian kernel matrix, clamping the exponent because underflow is many times slower."""
    return np.exp(np.maximum(-gamma * squared_distances(left, right), -100))


def _fit(
    cells: np.ndarray, weights: np.ndarray, nu: float, gamma: float
) -> tuple[np.ndarray, np.ndarray, float]:
    """Minimise `alpha' K alpha` subject to box constraints and `sum(alpha) = 1`.

    Return the support vectors, their `alpha` and the decision threshold rho. `alpha` is initialised on the
    lowest-density cells, where most of it ends up, and each step optimises the best pair of cells.
    """
    order, _ = group_equal_rows(cells)
    cells = cells[order]
    upper_bounds = weights[order] / (nu * weights.sum())
    by_density = np.argsort(
        _kernel_sums(cells, cells, upper_bounds, gamma), kind="stable"
    )
    alpha = np.empty(len(upper_bounds))
    alpha[by_density] = np.clip(
        1 - (np.cumsum(upper_bounds[by_density]) - upper_bounds[by_density]),
        0,
        upper_bounds[by_density],
    )
    height = _kernel_sums(cells, cells[alpha > 0], alpha[alpha > 0], gamma)
    alpha, height = _solve_smo(cells, upper_bounds, alpha, height, gamma)
    return cells[alpha > 0], alpha[alpha > 0], height[alpha > 0].max()


def _solve_smo(
    cells: np.ndarray,
    upper_bounds: np.ndarray,
    alpha: np.ndarray,
    height: np.ndarray,
    gamma: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sequential minimal optimisation (SMO) to convergence; return the updated `alpha` and gradient (`height`)."""
    alpha, height = alpha.copy(), height.copy()
    kernel_row = lru_cache(KERNEL_CACHE_SIZE // len(cells))(
        lambda index: _kernel(cells[[index]], cells, gamma)[0]
    )
    for _ in range(STEPS_PER_CELL * len(cells)):
        i = np.where(alpha < upper_bounds, height, np.inf).argmin()
        violation = np.where(alpha > 0, np.maximum(height - height[i], 0), 0)
        if alpha[i] >= upper_bounds[i] or violation.max() <= TOLERANCE * height[i]:
            return alpha, height
        curvature = np.maximum(2 - 2 * kernel_row(i), 1e-12)
        j = (violation * violation / curvature).argmax()
        new_alpha_i = min(
            alpha[i] + min(violation[j] / curvature[j], alpha[j]), upper_bounds[i]
        )
        delta = (
            alpha[j] if new_alpha_i == alpha[i] + alpha[j] else new_alpha_i - alpha[i]
        )
        alpha[i], alpha[j] = new_alpha_i, alpha[j] - delta
        height += delta * (kernel_row(i) - kernel_row(j))
    raise RuntimeError(
        f"the one-class machine did not settle in {STEPS_PER_CELL} steps per cell"
    )
