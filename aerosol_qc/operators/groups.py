"""Route groups to a single-task or distributed implementation based on their size."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.operators.joins import Lookup
from aerosol_qc.session import materialize

# Maximum row count of a small group: just over two years of hourly data for one station.
SMALL_GROUP_ROWS = 20_000

Transform = Callable[[DataFrame], DataFrame]


def apply_by_group_size(
    rows: DataFrame,
    keys: Sequence[str],
    small: Transform,
    large: Transform,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Apply `small` to the rows of small groups, and its distributed equivalent `large` to all other rows.

    Keys must not be null. Pass precomputed `sizes` (the keys and a count `n`) to skip the counting pass.
    """
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("n")) if sizes is None else sizes
    large_keys = materialize(sizes.filter(F.col("n") > SMALL_GROUP_ROWS).select(*keys))
    if large_keys.isEmpty():
        return small(rows)
    large_groups = Lookup(large_keys, keys)
    return small(large_groups.join(rows, "left_anti")).unionByName(
        large(large_groups.join(rows, "left_semi"))
    )
