"""Broadcast and salted joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from aerosol_qc.functions.values import alias_columns
from aerosol_qc.session import materialize, shuffle_partitions

BROADCAST_BYTES = 32 * 2**20
HOT_KEYS = 1000


def salted_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a table too large to broadcast. An extra pass finds the hot keys, and only those are salted.

    The salt derives from the input partition ID, so it spreads even identical rows and is stable across task retries.
    """
    n_salts = shuffle_partitions(rows.sparkSession)
    key_hash = F.xxhash64(*keys)
    top_keys = (
        rows.groupBy(key_hash.alias("_hot"))
        .count()
        .orderBy(F.col("count").desc())
        .limit(HOT_KEYS)
    )
    hot_keys = F.broadcast(
        materialize(top_keys.select("_hot", F.lit(n_salts).alias("_salts")))
    )

    def with_salt_count(df: DataFrame) -> DataFrame:
        typed_df = df.withColumns(
            {name: F.col(name).cast(rows.schema[name].dataType) for name in keys}
        )
        return (
            typed_df.join(hot_keys, key_hash == F.col("_hot"), "left")
            .drop("_hot")
            .fillna({"_salts": 1})
        )

    salted_df = with_salt_count(rows).withColumn(
        "_salt", F.spark_partition_id() % F.col("_salts")
    )
    replicated_df = with_salt_count(table).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))
    )
    return salted_df.join(replicated_df.hint("merge"), [*keys, "_salt"], how).drop(
        "_salt", "_salts"
    )


def join_small(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a much smaller table, such as their aggregates. The table is materialized to estimate its size."""
    return Lookup.stored(table, keys).join(rows, how)


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group aggregates to every row. Unlike a window function, this avoids moving a whole group into one task."""
    return join_small(rows, rows.groupBy(*keys).agg(*alias_columns(aggregates)), keys)


def _value_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType):
        return F.coalesce(F.octet_length(field.name), F.lit(0)) + 8
    if isinstance(field.dataType, ArrayType):
        return F.coalesce(F.array_size(field.name), F.lit(0)) * 8 + 8
    return F.lit(8)


def _table_bytes(table: DataFrame) -> Column:
    return F.coalesce(F.sum(sum(map(_value_bytes, table.schema))), F.lit(0)).alias(
        "bytes"
    )


class Lookup:
    """A reusable lookup table of numeric, string or numeric array columns, whose size is estimated once.

    Tables of at most `BROADCAST_BYTES` are broadcast to avoid a shuffle. Larger tables use a salted join.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], size: int | None = None):
        self.table = table
        self.keys = list(keys)
        self.size = table.agg(_table_bytes(table)).first()[0] if size is None else size

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> "Lookup":
        """Materialize a table and estimate its size in the same pass."""
        observation = Observation()
        materialized_df = materialize(table.observe(observation, _table_bytes(table)))
        return cls(materialized_df, keys, observation.get.get("bytes"))

    def join(self, rows: DataFrame, how: str = "left") -> DataFrame:
        if self.size <= BROADCAST_BYTES:
            return rows.join(F.broadcast(self.table), self.keys or None, how)
        return salted_join(rows, self.table, self.keys, how)
