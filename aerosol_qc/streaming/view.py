"""Shared streaming components: a file source and a materialized view that merges each micro-batch exactly once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerosol_qc.functions.hours import day_key, month_key
from aerosol_qc.operators.groups import Transform
from aerosol_qc.session import (
    apply_runtime_settings,
    output_folder,
    estimate_partitions,
)
from aerosol_qc.sources.folders import Folder
from aerosol_qc.sources.hour_files import as_hour_files
from aerosol_qc.sources.merging import BUCKET, MergedTable, with_bucket
from aerosol_qc.sources.tables import SCHEMAS, table_path
from aerosol_qc.species import STATION

PERIOD = "period"
PARTITION_COLUMNS = (PERIOD, BUCKET)
PERIOD_KEYS = {"day": day_key, "month": month_key}


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory for one table's Parquet files, and the options for streaming from it.

    Without `poll_seconds`, a job processes the available files and stops; with it, the job keeps running. `period`
    is the partition granularity of the target table, and therefore the smallest unit a batch rewrites: use 'day' for
    deliveries that arrive every few hours and 'month' for those that span weeks. With `text_files`, the input is raw
    hour files or station files instead of Parquet.
    """

    inbox: str
    files_per_batch: int = 1000
    poll_seconds: int | None = None
    period: str = "day"
    text_files: bool = False

    def __post_init__(self):
        if self.period not in PERIOD_KEYS:
            raise ValueError(
                f"a table is partitioned by {' or '.join(PERIOD_KEYS)}, not by {self.period!r}"
            )

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Return a streaming DataFrame of a table's incoming rows, with the schema declared in `SCHEMAS`."""
        apply_runtime_settings(spark)
        reader = spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, recursiveFileLookup=True
        )
        # By default Spark ignores files over a week older than the newest one, which could skip files copied in late.
        reader = reader.option("maxFileAge", "36500d")
        if not self.text_files:
            return reader.schema(SCHEMAS[table]).parquet(self.inbox)
        if table == "hour_files":
            return as_hour_files(
                reader.schema("value string").text(self.inbox, wholetext=True)
            )
        if table == "station_series":
            return reader.schema(SCHEMAS[table]).csv(self.inbox, encoding="UTF-8")
        raise ValueError(f"{table} are not delivered as text files")


@dataclass(frozen=True)
class MaterializedView:
    """A table that is incrementally updated from a stream.

    `summarise` transforms a micro-batch into table rows, and `combine` merges them with the stored rows; its result
    must not depend on batch boundaries. The `time` column determines each row's period. If `publish` is set, these
    rows are intermediate state stored in `NAME_state`, and each batch also updates the output table by applying
    `publish` to all periods of the affected station buckets.

    `combine` must include `PARTITION_COLUMNS` in its grouping keys and its output. Rows with the same station and
    time are colocated in one input partition; with `across_times`, so are all rows with the same station and period.
    """

    name: str
    source: str
    time: str
    summarise: Transform
    combine: Transform
    publish: Transform | None = None
    across_times: bool = False

    def follow(
        self, spark: SparkSession, feed: FileStreamSource, output_dir: str | None
    ) -> DataFrame:
        """Run the stream from its last checkpoint and return the stored table.

        Spark replays uncommitted batches, so the table tracks batch IDs and skips those it has already merged. The
        checkpoint is stored inside the table directory so that the two cannot be separated.
        """

        def summarise(batch_df: DataFrame) -> DataFrame:
            return with_bucket(
                self.summarise(batch_df).withColumn(
                    PERIOD, PERIOD_KEYS[feed.period](self.time)
                )
            )

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            summary_df = summarise(batch_df).persist()
            delivery_id = f"batch-{batch_id}"
            try:
                state_table.merge(
                    summary_df, self._combine_with_stored, delivery=delivery_id
                )
                if self.publish and not output_table.holds(delivery_id):
                    affected_buckets = summary_df.select(BUCKET).distinct().collect()
                    state_df = (
                        state_table.read()
                        .filter(
                            F.col(BUCKET).isin(
                                [bucket for (bucket,) in affected_buckets]
                            )
                        )
                        .drop(BUCKET)
                    )
                    output_table.revise(
                        affected_buckets,
                        lambda _: with_bucket(self.publish(state_df)),
                        delivery_id,
                    )
            finally:
                summary_df.unpersist()

        folder = output_folder(spark, output_dir)
        path = table_path(folder, f"{self.name}_state" if self.publish else self.name)
        _ensure_same_period(Folder(spark, f"{path}/_stream/period"), feed.period)
        stream_df = feed.read(spark, self.source)
        combined_df = self.combine(summarise(stream_df))
        output_table = state_table = MergedTable(
            spark, path, combined_df.schema, PARTITION_COLUMNS, gather=False
        )
        if self.publish:
            schema = with_bucket(self.publish(combined_df.drop(BUCKET))).schema
            output_table = MergedTable(
                spark, table_path(folder, self.name), schema, [BUCKET]
            )
        trigger = (
            {"processingTime": f"{feed.poll_seconds} seconds"}
            if feed.poll_seconds
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(merge_batch).trigger(**trigger)
        writer.option(
            "checkpointLocation", f"{path}/_stream/checkpoint"
        ).start().awaitTermination()
        return output_table.read().drop(*PARTITION_COLUMNS)

    def _combine_with_stored(
        self, stored_df: DataFrame, new_df: DataFrame
    ) -> DataFrame:
        """Merge new and stored rows, using a single shuffle for both `combine` and the write.

        Range partitioning keeps each table partition's rows together while still splitting large ones across tasks.
        """
        union_df = stored_df.select(*new_df.columns).unionByName(new_df)
        num_partitions = estimate_partitions(
            union_df.sparkSession, union_df.count() * len(union_df.columns)
        )
        sort_keys = (
            [*PARTITION_COLUMNS, STATION]
            if self.across_times
            else [*PARTITION_COLUMNS, STATION, self.time]
        )
        return self.combine(
            union_df.repartitionByRange(num_partitions, *sort_keys)
        ).sortWithinPartitions(*sort_keys)


def _ensure_same_period(marker_dir: Folder, period: str) -> None:
    """Record the table's partition granularity, raising if it differs from that of an earlier run.

    Rows partitioned at a different granularity would never be merged with the stored rows.
    """
    if conflicting_periods := set(marker_dir.names()) - {period}:
        raise ValueError(
            f"the table is partitioned by {conflicting_periods.pop()}, and cannot go on by {period}"
        )
    marker_dir.mark(period)


def reduce_by(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, str]
) -> DataFrame:
    """Group by `keys` and the partition columns, applying the SQL aggregate function specified for each column."""
    agg_exprs = [
        F.expr(f"{agg_func}({column}) AS {column}")
        for column, agg_func in aggregates.items()
    ]
    return df.groupBy(*keys, *PARTITION_COLUMNS).agg(*agg_exprs)
