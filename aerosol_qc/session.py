"""Spark session configuration and shared storage for intermediate results."""

import atexit
import math
import shutil
import tempfile
import uuid
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CONCURRENT_JOBS = 12

# Target number of values (rows x columns) per sort or aggregation task, about 100 MB in Spark memory.
TASK_VALUES = 10_000_000

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

RUNTIME_SETTINGS = {
    # Whole-stage codegen over all 41 measures generates one huge method, which the JVM JIT-compiles late,
    # or not at all above 8000 bytes.
    "spark.sql.codegen.hugeMethodLimit": "3000",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with the library defaults, extended or overridden by `settings`."""
    config = {**STARTUP_SETTINGS, **(settings or {})}
    spark = SparkSession.builder.appName("aerosol-qc").config(map=config).getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> None:
    """Apply the library's runtime defaults without overriding explicitly configured values."""
    for name, value in RUNTIME_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core in local mode."""
    if (
        _is_local(spark)
        and spark.conf.get("spark.sql.shuffle.partitions", None) is None
    ):
        return spark.sparkContext.defaultParallelism
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_values: int) -> int:
    """Estimate the number of partitions needed to shuffle `n_values` values while keeping partition size bounded.

    Spark never adds partitions automatically, and it coalesces them by compressed size, which is a poor estimate of
    memory use for mostly null rows.
    """
    return max(shuffle_partitions(spark), math.ceil(n_values / TASK_VALUES))


def shared_folder(spark: SparkSession) -> str:
    """This application's folder under `spark.checkpoint.dir`, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder, which goes with the process.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        if not checkpoint_dir:
            checkpoint_dir = temp_dir = tempfile.mkdtemp(prefix="aerosol-qc-")
            atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{shared_folder(spark)}/scratch-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, chosen: str | None) -> str:
    """Return the job's output directory: `chosen` if given, otherwise a new scratch path."""
    return chosen or scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage and truncate its lineage, so it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, run: Callable, items: Collection) -> list:
    """Call `run` on each item in a thread pool so the Spark jobs run concurrently, and return the results in order.

    All calls finish before any exception is propagated.
    """
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), item) for item in items
        ]
    return [future.result() for future in futures]


def union_concurrently(
    spark: SparkSession, build: Callable[..., DataFrame], items: Collection
) -> DataFrame:
    """Build one DataFrame per item with `run_concurrently` and union the results by column name."""
    return reduce(DataFrame.unionByName, run_concurrently(spark, build, items))
