"""Checkpointing for multi-step jobs, so that an interrupted run can resume."""

import hashlib
import logging
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import SparkSession

from aerosol_qc.session import run_concurrently
from aerosol_qc.sources.folders import Folder

FINISHED_MARKER = "_finished"

Steps = Mapping[str, Callable[[], object]]

logger = logging.getLogger(__name__)


def run_steps(
    spark: SparkSession,
    output_dir: str,
    job_name: str,
    stages: Sequence[Steps],
    settings: Sequence = (),
) -> None:
    """Run stages sequentially and the steps within each stage concurrently, writing a marker after every step.

    If the job's last run in this directory had the same steps and settings and was interrupted, its completed steps
    are skipped. Otherwise all steps run again, so each step must overwrite its own output.
    """
    progress_dir = Folder(spark, f"{output_dir}/_progress/{job_name}")
    steps = dict(ChainMap(*reversed(stages)))
    run_id = max(map(int, progress_dir.names()), default=0)
    request_marker = (
        "_request-" + hashlib.sha256(repr([*steps, *settings]).encode()).hexdigest()
    )
    if progress_dir.exists(f"{run_id}/{FINISHED_MARKER}") or not progress_dir.exists(
        f"{run_id}/{request_marker}"
    ):
        run_id += 1
        progress_dir.mark(f"{run_id}/{request_marker}")

    def run_step(name: str) -> None:
        if progress_dir.exists(f"{run_id}/{name}"):
            logger.info(
                "%s: skipping %s, which an earlier attempt finished", job_name, name
            )
            return
        logger.info("%s: running %s", job_name, name)
        steps[name]()
        progress_dir.mark(f"{run_id}/{name}")

    for stage in stages:
        run_concurrently(spark, run_step, stage)
    progress_dir.mark(f"{run_id}/{FINISHED_MARKER}")
