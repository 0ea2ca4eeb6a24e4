"""Candidate generation for finding all duplicate windows in a corpus.

A window's anchor is its minimizer, the n-gram with the smallest rolling hash, so equal windows have equal anchors.
Consecutive windows usually share an anchor and form a segment. A segment whose anchor occurs only once in the corpus
contains no duplicate windows.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.llm.prefix_free import rolling_hashes
from aerosol_qc.llm.ragged import arrow_to_bytes, rebatch, find_run_offsets

ANCHOR_BITS = 54
HOT_IN_CORPUS = 8192
HOT_IN_BATCH = 16
MAX_SEGMENT_LENGTH = 4096
WINDOWS_IN_CACHE = 2**15


class Segments(NamedTuple):
    """Per-segment arrays: text index, byte offset in the batch, window count, anchor and anchor occurrence count."""

    text: np.ndarray
    position: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    occurrences: np.ndarray


def _sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of each sliding window's first minimum hash, comparing only the upper 32 bits."""
    minima = hashes & 0xFFFFFFFF00000000
    minima |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32)


def _find_anchor_changes(data: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the windows where the anchor position changes, and the new anchors."""
    ngram_size, prev_position = -(-width // 4), -1
    window_offsets, anchors = [], []
    for start in range(0, len(data) - width + 1, WINDOWS_IN_CACHE):
        hashes = rolling_hashes(
            data[start : start + WINDOWS_IN_CACHE + width - 1], ngram_size
        )
        positions = _sliding_argmin(hashes, width - ngram_size + 1)
        is_continuation = start + int(positions[0]) == prev_position
        changes = find_run_offsets(positions)[int(is_continuation) : -1]
        prev_position = start + int(positions[-1])
        window_offsets.append(start + changes)
        anchors.append(hashes[positions[changes]] >> 64 - ANCHOR_BITS)
    return np.concatenate(window_offsets), np.concatenate(anchors).astype(np.int64)


def find_segments(data: np.ndarray, offsets: np.ndarray, width: int) -> Segments:
    """Group each text's windows into segments. Every text must be at least `width` bytes long."""
    changes, anchors = _find_anchor_changes(data, width)
    past_last_window = offsets[1:] - width + 1
    boundaries = np.sort(np.concatenate([changes, offsets[:-1], past_last_window]))
    starts = boundaries[:-1]
    lengths = np.diff(boundaries)
    text_idx = np.searchsorted(offsets, starts, "right") - 1
    is_valid = (lengths > 0) & (starts < past_last_window[text_idx])
    text_idx = text_idx[is_valid]
    starts = starts[is_valid]
    lengths = lengths[is_valid]
    anchor = anchors[np.searchsorted(changes, starts, "right") - 1]
    # Periodic text repeats the same anchor every few bytes, so merge those runs into one segment.
    runs = find_run_offsets(
        text_idx, anchor, (starts - offsets[text_idx]) // MAX_SEGMENT_LENGTH
    )
    first = runs[:-1]
    return Segments(
        text_idx[first],
        starts[first],
        np.add.reduceat(lengths, first),
        anchor[first],
        np.diff(runs),
    )


def _emit_anchor_rows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one row per segment, flagging anchors that are hot within a batch for salting (`scattered`).

    One row per hot anchor stays unsalted, so that rows from other batches also see the anchor as hot.
    """
    for raw_batch in rebatch(batches, "content"):
        batch = raw_batch.take(np.unique_all(raw_batch["slab"].to_numpy()).indices)
        segments = find_segments(*arrow_to_bytes(batch["content"]), width)
        _, first_idx, inverse, counts = np.unique_all(segments.anchor)
        is_hot = counts[inverse] >= HOT_IN_BATCH
        yield pa.record_batch(
            {
                "anchor": segments.anchor,
                "slab": batch["slab"].take(segments.text),
                "weight": np.where(is_hot, HOT_IN_CORPUS, segments.occurrences),
                "scattered": is_hot & (first_idx[inverse] != np.arange(len(inverse))),
            }
        )


def find_shared_anchors(slabs_df: DataFrame, width: int) -> DataFrame:
    """Collect each `slab`'s `content` anchors that occur more than once in the corpus, as `cold` and `hot` sets."""
    anchors_df = slabs_df.select("slab", "content").mapInArrow(
        partial(_emit_anchor_rows, width),
        "anchor long, slab long, weight long, scattered boolean",
    )
    salted_window = Window.partitionBy(
        "anchor", F.when(F.col("scattered"), F.col("slab")).otherwise(0)
    )
    shared_df = anchors_df.withColumn(
        "total", F.sum("weight").over(salted_window)
    ).filter("total > 1")
    is_hot = F.col("total") >= HOT_IN_CORPUS
    return shared_df.groupBy("slab").agg(
        F.collect_set(F.when(~is_hot, F.col("anchor"))).alias("cold"),
        F.collect_set(F.when(is_hot, F.col("anchor"))).alias("hot"),
    )
