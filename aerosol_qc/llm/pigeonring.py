"""Hamming-distance similarity join on 64-bit fingerprints using the pigeonring principle (Qin and Xiao, 2018).

Each fingerprint is split into segments arranged in a ring. If two fingerprints differ in at most `d` bits, there is a
start segment from which every chain of `l` consecutive segments differs in at most `l * d / segments` bits. Short
chains allow only a few patterns of exactly matching segments, which serve as join keys. Longer chains from the same
start then prune the candidate pairs in each bucket before the full Hamming distance is computed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.llm.components import EDGE_SCHEMA, build_star_edges, union_components
from aerosol_qc.llm.ragged import find_run_offsets
from aerosol_qc.operators.joins import join_small

BITS = 64
BLOCK_ROWS = 1024
WITNESSES_PER_BLOCK = 16
SPARE_KEY_BITS = 7
BUCKET_KEY = ["probe", "key"]
TILE_KEY = [*BUCKET_KEY, "pair"]


@dataclass(frozen=True)
class Ring:
    """A ring of `2 * max_distance + 1` fingerprint segments.

    The first two segments of a chain must match exactly. Its error budget then grows by one bit every two segments.
    """

    max_distance: int

    @property
    def segments(self) -> int:
        return 2 * self.max_distance + 1

    def budget(self, length: int) -> int:
        return length * self.max_distance // self.segments

    def mask(self, start: int, offsets: set[int] | range) -> int:
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(BITS)
            if bit * self.segments // BITS in segment_ids
        )

    def indexed_length(self, fingerprints: int) -> int:
        """Return the shortest chain length that keeps random key collisions rare for the given fingerprint count."""
        min_key_segments = (
            (fingerprints.bit_length() + SPARE_KEY_BITS) * self.segments / BITS
        )
        lengths = range(1, self.segments)
        return next(
            (
                length
                for length in lengths
                if length - self.budget(length) >= min_key_segments
            ),
            self.segments,
        )

    def probes(self, length: int) -> list[tuple[int, int]]:
        """Return `(start, mask)` probes such that any chain within its budgets matches exactly on at least one mask."""
        patterns = [
            set(range(length)) - set(mismatches)
            for mismatches in combinations(range(length), self.budget(length))
            if all(
                count <= self.budget(offset + 1)
                for count, offset in enumerate(mismatches, 1)
            )
        ]
        return [
            (start, self.mask(start, pattern))
            for start in range(self.segments)
            for pattern in patterns
        ]

    def chains(self, lengths: range) -> list[tuple[np.ndarray, int]]:
        """Return the masks, indexed by start segment, and the error budget for each chain length."""
        masks = (
            [self.mask(start, range(length)) for start in range(self.segments)]
            for length in lengths
        )
        return [
            (np.array(by_start, np.uint64), self.budget(length))
            for by_start, length in zip(masks, lengths)
        ]


def _rebatch_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches aligned to tile boundaries, each with its tile offsets."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_offsets = find_run_offsets(*(rows[name].to_numpy() for name in TILE_KEY))
        yield rows[: tile_offsets[-2]], tile_offsets[:-1]
        pending = [rows[tile_offsets[-2] :]]
    for rows in pending:
        yield rows, np.array([0, len(rows)])


def _find_tile_edges(
    ring: Ring, length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare row pairs within each tile, one vectorized pass per lag, and yield a spanning forest of the matches."""
    probe_starts = np.array([start for start, _ in ring.probes(length)])
    chains = ring.chains(range(length, min(length + 3, ring.segments)))
    for rows, tile_offsets in _rebatch_by_tile(batches):
        nodes, row_to_node = np.unique_inverse(rows["fingerprint"].to_numpy())
        bits = rows["fingerprint"].to_numpy().view(np.uint64)
        starts = probe_starts[rows["probe"].to_numpy()]
        labels = np.arange(len(nodes))
        active_rows = np.arange(len(rows))
        tile_ends = np.repeat(tile_offsets[1:], np.diff(tile_offsets))
        for lag in range(1, np.diff(tile_offsets).max(initial=0)):
            candidates = active_rows = active_rows[
                active_rows + lag < tile_ends[active_rows]
            ]
            diff_bits = bits[candidates] ^ bits[candidates + lag]
            for masks, budget in chains:
                within_budget = (
                    np.bitwise_count(diff_bits & masks[starts[candidates]]) <= budget
                )
                candidates = candidates[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = candidates[np.bitwise_count(diff_bits) <= ring.max_distance]
            labels = union_components(
                labels, row_to_node[matches], row_to_node[matches + lag]
            )
        yield build_star_edges(nodes, labels)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs of distinct fingerprints within `max_distance` bits.

    Larger inputs use longer join keys. To handle skew, oversized buckets are split into blocks based on a sampled size
    estimate, and each pair of blocks forms a tile that any task can process. Neither optimisation affects the result.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"the distance must be from 0 to {BITS // 4 - 1} bits")
    ring = Ring(max_distance)
    length = ring.indexed_length(fingerprints.count())
    masks = np.array([mask for _, mask in ring.probes(length)], np.uint64).view(
        np.int64
    )
    key = F.col("fingerprint").bitwiseAND(F.get(F.lit(masks), "probe"))
    probes = fingerprints.select(
        "fingerprint",
        F.explode(F.sequence(F.lit(0), F.lit(len(masks) - 1))).alias("probe"),
    )
    sampled = probes.filter(
        F.hash("fingerprint") % (BLOCK_ROWS // WITNESSES_PER_BLOCK) == 0
    )
    sizes = sampled.groupBy("probe", key.alias("key")).agg(
        F.ceil(F.count("*") / WITNESSES_PER_BLOCK).alias("blocks")
    )
    with_sizes = join_small(
        probes.withColumn("key", key), sizes.filter("blocks > 2"), BUCKET_KEY
    ).fillna({"blocks": 1})
    block = F.pmod(F.xxhash64("fingerprint"), "blocks")
    other_block = F.col("other")
    replicated = with_sizes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tiles = replicated.filter((other_block != block) | (F.col("blocks") == 1)).select(
        "fingerprint",
        "probe",
        (
            F.least(block, other_block) * F.col("blocks")
            + F.greatest(block, other_block)
        ).alias("pair"),
    )
    partitioned = (
        tiles.repartition("probe", key, "pair")
        .withColumn("key", key)
        .sortWithinPartitions(*TILE_KEY)
    )
    return partitioned.mapInArrow(partial(_find_tile_edges, ring, length), EDGE_SCHEMA)
