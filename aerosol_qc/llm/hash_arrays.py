"""Read-only maps from 64-bit hashes to rows of integers, stored as sorted arrays that workers memory-map.

A map is a folder with one Arrow file per shard, written by the task that processes that shard. Keys are sorted within
a shard and their leading bits are replaced by a directory of prefix offsets, so only a tag of the following bits is
stored. Value rows are highly repetitive, so they are dictionary-encoded; code 0 is reserved for the all-zero row.
"""

import math
import os
import uuid
from dataclasses import dataclass
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from aerosol_qc.llm.ragged import (
    BATCH_BYTES,
    hash_columns,
    to_list_array,
    find_run_offsets,
    argsort_rows,
)

ENTRIES_PER_PREFIX = 16
MAX_MAPPED_SHARDS = 8192

# Each text batch costs one call per shard, so above this shard count, shard and batch sizes grow by up to these factors.
TARGET_SHARD_COUNT = 256
MAX_SHARD_SIZE_FACTOR = 2
MAX_BATCH_SIZE_FACTOR = 4


def choose_shard_count(size: int, min_shard_size: int) -> int:
    return (
        size
        // int(
            np.clip(
                size // TARGET_SHARD_COUNT,
                min_shard_size,
                MAX_SHARD_SIZE_FACTOR * min_shard_size,
            )
        )
        + 1
    )


def _downcast(array: np.ndarray) -> np.ndarray:
    return array.astype(np.min_scalar_type(array.max(initial=0)))


def _is_mounted(folder: str) -> bool:
    return urlparse(folder).scheme == "file"


@dataclass(frozen=True)
class ShardedHashMap:
    """Location and layout of a stored map. With 4-byte tags, the false positive rate is about 1 in 300 million."""

    folder: str
    shards: int
    columns: int
    tag_bytes: int = 4

    @property
    def batch_bytes(self) -> int:
        """Bytes of text to process per batch when building or querying this map."""
        return int(
            BATCH_BYTES
            * np.clip(self.shards / TARGET_SHARD_COUNT, 1, MAX_BATCH_SIZE_FACTOR)
        )

    def shard_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint32) % self.shards).astype(np.int64)

    def split_keys(
        self, keys: np.ndarray, prefix_bits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        tags = keys << prefix_bits >> 64 - 8 * self.tag_bytes
        return (keys >> 64 - prefix_bits).astype(np.int64), tags.astype(
            f"u{self.tag_bytes}"
        )

    def write(self, shard: int, keys: np.ndarray, values: np.ndarray) -> None:
        """Write a shard's distinct keys and their value columns. Safe under task retries and concurrent attempts."""
        prefix_bits = max(math.ceil(math.log2(len(keys) / ENTRIES_PER_PREFIX + 1)), 1)
        order = argsort_rows(keys)
        prefixes, tags = self.split_keys(keys[order], prefix_bits)
        encoded = pa.array(hash_columns(values)).dictionary_encode()
        codes = encoded.indices.to_numpy()
        unique_indices = np.empty(len(encoded.dictionary), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        arrays = {
            "directory": _downcast(
                np.searchsorted(prefixes, np.arange(2**prefix_bits + 1))
            ),
            "tags": tags,
            "codes": _downcast(codes + 1)[order],
            "rows": _downcast(
                np.append(np.zeros(self.columns, np.int64), values[:, unique_indices].T)
            ),
        }
        batch = pa.record_batch(
            {
                name: to_list_array(array, np.array([0, len(array)]))
                for name, array in arrays.items()
            }
        )
        fs, folder = FileSystem.from_uri(self.folder)
        fs.create_dir(folder)
        temp_path = f"{folder}/_{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream, pa.ipc.new_file(
            stream, batch.schema
        ) as writer:
            writer.write(batch)
        fs.move(temp_path, f"{folder}/{shard}.arrow")

    def share(self, spark: SparkSession) -> None:
        """Distribute one copy of the map to each executor. Mounted folders are memory-mapped in place instead."""
        if not _is_mounted(self.folder):
            spark.sparkContext.addFile(self.folder, recursive=True)


class HashMapReader:
    """Worker-side map reader. Shards are memory-mapped lazily, and workers on the same host share their pages."""

    def __init__(self, hash_map: ShardedHashMap):
        self._stored = hash_map
        is_mounted = _is_mounted(hash_map.folder)
        name = os.path.basename(hash_map.folder)
        self._folder = (
            FileSystem.from_uri(hash_map.folder)[1]
            if is_mounted
            else SparkFiles.get(name)
        )
        self._shard = lru_cache(MAX_MAPPED_SHARDS)(self._map)

    def _map(self, shard: int) -> tuple[np.ndarray, ...]:
        with pa.memory_map(f"{self._folder}/{shard}.arrow") as source:
            batch = pa.ipc.open_file(source).get_batch(0)
        directory, tags, codes, rows = (
            column.flatten().to_numpy() for column in batch.columns
        )
        return directory, tags, codes, rows.reshape(-1, self._stored.columns)

    def column(self, shard: int, column: int) -> np.ndarray:
        """Return the given value column for all entries in a shard."""
        *_, codes, rows = self._shard(shard)
        return rows[codes, column].astype(np.int64)

    def lookup(self, keys: np.ndarray) -> np.ndarray:
        """Return the value row for each key, or a row of zeros if the key is missing."""
        shards = self._stored.shard_of(keys)
        order = argsort_rows(shards)
        keys, shards, inverse_order = keys[order], shards[order], np.empty_like(order)
        inverse_order[order], offsets = (
            np.arange(len(order)),
            find_run_offsets(shards).tolist(),
        )
        results = [
            self._search(shards.item(start), keys[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        ]
        return np.concatenate(results).take(inverse_order, axis=0)

    def _search(self, shard: int, keys: np.ndarray) -> np.ndarray:
        directory, tags, codes, rows = self._shard(shard)
        if not len(tags):
            return rows.repeat(len(keys), axis=0)
        prefixes, query_tags = self._stored.split_keys(
            keys, (len(directory) - 2).bit_length()
        )
        positions = directory.take(prefixes).astype(np.int64)
        sizes = directory.take(prefixes + 1) - positions
        for _ in range(int(sizes.max() - 1).bit_length()):
            half_sizes = sizes >> 1
            sizes -= half_sizes
            positions += half_sizes * (
                tags.take(positions + half_sizes, mode="clip") <= query_tags
            )
        found = (sizes > 0) & (tags.take(positions, mode="clip") == query_tags)
        return rows.take(codes.take(positions, mode="clip") * found, axis=0)
