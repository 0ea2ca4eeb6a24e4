"""Sum aggregation over high-cardinality integer keys. A Spark row is several times larger than a record, so records are
shuffled in compressed blocks, one per batch and shard. Aggregating both before and after the shuffle avoids key skew.

Records are stored as the columns of a matrix: the leading rows hold the key fields and the rest hold the counts.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerosol_qc.llm.ragged import lengths_to_offsets, find_run_offsets, argsort_rows

BLOCK_SCHEMA = "shard long, block binary"
RECORDS_AT_ONCE = 2**20
SHARDS_PER_TASK = 4


def sum_consecutive_by_key(
    records: np.ndarray | list[np.ndarray], key_rows: int
) -> np.ndarray:
    """Sum the counts of consecutive records with the same key, returning one record per run."""
    run_offsets = find_run_offsets(*records[:key_rows])
    totals = np.empty((len(records), len(run_offsets) - 1), np.int64)
    for i, (row, total) in enumerate(zip(records, totals)):
        total[:] = (
            row[run_offsets[:-1]]
            if i < key_rows
            else np.diff(lengths_to_offsets(row)[run_offsets])
        )
    return totals


def sum_by_key(records: np.ndarray | list[np.ndarray], key_rows: int) -> np.ndarray:
    """Sum the counts for each key, returning one record per key in sorted order."""
    order = argsort_rows(*records[:key_rows])
    return sum_consecutive_by_key([row[order] for row in records], key_rows)


def _compress_block(records: np.ndarray, compressor: zstandard.ZstdCompressor) -> bytes:
    """Delta-encode the first row in place, then split each row into byte planes and entropy-code them separately."""
    records[0, 1:] = np.diff(records[0])
    widths = [
        (max_value.bit_length() + 7) // 8
        for max_value in records.view(np.uint64).max(axis=1).tolist()
    ]
    planes = records.astype("<i8", copy=False).view(np.uint8).reshape(*records.shape, 8)
    stream = compressor.compressobj(sum(widths) * records.shape[1])
    chunks = [bytes(widths)]
    for row, width in zip(planes, widths):
        for plane in range(width):
            chunks += [
                stream.compress(row[:, plane].tobytes()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def _decompress_block(
    block: bytes, rows: int, decompressor: zstandard.ZstdDecompressor
) -> np.ndarray:
    widths = block[:rows]
    planes = np.frombuffer(decompressor.decompress(block[rows:]), np.uint8).reshape(
        sum(widths), -1
    )
    record_bytes = np.zeros((rows, planes.shape[1], 8), np.uint8)
    for (row, byte), plane in zip(
        ((row, byte) for row in range(rows) for byte in range(widths[row])), planes
    ):
        record_bytes[row, :, byte] = plane
    records = record_bytes.view("<i8")[..., 0]
    np.cumsum(records[0], out=records[0])
    return records


def partition_into_blocks(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """Compress records into one `BLOCK_SCHEMA` row per shard. Records must be sorted, and none may be all zeros."""
    order = argsort_rows(shards)
    offsets = find_run_offsets(shards[order])
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = [
        _compress_block(records.take(order[start:stop], axis=1), compressor)
        for start, stop in zip(offsets, offsets[1:])
    ]
    return pa.record_batch(
        {"shard": shards[order[offsets[:-1]]], "block": pa.array(blocks, pa.binary())}
    )


def _sum_blocks(blocks: Iterable[bytes | None], key_rows: int, rows: int) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    buffer = [np.zeros((rows, 0), np.int64)]
    num_pending = 0
    for block in filter(None, blocks):
        buffer.append(_decompress_block(block, rows, decompressor))
        num_pending += buffer[-1].shape[1]
        if num_pending > RECORDS_AT_ONCE:
            buffer = [sum_by_key(np.hstack(buffer), key_rows)]
            num_pending = 0
    return sum_by_key(np.hstack(buffer), key_rows)


def aggregate_shards(
    blocks: DataFrame,
    shards: int,
    key_rows: int,
    count_rows: int,
    finalize: Callable[[int, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Sum each shard's records by key and apply `finalize(shard, records)` to every shard, including empty ones."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            (shard.as_py(), block.as_py())
            for batch in batches
            for shard, block in zip(*batch.columns)
        )
        for shard, shard_rows in groupby(rows, itemgetter(0)):
            yield finalize(
                shard,
                _sum_blocks(
                    map(itemgetter(1), shard_rows), key_rows, key_rows + count_rows
                ),
            )

    all_shards_df = blocks.sparkSession.range(shards, numPartitions=1).selectExpr(
        "id", "CAST(NULL AS binary)"
    )
    shuffled_df = blocks.union(all_shards_df).repartitionById(
        -(-shards // SHARDS_PER_TASK), F.col("shard").cast("int")
    )
    return shuffled_df.sortWithinPartitions("shard").mapInArrow(
        aggregate_partition, schema
    )
