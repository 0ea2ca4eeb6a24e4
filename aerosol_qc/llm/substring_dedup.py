"""Suffix-array deduplication: remove every byte covered by a window that also occurs earlier in the corpus.

1. Anchor hashes are used to filter out text that cannot contain duplicates (`anchors`).
2. The remaining segments are shuffled by anchor. This co-locates identical windows in highly repetitive shards of
   bounded size.
3. Each shard's suffixes are sorted using prefix-free parsing (`prefix_free`), and adjacent suffixes are compared
   byte by byte, so hash collisions cannot affect the result.

To avoid skew, a hot anchor is never shuffled to a single task. Its segments are deduplicated within their own batch,
then against identical segments, and the remainder is exploded into individual windows and repartitioned.

The documents are scanned three times, and again if an executor is lost, so they should come from a stored table.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosol_qc.llm.anchors import find_segments, find_shared_anchors
from aerosol_qc.llm.corpus import (
    DOCUMENT_KEY,
    Scratch,
    document_key_columns,
    id_and_text_columns,
    store,
    text_or_empty,
    row_as_struct,
)
from aerosol_qc.llm.prefix_free import flag_duplicate_windows
from aerosol_qc.llm.ragged import (
    arrow_to_bytes,
    slice_bytes,
    lengths_to_offsets,
    owners,
    rebatch,
    find_run_offsets,
)

WINDOW_BYTES = 100
SLAB_BYTES = 2**20
SHARD_BYTES = 2**18

# A segment with content is pending deduplication; one with null content is a duplicate span to remove.
# A pending segment with a null anchor belongs to a hot anchor.
SEGMENT_SCHEMA = (
    "id_order long, text_hash long, start long, stop long, anchor long, content binary"
)


def _split_into_chunks(documents: DataFrame, width: int) -> DataFrame:
    """Split texts into chunks of bounded size that overlap so that every window lies in exactly one chunk."""
    texts = documents.select(
        *document_key_columns(), text_or_empty().cast("binary").alias("content")
    )
    starts = F.sequence(F.lit(0), F.length("content") - width, F.lit(SLAB_BYTES))
    chunk_structs = F.transform(
        starts,
        lambda start: F.struct(
            start.cast("long").alias("start"),
            F.substring("content", start + 1, SLAB_BYTES + width - 1).alias("content"),
        ),
    )
    chunks = texts.select(
        *DOCUMENT_KEY, F.inline(F.when(F.length("content") >= width, chunk_structs))
    )
    return chunks.withColumn("slab", F.xxhash64(*DOCUMENT_KEY, "start"))


def _slice_segments(
    rows: pa.RecordBatch,
    row: np.ndarray,
    skip: np.ndarray,
    length: np.ndarray,
    **columns
) -> pa.RecordBatch:
    """Build segments starting `skip` bytes into the selected rows. `anchor` and `content` default to null."""
    start = rows["start"].to_numpy()[row] + skip
    return pa.record_batch(
        {
            **{name: rows[name].take(row) for name in DOCUMENT_KEY},
            "start": start,
            "stop": start + length,
            "anchor": pa.nulls(len(row), pa.int64()),
            "content": pa.nulls(len(row), pa.binary()),
            **columns,
        }
    )


def _deduplicate_segments(shard: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
    """Drop segments from duplicate rows, and return the rest with a sort key for each one's start in the corpus."""
    columns = [shard[name].to_numpy() for name in (*DOCUMENT_KEY, "start", "stop")]
    order = np.lexsort(columns[::-1])
    ids, hashes, starts, stops = (column[order] for column in columns)
    distinct_idx = find_run_offsets(ids, hashes, starts, stops)[:-1]
    return (
        shard.take(order[distinct_idx]),
        (owners(find_run_offsets(ids, hashes)) << 32 | starts)[distinct_idx],
    )


def _split_duplicate_and_new(
    shard: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split segments into spans that duplicate earlier text in the shard and segments not seen so far."""
    if not len(shard):
        return shard, shard
    shard, corpus_positions = _deduplicate_segments(shard)
    data, offsets = arrow_to_bytes(shard["content"])
    duplicate_flags = flag_duplicate_windows(data, offsets, corpus_positions, width)
    window_offsets = lengths_to_offsets(np.diff(offsets) - width + 1)
    rows = owners(window_offsets)
    run_offsets = find_run_offsets(rows, duplicate_flags)
    row = rows[run_offsets[:-1]]
    is_duplicate = duplicate_flags[run_offsets[:-1]]
    skip = run_offsets[:-1] - window_offsets[row]
    length = np.diff(run_offsets) + width - 1
    is_new = ~is_duplicate
    content = slice_bytes(data, offsets[row[is_new]] + skip[is_new], length[is_new])
    return (
        _slice_segments(
            shard, row[is_duplicate], skip[is_duplicate], length[is_duplicate]
        ),
        _slice_segments(
            shard,
            row[is_new],
            skip[is_new],
            length[is_new],
            anchor=shard["anchor"].take(row[is_new]),
            content=content,
        ),
    )


def _emit_shared_segments(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, "content"):
        data, offsets = arrow_to_bytes(batch["content"])
        segments = find_segments(data, offsets, width)
        for kind in ("cold", "hot"):
            shared_idx = np.flatnonzero(
                pc.is_in(segments.anchor, batch[kind].flatten())
            )
            row = segments.text[shared_idx]
            position = segments.position[shared_idx]
            length = segments.windows[shared_idx] + width - 1
            build_segments = partial(
                _slice_segments, batch, row, position - offsets[row], length
            )
            content = slice_bytes(data, position, length)
            if kind == "hot":
                yield from _split_duplicate_and_new(
                    build_segments(content=content), width
                )
            else:
                yield build_segments(
                    content=content, anchor=segments.anchor[shared_idx]
                )


def _find_duplicates_in_partition(
    width: int, keep_new: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find duplicates in segments sorted by anchor. New segments of a shard's last anchor carry over to the next shard."""
    carryover = []
    for batch in rebatch(batches, "content", SHARD_BYTES):
        spans, new_segments = _split_duplicate_and_new(
            pa.concat_batches(
                [*(part.cast(batch.schema) for part in carryover), batch]
            ),
            width,
        )
        is_last_anchor = pc.equal(new_segments["anchor"], batch["anchor"][-1])
        carryover = [new_segments.filter(is_last_anchor)]
        yield spans
        if keep_new:
            yield new_segments.filter(pc.invert(is_last_anchor))
    if keep_new:
        yield from carryover


def _find_duplicates_by_anchor(
    segments: DataFrame, width: int, keep_new: bool = False
) -> DataFrame:
    shards = segments.repartition("anchor").sortWithinPartitions("anchor")
    return shards.mapInArrow(
        partial(_find_duplicates_in_partition, width, keep_new), SEGMENT_SCHEMA
    )


def _find_duplicates_by_content(
    segments: DataFrame, width: int, keep_new: bool = False
) -> DataFrame:
    return _find_duplicates_by_anchor(
        segments.withColumn("anchor", F.xxhash64("content")), width, keep_new
    )


def _explode_windows(segments: DataFrame, width: int) -> DataFrame:
    skip = F.col("skip")
    return (
        segments.withColumn(
            "skip", F.explode(F.sequence(F.lit(0), F.length("content") - width))
        )
        .withColumns(
            {
                "start": F.col("start") + skip,
                "stop": F.col("start") + skip + width,
                "content": F.substring("content", skip + 1, width),
            }
        )
        .drop("skip")
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping and adjacent spans into maximal byte ranges."""
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        document_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_run_id = spans.withColumn(
        "run", F.count_if(F.col("start") > prev_max_stop).over(document_window)
    )
    merged = with_run_id.groupBy(*DOCUMENT_KEY, "run").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")
    )
    return merged.groupBy(*DOCUMENT_KEY).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans")
    )


def find_duplicate_spans(documents: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Return the key of each document with duplicate text, and its `spans` as sorted byte ranges `[start, stop)`."""
    if width < 1:
        raise ValueError("a window holds at least one byte")
    chunks = _split_into_chunks(documents, width)
    is_pending = F.col("content").isNotNull()
    with Scratch(documents.sparkSession) as scratch:
        with_anchors = chunks.join(
            scratch.store(find_shared_anchors(chunks, width)), "slab"
        )
        segments = scratch.store(
            with_anchors.mapInArrow(
                partial(_emit_shared_segments, width), SEGMENT_SCHEMA
            )
        )
        cold_spans = _find_duplicates_by_anchor(
            segments.filter("anchor IS NOT NULL"), width
        )
        hot_segments = scratch.store(
            _find_duplicates_by_content(
                segments.filter(is_pending).filter("anchor IS NULL"),
                width,
                keep_new=True,
            )
        )
        window_spans = _find_duplicates_by_content(
            _explode_windows(hot_segments.filter(is_pending), width), width
        )
        spans = (
            segments.union(cold_spans)
            .union(hot_segments)
            .union(window_spans)
            .filter(~is_pending)
        )
        return store(_merge_spans(spans))


def _with_duplicate_spans(
    keyed_df: DataFrame, documents: DataFrame, width: int
) -> DataFrame:
    joined = keyed_df.join(find_duplicate_spans(documents, width), DOCUMENT_KEY, "left")
    return joined.withColumn("spans", F.coalesce("spans", F.array()))


def _remove_spans(
    content: Column, spans: Column, substring_fn: Callable[..., Column]
) -> Column:
    """Concatenate the ranges not covered by `spans`, extracting each with `substring_fn(content, start, stop)`."""

    def extract_gaps(full_content: Column) -> Column:
        starts = F.array_prepend(spans["stop"], 0)
        stops = F.concat(spans["start"], F.array(F.length(full_content)))
        return F.zip_with(
            starts,
            stops,
            lambda start, stop: substring_fn(
                full_content, start.cast("int"), stop.cast("int")
            ),
        )

    # Bind the content to a lambda argument so that it is evaluated once instead of being copied for every gap.
    return F.array_join(
        F.transform(F.array(content), extract_gaps)[0].cast("array<string>"), ""
    )


def _substring_bytes(content: Column, start: Column, stop: Column) -> Column:
    return F.substring(content, start + 1, stop - start)


def _substring_whole_characters(content: Column, start: Column, stop: Column) -> Column:
    def find_char_boundary(position: Column, direction: int) -> Column:
        candidates = [position + direction * step for step in range(4)]
        return F.coalesce(
            *(
                F.when(
                    ~F.substring(content, offset + 1, 1).between(b"\x80", b"\xbf"),
                    offset,
                )
                for offset in candidates
            )
        )

    return _substring_bytes(
        content,
        F.coalesce(find_char_boundary(start, 1), start),
        F.coalesce(find_char_boundary(stop, -1), stop),
    )


def remove_duplicate_bytes(
    documents: DataFrame, width: int = WINDOW_BYTES
) -> DataFrame:
    """Return `doc_id`, `n_bytes`, the removed `spans` and the remaining UTF-8 bytes (`kept`) for each row.

    A window of `width` bytes is removed if it also occurs in a document with a smaller id, or earlier in the same
    document; the two occurrences may overlap. Windows never cross documents, so shorter texts are unchanged. Copies
    of the same row do not count as earlier occurrences of each other.
    """
    rows = _with_duplicate_spans(
        documents.select(*document_key_columns(), *id_and_text_columns()),
        documents,
        width,
    )
    content = F.col("text").cast("binary")
    remaining_bytes = _remove_spans(content, F.col("spans"), _substring_bytes).cast(
        "binary"
    )
    return rows.select(
        "doc_id",
        F.length(content).cast("long").alias("n_bytes"),
        "spans",
        remaining_bytes.alias("kept"),
    )


def remove_duplicate_text(documents: DataFrame, width: int = WINDOW_BYTES) -> DataFrame:
    """Return all rows and columns, with the spans found by `remove_duplicate_bytes` removed from `text`.

    Partially covered characters are removed entirely, so texts remain valid UTF-8. Null texts stay null, and a text
    may become empty.
    """
    rows = _with_duplicate_spans(
        documents.select(*document_key_columns(), row_as_struct()), documents, width
    )
    text = F.col("row.text").cast("string")
    deduplicated_text = _remove_spans(
        text_or_empty("row.text").cast("binary"),
        F.col("spans"),
        _substring_whole_characters,
    )
    updated_row = F.col("row").withField(
        "text", F.when(F.size("spans") > 0, deduplicated_text).otherwise(text)
    )
    return rows.select(updated_row.alias("row")).select("row.*")
