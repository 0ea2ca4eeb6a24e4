"""Render conversations to training text and loss masks with a compiled template, and parse them back for auditing."""

import hashlib
import re
from collections.abc import Callable, Collection, Iterator
from functools import partial
from itertools import groupby, islice
from operator import itemgetter
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from aerosol_qc.llm.corpus import MAX_DOC_ID, text_or_empty
from aerosol_qc.llm.ragged import rebatch
from aerosol_qc.llm.template import Fragments, Turn, compile_template

TURNS_PER_PART = 256
ROWS_PER_BATCH = 256

PART_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "first_turn": pa.int64(),
        "whole": pa.bool_(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
    }
)
AUDIT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


class ChatFormat(NamedTuple):
    """A chat template and its turn delimiters. Each delimiter must have at least two characters and no backslash.

    Templates call `escape` where needed. For one that doesn't, set `auto_escape` to escape every role and text first.
    """

    template: str
    control_strings: tuple[str, ...]
    auto_escape: bool = False


TAGGED_FORMAT = ChatFormat(
    """
    {%- for message in messages -%}
        <turn>{{ escape(message.role) }}<text>
        {%- if message.role == "assistant" -%}
            {% generation %}{{ escape(message.text) }}{% endgeneration %}
        {%- else -%}
            {{ escape(message.text) }}
        {%- endif -%}
        {{ "</turn>" + "\\n" }}
    {%- endfor -%}
    {%- if add_generation_prompt %}<turn>assistant<text>{% endif -%}
    """,
    ("<turn>", "<text>", "</turn>"),
)
TAGGED_TURN_PATTERN = re.compile("<turn>(.*?)<text>(.*?)</turn>\n", re.DOTALL)


def make_escaper(control_strings: Collection[str]) -> Callable[[str], str]:
    """Return a function that doubles backslashes and inserts one after the first character of each control string."""
    if any(len(string) < 2 or "\\" in string for string in control_strings):
        raise ValueError("a control string has two or more characters and no backslash")
    first_char_patterns = [
        f"{re.escape(string[0])}(?={re.escape(string[1:])})"
        for string in control_strings
    ]
    return partial(re.compile("|".join([r"\\", *first_char_patterns])).sub, r"\g<0>\\")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def compile_format(
    chat_format: ChatFormat, **constants: Any
) -> Callable[[Turn], Fragments]:
    """Compile a chat format into a function that renders one turn."""
    escape = make_escaper(chat_format.control_strings)
    render = compile_template(chat_format.template, escape=escape, **constants)
    if not chat_format.auto_escape:
        return render
    return lambda turn: render(
        turn._replace(role=escape(turn.role), text=escape(turn.text))
    )


def _map_rows(
    df: DataFrame,
    transform: Callable[[Iterator[dict]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each partition's rows through a generator. The input must have a `text` column."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = transform(
            row for batch in rebatch(batches, "text") for row in batch.to_pylist()
        )
        while chunk := list(islice(results, ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=schema)

    return df.mapInArrow(map_batches, from_arrow_schema(schema))


def _partition_turns(turns_df: DataFrame) -> DataFrame:
    """Partition and sort turns by conversation and block of turn numbers.

    Each block starts with a header row that holds its turn offset and the conversation's total turn count.
    """
    blocks_df = turns_df.select(
        F.col("conv_id").cast("long"),
        F.coalesce(F.floor(F.col("turn") / TURNS_PER_PART), F.lit(MAX_DOC_ID)).alias(
            "block"
        ),
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    conv_window = Window.partitionBy("conv_id")
    headers_df = (
        blocks_df.groupBy("conv_id", "block")
        .count()
        .select(
            "conv_id",
            "block",
            (F.sum("count").over(conv_window.orderBy("block")) - F.col("count")).alias(
                "before"
            ),
            F.sum("count").over(conv_window).alias("length"),
        )
    )
    partitioned_df = blocks_df.unionByName(
        headers_df, allowMissingColumns=True
    ).repartition("conv_id", "block")
    sort_keys = [F.isnull("length"), F.asc_nulls_last("turn"), "role", "text"]
    return partitioned_df.sortWithinPartitions("conv_id", "block", *sort_keys)


def _render_parts(
    render: Callable[[Turn], Fragments], rows: Iterator[dict]
) -> Iterator[tuple]:
    for (conv_id, _), block in groupby(rows, itemgetter("conv_id", "block")):
        turn_offset, n_turns = itemgetter("before", "length")(next(block))
        while part := list(islice(block, TURNS_PER_PART)):
            fragments, spans, char_offset = [], [], 0
            for index, row in enumerate(part, turn_offset + 1):
                turn = Turn(
                    row["role"],
                    row["text"],
                    index,
                    n_turns,
                    first=index == 1,
                    last=index == n_turns,
                )
                for text, is_generated in render(turn):
                    if is_generated and text:
                        start = (
                            spans.pop()[0]
                            if spans and spans[-1][1] == char_offset
                            else char_offset
                        )
                        spans.append((start, char_offset + len(text)))
                    fragments.append(text)
                    char_offset += len(text)
            yield conv_id, turn_offset, len(part) == n_turns, "".join(fragments), spans
            turn_offset += len(part)


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = TAGGED_FORMAT,
    add_generation_prompt: bool = False,
    **constants: Any,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` as formatted `text`, with `loss_spans` in code points.

    Most conversations produce one row, with `whole` set to true. Long ones are rendered in parallel, in parts of at
    most `TURNS_PER_PART` turns that concatenate in `first_turn` order. Every input row is a turn, including duplicates.
    Turns are sorted by number (nulls last), then by role and text, where nulls are treated as empty strings. Rows with
    a null `conv_id` form one conversation.
    """
    render = compile_format(
        chat_format, add_generation_prompt=add_generation_prompt, **constants
    )
    return _map_rows(
        _partition_turns(turns_df), partial(_render_parts, render), PART_SCHEMA
    )


def _audit_parts(parts: Iterator[dict]) -> Iterator[tuple]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        for part in conv_parts:
            for role, text in TAGGED_TURN_PATTERN.findall(part["text"]):
                turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
                n_turns += 1
            loss_text = unescape(
                "".join(
                    part["text"][span["start"] : span["stop"]]
                    for span in part["loss_spans"]
                )
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars


def audit_conversations(df: DataFrame) -> DataFrame:
    """Parse `TAGGED_FORMAT` output and return the size and digest of each conversation's turns and loss-span text.

    Hashing is sequential, so all parts of a long conversation stream through one task. Single-part conversations are
    not shuffled.
    """
    multipart_df = (
        df.where("NOT whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "first_turn")
    )
    return _map_rows(df.where("whole"), _audit_parts, AUDIT_SCHEMA).union(
        _map_rows(multipart_df, _audit_parts, AUDIT_SCHEMA)
    )
