"""Render a DataFrame of conversation turns into training text with loss masks."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    row_number,
    sort_array,
    struct,
)

from tallyhouse.llm.chat.compiler import Template
from tallyhouse.llm.text.columns import Columns, map_batches

TURNS_PER_PART = 256

_PARTS_PER_BATCH = 512
_OUTPUT_SCHEMA = "conv_id bigint, first_turn bigint, text string, loss_spans array<struct<start: bigint, end: bigint>>"


def format_conversations(
    turns: DataFrame, template: Template, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Render ``(conv_id, turn, role, text)`` rows into ``(conv_id, first_turn, text, loss_spans)``.

    Each non-empty block of ``turns_per_part`` turn numbers produces one row, which spreads very long
    conversations across tasks. Concatenate ``text`` in ``first_turn`` order to get the full conversation.
    ``loss_spans`` holds the code point ranges in each row's text that the template marks as generated.

    Turns are ordered by ``turn`` (nulls last), role and text. Duplicates are kept, a null role or text is
    treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns are dropped.
    """

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _PARTS_PER_BATCH):
                parts = batch.slice(start, _PARTS_PER_BATCH)
                render_args = (
                    parts[name].to_pylist()
                    for name in ("messages", "first_turn", "total")
                )
                rendered = [
                    (part.text, part.generated)
                    for part in map(template.render, *render_args)
                ]
                yield parts["conv_id"], parts["first_turn"], *zip(
                    *rendered, strict=True
                )

    messages = sort_array(collect_list(struct("index", "role", "content"))).alias(
        "messages"
    )
    grouped = _with_turn_index(turns, turns_per_part).groupBy(
        "block", expr(f"in_block div {turns_per_part}")
    )
    parts_df = grouped.agg(
        F.min("index").alias("first_turn"), F.max("total").alias("total"), messages
    )
    return map_batches(
        parts_df.select("block.conv_id", "first_turn", "total", "messages"),
        render_batches,
        _OUTPUT_SCHEMA,
    )


def _with_turn_index(turns: DataFrame, block_size: int) -> DataFrame:
    """Add each turn's ``index`` and its conversation's ``total`` turn count, computed from per-block counts."""
    block = struct("conv_id", expr(f"turn div {block_size}").alias("number")).alias(
        "block"
    )
    role, content = (coalesce(name, lit("")) for name in ("role", "text"))
    messages_df = turns.select(
        block, "turn", role.alias("role"), content.alias("content")
    )

    conv_window = Window.partitionBy("block.conv_id")
    running_count = F.sum("count").over(
        conv_window.orderBy(asc_nulls_last("block.number"))
    )
    counts_df = messages_df.groupBy("block").count()
    offsets_df = counts_df.withColumns(
        {
            "before": running_count - col("count"),
            "total": F.sum("count").over(conv_window),
        }
    )

    block_window = Window.partitionBy("block").orderBy(
        asc_nulls_last("turn"), "role", "content"
    )
    ranked_df = messages_df.withColumn("in_block", row_number().over(block_window) - 1)
    return ranked_df.join(offsets_df, "block").withColumn(
        "index", col("before") + col("in_block")
    )
