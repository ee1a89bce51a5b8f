"""Preference pairs for reward modelling and direct preference optimisation (DPO).

The longest common prefix of turns in a chosen and a rejected conversation is rendered once as the prompt. Each side's
remaining turns become its completion, with a loss mask that selects the assistant's messages.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewtide.llm.batches import Batches, list_array, lengths_to_offsets
from viewtide.llm.bpe import Tokenizer
from viewtide.operators.groups import join_null_safe
from viewtide.workspace import materialize

_SIDES = ("chosen", "rejected")
_SPANS_TYPE = "array<struct<start:int,stop:int>>"
_TOKEN_SCHEMA = (
    "prompt_ids array<int>, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected_ids array<int>, rejected_mask array<boolean>"
)


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``opening + role + after_role + text + closing``. Defaults to ChatML."""

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Pair two tables of turns (``conv_id``, ``turn``, ``role``, ``text``) by conversation, and render each pair.

    Each row contains the ``prompt``, its turn count ``prompt_turns``, the ``chosen`` and ``rejected`` completions,
    and their loss spans (``*_spans``): the character ranges of the assistant's messages, including closing markers.
    ``trainable`` is true if both sides have a loss span, so it is false for identical and one-sided pairs.

    A pair produces one row with ``part`` 0 unless a side exceeds ``turns_per_row`` turns. Longer pairs are split into
    parts whose texts concatenate to the full text, so that no task has to hold an arbitrarily long conversation.

    Turn numbers are only used for ordering: they may have gaps and differ between sides. Rows are deduplicated, and
    ties on turn number are broken by role and text. Null turn numbers sort first, null roles become ``unknown``,
    null texts become empty, and null ids are grouped as one conversation. Other columns are ignored.
    """
    if turns_per_row < 1:
        raise ValueError("turns_per_row must be positive.")
    turns = _select_turns(chosen, "chosen").unionByName(
        _select_turns(rejected, "rejected")
    )
    turn_counts = turns.groupBy("conv_id", "side").count()
    long_conv_ids = materialize(
        turn_counts.filter(F.col("count") > turns_per_row).select("conv_id").distinct()
    )
    unchunked = join_null_safe(
        turns, long_conv_ids, ["conv_id"], "left_anti"
    ).withColumn("part", F.lit(0))
    chunked = _chunk_turns(
        join_null_safe(turns, long_conv_ids, ["conv_id"], "left_semi"), turns_per_row
    )
    parts = join_null_safe(
        _pair_chunks(unchunked.unionByName(chunked)),
        _find_divergence_points(chunked),
        ["conv_id"],
    )
    prefix_length = (
        F.when(F.col("part") > F.col("fork"), 0)
        .when(F.col("first_difference") > 0, F.col("first_difference") - 1)
        .otherwise(F.size("chosen"))
    )
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in _SIDES
    }
    rendered = parts.select(
        "conv_id",
        "part",
        prefix_length.alias("prompt_turns"),
        _render_messages(F.slice("chosen", 1, prefix_length), template).alias("prompt"),
        *(_render_messages(completions[side], template).alias(side) for side in _SIDES),
        *(
            _compute_loss_spans(completions[side], template).alias(f"{side}_spans")
            for side in _SIDES
        ),
    )
    return rendered.withColumn(
        "trainable", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0)
    )


def tokenize_preferences(pairs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add prompt and completion token ids, and a loss mask per completion, to the output of ``format_preferences``.

    Texts are split at span boundaries before encoding, so no token is partially masked.
    """
    token_schema = StructType.fromDDL(_TOKEN_SCHEMA)
    pairs = pairs.drop(*token_schema.names)
    names = [*pairs.columns, *token_schema.names]

    def tokenize(batches: Batches) -> Batches:
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.slice(start, 256)
                columns = [*rows.columns, tokenizer.encode(rows["prompt"].to_pylist())]
                for side in _SIDES:
                    columns += _encode_with_loss_mask(
                        tokenizer,
                        rows[side].to_pylist(),
                        rows[f"{side}_spans"].to_pylist(),
                    )
                yield pa.record_batch(columns, names=names)

    return pairs.mapInArrow(tokenize, StructType([*pairs.schema, *token_schema]))


def _select_turns(df: DataFrame, side: str) -> DataFrame:
    message = F.struct(
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    return df.select("conv_id", F.lit(side).alias("side"), message.alias("message"))


def _chunk_turns(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Deduplicate turns and assign each a ``part`` based on its rank within its conversation and side.

    A global sort spreads a conversation across partitions. Rows are numbered within each partition, then offset by
    the number of turns in the preceding partitions.
    """
    keys = ["conv_id", "side", "stretch"]
    id_columns = {
        "stretch": F.spark_partition_id(),
        "number": F.monotonically_increasing_id(),
    }
    numbered = materialize(
        turns.distinct().orderBy("conv_id", "side", "message").withColumns(id_columns)
    )
    partition_stats = numbered.groupBy(*keys).agg(
        F.min("number").alias("first"), F.count("*").alias("turns")
    )
    preceding_turns = F.sum("turns").over(
        Window.partitionBy("conv_id", "side").orderBy("stretch")
    ) - F.col("turns")
    with_offsets = join_null_safe(
        numbered,
        materialize(
            partition_stats.select(
                *keys, (preceding_turns - F.col("first")).alias("shift")
            )
        ),
        keys,
    )
    return with_offsets.select(
        *turns.columns,
        F.floor((F.col("number") + F.col("shift")) / turns_per_row).alias("part"),
    )


def _pair_chunks(turns: DataFrame) -> DataFrame:
    """Collect both sides' turns per conversation part, with the 1-based index of ``first_difference`` (0 if none)."""
    parts = turns.groupBy("conv_id", "part").agg(
        *(
            F.sort_array(
                F.collect_set(F.when(F.col("side") == side, F.col("message")))
            ).alias(side)
            for side in _SIDES
        )
    )
    is_equal = F.zip_with(
        *_SIDES,
        lambda left, right: left.dropFields("turn").eqNullSafe(
            right.dropFields("turn")
        ),
    )
    return parts.withColumn(
        "first_difference", F.array_position(is_equal, False).cast("int")
    )


def _find_divergence_points(turns: DataFrame) -> DataFrame:
    """Return each conversation's first differing part, materialized so that Spark broadcasts a small result."""
    differing = _pair_chunks(turns).filter("first_difference > 0")
    return materialize(differing.groupBy("conv_id").agg(F.min("part").alias("fork")))


def _render_header(message: Column, template: ChatTemplate) -> Column:
    return F.concat(
        F.lit(template.opening), message["role"], F.lit(template.after_role)
    )


def _render_messages(messages: Column, template: ChatTemplate) -> Column:
    closing = F.lit(template.closing)
    turns = F.transform(
        messages,
        lambda message: F.concat(
            _render_header(message, template), message["text"], closing
        ),
    )
    return F.array_join(turns, "")


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    """Compute loss spans from turn lengths, so that template markers inside a message cannot shift them."""

    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + F.length(_render_header(message, template))
        stop = start + F.length(message["text"]) + len(template.closing)
        with_span = F.concat(
            acc["spans"], F.array(F.struct(start.alias("start"), stop.alias("stop")))
        )
        spans = F.when(message["role"] == template.trained_role, with_span).otherwise(
            acc["spans"]
        )
        return F.struct(stop.alias("length"), spans.alias("spans"))

    initial_value = F.struct(
        F.lit(0).alias("length"), F.array().cast(_SPANS_TYPE).alias("spans")
    )
    return F.aggregate(messages, initial_value, accumulate_spans)["spans"]


def _encode_with_loss_mask(
    tokenizer: Tokenizer, texts: list[str], spans: list[list[dict]]
) -> list[pa.ListArray]:
    """Return each text's token ids and loss mask. Segments alternate between outside and inside the loss spans."""
    segments = []
    segment_mask = []
    segment_offsets = [0]
    for text, text_spans in zip(texts, spans):
        boundaries = [
            0,
            *(span[field] for span in text_spans for field in ("start", "stop")),
            len(text),
        ]
        segments += [text[start:stop] for start, stop in pairwise(boundaries)]
        segment_mask += [False, True] * len(text_spans) + [False]
        segment_offsets.append(len(segments))
    ids = tokenizer.encode(segments)
    lengths = ids.value_lengths().to_numpy()
    offsets = lengths_to_offsets(lengths)[segment_offsets]
    return [
        list_array(offsets, ids.flatten()),
        list_array(offsets, np.repeat(np.array(segment_mask, bool), lengths)),
    ]
