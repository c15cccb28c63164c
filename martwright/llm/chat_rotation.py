"""Convert multi-speaker conversations into training examples from each speaker's perspective."""

import base64
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    nullif,
    regexp_replace,
    sort_array,
    struct,
    transform,
    trim,
    when,
)

from martwright.llm.documents import text_or_empty, get_unique_column_name
from martwright.operators.combine import union_all
from martwright.operators.ranking import ascending, rank_groups

SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"
# ChatML turn delimiters.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"
# Pre-tokenization pattern for GPT-2-style byte-level BPE.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_VIEWS_PER_BATCH = 500


def rotate_perspectives(turns_df: DataFrame, max_turns: int = 256) -> DataFrame:
    """Build one view per conversation and ``speaker`` from rows of conv_id, turn, role and text.

    In a view's ``messages``, that speaker is the assistant, all other speakers are named users,
    and system turns are unchanged. ``text`` renders the messages as ChatML. ``loss_spans`` holds
    the character ranges to train on: the speaker's message content and its end-of-turn delimiter.

    Conversations longer than ``max_turns`` turns are split into chunks, numbered by ``part`` from
    1, with one view per speaker in each chunk. No turns are dropped, and no row or task has to
    hold an entire long conversation.

    Null text is treated as empty, and long text is not truncated. A null or blank role becomes the
    speaker ``unknown``, and whitespace within a name becomes underscores. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows are kept as separate turns. Rows with
    a null ``conv_id`` form one conversation. Conversations with only system turns produce no views.
    Other columns are ignored, and empty input returns no rows.
    """
    normalized_role = regexp_replace(trim("role"), r"\s+", "_")
    speaker = coalesce(nullif(normalized_role, lit("")), lit(UNKNOWN_SPEAKER))
    normalized_df = turns_df.select(
        "conv_id", "turn", speaker.alias("speaker"), text_or_empty()
    )
    sort_keys = [ascending("turn"), ascending("speaker"), ascending("text")]
    part = expr(f"(position - 1) div {max_turns} + 1 AS part")
    sorted_turns = sort_array(collect_list(struct("position", "speaker", "text")))
    chunks_df = union_all(
        ranked_df.groupBy("conv_id", part).agg(sorted_turns.alias("turns"))
        for ranked_df in rank_groups(normalized_df, ["conv_id"], sort_keys).parts
    )
    rendered = transform(
        "messages",
        lambda msg: concat(_format_header(msg), msg["content"], lit(f"{TURN_END}\n")),
    )
    return (
        chunks_df.withColumn(
            "speaker", explode(array_except("turns.speaker", lit([SYSTEM])))
        )
        .select(
            "conv_id",
            "part",
            "speaker",
            transform("turns", _build_message).alias("messages"),
        )
        .withColumns(
            {"text": array_join(rendered, ""), "loss_spans": _compute_loss_spans()}
        )
    )


def encode_views(
    views_df: DataFrame, ranks_path: str, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each view, adding ``input_ids`` and a ``loss_mask`` that is 1 within ``loss_spans``.

    ``ranks_path`` is a tiktoken-format vocabulary file on the driver. The first ID after the
    vocabulary is reserved for end-of-text, and the next two mark the start and end of a turn. Only
    the chat template emits these special tokens: the same characters within a message are encoded
    as ordinary text. Existing ``input_ids`` and ``loss_mask`` columns are overwritten.
    """
    vocab_entries = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in vocab_entries}
    turn_start_id = max(ranks.values()) + 2
    turn_end_id = max(ranks.values()) + 3

    @arrow_udf("input_ids array<int>, loss_mask array<tinyint>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        # Views of a conversation are adjacent, so with a cache most texts are encoded only once.
        encode = lru_cache(maxsize=1_024)(encoding.encode_ordinary)

        def encode_view(messages: list[dict]) -> tuple[list[int], list[int]]:
            input_ids, loss_mask = [], []
            for message in messages:
                role_label = " name=".join(
                    filter(None, (message["role"], message["name"]))
                )
                for token_ids, include_in_loss in (
                    ([turn_start_id, *encode(f"{role_label}\n")], False),
                    (
                        [*encode(message["content"]), turn_end_id],
                        message["role"] == ASSISTANT,
                    ),
                    (encode("\n"), False),
                ):
                    input_ids += token_ids
                    loss_mask += [int(include_in_loss)] * len(token_ids)
            return input_ids, loss_mask

        fields = [
            ("input_ids", pa.list_(pa.int32())),
            ("loss_mask", pa.list_(pa.int8())),
        ]
        for batch in batches:
            for start in range(0, len(batch), _VIEWS_PER_BATCH):
                sub_batch = batch[start : start + _VIEWS_PER_BATCH].to_pylist()
                yield pa.array(map(encode_view, sub_batch), pa.struct(fields))

    temp_col = get_unique_column_name(views_df, "encoded")
    columns = {name: col(temp_col)[name] for name in ("input_ids", "loss_mask")}
    return (
        views_df.withColumn(temp_col, encode_batches("messages"))
        .withColumns(columns)
        .drop(temp_col)
    )


def _build_message(turn: Column) -> Column:
    is_system = turn["speaker"] == SYSTEM
    is_assistant = turn["speaker"] == col("speaker")
    return struct(
        when(is_system, SYSTEM)
        .when(is_assistant, ASSISTANT)
        .otherwise(USER)
        .alias("role"),
        when(~is_system & ~is_assistant, turn["speaker"]).alias("name"),
        turn["text"].alias("content"),
    )


def _format_header(message: Column) -> Column:
    role_label = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(TURN_START), role_label, lit("\n"))


def _compute_loss_spans() -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(_format_header(message))
        end = start + length(message["content"]) + len(TURN_END)
        appended = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == ASSISTANT, appended).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>").alias("spans")
    return aggregate(
        "messages", struct(lit(0).alias("length"), empty_spans), accumulate_spans
    )["spans"]
