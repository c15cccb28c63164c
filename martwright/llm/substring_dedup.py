"""Remove repeated passages by content-defined chunking.

A rolling gear hash is computed over each text, and a chunk ends at each local maximum of the hash.
A boundary therefore depends only on the few dozen bytes around it, so a passage splits into the
same chunks regardless of its position, and an insertion affects only the chunks that it touches.
Chunks are then deduplicated by digest.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    asc,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    lag,
    lead,
    length,
    lit,
    rank,
    sort_array,
    struct,
    when,
    xxhash64,
)

from martwright.llm.batches import Batches, split_batches_by_text_size
from martwright.llm.documents import (
    DIGEST_COLUMNS,
    DOC_KEY,
    DOC_KEY_TYPE,
    join_document_column,
    select_keyed_texts,
    text_or_empty,
    get_unique_column_name,
)
from martwright.sources.scratch import materialize

# A random 16-bit value for each byte. Each step shifts the hash by one bit, so it spans 16 bytes.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_MAX_WORD_BYTES = 24
_BATCH_BYTES = 32 << 20
_CHUNK_SCHEMA = f"""
    {DOC_KEY} {DOC_KEY_TYPE}, start int, end int, digest_high bigint, digest_low bigint,
    seen_nearby boolean, recurs_nearby boolean"""
_DEDUPED_TEXT_SCHEMA = "text string, removed array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Chunker:
    """Splits text into content-defined chunks.

    Attributes:
        radius: A boundary's hash must be the maximum within this many bytes on either side. Chunks
            are longer than the radius, and about twice as long on average.
        max_bytes: Maximum chunk size. Applies where the hash has no local maximum, such as in a
            run of a single character.
    """

    radius: int = 24
    max_bytes: int = 256

    def boundaries(self, data: bytes) -> list[int]:
        """Return the start offset of each chunk, followed by the length of the data."""
        peaks = [0, *self._peaks(compute_gear_hashes(data)).tolist(), len(data)]
        offsets = [
            offset
            for start, end in pairwise(peaks)
            for offset in range(start, end, self.max_bytes)
        ]
        return [*offsets, len(data)]

    def _peaks(self, hashes: np.ndarray) -> np.ndarray:
        radius = self.radius
        if len(hashes) <= 2 * radius:
            return np.empty(0, int)
        window_max, width = hashes, 1
        while step := min(width, radius - width):
            window_max = np.maximum(window_max[:-step], window_max[step:])
            width = width + step
        centre = hashes[radius:-radius]
        left_max = window_max[: -radius - 1]
        right_max = window_max[radius + 1 :]
        return np.flatnonzero((centre > left_max) & (centre >= right_max)) + radius + 1


def compute_gear_hashes(data: bytes) -> np.ndarray:
    """Compute ``hash = (hash << 1) + gear[byte]`` at every byte, in four vectorised steps."""
    hashes = _GEAR_TABLE.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes


def drop_repeated_passages(
    docs: DataFrame, min_bytes: int = 96, chunker: Chunker = Chunker()
) -> DataFrame:
    """Remove repeated passages from ``text``, keeping all rows and columns.

    A chunk is a duplicate if it occurs in a document with a smaller ``doc_id``, or earlier in the
    same document. Runs of duplicate chunks of at least ``min_bytes`` are removed, excluding partial
    words at either end; shorter runs are treated as common phrases and kept. About one chunk's
    worth of bytes also remains at each end of a passage, because those chunks include surrounding
    text. ``removed_spans`` lists the removed ranges as character offsets into the original text,
    and ``n_removed_chars`` is their total length. ``has_repeat`` flags every document with a
    repeated passage, including the one that keeps it.

    Null and empty texts are unchanged, and long texts are not truncated. Duplicate rows count as
    one document and get the same result. Rows with a null id sort last, and ties between different
    texts are broken by text hash. Existing columns with the output names are overwritten, all
    others pass through, and empty input gives empty output.
    """
    spans_col = get_unique_column_name(docs, "repeats")
    deduped_col = get_unique_column_name(docs, "cut")
    remove_spans_udf = arrow_udf(_remove_spans_from_texts, _DEDUPED_TEXT_SCHEMA)
    # Texts without duplicate spans are passed to the UDF as null, so they never leave the JVM.
    affected_text = when(array_size(spans_col) > 0, text_or_empty())
    deduped_text = coalesce(col(deduped_col)["text"], "text")
    removed_chars = coalesce(length(affected_text) - length(deduped_text), lit(0))
    return (
        join_document_column(
            docs,
            materialize(_find_duplicate_spans(docs, chunker, min_bytes)),
            spans_col,
        )
        .withColumn(deduped_col, remove_spans_udf(affected_text, spans_col))
        .withColumns(
            {
                "text": deduped_text,
                "has_repeat": col(spans_col).isNotNull(),
                "n_removed_chars": removed_chars.cast("bigint"),
                "removed_spans": col(deduped_col)["removed"],
            }
        )
        .drop(spans_col, deduped_col)
    )


def _find_duplicate_spans(
    docs: DataFrame, chunker: Chunker, min_bytes: int
) -> DataFrame:
    """Return the byte ranges to remove from each document with a long run of repeated chunks."""
    precedence = [asc_nulls_last(f"{DOC_KEY}.doc_id"), asc(f"{DOC_KEY}.text_hash")]
    sorted_docs = select_keyed_texts(docs).sortWithinPartitions(*precedence)
    chunks = sorted_docs.mapInArrow(partial(_chunk_documents, chunker), _CHUNK_SCHEMA)
    # Salt chunks already known to be duplicates within their batch to avoid skew. Even a chunk that
    # occurs in every document then has only one unsalted row per batch.
    salt = when(col("seen_nearby"), xxhash64(DOC_KEY, "start"))
    digest_window = Window.partitionBy(*DIGEST_COLUMNS, salt).orderBy(*precedence)
    doc_window = Window.partitionBy(DOC_KEY, "is_repeat").orderBy("start")
    is_run_start = col("start") > lag("end", default=-1).over(doc_window)
    flags = {
        "is_repeat": col("seen_nearby") | (rank().over(digest_window) > 1),
        "recurs": col("recurs_nearby")
        | (lead(DOC_KEY).over(digest_window) != col(DOC_KEY)),
    }
    duplicate_spans = collect_list(when(col("is_repeat"), struct("start", "end")))
    return (
        chunks.withColumns(flags)
        .filter("is_repeat OR recurs")
        .withColumn("run", when(is_run_start, col("start")))
        .withColumn("run", F.max("run").over(doc_window))
        .groupBy(DOC_KEY, "is_repeat", col("run").alias("start"))
        .agg(F.max("end").alias("end"))
        .filter(col("end") - col("start") >= min_bytes)
        .groupBy(DOC_KEY)
        .agg(sort_array(duplicate_spans).alias("runs"))
    )


def _chunk_documents(chunker: Chunker, batches: Batches) -> Batches:
    """Chunk documents that are already sorted by precedence. Duplicate rows are chunked once."""
    for batch in split_batches_by_text_size(batches, _BATCH_BYTES):
        keys = batch[DOC_KEY].to_pylist()
        texts = batch["text"].cast(pa.large_binary())
        row_indices = []
        starts = []
        ends = []
        digests = []
        for _, (row, *_) in groupby(range(len(batch)), keys.__getitem__):
            data = texts[row].as_py()
            offsets = chunker.boundaries(data)
            row_indices += [row] * (len(offsets) - 1)
            starts += offsets[:-1]
            ends += offsets[1:]
            digests += [
                xxhash.xxh3_128_digest(data[start:end])
                for start, end in pairwise(offsets)
            ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        # Dictionary codes are assigned in order, so only a first occurrence raises the running max.
        codes = pa.array(digests, pa.binary()).dictionary_encode().indices.to_numpy()
        yield pa.record_batch(
            {
                DOC_KEY: batch[DOC_KEY].take(pa.array(row_indices, pa.int32())),
                "start": pa.array(starts, pa.int32()),
                "end": pa.array(ends, pa.int32()),
                "digest_high": high,
                "digest_low": low,
                "seen_nearby": np.diff(np.maximum.accumulate(codes), prepend=-1) == 0,
                "recurs_nearby": np.bincount(codes)[codes] > 1,
            }
        )


def _remove_spans_from_texts(texts: pa.Array, runs: pa.Array) -> pa.Array:
    span_type = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    results = (
        _remove_spans(text.as_py(), text_runs.as_py())
        for text, text_runs in zip(texts, runs, strict=True)
    )
    return pa.array(
        results, pa.struct([("text", texts.type), ("removed", pa.list_(span_type))])
    )


def _remove_spans(text: str | None, runs: list[dict[str, int]] | None) -> dict:
    if text is None:
        return {"text": None, "removed": []}
    data = text.encode()
    offsets = [0, *_snap_to_word_boundaries(data, runs), len(data)]
    segments = [data[start:end].decode() for start, end in pairwise(offsets)]
    ends = np.cumsum([len(segment) for segment in segments]).tolist()
    return {
        "text": "".join(segments[::2]),
        "removed": list(zip(ends[::2], ends[1::2], strict=False)),
    }


def _snap_to_word_boundaries(
    data: bytes, runs: Iterable[dict[str, int]]
) -> Iterator[int]:
    """Yield each run's start and end, moved inwards to a nearby space or else a UTF-8 boundary."""

    def is_continuation_byte(offset: int) -> bool:
        return offset < len(data) and data[offset] & 0xC0 == 0x80

    for run in runs:
        start, end = run["start"], run["end"]
        if start > 0:
            start = data.find(b" ", start - 1, start + _MAX_WORD_BYTES) + 1 or start
        if end < len(data):
            end = data.rfind(b" ", max(end - _MAX_WORD_BYTES, 0), end) + 1 or end
        while is_continuation_byte(start):
            start += 1
        while is_continuation_byte(end):
            end -= 1
        if start < end:
            yield from (start, end)
