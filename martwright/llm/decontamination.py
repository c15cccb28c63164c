"""Detect training documents that contain passages from a benchmark."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    collect_set,
    expr,
    flatten,
    greatest,
    octet_length,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from martwright.llm.batches import (
    Batches,
    batches_of_size,
    compute_group_offsets,
    split_words,
    expand_ranges,
)
from martwright.llm.documents import DOC_KEY, DOC_KEY_TYPE, exclude_documents
from martwright.llm.phrase_index import (
    INDEX_FILE_OPTIONS,
    SEGMENT_BYTES,
    Segment,
    build_index,
)
from martwright.operators.combine import union_all
from martwright.sources.scratch import ScratchScope, materialize

_WINDOWS_PER_BATCH = 100_000
# Span bounds carry the item index in their high 32 bits, so spans of different items never merge.
_ITEM_STRIDE = 1 << 32


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Build a temporary index of the documents and run ``search_benchmark`` against it."""
    with ScratchScope() as scope:
        with batches_of_size(docs.sparkSession, SEGMENT_BYTES):
            index = materialize(build_index(docs), INDEX_FILE_OPTIONS)
        return scope.keep(search_benchmark(index, benchmark, window, slop))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Drop documents that match any benchmark window, preserving all columns."""
    return exclude_documents(
        docs, find_contamination(docs, benchmark, window, slop).filter("contaminated")
    )


def search_benchmark(
    index: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """Search for benchmark items (``item_id``, ``text``) and return one row per indexed document.

    Each run of ``window`` consecutive words in an item is searched as a phrase; shorter items are
    searched whole. ``slop`` is the number of extra words allowed within a phrase. ``matches`` lists
    each item's matched spans by ``start`` and ``end`` word, and ``item_ids`` lists the matched
    items. ``n_hit`` is how many of the document's ``n_words`` fall within a span. Any match marks
    the document as ``contaminated``.

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. Null
    or empty texts and items have no words and never match; long ones are not truncated. Duplicate
    documents produce one row, and duplicate items count once. Documents with a null id are searched
    normally. Items with a null id count toward ``n_hit`` but are omitted from ``item_ids``. Other
    columns are ignored. An empty index returns no rows, and an empty benchmark returns no matches.

    The benchmark is sent to tasks in blocks of about ``block_bytes``, with one index scan per block.
    """
    items = materialize(benchmark.select("item_id", "text").distinct())
    (total_bytes,) = items.agg(F.sum(octet_length("text"))).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    id_type = items.schema["item_id"].dataType.simpleString()
    schema = f"""
        {DOC_KEY} {DOC_KEY_TYPE}, n_words bigint,
        matches array<struct<start: bigint, end: bigint, item_id: {id_type}>>"""

    def search_block(block_id: int) -> DataFrame:
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), num_blocks) == block_id
        )
        windows = _BenchmarkWindows(
            block_items.filter(F.length("text") > 0).toArrow(), window
        )
        with batches_of_size(index.sparkSession, SEGMENT_BYTES):
            return materialize(
                index.mapInArrow(partial(_search_segments, windows, slop), schema)
            )

    return (
        union_all(map(search_block, range(num_blocks)))
        .groupBy(DOC_KEY, "n_words")
        .agg(sort_array(flatten(collect_set("matches"))).alias("matches"))
        .select(
            f"{DOC_KEY}.doc_id",
            "n_words",
            _count_covered_words("matches").alias("n_hit"),
            sort_array(array_distinct(array_compact("matches.item_id"))).alias(
                "item_ids"
            ),
            (size("matches") > 0).alias("contaminated"),
            "matches",
            DOC_KEY,
        )
    )


def _count_covered_words(sorted_spans: str) -> Column:
    def add_span(acc: Column, span: Column) -> Column:
        max_end = greatest(acc["reach"], span["end"])
        newly_covered = max_end - greatest(acc["reach"], span["start"])
        return struct(
            (acc["words"] + newly_covered).alias("words"), max_end.alias("reach")
        )

    return aggregate(sorted_spans, expr("struct(0L AS words, 0L AS reach)"), add_span)[
        "words"
    ]


class _BenchmarkWindows:
    """Sliding windows over a block of items, stored as offsets into their flattened word array."""

    def __init__(self, items: pa.Table, window: int) -> None:
        self.item_ids = items["item_id"].combine_chunks()
        self.words, offsets = split_words(items["text"].combine_chunks())
        word_counts = np.diff(offsets)
        window_lengths = np.minimum(word_counts, window)
        window_counts = np.where(word_counts > 0, word_counts - window_lengths + 1, 0)
        self.items, self.starts = expand_ranges(
            offsets[:-1], offsets[:-1] + window_counts
        )
        self.lengths = window_lengths[self.items]

    def as_phrases(self, segment: Segment) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (item indices, term ids) for batches of equal-length windows.

        Windows containing a word that is missing from the segment are skipped.
        """
        term_ids = segment.term_ids(self.words.dictionary)[
            self.words.indices.to_numpy()
        ]
        missing_cumsum = np.append(0, np.cumsum(term_ids < 0))
        is_candidate = (
            missing_cumsum[self.starts + self.lengths] == missing_cumsum[self.starts]
        )
        for length in np.unique(self.lengths[is_candidate]):
            indices = np.flatnonzero(is_candidate & (self.lengths == length))
            for batch in np.split(
                indices, range(_WINDOWS_PER_BATCH, len(indices), _WINDOWS_PER_BATCH)
            ):
                yield self.items[batch], term_ids[
                    self.starts[batch, None] + np.arange(length)
                ]


def _search_segments(
    windows: _BenchmarkWindows, slop: int, batches: Batches
) -> Batches:
    for batch in batches:
        for row in range(len(batch)):
            yield _search_segment(Segment(batch, row), windows, slop)


def _search_segment(
    segment: Segment, windows: _BenchmarkWindows, slop: int
) -> pa.RecordBatch:
    spans = np.empty((2, 0), np.int64)
    for items, phrases in windows.as_phrases(segment):
        for phrase_idx, *bounds in segment.find(phrases, slop):
            spans = _merge_overlapping_spans(
                np.hstack([spans, items[phrase_idx] * _ITEM_STRIDE + bounds])
            )
    (items, _), bounds = np.divmod(
        spans[:, np.argsort(spans[0] % _ITEM_STRIDE, kind="stable")], _ITEM_STRIDE
    )
    doc_indices = segment.document_at(bounds[0])
    matches = pa.StructArray.from_arrays(
        [*(bounds - segment.offsets[doc_indices]), windows.item_ids.take(items)],
        ["start", "end", "item_id"],
    )
    offsets = compute_group_offsets(doc_indices, len(segment.documents))
    return pa.record_batch(
        {
            DOC_KEY: segment.documents,
            "n_words": segment.lengths.astype(np.int64),
            "matches": pa.ListArray.from_arrays(offsets, matches),
        }
    )


def _merge_overlapping_spans(spans: np.ndarray) -> np.ndarray:
    """Merge overlapping spans in a (2, n) array of start and end positions."""
    starts, ends = spans[:, np.argsort(spans[0])]
    max_ends = np.maximum.accumulate(ends)
    is_new_span = starts >= np.append(-1, max_ends)[:-1]
    return np.stack([starts[is_new_span], max_ends[np.roll(is_new_span, -1)]])
