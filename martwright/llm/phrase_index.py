"""A positional inverted index of a corpus, for exact phrase and proximity search.

The index is partitioned by document: each row is a segment with the postings of a few megabytes of
text. This keeps posting lists short even for a word that occurs in every document, and neither
indexing nor searching shuffles any postings.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martwright.llm.batches import (
    Batches,
    split_batches_by_text_size,
    slice_by_weight,
    split_words,
    expand_ranges,
)
from martwright.llm.documents import DOC_KEY, DOC_KEY_TYPE, select_keyed_texts

INDEX_SCHEMA = f"""
    documents array<{DOC_KEY_TYPE}>, lengths array<int>,
    terms array<string>, frequencies array<int>, positions array<int>"""
SEGMENT_BYTES = 4 << 20
# Parquet first checks the row group size after 100 rows, and Spark decodes up to 4,096 rows of a
# group at once. Segment rows are large, so check after every row to avoid exhausting the heap.
INDEX_FILE_OPTIONS = {
    "parquet.block.size": str(SEGMENT_BYTES),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

# A posting is packed into one integer: term id in the high 32 bits, position in the low 32 bits.
_POSITION_BITS = 32
_SENTINEL_POSITION = 1 << (_POSITION_BITS - 1)
_CANDIDATES_PER_BATCH = 1_000_000


def build_index(docs: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Index every word of every document. Persist the result to reuse it across searches.

    Each segment holds its ``documents`` and their ``lengths`` in words, its ``terms`` and their
    ``frequencies``, and segment-relative word ``positions``, grouped by term in ascending order.

    Write the index with ``INDEX_FILE_OPTIONS`` so that tasks write and read one segment at a time.
    """
    return select_keyed_texts(docs).mapInArrow(
        partial(_build_segments, segment_bytes), INDEX_SCHEMA
    )


def _build_segments(segment_bytes: int, batches: Batches) -> Batches:
    for batch in split_batches_by_text_size(batches, segment_bytes):
        words, offsets = split_words(batch["text"])
        term_ids = words.indices.to_numpy().astype(np.int64)
        postings = np.sort(term_ids << _POSITION_BITS | np.arange(len(term_ids)))
        columns = {
            "documents": batch[DOC_KEY],
            "lengths": np.diff(offsets).astype(np.int32),
            "terms": words.dictionary.cast(batch["text"].type),
            "frequencies": np.bincount(term_ids).astype(np.int32),
            "positions": postings.astype(np.int32),
        }
        yield pa.record_batch(
            {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in columns.items()
            }
        )


class Segment:
    """A searchable view of one index row."""

    def __init__(self, index_batch: pa.RecordBatch, row_idx: int) -> None:
        self.documents = index_batch["documents"][row_idx].values
        self.lengths = index_batch["lengths"][row_idx].values.to_numpy()
        self.offsets = np.append(0, np.cumsum(self.lengths))
        self._terms = index_batch["terms"][row_idx].values
        self._frequencies = index_batch["frequencies"][row_idx].values.to_numpy()
        self._list_ends = np.cumsum(self._frequencies)
        self._positions = index_batch["positions"][row_idx].values.to_numpy()
        term_ids = np.repeat(np.arange(len(self._terms)), self._frequencies)
        # Append a sentinel so that searching past the last posting list needs no special case.
        self._postings = np.append(
            term_ids << _POSITION_BITS | self._positions,
            len(self._terms) + 1 << _POSITION_BITS,
        )

    def term_ids(self, words: pa.Array) -> np.ndarray:
        """Return each word's term id in this segment, or -1 if the word is not found."""
        return pc.index_in(words, self._terms.cast(words.type)).fill_null(-1).to_numpy()

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the segment-local index of the document containing each position."""
        return np.searchsorted(self.offsets, positions, side="right") - 1

    def find(self, phrases: np.ndarray, slop: int) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield matches for equal-length term id phrases, as arrays of phrase index, start and end.

        Terms must occur in order within one document, with at most ``slop`` intervening words in
        total. Posting lists are intersected starting from the rarest term, each shifted by its
        term's offset in the phrase.
        """
        phrases = phrases.astype(np.int64)
        offsets_by_frequency = np.argsort(
            self._frequencies[phrases], axis=1, kind="stable"
        )
        rarest_terms = np.take_along_axis(phrases, offsets_by_frequency[:, :1], axis=1)[
            :, 0
        ]
        for chunk in slice_by_weight(
            self._frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            list_ends = self._list_ends[rarest_terms[chunk]]
            phrase_idx, posting_idx = expand_ranges(
                list_ends - self._frequencies[rarest_terms[chunk]], list_ends
            )
            phrase_idx += chunk.start
            starts = self._positions[posting_idx] - offsets_by_frequency[phrase_idx, 0]
            for offsets in offsets_by_frequency.T[1:]:
                expected_pos = starts + offsets[phrase_idx]
                next_pos = self._next(
                    phrases[phrase_idx, offsets[phrase_idx]], expected_pos - slop
                )
                within_slop = next_pos <= expected_pos + slop
                phrase_idx = phrase_idx[within_slop]
                starts = starts[within_slop]
            for shift in range(slop + 1):
                yield self._in_order(phrases, phrase_idx, starts - shift, slop)

    def _in_order(
        self,
        phrases: np.ndarray,
        phrase_idx: np.ndarray,
        min_pos: np.ndarray,
        slop: int,
    ) -> tuple[np.ndarray, ...]:
        """Match terms greedily in order, keeping single-document matches within ``slop``."""
        start_pos = last_pos = self._next(phrases[phrase_idx, 0], min_pos)
        for term_ids in phrases.T[1:]:
            last_pos = self._next(term_ids[phrase_idx], last_pos + 1)
        within_slop = (last_pos < _SENTINEL_POSITION) & (
            last_pos - start_pos < phrases.shape[1] + slop
        )
        is_match = within_slop & (
            self.document_at(start_pos) == self.document_at(last_pos)
        )
        return phrase_idx[is_match], start_pos[is_match], last_pos[is_match] + 1

    def _next(self, term_ids: np.ndarray, min_pos: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``min_pos``, or ``_SENTINEL_POSITION``."""
        term_prefixes = term_ids << _POSITION_BITS
        next_postings = self._postings[
            np.searchsorted(self._postings, term_prefixes + min_pos)
        ]
        return np.minimum(next_postings - term_prefixes, _SENTINEL_POSITION)
