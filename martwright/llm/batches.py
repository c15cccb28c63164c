"""Helpers for processing Arrow batches inside Spark tasks."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

Batches = Iterator[pa.RecordBatch]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Byte lookup table that lowercases ASCII letters and maps non-alphanumeric ASCII to 0.
_WORD_BYTES = np.array(
    [
        byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
        for byte in range(256)
    ],
    np.uint8,
)


@contextmanager
def batches_of_size(spark: SparkSession, max_bytes: int) -> Iterator[None]:
    """Limit Arrow batches to about ``max_bytes`` for jobs that run within this context.

    Several copies of each batch are held outside the executor's heap, where Spark does not limit
    memory. A batch size already configured on the session takes precedence.
    """
    was_unset = spark.conf.get(_BATCH_BYTES_SETTING, None) is None
    if was_unset:
        spark.conf.set(_BATCH_BYTES_SETTING, max_bytes)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_BATCH_BYTES_SETTING)


def slice_by_weight(weights: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices whose total weight exceeds ``limit`` by at most one item's weight."""
    weight_offsets = np.cumsum(weights) - weights
    starts = np.flatnonzero(np.diff(weight_offsets // limit, prepend=-1))
    return [slice(*bounds) for bounds in pairwise([*starts.tolist(), len(weights)])]


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Batches:
    """Split batches to about ``max_bytes`` of ``text`` each to bound the size of derived arrays."""
    for batch in batches:
        _, offsets = _pack_texts(batch["text"])
        for row_slice in slice_by_weight(np.diff(offsets), max_bytes):
            yield batch[row_slice]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch into tables of about ``target_rows`` rows, keeping runs of equal keys together."""
    pending, pending_rows = [], 0
    for batch in batches:
        keys = batch[key].to_numpy()
        key_boundaries = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if pending_rows + len(batch) >= target_rows and len(key_boundaries):
            yield pa.Table.from_batches([*pending, batch[: key_boundaries[-1]]])
            pending = []
            pending_rows = 0
            batch = batch[key_boundaries[-1] :]
        pending.append(batch)
        pending_rows += len(batch)
    if pending_rows:
        yield pa.Table.from_batches(pending)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning a flat array of words and the offsets delimiting each text's words.

    A word is a run of ASCII letters, digits and non-ASCII characters. ASCII letters are lowercased.
    """
    data, offsets = _pack_texts(texts)
    normalized = _WORD_BYTES.take(data)
    in_word = normalized != 0
    prev_in_word = np.append(False, in_word)
    prev_in_word[offsets] = False
    is_word_start = in_word & ~prev_in_word[:-1]
    word_bytes = normalized[in_word]
    word_offsets = np.append(np.flatnonzero(is_word_start[in_word]), len(word_bytes))
    words = pa.LargeStringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(word_bytes)
    )
    return words.dictionary_encode(), np.searchsorted(
        np.flatnonzero(is_word_start), offsets
    )


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ``[start, end)`` ranges into parallel arrays of range indices and values."""
    lengths = ends - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices)) + (ends - np.cumsum(lengths))[range_indices],
    )


def compute_group_offsets(group_ids: np.ndarray, num_groups: int) -> np.ndarray:
    """Return the offsets delimiting ``num_groups`` groups once items are sorted by group ID."""
    return np.append(0, np.cumsum(np.bincount(group_ids, minlength=num_groups)))


def _pack_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and their offsets. Nulls count as empty."""
    binary = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
