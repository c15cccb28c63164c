"""Test the executor-side batch helpers against plain Python equivalents."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.batches import (
    split_batches_by_text_size,
    split_words,
    expand_ranges,
    rebatch_by_key,
)

property_test_settings = settings(deadline=None, database=None, derandomize=True)


@property_test_settings
@given(st.lists(st.none() | st.text("aZ09 _@[`{\n\x7fÉ\U0001f695"), max_size=6))
def test_split_words_matches_regex_tokenizer(texts):
    words, offsets = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    for text, start, end in zip(texts, offsets[:-1], offsets[1:], strict=True):
        lowered = (text or "").encode().lower().decode()
        expected = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        assert words[start:end].to_pylist() == expected


@property_test_settings
@given(st.lists(st.integers(0, 5)), st.integers(1, 4), st.integers(1, 6))
def test_rebatch_never_splits_a_key_across_batches(keys, batch_rows, target_rows):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_rows
    )
    keys_per_batch = [
        batch["key"].to_pylist()
        for batch in rebatch_by_key(batches, "key", target_rows)
    ]
    assert sum(keys_per_batch, []) == sorted(keys)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))


def test_splits_batches_by_bytes_and_keeps_oversized_text_intact():
    texts = ["aaaa", None, "bbbb", "c" * 50, "dd"]
    batches = split_batches_by_text_size(
        [pa.record_batch({"text": texts})], max_bytes=8
    )
    assert [batch["text"].to_pylist() for batch in batches] == [
        texts[:3],
        texts[3:4],
        texts[4:],
    ]


def test_expand_ranges_returns_range_indices_and_values():
    range_indices, values = expand_ranges(np.array([5, 9, 0]), np.array([7, 9, 1]))
    assert (range_indices.tolist(), values.tolist()) == ([0, 0, 2], [5, 6, 0])
