"""Test chunk boundaries against a byte-by-byte scan, and removal of injected duplicate passages."""

import random
from itertools import pairwise

import pytest

from martwright.llm.substring_dedup import (
    Chunker,
    drop_repeated_passages,
    compute_gear_hashes,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.building import (
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    random_text,
    with_clashing_columns,
)


def split_into_chunks(text):
    data = text.encode()
    return [data[start:end] for start, end in pairwise(Chunker().boundaries(data))]


def without_spans(text, spans):
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return "".join(
        text[start:end] for start, end in zip(offsets[::2], offsets[1::2], strict=True)
    )


def reference_duplicate_ranges(docs):
    """Return each document's ranges of at least 96 bytes that consist of previously seen chunks."""
    seen_chunks, ranges_by_doc = set(), {}
    for doc_id, text in sorted(docs):
        runs, offset = [], 0
        for chunk in split_into_chunks(text):
            if chunk in seen_chunks:
                start = runs.pop()[0] if runs and runs[-1][1] == offset else offset
                runs.append((start, offset + len(chunk)))
            seen_chunks.add(chunk)
            offset += len(chunk)
        ranges_by_doc[doc_id] = [
            (start, end) for start, end in runs if end - start >= 96
        ]
    return ranges_by_doc


@pytest.mark.parametrize("words", [0, 1, 7, 8, 400])
def test_chunk_boundaries_are_local_maxima_of_rolling_hash(words):
    data = random_text(random.Random(words), words).encode()
    rolling_hash, hashes = 0, []
    for byte in data:
        rolling_hash = (
            (rolling_hash << 1) + int(compute_gear_hashes(bytes([byte]))[0])
        ) & 0xFFFF
        hashes.append(rolling_hash)
    peak_offsets = [
        i + 1
        for i in range(24, len(data) - 24)
        if max(hashes[i - 24 : i]) < hashes[i] >= max(hashes[i + 1 : i + 25])
    ]
    assert compute_gear_hashes(data).tolist() == hashes
    assert Chunker().boundaries(data) == sorted({0, *peak_offsets, len(data)})


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(1), 2_000)
    for offset in (0, 1, 5_000, len(text)):
        assert (
            len(
                set(split_into_chunks(text))
                - set(split_into_chunks(f"{text[:offset]}new{text[offset:]}"))
            )
            <= 3
        )


def test_chunks_do_not_exceed_max_size():
    assert {len(chunk) for chunk in split_into_chunks("a" * 1_024)} == {256}


@pytest.mark.parametrize("partitions", [1, 7])
def test_keeps_only_first_occurrence_of_duplicate_passages(frame, partitions):
    rng = random.Random(2)
    passages = [random_text(rng, 51) for _ in range(20)]
    docs = [
        (
            id_,
            f"{random_text(rng, id_ % 37)} {passages[id_ % 20]} {random_text(rng, 30)}",
        )
        for id_ in range(100)
    ]
    docs += [(100 + id_, random_text(rng, 300)) for id_ in range(30)]
    repeated_passage = random_text(rng, 80)
    docs += [
        (200, docs[-1][1]),
        (201, f"{repeated_passage} {random_text(rng, 40)} {repeated_passage}"),
    ]
    result = rows(
        drop_repeated_passages(frame(DOCS_SCHEMA, docs[::-1]).repartition(partitions))
    )
    assert {row[0] for row in result if row[2]} == {*range(100), 129, 200, 201}
    assert {row[0] for row in result if row[3]} == {*range(20, 100), 200, 201}
    originals = dict(docs)
    expected_ranges = reference_duplicate_ranges(docs)
    for doc_id, text, _, removed_chars, spans in result:
        original = originals[doc_id]
        assert text == without_spans(original, spans)
        assert removed_chars == len(original) - len(text)
        for span, (ref_start, ref_end) in zip(
            spans, expected_ranges[doc_id], strict=True
        ):
            start, end = (len(original[:offset].encode()) for offset in span)
            assert (
                ref_start <= start <= ref_start + 24 and ref_end - 24 <= end <= ref_end
            )
        assert set(text.split()) <= set(original.split())
    assert next(row[1] for row in result if row[0] == 200) == ""


def test_handles_edge_case_rows(frame):
    rng = random.Random(3)
    text = random_text(rng, 100)
    cjk_text = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(300))
    docs = [
        (5, text),
        (5, text),
        (None, text),
        (5, "another"),
        (6, cjk_text),
        (7, f"é{cjk_text}é"),
    ]
    result_df = drop_repeated_passages(
        with_clashing_columns(frame(DOCS_SCHEMA, docs + make_edge_case_docs()))
    )
    assert rows(result_df.select(INTERNAL_COLUMN_NAMES).distinct()) == [
        tuple(INTERNAL_COLUMN_NAMES)
    ]
    texts = rows(result_df.select("doc_id", "text"))
    length_limits = {7: 150, 9_007: 512}
    assert all(
        0 < len(dict(texts)[id_]) < limit for id_, limit in length_limits.items()
    )
    assert_same_rows(
        [row for row in texts if row[0] not in length_limits],
        [*docs[:2], (None, ""), *docs[3:5], *make_edge_case_docs()[:-1]],
    )
