"""Test phrase and proximity search against a brute-force scan of every window and position."""

import random
import re

import pyarrow.parquet as pq
import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    search_benchmark,
)
from martwright.llm.phrase_index import build_index
from tests.comparing import assert_same_rows
from tests.llm.building import (
    CORPUS_SCHEMAS,
    DOCS_SCHEMA,
    INTERNAL_COLUMN_NAMES,
    make_edge_case_docs,
    with_clashing_columns,
)

BENCHMARK_SCHEMA = CORPUS_SCHEMAS["benchmark"]
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def reference_tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def find_match_end(words, start, phrase, slop):
    if words[start] != phrase[0]:
        return None
    candidates = iter(enumerate(words[start : start + len(phrase) + slop], start + 1))
    ends = [
        next((end for end, word in candidates if word == term), None) for term in phrase
    ]
    return ends[-1]


def brute_force_overlap(docs, items, window_size, slop):
    for doc_id, text in docs:
        words = reference_tokenize(text)
        hit_positions = set()
        matched_item_ids = set()
        for item_id, item_text in items:
            item_words = reference_tokenize(item_text)
            for offset in range(
                max(len(item_words) - window_size + 1, bool(item_words))
            ):
                for start in range(len(words)):
                    if end := find_match_end(
                        words, start, item_words[offset:][:window_size], slop
                    ):
                        hit_positions.update(range(start, end))
                        matched_item_ids.add(item_id)
        yield doc_id, len(words), len(hit_positions), sorted(matched_item_ids), bool(
            hit_positions
        )


@pytest.mark.parametrize(("slop", "block_bytes"), [(0, 150), (1, 10_000), (3, 10_000)])
def test_stored_index_search_matches_brute_force(
    spark, frame, tmp_path, slop, block_bytes
):
    rng = random.Random(slop)

    def make_text(num_words):
        words = rng.choices(
            ["a", "B", "b", "é", "É", "7", "rare"], [9, 4, 4, 5, 3, 3, 1], k=num_words
        )
        return "".join(word + rng.choice([" ", "_", ".\n"]) for word in words)

    docs = [
        *((id_, make_text(rng.randrange(30))) for id_ in range(200)),
        *make_edge_case_docs(),
    ]
    items = [
        *((id_, make_text(rng.randint(5, 12))) for id_ in range(12)),
        (50, "rare 7"),
        (51, "ONE"),
    ]
    items += [(52, None), (53, "..."), items[0]]
    build_index(frame(DOCS_SCHEMA, docs), segment_bytes=500).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    report_df = search_benchmark(
        index_df, frame(BENCHMARK_SCHEMA, items), 5, slop, block_bytes
    )
    expected = list(brute_force_overlap(docs, items, 5, slop))
    assert 20 < sum(row[-1] for row in expected) < 190
    assert_same_rows(report_df.drop("matches", "doc_key"), expected)


def test_matches_report_word_offsets_and_never_span_documents(frame):
    item_text = "a b c d e f g h i j k l"
    docs = [
        (1, "x a b c d e"),
        (2, "f g h i j"),
        (3, f"x {item_text} y {item_text[2:]}"),
        (4, item_text[:17]),
    ]
    report_df = find_contamination(
        frame(DOCS_SCHEMA, docs).coalesce(1), frame(BENCHMARK_SCHEMA, [(7, item_text)])
    )
    expected = [(1, []), (2, []), (3, [(1, 13, 7), (14, 25, 7)]), (4, [])]
    assert_same_rows(report_df.select("doc_id", "matches"), expected)


def search_one_large_partition(spark, frame):
    """Index 20 MB of text (five segments) in a single task, then search it and check the hits."""
    docs_df = spark.range(0, 200, numPartitions=1).selectExpr(
        "id AS doc_id", "concat(repeat('abc ', 25000), id) AS text"
    )
    report_df = find_contamination(
        docs_df, frame(BENCHMARK_SCHEMA, [(1, "abc 0"), (2, "abc 199")])
    )
    expected = [(id_, 25_001, 2 * (id_ in (0, 199))) for id_ in range(200)]
    assert_same_rows(report_df.select("doc_id", "n_words", "n_hit"), expected)


def test_writes_one_row_group_per_full_segment(spark, frame, monkeypatch):
    file_metadata = []

    def record_metadata_and_search(index_df, *args):
        file_metadata.extend(map(pq.read_metadata, index_df.inputFiles()))
        return search_benchmark(index_df, *args)

    monkeypatch.setattr(decontamination, "search_benchmark", record_metadata_and_search)
    search_one_large_partition(spark, frame)
    assert [
        (metadata.num_rows, metadata.num_row_groups) for metadata in file_metadata
    ] == [(5, 5)]


def test_large_partition_is_processed_in_small_arrow_batches(spark, frame, monkeypatch):
    dataframe_cls = type(spark.range(0))
    map_in_arrow = dataframe_cls.mapInArrow
    small_count = spark.sparkContext.accumulator(0)
    large_count = spark.sparkContext.accumulator(0)

    def count_batch(batch):
        (small_count if batch.nbytes < 10 << 20 else large_count).add(1)
        return batch

    def map_and_count(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(count_batch, batches)), schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_count)
    search_one_large_partition(spark, frame)
    assert (small_count.value, large_count.value) == (10, 0)


@pytest.mark.parametrize("settings", [{}, {ARROW_BATCH_BYTES_KEY: "1000"}])
def test_preserves_session_arrow_batch_size(spark, frame, configure, settings):
    configure(settings)
    find_contamination(
        frame(DOCS_SCHEMA, [(1, "a b")]), frame(BENCHMARK_SCHEMA, [(1, "b")])
    )
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) == settings.get(
        ARROW_BATCH_BYTES_KEY
    )


def test_handles_single_repeated_word(frame):
    report_df = find_contamination(
        frame(DOCS_SCHEMA, [(1, "a " * 100_000)]),
        frame(BENCHMARK_SCHEMA, [(None, "a " * 30)]),
    )
    assert_same_rows(
        report_df.select("n_hit", "item_ids", "contaminated"), [(100_000, [], True)]
    )


@pytest.mark.parametrize(("items", "first_kept"), [([(1, "leak")], 3), ([], 0)])
def test_only_contaminated_rows_are_dropped(frame, items, first_kept):
    docs = [
        (1, "a leak"),
        (1, "a leak"),
        (None, "leak"),
        (1, "fine"),
        (1, "fine"),
        (None, None),
    ]
    clean_df = drop_contaminated(
        with_clashing_columns(frame(DOCS_SCHEMA, docs)), frame(BENCHMARK_SCHEMA, items)
    )
    assert_same_rows(
        clean_df, [(*doc, *INTERNAL_COLUMN_NAMES) for doc in docs[first_kept:]]
    )
