"""Test the built-in report queries: reference SQL parity, empty inputs and execution plans."""

import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from martwright.expected import get_expected_sql
from martwright.llm import queries
from tests.comparing import assert_matches_sql, assert_same_rows, rows
from tests.llm.building import EDGE_CASE_DOC_TEXTS, write_corpus

QUERIES_WITH_REFERENCE_SQL = [queries.lines_removed, queries.benchmark_overlap]
NATIVE_QUERIES = [
    queries.lines_removed,
    queries.url_verdicts,
    queries.document_licenses,
    queries.source_mix,
]
PYTHON_UDF_QUERIES = [
    queries.embedding_groups,
    queries.passages_removed,
    queries.fingerprint_groups,
    queries.benchmark_overlap,
    queries.chat_views,
    queries.toxicity_scores,
]


def documents(texts):
    return [(id_, text, None, None, None) for id_, text in enumerate(texts)]


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_sample_corpus(spark, data_dir, query):
    corpus_dir = f"{data_dir}/sf0.01"
    assert_matches_sql(query(spark, corpus_dir), get_expected_sql(query), corpus_dir)


@pytest.mark.parametrize("query", QUERIES_WITH_REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_texts(spark, tmp_path, query):
    items = [*enumerate(EDGE_CASE_DOC_TEXTS, start=5), (100, "two")]
    corpus_dir = write_corpus(
        tmp_path, documents=documents(EDGE_CASE_DOC_TEXTS * 5), benchmark=items
    )
    assert_matches_sql(query(spark, corpus_dir), get_expected_sql(query), corpus_dir)


@pytest.mark.parametrize("query", PYTHON_UDF_QUERIES + NATIVE_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert rows(query(spark, write_corpus(tmp_path))) == []


@pytest.mark.parametrize("query", NATIVE_QUERIES)
def test_native_operators_start_no_python_worker(spark, data_dir, monkeypatch, query):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "no-such-interpreter")
    assert rows(query(spark, f"{data_dir}/sf0.001"))


@pytest.mark.parametrize("query", [queries.passages_removed, queries.toxicity_scores])
def test_invalid_utf8_does_not_fail_job(spark, tmp_path, query):
    corpus_dir = write_corpus(tmp_path, labels=[(1, 1, 1)])
    # Deliberately store invalid UTF-8 in a string column.
    invalid_utf8 = pa.array([bytes(range(256))] * 2).view(pa.string())
    pq.write_table(
        pa.table({"doc_id": [1, 2], "text": invalid_utf8}),
        tmp_path / "documents.parquet",
    )
    assert len(rows(query(spark, corpus_dir).drop("text"))) == 2


def test_fingerprints_are_sixteen_hexadecimal_digits(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, documents=documents([None, " ", "Only three\twords"])
    )
    expected_hash = spark.sql("SELECT xxhash64('only three words')").first()[0] % 2**64
    assert_same_rows(
        queries.fingerprint_groups(spark, corpus_dir),
        [(0, "0" * 16, 0), (1, "0" * 16, 0), (2, f"{expected_hash:016x}", 2)],
    )


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_ids = {id_ for id_ in range(100) if zlib.crc32(str(id_).encode()) % 5 == 0}
    texts = ["marked" if id_ in held_out_ids else "plain" for id_ in range(100)]
    labels = [(id_, 1, int(id_ in held_out_ids)) for id_ in range(100)]
    corpus_dir = write_corpus(tmp_path, documents=documents(texts), labels=labels)
    assert_same_rows(
        queries.toxicity_scores(spark, corpus_dir).select(
            "doc_id", "held_out", "predicted"
        ),
        [(id_, id_ in held_out_ids, 0) for id_ in range(100)],
    )
