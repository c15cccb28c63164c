"""Test the pipeline end to end on a synthetic corpus with one test case per stage."""

import random
from collections import Counter
from pathlib import Path

import pytest

import corpus_pipeline
from martwright.llm.queries import read_corpus_table
from martwright.sources.scratch import materialize
from tests.comparing import assert_same_rows, rows
from tests.llm.building import (
    CORPUS_SCHEMAS,
    random_text,
    with_clashing_columns,
    write_corpus,
)

FOOTER = "\nThis line stands at the foot of quite a few pages."
TOXIC = set(range(30))
FOOTED = set(range(30, 36))
COPIES = {120, 121}
LEAK = 50


@pytest.fixture
def tables(tmp_path):
    rng = random.Random(1)
    texts = [random_text(rng, 80) for _ in range(120)]
    for id_ in TOXIC:
        # A made-up insult serves as the toxic content.
        texts[id_] += " you blorf grumpkin"
    for id_ in FOOTED:
        texts[id_] += FOOTER
    # The second text becomes a duplicate only after line deduplication removes the footer.
    texts += [texts[40].replace(" ", "  "), texts[30].removesuffix(FOOTER), None]
    return write_corpus(
        tmp_path,
        documents=[
            (id_, text, "xx", f"s{id_ % 3}", len(text or ""))
            for id_, text in enumerate(texts)
        ],
        labels=[(id_, 1, int(id_ in TOXIC)) for id_ in range(10, 100)],
        benchmark=[(1, " ".join(texts[LEAK].split()[20:32]))],
    )


def test_each_stage_takes_effect_and_run_chains_them(spark, tables):
    docs_df = with_clashing_columns(read_corpus_table(spark, tables, "documents"))
    results = {"input": docs_df}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = materialize(stage(spark, docs_df, tables))
    mixed_df = results.pop("mixing")
    assert {tuple(df.dtypes) for df in results.values()} == {
        tuple(results["input"].dtypes)
    }
    texts = [dict(rows(df.select("doc_id", "text"))) for df in results.values()]
    dropped_ids = [
        before.keys() - after.keys()
        for before, after in zip(texts, texts[1:], strict=False)
    ]
    assert dropped_ids == [TOXIC, set(), COPIES, {LEAK}]
    assert [id_ for id_, text in texts[-1].items() if FOOTER in (text or "")] == [
        max(FOOTED)
    ]
    assert results["line_dedup"].filter("n_chars <> length(text)").isEmpty()

    word_counts = Counter()
    for source, text in rows(mixed_df.select("source", "text")):
        word_counts[source] += len(text.split())
    shares = [
        word_counts[source] / word_counts.total() for source in ("s0", "s1", "s2")
    ]
    assert shares == pytest.approx([5 / 8, 2 / 8, 1 / 8], abs=0.02)

    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    dirs_before = set(checkpoint_dir.iterdir())
    pipeline_df = corpus_pipeline.run(spark, tables)
    assert len(set(checkpoint_dir.iterdir()) - dirs_before) == 1
    assert_same_rows(pipeline_df, rows(mixed_df.select(pipeline_df.columns)))


@pytest.mark.parametrize("name", ["line_dedup", "simhash_dedup", "mixing"])
def test_stage_shuffles_texts_once_without_sorting(
    spark, tables, configure, capsys, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs_df = read_corpus_table(spark, tables, "documents")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, tables)
    result_df.collect()
    result_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Sort" not in plan


def test_every_stage_handles_edge_case_rows(spark, frame, tables):
    long_text = random_text(random.Random(2), 30_000)
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "twice"),
        (3, "twice"),
        (None, "no id"),
        (4, long_text),
    ]
    docs_df = frame(
        CORPUS_SCHEMAS["documents"], [(*doc, None, None, None) for doc in edge_cases]
    )
    expected = {
        "simhash_dedup": [edge_cases[0], *edge_cases[3:]],
        "mixing": edge_cases[2:],
    }
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, tables).select("doc_id", "text")
        assert_same_rows(result_df, expected.get(name, edge_cases))


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(tmp_path))) == []
