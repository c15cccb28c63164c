"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage consumes the previous stage's output. All stages but the last preserve the document
schema. Every stage processes long texts without truncation, passes extra columns through regardless
of their names or values, and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from martwright.llm.decontamination import drop_contaminated
from martwright.llm.line_dedup import drop_shared_lines_without_counts
from martwright.llm.mixing import mix_sources
from martwright.llm.queries import (
    read_corpus_table,
    assign_source_weights,
    read_training_labels,
)
from martwright.llm.simhash_dedup import Pigeonring, drop_near_duplicates
from martwright.llm.toxicity import drop_toxic
from martwright.sources.scratch import RollingCheckpoint, ScratchScope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using the labelled data in ``sf_dir``.

    Scores depend only on the text, so duplicate rows get the same result and null ids have no
    effect. Null and empty texts get the lowest score. Without labels, all documents are kept.
    """
    labelled_docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_toxic(docs, read_training_labels(spark, sf_dir), labelled_docs)


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate lines shared by five or more documents, and recompute ``n_chars``.

    Each such line is kept in one document. No rows are dropped, even if all their lines are
    removed. Null and empty texts are unchanged. Duplicate rows count as one document, and rows with
    a null id are not counted.
    """
    return drop_shared_lines_without_counts(docs).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per cluster of SimHash fingerprints linked within Hamming distance 4.

    The document with the smallest id is kept exactly once, even if its row is duplicated. Null,
    empty and blank texts are treated as duplicates of each other. A row with a null id is dropped
    in favor of a document with the same fingerprint.
    """
    return drop_near_duplicates(docs, shingle_words=4, ring=Pigeonring(max_distance=4))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item.

    Matching depends only on the text, so duplicate rows get the same result and null ids have no
    effect. Null and empty texts are kept. If the benchmark is empty, all documents are kept.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to match the source weights, with one row per ``copy``.

    Null is treated as a separate source, and texts with no words are dropped. Duplicate rows get
    the same number of copies, and null ids have no effect. Any existing ``copy`` column is
    overwritten.
    """
    return mix_sources(docs, assign_source_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_shared_lines),
    ("simhash_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training mix.

    Each stage's output is checkpointed as Parquet in the shared folder, so losing an executor only
    requires recomputing part of one stage. Only the latest checkpoint is retained.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        with ScratchScope():
            docs = checkpoint.store(stage(spark, docs, sf_dir))
    return docs
