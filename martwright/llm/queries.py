"""Report queries that run each operator with production settings on a corpus directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from martwright.llm.chat_rotation import encode_views, rotate_perspectives
from martwright.llm.decontamination import find_contamination
from martwright.llm.documents import text_or_empty
from martwright.llm.embedding_dedup import group_similar_embeddings
from martwright.llm.license_scan import scan_licenses
from martwright.llm.line_dedup import drop_shared_lines
from martwright.llm.mixing import plan_mix
from martwright.llm.simhash_dedup import group_near_duplicates
from martwright.llm.substring_dedup import drop_repeated_passages
from martwright.llm.toxicity import score_toxicity
from martwright.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, classify_urls
from martwright.operators.ranking import POSITION, ascending, number_rows
from martwright.sources.literals import create_literal_df
from martwright.sources.tables import table_path

URL_RULES = [
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
]
SOURCE_WEIGHTS = [5, 2, 1]
CHAT_VOCABULARY = "byte_bpe_50k.tiktoken"
# Hold out the labels of 20% of the documents for measuring accuracy.
IS_HELD_OUT = "crc32(binary(string(doc_id))) % 5 = 0"


def read_corpus_table(spark: SparkSession, sf_dir: str, table_name: str) -> DataFrame:
    """Read a raw table: documents, embeddings, pages, benchmark, labels or conversations."""
    return spark.read.parquet(table_path(sf_dir, table_name))


def read_training_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set."""
    return read_corpus_table(spark, sf_dir, "labels").filter(~expr(IS_HELD_OUT))


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign ``SOURCE_WEIGHTS`` round-robin to the sources sorted by name, nulls last."""
    ranked_sources = number_rows(
        docs.select("source").distinct(), [ascending("source")]
    )
    weight_idx = ((col(POSITION) - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return ranked_sources.select(
        "source", lit(SOURCE_WEIGHTS)[weight_idx].alias("weight")
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each embedding's links at cosine similarity >= 0.95, its group and its keep flag."""
    return group_similar_embeddings(read_corpus_table(spark, sf_dir, "embeddings"))


def passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text without previously seen passages, and the removed spans."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_repeated_passages(docs.select("doc_id", "text"))


def lines_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's total and boilerplate line counts, and a hash of the cleaned text."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return drop_shared_lines(docs).select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to host reputation."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    return classify_urls(read_corpus_table(spark, sf_dir, "pages"), rules)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their locations."""
    return scan_licenses(read_corpus_table(spark, sf_dir, "documents"))


def fingerprint_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash and near-duplicate group at Hamming distance <= 4."""
    groups = group_near_duplicates(read_corpus_table(spark, sf_dir, "documents"))
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count in a mix weighted by ``SOURCE_WEIGHTS``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return plan_mix(docs, assign_source_weights(docs)).select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by word 10-gram overlap."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    report = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def chat_views(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return text, tokens and training targets for each speaker's view of each conversation.

    ``tokenizer_dir`` contains ``CHAT_VOCABULARY`` and defaults to the TOKENIZER_DIR env variable.
    """
    vocabulary_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], CHAT_VOCABULARY
    )
    views = rotate_perspectives(read_corpus_table(spark, sf_dir, "conversations"))
    return encode_views(views, vocabulary_path).drop("messages")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and evidence. Training excludes the holdout labels."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_toxicity(docs, read_training_labels(spark, sf_dir)).select(
        "doc_id",
        expr(IS_HELD_OUT).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        "telling_terms",
        "evidence",
    )
