"""Shared helpers for operators on documents: rows with a ``doc_id`` and a ``text`` column.

Operators compute their results in separate narrow tables keyed by ``doc_key``, then attach them to
the documents with a single join. Text is therefore shuffled at most once, and other columns stay
out of the intermediate steps.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    struct,
    translate,
    when,
    xxhash64,
)

from martwright.operators.skew import is_broadcastable
from martwright.sources.scratch import materialize

DOC_KEY = "doc_key"
DOC_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
WHITESPACE_CHARS = " \t\n\v\f\r"


def document_key() -> Column:
    """Build a join key that tolerates null or non-unique ids. Duplicate rows share a key."""
    return struct(
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ).alias(DOC_KEY)


def text_or_empty() -> Column:
    """Return ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8("text"), lit("")).alias("text")


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc_key`` and ``text``, with null text replaced by an empty string."""
    return docs.select(document_key(), text_or_empty())


def get_unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def join_document_column(docs: DataFrame, results: DataFrame, name: str) -> DataFrame:
    """Left join a (``doc_key``, value) table as a new column, null for unmatched documents."""
    join_key = get_unique_column_name(docs, DOC_KEY)
    keyed_docs = docs.withColumn(join_key, document_key())
    # Results grow with the corpus but are much narrower. A shuffle hash join avoids sorting text.
    return keyed_docs.join(
        results.toDF(join_key, name).hint("shuffle_hash"), join_key, "left"
    ).drop(join_key)


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join the documents against ``rejected`` on ``doc_key``, preserving all columns.

    The rejected keys are materialized first. If they can be broadcast, no text is shuffled.
    """
    join_key = get_unique_column_name(docs, DOC_KEY)
    rejected_keys = materialize(
        rejected.select(col(DOC_KEY).alias(join_key)).distinct()
    )
    build_side = (
        rejected_keys
        if is_broadcastable(rejected_keys)
        else rejected_keys.hint("shuffle_hash")
    )
    return (
        docs.withColumn(join_key, document_key())
        .join(build_side, join_key, "left_anti")
        .drop(join_key)
    )


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    # Both branches are equivalent for ASCII text, but lower() is much faster than translate().
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


DIGEST_COLUMNS = ["digest_high", "digest_low"]


def compute_digest(column: str) -> list[Column]:
    """Hash a column into the 128-bit ``DIGEST_COLUMNS``.

    A 64-bit hash would produce collisions across billions of values.
    """
    return [
        xxhash64(lit(seed), column).alias(name)
        for seed, name in enumerate(DIGEST_COLUMNS)
    ]
