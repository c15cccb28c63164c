"""Deduplicate boilerplate lines shared by many documents, such as menus, footers and notices."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from martwright.llm.documents import (
    WHITESPACE_CHARS,
    DIGEST_COLUMNS,
    DOC_KEY,
    join_document_column,
    compute_digest,
    select_keyed_texts,
    lower_ascii,
    text_or_empty,
    get_unique_column_name,
)
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import ScratchScope, materialize


def drop_shared_lines(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove shared lines from ``text`` and add ``n_lines`` and ``n_dropped`` columns.

    Text is split on line feeds, and lines are compared after trimming whitespace and lowercasing
    ASCII letters. A line is shared if it has at least ``min_length`` characters and appears in at
    least ``min_documents`` documents. It is removed from all of them except the one with the
    largest ``doc_id``, which keeps every occurrence.

    Null or empty text counts as one empty line and is left unchanged; long text is not truncated.
    Rows with the same id count as one document, and duplicate rows get the same result. Rows with a
    null id have shared lines removed but do not count toward ``min_documents``. Existing
    ``n_lines`` and ``n_dropped`` columns are overwritten, and all other columns pass through. Empty
    input returns no rows.
    """
    return _deduplicate_lines(
        docs, min_documents, min_length, ["text", "n_lines", "n_dropped"]
    )


def drop_shared_lines_without_counts(
    docs: DataFrame, min_documents: int = 5, min_length: int = 40
) -> DataFrame:
    """Remove shared lines like ``drop_shared_lines``, but update only the ``text`` column."""
    return _deduplicate_lines(docs, min_documents, min_length, ["text"])


def _deduplicate_lines(
    docs: DataFrame, min_documents: int, min_length: int, output_columns: Sequence[str]
) -> DataFrame:
    dropped_col = get_unique_column_name(docs, "dropped")
    lines_col = get_unique_column_name(docs, "lines")
    kept_positions = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(kept_positions, lambda i: col(lines_col)[i]), "\n"
    )
    column_exprs = {
        "text": when(col(dropped_col).isNull(), col("text")).otherwise(
            deduplicated_text
        ),
        "n_lines": size(lines_col).cast("bigint"),
        "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
    }
    return (
        join_document_column(
            docs, _find_positions_to_drop(docs, min_documents, min_length), dropped_col
        )
        .withColumn(lines_col, split(text_or_empty(), "\n"))
        .withColumns({name: column_exprs[name] for name in output_columns})
        .drop(dropped_col, lines_col)
    )


def _find_positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop per affected document, shuffling digests instead of text."""
    doc_id = col(f"{DOC_KEY}.doc_id")
    with ScratchScope() as scope:
        line_digests = materialize(
            select_keyed_texts(docs)
            .select(DOC_KEY, posexplode(split("text", "\n")).alias("position", "line"))
            .withColumn("line", btrim("line", lit(WHITESPACE_CHARS)))
            .filter(length("line") >= min_length)
            .withColumn("line", lower_ascii(col("line")))
            .select(DOC_KEY, "position", *compute_digest("line"))
        )
        shared_lines = materialize(
            line_digests.groupBy(*DIGEST_COLUMNS)
            .agg(
                count_distinct(doc_id).alias("documents"), F.max(doc_id).alias("keeper")
            )
            .filter(col("documents") >= min_documents)
        )
        return scope.keep(
            join_lookup(line_digests, shared_lines, DIGEST_COLUMNS, "inner")
            .filter(~doc_id.eqNullSafe(col("keeper")))
            .groupBy(DOC_KEY)
            .agg(collect_set("position").alias("positions"))
        )
