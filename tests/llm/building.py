"""Helpers for building small test corpora. All texts, addresses and labels are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from martwright.sources.tables import table_path
from tests.building import make_arrow_table

DOCS_SCHEMA = "doc_id bigint, text string"
CORPUS_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}
EDGE_CASE_DOC_TEXTS = [
    None,
    "",
    " \t\n",
    "\n\n",
    "one",
    "Two WORDS",
    "É é\xa0\U0001f695 \0",
    "x" * 70_000,
]
# Output and intermediate column names used by the operators.
INTERNAL_COLUMN_NAMES = """
    doc_key doc_key_ dropped lines line position repeats cut start end node parent list size group
    rows words copies mix_key key host path fingerprint component_id terms counts score toxic
    speaker part messages shingles matches found digest_high rate target
""".split()

_SYLLABLES = (
    "ka lo mi ru ten sha vé öl dra pin qu zo ne bar ist um çe fy gol wen".split()
)


def random_text(rng: random.Random, num_words: int) -> str:
    """Generate ``num_words`` synthetic words from a vocabulary of several thousand."""
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def make_edge_case_docs(first_id: int = 9_000) -> list[tuple]:
    """Return one ``DOCS_SCHEMA`` row per edge-case text."""
    return list(enumerate(EDGE_CASE_DOC_TEXTS, start=first_id))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add a column for each of ``INTERNAL_COLUMN_NAMES``, with the column name as its value."""
    return df.withColumns({name: lit(name) for name in INTERNAL_COLUMN_NAMES})


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write every corpus table as Parquet, empty unless provided, and return the directory path."""
    for name, schema in CORPUS_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its component by merging sets edge by edge."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
