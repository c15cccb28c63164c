"""Column expressions for labels and JSON."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    json_array_length,
    lit,
    struct,
    to_json,
    when,
)


def decode_labels(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map codes to labels, using ``default`` for null and unknown codes."""
    cases = [when(code == value, label) for value, label in labels.items()]
    return coalesce(*cases, lit(default))


def fill_empty(text: Column, default: str) -> Column:
    """Replace null and empty strings with ``default``. Whitespace-only strings are preserved."""
    return when(text != "", text).otherwise(default)


def to_json_object(*columns: Column | str) -> Column:
    """Serialize columns in order as a compact JSON object, keeping null fields at every level."""
    return to_json(struct(*columns), {"ignoreNullFields": "false"})


def extract_json_integers(text: Column, keys: Iterable[str]) -> Column:
    """Extract integer fields from a JSON object into a struct, matching ``keys`` exactly.

    Missing keys and non-integer values yield null, and invalid JSON yields null for every key.
    Spark's parser returns partial results on error and ignores trailing content, so the text is
    wrapped in an object ending in a sentinel field that the parser must reach. The text must also
    parse as exactly one array element, or it could inject extra fields into the wrapper.
    """
    fields = ", ".join(f"`{key}`: bigint" for key in keys)
    parsed = from_json(
        concat(lit('{"document":'), text, lit(',"is_whole":true}')),
        f"document struct<{fields}>, is_whole boolean",
        {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"},
    )
    is_single_value = json_array_length(concat(lit("["), text, lit("]"))) == 1
    return when(parsed["is_whole"] & is_single_value, parsed["document"])
