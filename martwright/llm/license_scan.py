"""Detect license notices anywhere in a document, tolerating punctuation and minor wording changes.

Texts and templates are split into two-word shingles. Each sliding window of four shingles gets a
MinHash signature, whose LSH bands are used to look up template windows. Each candidate template is
then verified by exact containment: the fraction of its shingles found in that region of the text.

Wherever a text contains a template, some text window has a Jaccard similarity of at least 0.5 with
a template window, or 1 if six consecutive words match. A band of r rows therefore collides with
probability at least 2^-r, and the number of bands is chosen to meet the target miss rate.
"""

import math
import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from martwright.llm.documents import DOC_KEY, document_key, select_keyed_texts
from martwright.llm.license_templates import COMMON_LICENSES, TERMS, License
from martwright.sources.literals import create_literal_df
from martwright.sources.scratch import ScratchScope, materialize

WINDOW, STRIDE, ROWS_PER_BAND = 4, 2, 2
MIN_WINDOW_SIMILARITY = 0.5
# Limits the size of the broadcast index, which has one row per template word and band.
MAX_TEMPLATE_CHARACTERS = 200_000

_MIN_SHARED_SHINGLES = int(WINDOW * MIN_WINDOW_SIMILARITY)
# At this width, two values multiply without overflow and two MinHash values pack into one key.
_HASH_BITS = 31
_HASH_MASK = (1 << _HASH_BITS) - 1


def compute_required_bands(miss_rate: float) -> int:
    """Return the fewest LSH bands that achieve ``miss_rate`` at the minimum window similarity."""
    collision_probability = MIN_WINDOW_SIMILARITY**ROWS_PER_BAND
    return math.ceil(math.log(miss_rate) / math.log(1 - collision_probability))


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = COMMON_LICENSES,
    min_containment: float = 0.8,
    miss_rate: float = 1e-4,
) -> DataFrame:
    """Return ``doc_id``, ``licenses``, ``strictest_terms`` and ``matches`` for each input row.

    Each match has the ``license`` name, the zero-based ``first_word`` of the notice, and the
    template's ``containment``. When related licenses match the same region, the match with the
    highest containment is kept, with ties going to the longer template. Exact ties are all kept.

    Texts with no notice, including null or empty ones, get empty arrays and null terms. Long texts
    are not truncated. Duplicate rows and rows with a null id are scanned normally. Other columns
    are ignored, and empty input returns no rows. Templates must have at least three words.
    """
    num_bands = compute_required_bands(miss_rate)
    with ScratchScope() as scope:
        templates = _build_templates(docs.sparkSession, licenses)
        candidates = _retrieve_candidates(
            _with_shingles(select_keyed_texts(docs)), templates, num_bands
        )
        verified_matches = scope.keep(
            _verify_candidates(candidates, templates, min_containment)
        )
    all_matches = coalesce("found", array())
    best_matches = F.filter(
        all_matches,
        lambda match: ~exists(
            all_matches, lambda other: _is_better_overlapping_match(other, match)
        ),
    )
    return (
        docs.select("doc_id", document_key())
        .join(verified_matches, DOC_KEY, "left")
        .select("doc_id", best_matches.alias("best"))
        .select(
            "doc_id",
            sort_array(array_distinct("best.license")).alias("licenses"),
            get(lit(list(TERMS)), array_max("best.strictness")).alias(
                "strictest_terms"
            ),
            transform(
                "best", lambda match: match.dropFields("length", "strictness")
            ).alias("matches"),
        )
    )


def _build_templates(spark: SparkSession, licenses: Sequence[License]) -> DataFrame:
    rows = [
        (lic.name, TERMS.index(lic.terms), text)
        for lic in licenses
        for text in lic.templates
    ]
    if sum(len(text) for *_, text in rows) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"scan for {MAX_TEMPLATE_CHARACTERS:,} characters of templates at a time"
        )
    rows_with_ids = [(template_id, *row) for template_id, row in enumerate(rows)]
    raw_templates = create_literal_df(
        spark,
        rows_with_ids,
        "template int, license string, strictness int, text string",
    )
    templates = materialize(
        _with_shingles(raw_templates).withColumn("length", size("shingles"))
    )
    if not templates.filter(
        size(array_distinct("shingles")) < _MIN_SHARED_SHINGLES
    ).isEmpty():
        raise ValueError("a template needs three different words or more")
    return templates


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with hashed two-word ``shingles``, ignoring case and punctuation."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, size("words"))
    shingles = transform(next_words, lambda word, i: xxhash64(col("words")[i], word))
    return (
        texts.withColumn("words", words)
        .withColumn("shingles", shingles)
        .drop("text", "words")
    )


def _compute_window_bands(
    shingled: DataFrame, stride: int, num_bands: int
) -> DataFrame:
    """Return one row per window and LSH band, with the window's ``start`` and the band's ``key``.

    Windows and bands use generator expressions rather than loops so that they benefit from code
    generation. They are consumed by a join in the same stage and never materialized.
    """
    last_idx = size("shingles") - 1
    starts = sequence(lit(0), greatest(last_idx - WINDOW + stride, lit(0)), lit(stride))
    # Windows that run past the end are padded with the last shingle, leaving the MinHash unchanged.
    shingle_columns = {
        f"member{i}": coalesce(
            get("shingles", least(col("start") + i, last_idx)), lit(0)
        ).bitwiseAND(_HASH_MASK)
        for i in range(WINDOW)
    }
    rng = random.Random(0)
    odd_factors = [
        [rng.getrandbits(_HASH_BITS) | 1 for _ in range(ROWS_PER_BAND)]
        for _ in range(num_bands)
    ]
    factors_sql = ", ".join(
        f"({', '.join(f'{factor}L' for factor in band)})" for band in odd_factors
    )
    band_key = lit(0).cast("bigint")
    for row in range(ROWS_PER_BAND):
        products = [col(name) * col(f"col{row + 1}") for name in shingle_columns]
        min_hash = least(*(product.bitwiseAND(_HASH_MASK) for product in products))
        band_key = shiftleft(band_key, _HASH_BITS).bitwiseXOR(min_hash)
    return (
        shingled.withColumn("start", explode(starts))
        .withColumns(shingle_columns)
        .selectExpr("*", f"inline(array({factors_sql}))")
        .select(*shingled.columns, "start", band_key.alias("key"))
    )


def _retrieve_candidates(
    texts: DataFrame, templates: DataFrame, num_bands: int
) -> DataFrame:
    """Return distinct candidate template positions with the surrounding ``region`` of shingles."""
    window = F.slice("shingles", col("start") + 1, WINDOW)
    index = _compute_window_bands(templates, 1, num_bands).select(
        "key",
        "template",
        "length",
        col("start").alias("offset"),
        window.alias("wanted"),
    )
    num_shared_shingles = sum(
        array_contains("wanted", get("shingles", col("start") + i))
        .eqNullSafe(True)
        .cast("int")
        for i in range(WINDOW)
    )
    # The margin allows for inserted words and imprecise window alignment.
    margin = expr(f"int(length / 4) + {WINDOW}")
    region_start = greatest(col("start") - col("offset") - margin, lit(0))
    region = F.slice("shingles", region_start + 1, col("length") + 2 * margin)
    return (
        _compute_window_bands(texts, STRIDE, num_bands)
        .join(broadcast(index), "key")
        .filter(num_shared_shingles >= _MIN_SHARED_SHINGLES)
        .select(
            DOC_KEY, "template", region_start.alias("begin"), region.alias("region")
        )
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, templates: DataFrame, min_containment: float
) -> DataFrame:
    """Return each matching document's best match per template as the sorted array ``found``."""
    containment = size("held") / size(array_distinct("shingles"))
    first_word = col("begin") + array_position("region", get("held", 0)) - 1
    match = struct("first_word", "license", "containment", "length", "strictness")
    return (
        candidates.join(broadcast(templates), "template")
        .withColumn("held", array_intersect("shingles", "region"))
        .withColumns({"containment": containment, "first_word": first_word})
        .filter(col("containment") >= min_containment)
        .groupBy(DOC_KEY, "template")
        .agg(max_by(match, struct("containment", -col("first_word"))).alias("match"))
        .groupBy(DOC_KEY)
        .agg(sort_array(collect_list("match")).alias("found"))
    )


def _is_better_overlapping_match(other: Column, match: Column) -> Column:
    """Check whether ``other`` outranks ``match`` and their overlap exceeds half the shorter one."""

    def get_end(span: Column) -> Column:
        return span["first_word"] + span["length"]

    def get_rank_key(span: Column) -> Column:
        return struct(
            span["containment"].alias("containment"), span["length"].alias("length")
        )

    overlap = least(get_end(other), get_end(match)) - greatest(
        other["first_word"], match["first_word"]
    )
    is_same_region = 2 * overlap > least(other["length"], match["length"])
    return is_same_region & (get_rank_key(other) > get_rank_key(match))
