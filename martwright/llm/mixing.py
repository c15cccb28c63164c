"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the mix. The rates minimize the
relative entropy to a uniform rate of 1, subject to each source's target word count. By convex
duality they are ``exp(tilt * size)``, capped at the maximum number of copies, with one tilt per
source. Newton's method on the dual finds the tilts, and the rates are then rounded to integers.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    log2,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from martwright.llm.documents import (
    WHITESPACE_CHARS,
    DOC_KEY,
    document_key,
    text_or_empty,
    get_unique_column_name,
)
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import RollingCheckpoint, ScratchScope, materialize

_TOLERANCE = 1e-6
_MAX_NEWTON_STEPS = 100
_SIZE_BUCKETS_PER_DOUBLING = 8


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``copies`` and words ``taken`` for each input row.

    ``total_words`` (default: the corpus word count) is allocated to each ``source`` in proportion
    to its ``weight`` in ``weights``. Each ``target`` is capped at ``max_copies`` times its
    ``source_size``, and the excess is redistributed to the other sources. A source's sampled word
    count differs from its target by at most half its longest document, and by about its shortest
    if document sizes vary widely. The result is deterministic for the same rows and seed.

    Words are split on ASCII whitespace. Null or empty texts have no words and are never sampled;
    long texts are not truncated. Null is treated as a regular source, and sources without a
    positive weight are not sampled. Duplicate rows all count and get the same number of copies.
    Null ids get no special handling. Other columns are ignored, and empty input returns no rows.
    """
    with ScratchScope() as scope:
        doc_sizes = _compute_document_sizes(docs)
        plan = materialize(
            _plan_copies(doc_sizes, weights, total_words, max_copies, seed)
        )
        return scope.keep(
            join_lookup(doc_sizes, plan, [DOC_KEY, "group"], "inner").selectExpr(
                *(f"{DOC_KEY}.doc_id", "group.source", "size", "source_size", "target"),
                "size * copies AS taken",
                "copies",
            )
        )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_words: float | None = None,
    max_copies: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row according to ``plan_mix``, adding a 1-based ``copy`` index.

    An existing ``copy`` column is overwritten; all other columns pass through.
    """
    key_col = get_unique_column_name(docs, "mix_key")
    copies_col = get_unique_column_name(docs, "copies")
    with ScratchScope() as scope:
        copy_counts = _plan_copies(
            _compute_document_sizes(docs), weights, total_words, max_copies, seed
        )
        plan = scope.keep(copy_counts.filter("copies > 0"))
    copies_by_key = plan.select(
        struct(DOC_KEY, "group").alias(key_col), col("copies").alias(copies_col)
    )
    return (
        docs.withColumn(key_col, struct(document_key(), _source_group_key()))
        .join(copies_by_key.hint("shuffle_hash"), key_col)
        .withColumn("copy", explode(sequence(lit(1), copies_col)))
        .drop(key_col, copies_col)
    )


def _source_group_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct("source").alias("group")


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(f"[^{WHITESPACE_CHARS}]+")).cast(
        "bigint"
    )
    return materialize(
        docs.select(document_key(), _source_group_key(), word_count.alias("size"))
    )


def _plan_copies(
    doc_sizes: DataFrame,
    weights: DataFrame,
    total_words: float | None,
    max_copies: int,
    seed: int,
) -> DataFrame:
    """Compute ``copies`` for each distinct document. Duplicate rows form one sampling unit."""
    units = materialize(
        doc_sizes.groupBy(DOC_KEY, "group", "size").agg(F.sum("size").alias("words"))
    )
    # Documents with the same source and size share a rate, so the solver only needs a histogram.
    by_size = units.groupBy("group", "size")
    histogram = materialize(
        by_size.agg(F.sum("words").alias("words"), count("*").alias("units"))
    )
    source_stats = _with_targets(
        _build_source_stats(histogram, weights), total_words, max_copies
    )
    tilts = _solve_tilts(histogram, source_stats, max_copies)
    rates = join_lookup(units, tilts, ["group"]).withColumn(
        "rate", _sampling_rate(max_copies)
    )
    rounded = materialize(_round_sampling_rates(rates, seed))
    copies = expr("copies + coalesce(correction, 0) AS copies")
    corrected = join_lookup(
        rounded, materialize(_compute_rounding_corrections(rounded)), [DOC_KEY, "group"]
    )
    return corrected.select(DOC_KEY, "group", "source_size", "target", copies)


def _build_source_stats(histogram: DataFrame, weights: DataFrame) -> DataFrame:
    source_weights = (
        weights.filter("weight > 0")
        .groupBy(_source_group_key())
        .agg(F.sum("weight").alias("weight"))
    )
    size_stats = histogram.groupBy("group").agg(
        expr("sum(words) AS source_size"),
        expr("sum(units) AS source_units"),
        expr("min(nullif(size, 0)) AS shortest"),
        expr("max(nullif(size, 0)) AS longest"),
        expr("try_divide(sum(double(words) * size), sum(words)) AS typical"),
    )
    joined = size_stats.join(source_weights, "group", "left")
    return materialize(joined.withColumn("weight", expr("coalesce(double(weight), 0)")))


def _with_targets(
    source_stats: DataFrame, total_words: float | None, max_copies: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling, redistributing any excess over capacity."""
    capacity = col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= col("weight") * words_per_weight
        corpus_words, capped_words, uncapped_weight = source_stats.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, capacity).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        word_budget = corpus_words if total_words is None else total_words
        next_words_per_weight = (
            (word_budget - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return source_stats.withColumn(
                "target", least(capacity, col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _sampling_rate(max_copies: int) -> Column:
    return (
        when(expr("size = 0 OR target = 0"), 0.0)
        .when(col("target") >= col("source_size") * max_copies, max_copies)
        .otherwise(least(expr("exp(tilt * size)"), lit(max_copies)))
    )


def _solve_tilts(
    histogram: DataFrame, source_stats: DataFrame, max_copies: int
) -> DataFrame:
    """Solve for the ``tilt`` at which each source's expected word count equals its target.

    The dual's gradient is the expected word count minus the target, and its Hessian is diagonal, so
    one aggregation computes a Newton step for all sources. The step uses the log word count, where
    long documents cause far less curvature. If a step would leave the interval that brackets the
    root, the solver falls back to the interval's geometric midpoint.
    """
    static_cols = ["group", "source_size", "source_units", "target"]
    log_ratio = "ln(try_divide(target, source_size))"
    checkpoint = RollingCheckpoint()
    state = source_stats.selectExpr(
        *static_cols,
        f"{log_ratio} / typical AS tilt",
        f"least({log_ratio} / shortest, {log_ratio} / longest) AS low",
        f"greatest({log_ratio} / shortest, {log_ratio} / longest) AS high",
    )
    for _ in range(_MAX_NEWTON_STEPS):
        state = checkpoint.store(
            join_lookup(histogram, state, ["group"], "inner")
            .withColumn("rate", _sampling_rate(max_copies))
            .groupBy(*static_cols, "tilt", "low", "high")
            .agg(
                expr("sum(words * rate) AS expected"),
                expr(
                    f"sum(words * rate * size) FILTER (WHERE rate < {max_copies}) AS hessian"
                ),
            )
            .selectExpr(
                *static_cols,
                "tilt",
                f"abs(expected - target) <= {_TOLERANCE} * target AS is_solved",
                "if(expected < target, tilt, low) AS low",
                "if(expected > target, tilt, high) AS high",
                "tilt + try_divide(ln(try_divide(target, expected)) * expected, hessian) AS newton",
            )
            .selectExpr(
                *static_cols,
                """CASE WHEN is_solved THEN tilt WHEN newton > low AND newton < high THEN newton
                ELSE sign(low) * sqrt(low * high) END AS tilt""",
                "low",
                "high",
                "is_solved",
            )
        )
        if state.filter("NOT is_solved").isEmpty():
            return state.select(*static_cols, "tilt")
    raise ArithmeticError(f"the rates did not settle in {_MAX_NEWTON_STEPS} steps")


def _round_sampling_rates(rates: DataFrame, seed: int) -> DataFrame:
    """Floor the rates, then round up in Pareto order (Rosén, 1997) until the target is reached.

    A document is rounded up with a probability close to the fractional part of its rate. The
    cumulative sum has two stages: within priority bands of about sqrt(n) of a source's n documents,
    and across the band totals. This avoids sending a whole source through a single task.

    ``other_way`` is the change in ``copies`` if the document were rounded in the other direction.
    """
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), DOC_KEY), 12) + 0.5
    ) / 2.0**52
    fraction = col("rate") - floor("rate")
    # Clamp the odds to keep the log finite, so documents with integer rates also spread over bands.
    odds = greatest(fraction / (1 - fraction), lit(1e-18))
    banded = rates.withColumns(
        {
            "settled": floor("rate") * col("words"),
            "optional": when(fraction > 0, col("words")).otherwise(0),
            "priority": log(uniform_draw / (1 - uniform_draw) / odds),
        }
    ).withColumn("band", floor(col("priority") * sqrt("source_units") / 4))
    source_window = Window.partitionBy("group")
    preceding_words = F.sum("optional").over(source_window.orderBy("band")) - col(
        "optional"
    )
    offsets = (
        banded.groupBy("group", "band")
        .agg(F.sum("settled").alias("settled"), F.sum("optional").alias("optional"))
        .select(
            "group",
            "band",
            (F.sum("settled").over(source_window) + preceding_words).alias("offset"),
        )
    )
    band_window = Window.partitionBy("group", "band").orderBy("priority", DOC_KEY)
    midpoint = col("offset") + F.sum("optional").over(band_window) - col("optional") / 2
    should_round_up = (col("optional") > 0) & (midpoint <= col("target"))
    copies = (floor("rate") + should_round_up.cast("int")).cast("int").alias("copies")
    flip_delta = (
        when(should_round_up, -1).when(col("optional") > 0, 1).alias("other_way")
    )
    return banded.join(offsets, ["group", "band"]).select(
        DOC_KEY,
        "group",
        "source_size",
        "target",
        "words",
        "priority",
        copies,
        flip_delta,
    )


def _compute_rounding_corrections(rounded: DataFrame) -> DataFrame:
    """Find documents whose rounding should be flipped to reduce the error left by a long document.

    Each size bucket contributes the candidate closest to being rounded up and the one closest to
    being rounded down, which limits a source to about a thousand candidates.
    """
    flip_priority = (col("other_way") * col("priority")).alias("closeness")
    candidate = struct("words", "other_way", DOC_KEY).alias("offer")
    size_bucket = floor(log2("words") * _SIZE_BUCKETS_PER_DOUBLING)
    by_source = (
        rounded.groupBy("group", "target", "other_way", size_bucket)
        .agg(
            expr("sum(words * copies) AS taken"),
            F.min(struct(flip_priority, candidate)).alias("best"),
        )
        .groupBy("group", "target")
        .agg(
            expr("target - sum(taken) AS gap"),
            expr(
                "collect_list(best.offer) FILTER (WHERE other_way IS NOT NULL) AS offers"
            ),
        )
    )
    return (
        by_source.withColumn("choice", _select_corrections(col("offers"), col("gap")))
        .filter("abs(choice.gap) < abs(gap)")
        .select("group", inline("choice.accepted"))
        .select(DOC_KEY, "group", col("other_way").alias("correction"))
    )


def _select_corrections(candidates: Column, gap: Column) -> Column:
    """Select corrections greedily, returning the ``accepted`` candidates and the remaining ``gap``.

    Candidates are evaluated from longest to shortest. One is accepted if it reduces the part of the
    gap that the remaining candidates cannot close, with ties broken by the smaller absolute gap.
    """

    def make_state(*values: Column) -> Column:
        field_names = ("gap", "least", "most", "accepted")
        return struct(
            *(
                value.alias(name)
                for value, name in zip(values, field_names, strict=True)
            )
        )

    def word_delta(candidate: Column) -> Column:
        return candidate["other_way"] * candidate["words"]

    def sum_deltas(clamp: Callable[..., Column]) -> Column:
        return aggregate(
            candidates,
            zero,
            lambda acc, candidate: acc + clamp(word_delta(candidate), zero),
        )

    def evaluate_candidate(acc: Column, candidate: Column) -> Column:
        min_delta = acc["least"] - least(word_delta(candidate), zero)
        max_delta = acc["most"] - greatest(word_delta(candidate), zero)

        def cost(residual: Column) -> Column:
            return array(
                greatest(residual - max_delta, min_delta - residual, zero),
                F.abs(residual),
            )

        gap_before = acc["gap"]
        gap_after = acc["gap"] - word_delta(candidate)
        accepted = acc["accepted"]
        accept_state = make_state(
            gap_after, min_delta, max_delta, array_append(accepted, candidate)
        )
        reject_state = make_state(gap_before, min_delta, max_delta, accepted)
        return when(cost(gap_after) < cost(gap_before), accept_state).otherwise(
            reject_state
        )

    zero = lit(0).cast("bigint")
    initial_state = make_state(
        gap, sum_deltas(least), sum_deltas(greatest), F.slice(candidates, 1, 0)
    )
    return aggregate(
        sort_array(candidates, asc=False), initial_state, evaluate_candidate
    )
