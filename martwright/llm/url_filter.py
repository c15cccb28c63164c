"""Allow or block web pages by URL rules, falling back to link-based host reputation.

Trust propagates forwards along links from trusted seeds (TrustRank), since good hosts rarely link
to bad ones. Distrust propagates backwards from blocked seeds (Anti-TrustRank), since a host that
links to a bad one is suspect. Both are personalised PageRank over the host graph.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    split,
    substring_index,
    when,
)

from martwright.llm.documents import lower_ascii
from martwright.operators.combine import union_all
from martwright.operators.skew import find_hot_keys, join_lookup
from martwright.sources.scratch import ScratchScope, materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

# Hostname keywords that mark a host as a distrust seed: gambling, adult and spam sites.
SUSPECT_WORDS = (
    "adult",
    "bets",
    "casino",
    "pills",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a\s[^<>]*?(?<=\s)href\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


@dataclass(frozen=True)
class PropagationSettings:
    """Settings for trust and distrust propagation, and thresholds for blocking a host.

    Attributes:
        damping: Fraction of a host's score that propagates to its neighbours.
        max_steps: Maximum number of hops. Under 4% of a score remains after the default number.
        min_distrust: Minimum distrust to block a host, as a fraction of the mean over all hosts.
        max_distrust_ratio: Distrust-to-trust ratio that a host must also exceed to be blocked.
    """

    damping: float = 0.85
    max_steps: int = 20
    min_distrust: float = 0.1
    max_distrust_ratio: float = 1.0


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    suspect_words: Sequence[str] = SUSPECT_WORDS,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return a ``verdict`` and supporting evidence for each (``page_id``, ``url``, ``html``) row.

    ``rules`` follows ``RULE_SCHEMA`` and may be a full blocklist. A rule matches URLs on its host
    or any subdomain whose path starts with the rule's path. The longest ``rule`` matching a page's
    ``host`` and ``path`` applies, and block rules win ties. If no rule matches, the verdict comes
    from the host's ``trust`` and ``distrust``. A host is a blocked seed if rules block most of its
    pages or its name contains one of the ``suspect_words``. Otherwise it is a trusted seed if rules
    allow most of its pages.

    A URL that is null or lacks ``://`` gets an empty host and path, is excluded from the graph and
    is allowed. Null or empty HTML has no links, and long HTML is not truncated. Duplicate rows each
    get a verdict, and duplicate links count once. The id is only passed through. Rules that contain
    a null or an unknown verdict are ignored, as are other columns. Empty input gives empty output.
    """
    url = coalesce("url", lit(""))
    host = col("host")
    parsed_pages = pages.select(
        "page_id",
        lower_ascii(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)).alias("host"),
        regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
        "html",
    )
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    edges = (
        parsed_pages.filter(host != "")
        .select(host.alias("source"), explode(linked_hosts).alias("target"))
        .withColumn("target", lower_ascii(col("target")))
    )
    with ScratchScope() as scope:
        rule_results = materialize(_apply_url_rules(parsed_pages.drop("html"), rules))
        hosts = rank_hosts(
            edges,
            _compute_seed_scores(rule_results.filter(host != ""), suspect_words),
            propagation,
        )
        return scope.keep(
            join_lookup(rule_results, hosts, ["host"]).select(
                *("page_id", "host", "path", "rule"),
                coalesce("ruling", "verdict", lit(ALLOW)).alias("verdict"),
                coalesce("trust", lit(0.0)).alias("trust"),
                coalesce("distrust", lit(0.0)).alias("distrust"),
            )
        )


def rank_hosts(
    edges: DataFrame,
    seeds: DataFrame,
    propagation: PropagationSettings = PropagationSettings(),
) -> DataFrame:
    """Return ``trust``, ``distrust`` and ``verdict`` for each ``host`` in or reached from seeds.

    ``edges`` holds links from a ``source`` to a ``target`` host, and ``seeds`` holds the initial
    ``trust`` and ``distrust`` weights. Each score sums to 1 over all hosts, unless it has no seeds.
    Mass that reaches a dangling host is redistributed to the seeds.

    Scores are accumulated iteratively: each step propagates only the previous step's delta.
    """
    score_structs = "struct(true AS is_trust, trust AS mass), struct(false AS is_trust, distrust AS mass)"
    join_keys = ["is_trust", "host"]
    with ScratchScope() as scope:
        propagation_edges = materialize(_build_propagation_edges(edges))
        hot_keys = find_hot_keys(propagation_edges, join_keys)
        weights = seeds.selectExpr("host", "double(trust)", "double(distrust)")
        deltas = [
            materialize(weights.selectExpr("host", f"inline(array({score_structs}))"))
        ]
        while len(deltas) <= propagation.max_steps and not deltas[-1].isEmpty():
            contributions = join_lookup(
                propagation_edges,
                deltas[-1].filter("mass > 0"),
                join_keys,
                "inner",
                hot_keys,
            )
            incoming_mass = expr("sum(mass / outlets)") * propagation.damping
            by_receiver = contributions.groupBy(
                "is_trust", col("receiver").alias("host")
            )
            deltas.append(materialize(by_receiver.agg(incoming_mass.alias("mass"))))
        totals = (
            union_all(deltas)
            .groupBy("host")
            .agg(
                expr("coalesce(sum(mass) FILTER (WHERE is_trust), 0) AS trust"),
                expr("coalesce(sum(mass) FILTER (WHERE NOT is_trust), 0) AS distrust"),
            )
        )
        return scope.keep(_classify_hosts(materialize(totals), propagation))


def _apply_url_rules(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Add the longest matching ``rule`` and its ``ruling``. Domains are matched once per host."""
    valid_rules = rules.select("verdict", "host", "path").dropna().filter("host <> ''")
    valid_rules = valid_rules.filter(col("verdict").isin(ALLOW, BLOCK)).distinct()
    (max_depth,) = valid_rules.agg(F.max(size(split("host", r"\.")))).first()
    domain_rules = valid_rules.withColumn("host", lower_ascii(col("host"))).selectExpr(
        "host AS domain",
        "struct(length(host || path) AS length, verdict, host || path AS name, path) AS rule",
    )
    domains = [
        substring_index("host", ".", -depth) for depth in range(1, (max_depth or 1) + 1)
    ]
    hosts = pages.select("host").distinct()
    host_domains = hosts.withColumn("domain", explode(array_distinct(array(*domains))))
    matches = join_lookup(
        materialize(host_domains), materialize(domain_rules), ["domain"], "inner"
    )
    host_rules = materialize(
        matches.groupBy("host").agg(collect_list("rule").alias("rules"))
    )
    # Block rules win ties on length, because "block" sorts after "allow".
    best_match = expr("array_max(filter(rules, rule -> startswith(path, rule.path)))")
    return join_lookup(pages, host_rules, ["host"]).select(
        *pages.columns,
        best_match["name"].alias("rule"),
        best_match["verdict"].alias("ruling"),
    )


def _compute_seed_scores(
    rule_results: DataFrame, suspect_words: Sequence[str]
) -> DataFrame:
    words = lit(list(suspect_words)).cast("array<string>")
    is_suspect = arrays_overlap(split("host", "[^a-z]+"), words)

    def has_majority(verdict: str) -> Column:
        return 2 * count_if(col("ruling") == verdict) > count("*")

    return rule_results.groupBy("host").agg(
        (has_majority(ALLOW) & ~is_suspect).cast("double").alias("trust"),
        (has_majority(BLOCK) | is_suspect).cast("double").alias("distrust"),
    )


def _build_propagation_edges(edges: DataFrame) -> DataFrame:
    """Build a forward trust edge and a reverse distrust edge per distinct link, with out-degree."""
    distinct_edges = (
        edges.select("source", "target").filter("source <> target").distinct()
    )
    propagation_edges = materialize(distinct_edges).selectExpr(
        "stack(2, true, source, target, false, target, source) AS (is_trust, host, receiver)"
    )
    out_degrees = materialize(
        propagation_edges.groupBy("is_trust", "host").agg(count("*").alias("outlets"))
    )
    return join_lookup(propagation_edges, out_degrees, ["is_trust", "host"], "inner")


def _classify_hosts(totals: DataFrame, propagation: PropagationSettings) -> DataFrame:
    n_hosts, total_trust, total_distrust = totals.selectExpr(
        "count(*)", "sum(trust)", "sum(distrust)"
    ).first()
    trust = col("trust") / (total_trust or 1)
    distrust = col("distrust") / (total_distrust or 1)
    meets_min_distrust = distrust * n_hosts >= propagation.min_distrust
    exceeds_max_ratio = distrust > trust * propagation.max_distrust_ratio
    verdict = when(meets_min_distrust & exceeds_max_ratio, BLOCK).otherwise(ALLOW)
    return totals.withColumns(
        {"trust": trust, "distrust": distrust, "verdict": verdict}
    )
