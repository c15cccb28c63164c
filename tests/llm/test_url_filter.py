"""Test URL rules against hand-written cases and propagated scores against an exact linear solve."""

import random

import numpy as np
import pytest

from martwright.llm.queries import URL_RULES
from martwright.llm.url_filter import (
    ALLOW,
    BLOCK,
    RULE_SCHEMA,
    PropagationSettings,
    classify_urls,
    rank_hosts,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.building import CORPUS_SCHEMAS, with_clashing_columns

PAGES_SCHEMA = CORPUS_SCHEMAS["pages"]
EDGES = "source string, target string"
SEEDS = "host string, trust double, distrust double"


def test_longest_matching_rule_takes_precedence(frame):
    cases = {
        "http://A.Example.COM/en/x?q=/": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            BLOCK,
        ),
        "x://m.www.example.com/en/#a": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", ALLOW),
        "http://b.example.com/EN/": ("b.example.com", "/EN/", "com/", ALLOW),
        "x://net/fr/a\nb://com/": ("net", "/fr/a\nb://com/", "net/fr/", BLOCK),
        "http://c.net/es": ("c.net", "/es", None, ALLOW),
        "http://d.com?/": ("d.com", "", None, ALLOW),
        "http://É.net:80/es/": ("É.net:80", "/es/", None, ALLOW),
        "example.com/en/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    long_html = "<a " * 50_000
    pages_df = frame(
        PAGES_SCHEMA,
        [(None, url, html) for url in cases for html in (None, None, long_html)],
    )
    verdicts_df = classify_urls(
        with_clashing_columns(pages_df), frame(RULE_SCHEMA, URL_RULES)
    )
    assert_same_rows(
        verdicts_df.select("host", "path", "rule", "verdict"), list(cases.values()) * 3
    )


def test_unmatched_hosts_are_classified_by_link_graph(frame, at_any_scale):
    html_by_host = {
        "good.test": '<a href="https://Cited.test/a">, <a class=x href=//vouched.test>',
        "cited.test": '<a href="/local"> <a data-href="http://bad.test"> <img src="//bad.test">',
        "vouched.test": "<A\nHREF = 'http://shill.test?x'>",
        "feeder.test": '<a href="http://bad.test/">',
        "shill.test": '<a href="http://feeder.test#top">',
        "bad.test": '<a href="http://victim.test/">',
        "victim.test": "",
        "best-casino.test": None,
        "casinos-history.test": None,
    }
    pages_df = frame(
        PAGES_SCHEMA,
        [(1, f"http://{host}/", html) for host, html in html_by_host.items()],
    )
    rules_df = frame(RULE_SCHEMA, [(ALLOW, "good.test", "/"), (BLOCK, "bad.test", "/")])
    verdicts_df = classify_urls(pages_df, rules_df)
    blocked_hosts = {
        host
        for host, verdict in rows(verdicts_df.select("host", "verdict"))
        if verdict == BLOCK
    }
    assert blocked_hosts == {
        "bad.test",
        "feeder.test",
        "shill.test",
        "best-casino.test",
    }


def reference_page_rank(adjacency, seeds, damping):
    """Compute exact personalized PageRank scores, using ``seeds`` as the restart weights."""
    restart = seeds / seeds.sum()
    out_degrees = adjacency.sum(axis=1, keepdims=True)
    transition = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), restart
    )
    return np.linalg.solve(
        np.eye(len(seeds)) - damping * transition.T, (1 - damping) * restart
    )


def test_scores_match_forward_and_reverse_personalized_page_rank(frame):
    rng = random.Random(1)
    edges = [(rng.randrange(25), rng.choice([0, rng.randrange(30)])) for _ in range(90)]
    adjacency = np.zeros((30, 30))
    for source, target in edges:
        adjacency[source, target] = source != target
    trust, distrust = (
        np.array([rng.choice([0, 0, 0, 1, 2.0]) for _ in range(30)]) for _ in "td"
    )
    ranked_df = rank_hosts(
        frame(EDGES, [*((str(src), str(dst)) for src, dst in edges), ("1", None)]),
        frame(SEEDS, zip(map(str, range(30)), trust, distrust, strict=True)),
        PropagationSettings(damping=0.3, max_steps=8),
    )
    actual = np.array(
        sorted((int(host), *scores) for host, *scores, _ in rows(ranked_df))
    )
    assert actual[:, 1] == pytest.approx(
        reference_page_rank(adjacency, trust, 0.3), abs=2e-5
    )
    assert actual[:, 2] == pytest.approx(
        reference_page_rank(adjacency.T, distrust, 0.3), abs=2e-5
    )


def test_ties_resolve_to_block_and_invalid_rules_are_ignored(frame):
    tied_rules = [(ALLOW, "a.org", "/"), (BLOCK, "ORG", "/xy"), (BLOCK, "ORG", "/xy")]
    invalid_rules = [
        ("maybe", "b.org", "/"),
        (BLOCK, None, "/"),
        (BLOCK, "b.org", None),
        (BLOCK, "", ""),
    ]
    pages_df = frame(
        PAGES_SCHEMA,
        [(1, "http://a.org/xyz", ""), (2, "http://b.org/", ""), (3, None, "")],
    )
    verdicts_df = classify_urls(
        pages_df, frame(RULE_SCHEMA, tied_rules + invalid_rules)
    ).select("page_id", "rule", "verdict")
    assert_same_rows(
        verdicts_df, [(1, "org/xy", BLOCK), (2, None, ALLOW), (3, None, ALLOW)]
    )
