"""Test connected components against a set-merging reference implementation."""

import random
from itertools import pairwise

from martwright.llm.components import EDGE_SCHEMA, connected_components
from tests.building import FORCE_SHUFFLE_SETTINGS
from tests.comparing import assert_same_rows, rows
from tests.llm.building import reference_connected_components


def test_handles_chains_hubs_and_degenerate_edges_across_partitions(frame, configure):
    configure({**FORCE_SHUFFLE_SETTINGS, "spark.martwright.hotKeyRows": "100"})
    rng = random.Random(1)
    edges = [
        *pairwise(rng.sample(range(300), 300)),
        *pairwise(range(300, 400)),
        *((999, spoke) for spoke in range(400, 700)),
        *((rng.randrange(700, 900), rng.randrange(700, 900)) for _ in range(120)),
        (-(2**63), 2**63 - 1),
    ]
    rng.shuffle(edges)
    edges_df = frame(
        EDGE_SCHEMA, [*edges, *edges[:9], (5, None), (None, None), (950, 950)]
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(
        connected_components(edges_df.repartition(8)),
        [
            (node, component_id)
            for node, component_id in expected.items()
            if component_id != node
        ],
    )


def test_empty_edge_list_returns_no_rows(frame):
    assert rows(connected_components(frame(EDGE_SCHEMA, []))) == []
