"""Connected components over a distributed edge list."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from martwright.llm.batches import Batches, rebatch_by_key
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import RollingCheckpoint

EDGE_SCHEMA = "node bigint, parent bigint"
_EDGES_PER_BATCH = 1_000_000


class UnionFind:
    """Disjoint sets over a task's rows, so that it emits one edge per row rather than per pair."""

    def __init__(self, num_rows: int) -> None:
        self.roots = np.arange(num_rows)

    def unite(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets containing each pair of rows. A set's root is its lowest row index."""
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents

    def links(self, ids: np.ndarray) -> pa.RecordBatch:
        """Return an edge from each non-root row's ID to its root's ID, in ``EDGE_SCHEMA``."""
        parents = ids[self.roots]
        return pa.record_batch({"node": ids, "parent": parents}).filter(ids != parents)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Find the smallest ID reachable from each node over undirected (``node``, ``parent``) edges.

    Return one row of ``node`` and ``component_id`` for every node connected to a smaller one.
    Duplicate edges, self-loops and edges with a null endpoint do not affect the result.

    Two steps alternate until every component is a star. First, each task contracts its local edges,
    leaving each node with at most one parent per task. Then pointer jumping redirects each edge to
    the node's grandparent, which halves long chains. Edges are partitioned by child node, so even a
    component containing a third of all nodes is distributed across all tasks.
    """
    edge_checkpoint = RollingCheckpoint()
    unconverged_checkpoint = RollingCheckpoint()
    edges_df = edges_df.select(col("node").cast("bigint"), col("parent").cast("bigint"))
    edges_df = edges_df.filter("node <> parent").mapInArrow(
        _contract_edges, EDGE_SCHEMA
    )
    while True:
        # Deduplicate because many tasks emit the same edge for a node in a dense component.
        partitioned_df = (
            edges_df.distinct().repartition("node").sortWithinPartitions("node")
        )
        edges_df = edge_checkpoint.store(
            partitioned_df.mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        unconverged_df = unconverged_checkpoint.store(_find_unconverged_nodes(edges_df))
        if unconverged_df.isEmpty():
            return edges_df.toDF("node", "component_id")
        edges_df = join_lookup(
            edges_df, unconverged_df.toDF("parent", "above"), ["parent"]
        ).select("node", coalesce("above", "parent").alias("parent"))


def _contract_edges(batches: Batches) -> Batches:
    for edges in rebatch_by_key(batches, "node", _EDGES_PER_BATCH):
        endpoints = np.stack([edges["node"].to_numpy(), edges["parent"].to_numpy()])
        ids, node_indices = np.unique(endpoints, return_inverse=True)
        union_find = UnionFind(len(ids))
        union_find.unite(*node_indices.reshape(2, -1))
        yield union_find.links(ids)


def _find_unconverged_nodes(edges_df: DataFrame) -> DataFrame:
    """Return nodes that are neither the root nor a leaf of a star, with their smallest parent."""
    parents_df = edges_df.select(col("parent").alias("node"))
    return (
        edges_df.unionByName(parents_df, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("parent").alias("parent"), count("*").alias("degree"))
        .filter("parent IS NOT NULL AND degree > 1")
        .drop("degree")
    )
