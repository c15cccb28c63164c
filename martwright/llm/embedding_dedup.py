"""Group near-duplicate embeddings by cosine similarity, using a product-quantized (IVF-PQ) index.

Each vector is a member of its nearest inverted list and probes every list whose boundary is nearby:
few in sparse regions, and as many as needed in a dense cluster of near-duplicates. Within a list,
lookup tables give the distance from a query to each member's PQ codes. A member is a candidate if
that distance is within the search radius plus its own quantization error, so by the triangle
inequality quantization loses no edges. Candidates are verified by exact cosine similarity. An edge
is missed only if neither vector probes the other's list.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, explode, expr, size, when

from martwright.llm.batches import Batches, compute_group_offsets
from martwright.llm.components import UnionFind, connected_components
from martwright.llm.documents import DIGEST_COLUMNS, compute_digest
from martwright.llm.quantization import Quantizer
from martwright.llm.sampling import bounded_sample
from martwright.operators.skew import join_lookup
from martwright.sources.literals import create_empty_df
from martwright.sources.scratch import ScratchScope, materialize

_MATCH_SCHEMA = "node bigint, parent bigint, links bigint"
_PAIRS_PER_BATCH = 1_000_000
_VECTORS_PER_BATCH = 1_024
_CALIBRATION_PAIRS = 16_384
_QUERIES_PER_MEMBER = 8
# Tolerance for float32 rounding error in the squared distance between unit vectors.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class IndexSettings:
    """Tuning parameters for the index.

    Attributes:
        recall: Target recall for worst-case pairs: those exactly at the similarity threshold whose
            vectors are in different lists. Probing is calibrated to this target on held-out
            vectors. A value of 1 guarantees that no edge is missed.
        subspaces: Number of one-byte PQ codes per vector.
        sample_rows: Maximum number of distinct vectors used to fit the centroids and codebooks.
            All vectors are indexed. The number of lists is the square root of the vector count,
            capped at an eighth of this value, so increase it above roughly ten million vectors.
        tile_bytes: Approximate limit on vector data per tile. Large lists are split into tiles.
    """

    recall: float = 0.995
    subspaces: int = 16
    sample_rows: int = 32_768
    tile_bytes: int = 64 << 20


def group_similar_embeddings(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    Two vectors are linked if their double-precision cosine similarity is at least ``min_cosine``.
    Each connected component is identified by its smallest id, and the vector with that id is kept.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. A row with a null id has no links or component
    and is kept. Duplicate rows are linked like any other identical vectors. Different vectors with
    the same id share a component. Other columns are ignored, and empty input returns no rows.

    Identical vectors are deduplicated before the search, and each tile outputs only counts and a
    spanning forest, so no stage emits all the pairs within a group.
    """
    is_valid = expr("""vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
        AND forall(embedding, x -> abs(x) < double('inf'))""")
    cleaned = vectors.select(col("vec_id").cast("bigint"), "embedding").withColumn(
        "embedding", when(is_valid, col("embedding"))
    )
    with ScratchScope() as scope:
        unique_vectors = materialize(
            cleaned.dropna()
            .groupBy("embedding")
            .agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
            .select("*", *compute_digest("embedding"))
        )
        matches = materialize(
            _search_similar_vectors(
                unique_vectors.drop(*DIGEST_COLUMNS), min_cosine, settings
            )
        )
        results = (
            unique_vectors.join(
                matches.groupBy("node").agg(F.sum("links").alias("links")),
                "node",
                "left",
            )
            .join(connected_components(matches), "node", "left")
            .selectExpr(
                *DIGEST_COLUMNS,
                "coalesce(links, 0) + copies - 1 AS n_links",
                "coalesce(component_id, node) AS component_id",
            )
        )
        return scope.keep(
            join_lookup(
                cleaned.select("vec_id", *compute_digest("embedding")),
                results,
                DIGEST_COLUMNS,
            ).selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(component_id, vec_id) AS component_id",
                "component_id IS NULL OR component_id = vec_id AS kept",
            )
        )


def _search_similar_vectors(
    unique_vectors: DataFrame, min_cosine: float, settings: IndexSettings
) -> DataFrame:
    """Return each matched vector's ``links`` count and union-find ``parent``, per tile."""
    num_vectors = unique_vectors.count()
    if not num_vectors:
        return create_empty_df(unique_vectors.sparkSession, _MATCH_SCHEMA)
    quantizer, margin = _fit_quantizer(
        unique_vectors, num_vectors, min_cosine, settings
    )
    index_schema = "home int, lists array<int>, codes array<tinyint>, error float"
    indexed = materialize(
        unique_vectors.mapInArrow(
            partial(_encode_embeddings, quantizer, margin),
            f"{unique_vectors.schema.toDDL()}, {index_schema}",
        )
    )
    num_lists, dimensions = quantizer.centroids.shape
    max_members = settings.tile_bytes // ((_QUERIES_PER_MEMBER + 1) * dimensions * 4)
    members_per_tile = max(1, min(2 * math.ceil(num_vectors / num_lists), max_members))

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        return _find_edges_in_tile(tile, quantizer, min_cosine)

    return (
        _assign_tiles(indexed, members_per_tile, members_per_tile * _QUERIES_PER_MEMBER)
        .groupBy("list", "tile", size("embedding"))
        .applyInArrow(find_tile_edges, _MATCH_SCHEMA)
    )


def _fit_quantizer(
    unique_vectors: DataFrame,
    num_vectors: int,
    min_cosine: float,
    settings: IndexSettings,
) -> tuple[Quantizer, float]:
    """Fit the quantizer and calibrate the probe margin on a held-out eighth of the sample."""
    sample_df = bounded_sample(
        unique_vectors.select("embedding"), "embedding", settings.sample_rows
    )
    sample = sample_df.toArrow()["embedding"]
    dimensions = pc.list_value_length(sample)
    same_dim_sample = sample.filter(
        pc.equal(dimensions, pc.mode(dimensions)[0]["mode"])
    )
    holdout, train = np.split(
        _normalize_embeddings(same_dim_sample), [len(same_dim_sample) // 8]
    )
    num_lists = max(1, min(math.isqrt(num_vectors), settings.sample_rows // 8))
    quantizer = Quantizer.fit(train, num_lists, settings.subspaces)
    margins = quantizer.margins_needed(
        *_generate_calibration_pairs(holdout, min_cosine)
    )
    # If a boundary separates a linked pair, one of the vectors is within half the search radius of
    # it. Include this upper bound as an extra sample so it applies when calibration data is scarce.
    max_margin = math.sqrt(2 - 2 * min_cosine + _ROUNDING_MARGIN) / 2
    return quantizer, float(
        np.quantile([*margins, max_margin], settings.recall, method="higher")
    )


def _generate_calibration_pairs(
    vectors: np.ndarray, cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with synthetic neighbors at exactly the given cosine similarity.

    Neighbors are offset along directions in which the input vectors vary.
    """
    sample_shape = (3, min(_CALIBRATION_PAIRS, 4 * len(vectors)))
    anchors, left, right = np.random.default_rng(0).choice(vectors, sample_shape)
    orthogonal = left - right - np.vecdot(left - right, anchors)[:, None] * anchors
    norms = np.linalg.norm(orthogonal, axis=1)
    anchors = anchors[norms > 0]
    orthogonal = orthogonal[norms > 0] / norms[norms > 0, None]
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * orthogonal


def _encode_embeddings(
    quantizer: Quantizer, margin: float, batches: Batches
) -> Batches:
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique():
            same_dim_table = pa.Table.from_batches(
                [batch.filter(pc.equal(dimensions, dimension))]
            )
            for chunk in same_dim_table.to_batches(_VECTORS_PER_BATCH):
                vectors = _normalize_embeddings(chunk["embedding"])
                assigned_lists, probe_mask = quantizer.probed_lists(vectors, margin)
                codes, errors = quantizer.encode(vectors, assigned_lists)
                chunk = chunk.append_column(
                    "home", pa.array(assigned_lists, pa.int32())
                )
                chunk = chunk.append_column(
                    "lists", _get_nonzero_column_indices(probe_mask)
                )
                chunk = chunk.append_column(
                    "codes", _to_list_array(codes.view(np.int8))
                )
                yield chunk.append_column("error", pa.array(errors, pa.float32()))


def _assign_tiles(
    indexed: DataFrame, members_per_tile: int, queries_per_tile: int
) -> DataFrame:
    """Partition each list into a grid so that every (member, query) pair lands in exactly one tile.

    Each member is replicated across one grid row, and each query across one grid column.
    """
    probes = indexed.withColumn("list", explode("lists"))
    grid_sizes = probes.groupBy("list").agg(
        ceil(expr("count_if(list = home)") / members_per_tile).alias("height"),
        ceil(count("*") / queries_per_tile).alias("width"),
    )
    # Safe to broadcast: there is one row per list, and the sample size bounds the number of lists.
    assignments = probes.join(
        broadcast(materialize(grid_sizes.filter("height > 0"))), "list"
    ).selectExpr(
        "*",
        "pmod(xxhash64(embedding), height) AS grid_row",
        "pmod(xxhash64(embedding), width) AS grid_column",
    )
    row_tiles = "sequence(grid_row * width, (grid_row + 1) * width - 1)"
    column_tiles = "sequence(grid_column, height * width - 1, width)"
    tiles = expr(
        f"if(list = home, array_union({row_tiles}, {column_tiles}), {column_tiles})"
    )
    return (
        assignments.withColumn("tile", explode(tiles))
        .withColumn("is_member", expr("list = home AND tile DIV width = grid_row"))
        .selectExpr(
            *("list", "tile", "node", "copies", "embedding", "home", "is_member"),
            "tile % width = grid_column AS is_query",
            *(
                f"if(is_member, {name}, NULL) AS {name}"
                for name in ("lists", "codes", "error")
            ),
        )
    )


def _find_edges_in_tile(
    tile: pa.Table, quantizer: Quantizer, min_cosine: float
) -> pa.Table:
    nodes, copies, assigned_lists = (
        tile[name].to_numpy() for name in ("node", "copies", "home")
    )
    members, all_queries = (
        np.flatnonzero(tile[name]) for name in ("is_member", "is_query")
    )
    member_rows = tile.drop_columns("embedding").take(members)
    vectors = _normalize_embeddings(tile["embedding"])
    codes = pc.list_flatten(member_rows["codes"]).to_numpy().view(np.uint8)
    list_id = tile["list"][0].as_py()
    codes = codes.reshape(-1, len(quantizer.codebooks))
    errors = member_rows["error"].to_numpy()[:, None]
    max_sq_distances = (math.sqrt(2 - 2 * min_cosine) + errors) ** 2 + _ROUNDING_MARGIN
    union_find = UnionFind(len(tile))
    link_counts = np.zeros(len(tile), np.int64)
    batch_size = max(
        1, min(_VECTORS_PER_BATCH, _PAIRS_PER_BATCH // max(1, len(members)))
    )
    for queries in np.split(
        all_queries, range(batch_size, len(all_queries), batch_size)
    ):
        is_candidate = (
            quantizer.asymmetric_distances(codes, list_id, vectors[queries])
            <= max_sq_distances
        )
        is_candidate &= nodes[members, None] != nodes[queries]
        # Vectors that probe each other's lists are compared in two tiles; count the pair only once.
        is_candidate &= ~_holds(member_rows["lists"], assigned_lists[queries]) | (
            nodes[members, None] < nodes[queries]
        )
        row_mask = is_candidate.any(axis=1)
        column_mask = is_candidate.any(axis=0)
        left = members[row_mask]
        right = queries[column_mask]
        adjacency = is_candidate[row_mask][:, column_mask] & (
            vectors[left] @ vectors[right].T >= min_cosine
        )
        link_counts[left] += adjacency @ copies[right]
        link_counts[right] += copies[left] @ adjacency
        left_idx, right_idx = np.nonzero(adjacency)
        union_find.unite(left[left_idx], right[right_idx])
    matches = pa.table(
        {"node": nodes, "parent": nodes[union_find.roots], "links": link_counts}
    )
    return matches.filter(link_counts > 0)


def _holds(lists: pa.ChunkedArray, targets: np.ndarray) -> np.ndarray:
    """Return a boolean matrix where entry (i, j) is true if ``lists[i]`` contains ``targets[j]``."""
    parent_indices = pc.list_parent_indices(lists).to_numpy()
    values = pc.list_flatten(lists).to_numpy()
    unique_targets, inverse_indices = np.unique(targets, return_inverse=True)
    membership = np.zeros((len(lists), len(unique_targets)), bool)
    is_target = np.isin(values, unique_targets)
    membership[
        parent_indices[is_target], np.searchsorted(unique_targets, values[is_target])
    ] = True
    return membership[:, inverse_indices]


def _get_nonzero_column_indices(matrix: np.ndarray) -> pa.ListArray:
    rows, columns = np.nonzero(matrix)
    return pa.ListArray.from_arrays(
        compute_group_offsets(rows, len(matrix)), columns.astype(np.int32)
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _normalize_embeddings(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = (
        pc.list_flatten(embeddings)
        .to_numpy()
        .reshape(len(embeddings), -1)
        .astype(np.float64)
    )
    # Rescale first to avoid overflow or underflow when squaring.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors
