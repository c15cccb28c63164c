"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Candidate generation uses the pigeonring principle (Qin and Xiao, 2018). Split the 64 bits into a
ring of m segments. If two fingerprints differ in at most t bits, there is a start segment from
which every chain of l consecutive segments differs in at most l * t / m bits. The chain's prefix
serves as the blocking key, and its remaining segments prune candidates before the full comparison.
No pair within the distance threshold is missed.
"""

import operator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, combinations, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, coalesce, col, count, expr, pmod, xxhash64

from martwright.llm.batches import Batches, rebatch_by_key
from martwright.llm.components import EDGE_SCHEMA, UnionFind, connected_components
from martwright.llm.documents import (
    DOC_KEY,
    DOC_KEY_TYPE,
    join_document_column,
    select_keyed_texts,
    get_unique_column_name,
)
from martwright.operators.skew import join_lookup
from martwright.sources.scratch import ScratchScope, materialize

FINGERPRINT_BITS = 64
SHINGLE_SEED = 42
_ROWS_PER_BATCH = 100_000
_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1)


@dataclass(frozen=True)
class Pigeonring:
    """Segment layout and indexing settings for a pigeonring search.

    Attributes:
        max_distance: Maximum Hamming distance at which fingerprints match. The ring has
            ``max_distance + 1`` segments, so a chain of l segments may differ in l - 1 bits.
        indexed_segments: Number of chain segments in the blocking key. Affects performance only.
            At distance 4, values 1 to 5 give 5, 10, 25, 70 and 210 keys per fingerprint, of about
            13, 19, 26, 32 and 38 bits. A value of 3 scales to about ten billion documents.
        block_rows: Buckets with more fingerprints are split into blocks of this size, and each
            pair of blocks is compared in a separate tile.
    """

    max_distance: int = 4
    indexed_segments: int = 3
    block_rows: int = 512

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits"
            )

    def chain_masks(self) -> np.ndarray:
        """Return the bitmask of every chain, indexed by ``[start segment, length - 1]``."""
        chains = [accumulate(map(sum, chain), operator.or_) for chain in self._chains()]
        return np.array([list(chain) for chain in chains], np.uint64)

    def key_masks(self) -> list[tuple[int, int]]:
        """Return the (start segment, mask) pairs that define the blocking keys.

        A chain within its distance thresholds matches under at least one mask. Its first segment
        must match exactly. Each further segment allows one more differing bit, and so one more
        mismatched half-segment. Each mask excludes one possible combination of half-segments.
        """
        keys = []
        for start, chain in enumerate(self._chains()):
            half_masks = [
                mask for segment in chain[: self.indexed_segments] for mask in segment
            ]
            for excluded in combinations(
                range(len(half_masks)), len(half_masks) // 2 - 1
            ):
                if all(half_idx // 2 > rank for rank, half_idx in enumerate(excluded)):
                    keys.append(
                        (
                            start,
                            sum(half_masks)
                            - sum(half_masks[half_idx] for half_idx in excluded),
                        )
                    )
        return keys

    def _chains(self) -> list[list[tuple[int, int]]]:
        """Return every rotation of the ring, with each segment as a pair of half-segment masks."""
        num_halves = 2 * (self.max_distance + 1)
        boundaries = (
            FINGERPRINT_BITS * half_idx // num_halves
            for half_idx in range(num_halves + 1)
        )
        half_masks = [(1 << end) - (1 << begin) for begin, end in pairwise(boundaries)]
        ring = list(zip(half_masks[::2], half_masks[1::2], strict=True))
        return [ring[start:] + ring[:start] for start in range(len(ring))]


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, ring: Pigeonring = Pigeonring()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``doc_key`` for each input row.

    ``component_id`` is the smallest ``doc_id`` in the connected component. Words are split on ASCII
    whitespace, and only A-Z are lowercased. A text shorter than a shingle forms a single shingle.
    Null, empty or blank texts get fingerprint 0 and are matched as usual; long texts are not
    truncated. A bit set in exactly half of the shingles is 0. Rows with the same id count as one
    document. A row with a null id adds no edges and inherits the component of an identical
    fingerprint, or null if none exists. Other columns are ignored, and empty input returns no rows.

    Fingerprints are deduplicated first, so exact duplicates add no search cost.
    """
    with ScratchScope() as scope:
        fingerprints = materialize(
            select_keyed_texts(docs).mapInArrow(
                partial(_compute_fingerprints, shingle_words),
                f"{DOC_KEY} {DOC_KEY_TYPE}, fingerprint bigint",
            )
        )
        distinct_fingerprints = materialize(
            fingerprints.groupBy("fingerprint")
            .agg(F.min(f"{DOC_KEY}.doc_id").alias("node"))
            .dropna()
        )
        components = connected_components(
            materialize(_build_similarity_edges(distinct_fingerprints, ring))
        )
        labels = distinct_fingerprints.join(components, "node", "left").select(
            "fingerprint", coalesce("component_id", "node").alias("component_id")
        )
        labeled_docs = join_lookup(fingerprints, labels, ["fingerprint"])
        return scope.keep(
            labeled_docs.select(
                f"{DOC_KEY}.doc_id", "fingerprint", "component_id", DOC_KEY
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, ring: Pigeonring = Pigeonring()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Duplicate rows are reduced to one. A row with a null id is kept unless it belongs to a group.
    """
    with ScratchScope() as scope:
        groups = group_near_duplicates(docs, shingle_words, ring)
        canonical_counts = scope.keep(
            groups.filter("doc_id <=> component_id").groupBy(DOC_KEY).count()
        )
    count_col = get_unique_column_name(docs, "rows")
    docs_with_counts = join_document_column(docs, canonical_counts, count_col)
    deduplicated = docs_with_counts.filter(col(count_col) > 1).dropDuplicates(
        ["doc_id", "text"]
    )
    return (
        docs_with_counts.filter(col(count_col) == 1).union(deduplicated).drop(count_col)
    )


def _compute_fingerprints(shingle_words: int, batches: Batches) -> Batches:
    for batch in batches:
        texts = batch["text"].cast(pa.large_binary())
        fingerprints = b"".join(
            _compute_simhash(text.as_py(), shingle_words) for text in texts
        )
        yield pa.record_batch(
            {DOC_KEY: batch[DOC_KEY], "fingerprint": np.frombuffer(fingerprints, "i8")}
        )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shifted_words = (words[offset:] for offset in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), np.uint64
    )
    # Count byte values first to avoid unpacking 64 bits for every shingle.
    byte_bins = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 8 * 256, 256)
    bit_counts = (
        np.bincount(byte_bins.ravel(), minlength=8 * 256).reshape(8, 256)
        @ _BYTE_TO_BITS
    )
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_similarity_edges(
    distinct_fingerprints: DataFrame, ring: Pigeonring
) -> DataFrame:
    """Build edges that give the same connected components as all pairs within the threshold."""
    key_structs_sql = ", ".join(
        f"struct({start} AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in ring.key_masks()
    )
    entries = distinct_fingerprints.selectExpr(
        "*", f"inline(array({key_structs_sql}))"
    ).selectExpr(
        "xxhash64(start, mask, fingerprint & mask) AS bucket",
        "start",
        "fingerprint",
        "node",
    )
    num_blocks = ceil(count("*") / ring.block_rows).alias("blocks")
    skewed_buckets = materialize(
        entries.groupBy("bucket").agg(num_blocks).filter("blocks > 1")
    )
    tiled = (
        join_lookup(entries, skewed_buckets, ["bucket"])
        .fillna({"blocks": 1})
        .withColumn("own", pmod(xxhash64("fingerprint"), "blocks"))
        .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
        .withColumn(
            "tile", expr("xxhash64(bucket, least(own, other), greatest(own, other))")
        )
        .select("tile", "start", "fingerprint", "node")
    )
    by_tile = tiled.repartition("tile").sortWithinPartitions("tile")
    return by_tile.mapInArrow(partial(_find_edges_in_tiles, ring), EDGE_SCHEMA)


def _find_edges_in_tiles(ring: Pigeonring, batches: Batches) -> Batches:
    """Compare all pairs within each tile by increasing row offset, vectorized across tiles."""
    chain_masks = ring.chain_masks()
    for batch in rebatch_by_key(batches, "tile", _ROWS_PER_BATCH):
        tiles, starts, fingerprints, nodes = (
            column.to_numpy() for column in batch.columns
        )
        tile_ends = np.searchsorted(tiles, tiles, side="right")
        union_find = UnionFind(len(tiles))
        rows = np.arange(len(tiles))
        offset = 1
        while len(rows := rows[rows + offset < tile_ends[rows]]):
            candidates = rows
            diff_bits = (fingerprints[rows] ^ fingerprints[rows + offset]).view(
                np.uint64
            )
            # The longest chain is the whole ring, so the last check is the full Hamming distance.
            for threshold in range(ring.max_distance + 1):
                within_threshold = (
                    np.bitwise_count(
                        diff_bits & chain_masks[starts[candidates], threshold]
                    )
                    <= threshold
                )
                candidates = candidates[within_threshold]
                diff_bits = diff_bits[within_threshold]
            union_find.unite(candidates, candidates + offset)
            offset += 1
        yield union_find.links(nodes)
