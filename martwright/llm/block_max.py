"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Rows are grouped into blocks, and each term stores its maximum weight per block (Ding and Suel,
2011). These give an upper bound on the score of any row in a block. Blocks are scanned in
descending order of that bound, and those that cannot improve the current top k are pruned.
"""

from collections.abc import Sequence

import numpy as np

from martwright.llm.batches import compute_group_offsets, expand_ranges

# Distinct term IDs and their weights.
SparseVector = tuple[np.ndarray, np.ndarray]


class BlockMaxIndex:
    """An index of non-negative vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(
        self, vectors: Sequence[SparseVector], term_count: int, block_rows: int = 64
    ) -> None:
        rows = np.repeat(np.arange(len(vectors)), [len(terms) for terms, _ in vectors])
        terms = np.concatenate(
            [np.empty(0, np.int64), *(terms for terms, _ in vectors)]
        )
        weights = np.concatenate([np.empty(0), *(weights for _, weights in vectors)])
        order = np.lexsort((rows, terms))
        blocks, self._slots = np.divmod(rows[order], block_rows)
        self._weights = weights[order]
        self._block_rows = block_rows
        # An entry is the segment of a term's posting list that falls within one block.
        starts = np.flatnonzero(
            np.diff(terms[order], prepend=-1) | np.diff(blocks, prepend=-1)
        )
        self._entry_offsets = np.append(starts, len(order))
        self._entry_blocks = blocks[starts]
        self._entry_maxima = np.maximum.reduceat(self._weights, starts)
        self._term_offsets = compute_group_offsets(terms[order][starts], term_count)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the rows and scores of up to ``k`` largest positive dot products, best first.

        Ties are broken by block scan order, which is deterministic for a given query and index.
        """
        term_indices, entries = expand_ranges(
            self._term_offsets[terms], self._term_offsets[terms + 1]
        )
        blocks = self._entry_blocks[entries]
        query_weights = weights[term_indices]
        upper_bounds = np.bincount(blocks, query_weights * self._entry_maxima[entries])
        pending = np.argsort(-upper_bounds, kind="stable")
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        threshold = 0.0
        batch_size = 4
        while len(pending := pending[upper_bounds[pending] > threshold]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            positions = np.full(len(upper_bounds), -1)
            positions[batch] = np.arange(len(batch))
            selected = np.flatnonzero(positions[blocks] >= 0)
            batch_scores = self._scores(
                entries[selected], query_weights[selected], positions[blocks[selected]]
            )
            position, slot = np.divmod(
                candidates := np.flatnonzero(batch_scores > threshold), self._block_rows
            )
            rows = np.append(rows, batch[position] * self._block_rows + slot)
            scores = np.append(scores, batch_scores[candidates])
            top_k = np.argsort(-scores, kind="stable")[:k]
            rows, scores = rows[top_k], scores[top_k]
            threshold = scores[-1] if len(scores) == k else 0.0
        return rows, scores

    def _scores(
        self, entries: np.ndarray, query_weights: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the dot products for all rows in a batch of blocks, ordered by block position."""
        entry_indices, postings = expand_ranges(
            self._entry_offsets[entries], self._entry_offsets[entries + 1]
        )
        score_indices = (
            positions[entry_indices] * self._block_rows + self._slots[postings]
        )
        return np.bincount(
            score_indices, query_weights[entry_indices] * self._weights[postings]
        )
