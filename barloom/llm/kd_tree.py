"""A KD-tree for batched maximum inner product search (MIPS) over one shard of integer vectors."""

from __future__ import annotations

import numpy as np

from barloom.llm.arrays import changes

NO_SCORE = np.iinfo(np.int64).min
# Scores that overflow int64 are clamped to plus or minus this value.
OVERFLOW = np.iinfo(np.int64).max
# float64 represents every integer below this limit, so products and sums that stay below it are exact.
_EXACT_DOUBLE_LIMIT = 2.0**52


class KdTree:
    """A balanced KD-tree in heap layout: node n has children 2n + 1 and 2n + 2, and the leaves hold the rows.

    Each node splits its rows at the median of their widest dimension and stores their tight bounding box.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int) -> None:
        self.ids, self.vectors = ids, vectors
        self.first_leaf = (1 << ((len(ids) - 1) // max(leaf_rows, 2)).bit_length()) - 1
        self.rows = [np.arange(len(ids))]
        self.low, self.high = np.empty((2, 2 * self.first_leaf + 1, vectors.shape[1]))
        for node, rows in enumerate(self.rows):
            points = vectors[rows]
            self.low[node], self.high[node] = points.min(axis=0), points.max(axis=0)
            if node < self.first_leaf:
                middle = len(rows) // 2
                order = np.argpartition(
                    points[:, np.argmax(self.high[node] - self.low[node])], middle
                )
                self.rows += [rows[order[:middle]], rows[order[middle:]]]

    def _bounds(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score in its node's bounding box, padded to cover rounding error."""
        max_products = np.maximum(queries * self.low[nodes], queries * self.high[nodes])
        return np.maximum(
            max_products.sum(axis=1) + 1e-9 * np.abs(max_products).sum(axis=1),
            -OVERFLOW,
        )

    def search(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        thresholds: np.ndarray,
        skip_own: bool,
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and scores of the top ``k`` rows per query, and the total number of leaves scanned.

        Rows scoring below a query's threshold are skipped, and unfilled slots hold ``NO_SCORE``. The search is
        best-first: at each step, every query pops the node with the highest upper bound from its own frontier. A query
        stops when that bound falls below its threshold, which rises with its k-th best score.
        """
        max_abs_score = (
            np.abs(queries.astype(float)) @ np.maximum(-self.low[0], self.high[0])
        ).max(initial=0)
        dtype = (
            np.float64
            if max_abs_score < _EXACT_DOUBLE_LIMIT
            else np.int64 if max_abs_score < OVERFLOW / 2 else object
        )
        vectors = self.vectors.astype(dtype)
        exact_queries = queries.astype(dtype)
        queries = queries.astype(float)
        leaves = [vectors[rows].T for rows in self.rows[self.first_leaf :]]
        ids_by_leaf = np.zeros(
            (len(leaves), max(leaf.shape[1] for leaf in leaves)), np.int64
        )
        for leaf, rows in enumerate(self.rows[self.first_leaf :]):
            ids_by_leaf[leaf, : len(rows)] = self.ids[rows]

        top_ids = np.zeros((len(queries), k), np.int64)
        top_scores = np.full((len(queries), k), NO_SCORE)
        thresholds = np.maximum(thresholds, NO_SCORE + 1)
        active = np.arange(len(queries))
        frontier = np.full((len(queries), len(self.rows)), -np.inf)
        frontier[:, 0] = self._bounds(queries, np.zeros_like(active))
        leaves_scanned = 0
        while len(active):
            nodes = frontier[active].argmax(axis=1)
            is_active = frontier[active, nodes] >= thresholds[active]
            active = active[is_active]
            nodes = nodes[is_active]
            frontier[active, nodes] = -np.inf

            is_internal = nodes < self.first_leaf
            for children in (2 * nodes[is_internal] + 1, 2 * nodes[is_internal] + 2):
                frontier[active[is_internal], children] = self._bounds(
                    queries[active[is_internal]], children
                )

            leaf_order = np.flatnonzero(~is_internal)[np.argsort(nodes[~is_internal])]
            query_idx = active[leaf_order]
            leaf_idx = nodes[leaf_order] - self.first_leaf
            leaves_scanned += len(query_idx)
            scores = np.full((len(query_idx), ids_by_leaf.shape[1]), NO_SCORE)
            ids = ids_by_leaf[leaf_idx]
            group_starts = np.flatnonzero(changes(leaf_idx)).tolist()
            for start, stop in zip(group_starts, [*group_starts[1:], len(leaf_idx)]):
                leaf = leaves[leaf_idx[start]]
                exact_scores = exact_queries[query_idx[start:stop]] @ leaf
                scores[start:stop, : leaf.shape[1]] = (
                    exact_scores.clip(-OVERFLOW, OVERFLOW)
                    if dtype is object
                    else exact_scores
                )
            is_candidate = scores >= thresholds[query_idx, None]
            if skip_own:
                is_candidate &= ids != query_ids[query_idx, None]
            _merge_top_k(
                top_ids,
                top_scores,
                query_idx[np.nonzero(is_candidate)[0]],
                ids[is_candidate],
                scores[is_candidate],
            )
            thresholds[query_idx] = np.maximum(
                thresholds[query_idx], top_scores[query_idx, -1]
            )
        return top_ids, top_scores, leaves_scanned


def _merge_top_k(
    top_ids: np.ndarray,
    top_scores: np.ndarray,
    query_idx: np.ndarray,
    ids: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge candidates into each query's top-k list in place, ordered by descending score and then by id."""
    k = top_scores.shape[1]
    updated_queries = np.unique(query_idx)
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    ids = np.concatenate([top_ids[updated_queries].ravel(), ids])
    scores = np.concatenate([top_scores[updated_queries].ravel(), scores])
    order = np.lexsort((ids, ~scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    top_ids[updated_queries], top_scores[updated_queries] = (
        ids[top_k_idx],
        scores[top_k_idx],
    )
