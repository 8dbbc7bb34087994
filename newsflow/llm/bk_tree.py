"""Vectorized construction and search of BK-trees over 64-bit fingerprints, using Hamming distance.

Each subtree is keyed by the distance from its nodes to the subtree's parent. By the triangle inequality, a query at
distance d from a node can only have matches in the subtrees keyed d - radius to d + radius. See Burkhard and Keller,
"Some approaches to best-match file searching" (CACM 1973).

A forest is stored as the concatenation of its trees' arrays. Each tree lists its distinct fingerprints, root first,
along with each node's parent index within that tree.
"""

from collections.abc import Iterator

import numpy as np

from newsflow.llm.tasks import concat_ranges, slice_by_size

_NUM_DISTANCES = 65

# Maximum number of node visits per search batch, assuming no pruning.
_MAX_VISITS = 2_000_000


def build_forest(fingerprints: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build a tree for each ``fingerprints[offsets[i]:offsets[i + 1]]`` and return parent indices (-1 for roots).

    Equivalent to sequential insertion, but processes all fingerprints together, one level at a time.
    """
    roots = np.repeat(offsets[:-1], np.diff(offsets))
    parents = np.full(len(fingerprints), -1, np.int32)
    pending = np.flatnonzero(np.arange(len(fingerprints)) != roots)
    nodes = roots[pending]
    while len(pending):
        edges = nodes * _NUM_DISTANCES + np.bitwise_count(
            fingerprints[pending] ^ fingerprints[nodes]
        )
        _, first_idx, inverse_idx = np.unique(
            edges, return_index=True, return_inverse=True
        )
        children = pending[first_idx]
        parents[children] = nodes[first_idx] - roots[children]
        pending = np.delete(pending, first_idx)
        nodes = np.delete(children[inverse_idx], first_idx)
    return parents


def search_forest(
    fingerprints: np.ndarray,
    parents: np.ndarray,
    offsets: np.ndarray,
    queries: np.ndarray,
    tree_ids: np.ndarray,
    radius: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query, node) indices for matches within ``radius`` of ``queries[i]`` in ``tree_ids[i]``."""
    tree_sizes = np.diff(offsets)
    children = np.flatnonzero(parents >= 0)
    parent_idx = (parents + np.repeat(offsets[:-1], tree_sizes))[children]
    edges = parent_idx * _NUM_DISTANCES + np.bitwise_count(
        fingerprints[children] ^ fingerprints[parent_idx]
    )
    order = np.argsort(edges)
    edges, children = edges[order], children[order]

    for batch in slice_by_size(tree_sizes[tree_ids], _MAX_VISITS):
        query_idx = np.arange(batch.start, batch.stop)
        nodes = offsets[tree_ids[batch]]
        while len(query_idx):
            distance = np.bitwise_count(
                queries[query_idx] ^ fingerprints[nodes]
            ).astype(np.int64)
            is_match = distance <= radius
            yield query_idx[is_match], nodes[is_match]
            start = np.searchsorted(
                edges, nodes * _NUM_DISTANCES + np.maximum(distance - radius, 0)
            )
            stop = np.searchsorted(
                edges,
                nodes * _NUM_DISTANCES
                + np.minimum(distance + radius + 1, _NUM_DISTANCES),
            )
            query_idx = np.repeat(query_idx, stop - start)
            nodes = children[concat_ranges(start, stop - start)]
