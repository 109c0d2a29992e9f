"""A hierarchical navigable small world (HNSW) index over one shard of unit vectors.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Searches are vectorized across a batch of
queries, so each step takes only a few numpy operations.

The vectors must be in random order, so that each layer can use a prefix of them as its sample. A
graph is a list of layers from top to bottom, each a matrix of neighbour indices padded with -1.

A large cluster of near duplicates would saturate the beam and end the search early. To avoid this,
a node that is very close to an earlier one (its leader) becomes a follower: its first link is to
the leader, and it has no incoming links. Searches traverse leaders, then expand to their followers.
"""

from collections.abc import Iterator

import numpy as np

from daybook.llm.batches import positions_within

DEGREE = 16

_BUILD_BEAM = 32
_BATCH = 512
_NEAR_DUPLICATE_COSINE = 0.9


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Build the graph layers, each with ``DEGREE`` times as many nodes as the one above."""
    vectors = vectors.astype(np.float32)
    sizes = [len(vectors)]
    while sizes[0] >= 2 * DEGREE:
        sizes.insert(0, sizes[0] // DEGREE)
    layers = []
    for size in sizes:
        layers.append(_build_layer(vectors[:size], layers))
    return layers


def range_search(
    vectors: np.ndarray,
    layers: list[np.ndarray],
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
    query_nodes: np.ndarray | None = None,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of query and node indices whose double-precision cosine meets the threshold.

    A beam search finds the initial matches for each query. The search then expands through the
    graph while it finds matches or leaders of potential matches, so the number of results can far
    exceed the beam width. A beam as wide as the shard triggers an exhaustive search. Queries that
    are already in the graph use their ``query_nodes`` as additional entry points.
    """
    vectors_f32 = vectors.astype(np.float32)
    bounds = _expansion_bounds(vectors, layers[-1], threshold)
    for start in range(0, len(queries), _BATCH):
        batch = queries[start : start + _BATCH]
        if beam_width >= len(vectors):
            query_indices = np.arange(len(batch))
            seeds = np.arange(len(vectors))
        else:
            entry_points = _descend(vectors_f32, layers[:-1], batch.astype(np.float32))
            if query_nodes is not None:
                batch_nodes = query_nodes[start : start + _BATCH, None]
                entry_points = np.hstack(
                    [
                        batch_nodes,
                        np.where(entry_points == batch_nodes, -1, entry_points),
                    ]
                )
            nodes, cosines = _beam_search(
                vectors_f32,
                layers[-1],
                batch.astype(np.float32),
                entry_points,
                beam_width,
            )
            is_seed = cosines >= bounds[nodes]
            query_indices = np.flatnonzero(is_seed.any(axis=1))
            seeds = np.unique(nodes[is_seed])
        for rows, matches in _expand_matches(
            vectors, layers[-1], batch[query_indices], seeds, threshold, bounds
        ):
            yield start + query_indices[rows], matches


def _expansion_bounds(
    vectors: np.ndarray, links: np.ndarray, threshold: float
) -> np.ndarray:
    """Return each node's minimum cosine with any query that matches it or one of its followers."""
    followers = np.setdiff1d(np.arange(1, len(links)), links)
    leaders = links[followers, 0]
    cosines = (vectors[followers] * vectors[leaders]).sum(axis=1)
    radii = np.zeros(len(links))
    np.maximum.at(radii, leaders, np.arccos(cosines.clip(-1, 1)))
    # The tolerance allows for float32 rounding error.
    return np.cos(np.minimum(np.arccos(threshold) + radii, np.pi)) - 1e-4


def _expand_matches(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
    bounds: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield matches breadth-first from the seeds, following links to and from nodes within bounds."""
    unvisited = np.ones(len(links), bool)
    while len(seeds):
        unvisited[seeds] = False
        cosines = queries @ vectors[seeds].T
        rows, columns = np.nonzero(cosines >= threshold)
        yield rows, seeds[columns]
        should_expand = np.zeros(len(links) + 1, bool)
        should_expand[seeds] = (cosines >= bounds[seeds]).any(axis=0)
        adjacent = np.append(should_expand[links].any(axis=1), False)
        adjacent[links[should_expand[:-1]]] = True
        seeds = np.flatnonzero(adjacent[:-1] & unvisited)


def _descend(
    vectors: np.ndarray, upper_layers: list[np.ndarray], queries: np.ndarray
) -> np.ndarray:
    """Search the upper layers greedily to find one entry point per query."""
    entry_points = np.zeros((len(queries), 1), np.int32)
    for links in upper_layers:
        entry_points, _ = _beam_search(vectors, links, queries, entry_points, 1)
    return entry_points


def _beam_search(
    vectors: np.ndarray,
    links: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search one layer and return each query's nearest visited nodes and cosines, nearest first."""
    shape = (len(queries), beam_width)
    nodes = np.full(shape, -1, np.int32)
    cosines = np.full(shape, -np.inf, np.float32)
    unexpanded = np.zeros(shape, bool)
    # The extra column marks the -1 padding as visited.
    visited = np.zeros((len(queries), len(links) + 1), bool)
    visited[:, -1] = True

    active = np.arange(len(queries))
    candidates = entry_points
    while len(active):
        is_new = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        candidate_cosines = np.where(
            is_new, (vectors[candidates] @ queries[active, :, None])[:, :, 0], -np.inf
        )
        top_k = _top_k_indices(
            np.hstack([cosines[active], candidate_cosines]), beam_width
        )
        for state, updates in (
            (nodes, candidates),
            (cosines, candidate_cosines),
            (unexpanded, is_new),
        ):
            state[active] = np.hstack([state[active], updates]).take(top_k)

        active = active[unexpanded[active].any(axis=1)]
        next_indices = unexpanded[active].argmax(axis=1)
        unexpanded[active, next_indices] = False
        candidates = links[nodes[active, next_indices]]
    return nodes, cosines


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the flat indices of the ``k`` highest scores in each row. Ties keep their order."""
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return order + np.arange(len(scores))[:, None] * scores.shape[1]


def _build_layer(vectors: np.ndarray, upper_layers: list[np.ndarray]) -> np.ndarray:
    """Build one layer by inserting nodes in batches of increasing size.

    The first half of a node's row holds its selected neighbours. The second half holds back links
    to the nearest nodes that selected it.
    """
    links = np.full((len(vectors), 2 * DEGREE), -1, np.int32)
    back_cosines = np.full((len(vectors), DEGREE), -np.inf, np.float32)
    start = 1
    while start < len(vectors):
        new_nodes = np.arange(
            start, min(start + min(3 * start, _BATCH), len(vectors)), dtype=np.int32
        )
        batch = vectors[new_nodes]
        entry_points = _descend(
            vectors, [layer for layer in upper_layers if len(layer) <= start], batch
        )
        nodes, cosines = _beam_search(vectors, links, batch, entry_points, _BUILD_BEAM)

        # The batch is not in the graph yet, so add its earlier nodes as candidates.
        batch_cosines = np.where(
            new_nodes[:, None] > new_nodes, batch @ batch.T, -np.inf
        )
        is_leader = cosines[:, 0] < _NEAR_DUPLICATE_COSINE
        for row in np.flatnonzero(
            is_leader & (batch_cosines.max(axis=1) >= _NEAR_DUPLICATE_COSINE)
        ):
            is_leader[row] = (
                batch_cosines[row, is_leader].max() < _NEAR_DUPLICATE_COSINE
            )
        batch_cosines[:, ~is_leader] = -np.inf
        nodes = np.hstack([nodes, np.broadcast_to(new_nodes, batch_cosines.shape)])
        cosines = np.hstack([cosines, batch_cosines])
        top_k = _top_k_indices(cosines, _BUILD_BEAM)
        neighbours, scores = _select_diverse_neighbours(
            vectors, nodes.take(top_k), cosines.take(top_k)
        )
        links[new_nodes, :DEGREE] = neighbours
        _update_back_links(
            links[:, DEGREE:],
            back_cosines,
            new_nodes[is_leader],
            neighbours[is_leader],
            scores[is_leader],
        )
        start += len(new_nodes)
    return links


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Prefer candidates that are closer to the new node than to any already selected neighbour."""
    pairwise_cosines = vectors[nodes] @ vectors[nodes].transpose(0, 2, 1)
    is_dominated = np.isneginf(cosines)
    for rank in range(nodes.shape[1] - 1):
        remaining = slice(rank + 1, None)
        is_closer = pairwise_cosines[:, rank, remaining] > cosines[:, remaining]
        is_dominated[:, remaining] |= is_closer & ~is_dominated[:, rank, None]
    top_k = _top_k_indices(np.where(is_dominated, 0, 1), DEGREE)
    return np.where(np.isneginf(cosines), -1, nodes).take(top_k), cosines.take(top_k)


def _update_back_links(
    back_links: np.ndarray,
    back_cosines: np.ndarray,
    new_nodes: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Add back links from neighbours to new nodes in place, keeping the nearest ``DEGREE`` each."""
    rows, columns = np.nonzero(neighbours >= 0)
    affected_nodes, new_link_counts = np.unique(
        neighbours[rows, columns], return_counts=True
    )
    targets = np.concatenate(
        [np.repeat(affected_nodes, DEGREE), neighbours[rows, columns]]
    )
    sources = np.concatenate([back_links[affected_nodes].ravel(), new_nodes[rows]])
    cosines = np.concatenate(
        [back_cosines[affected_nodes].ravel(), scores[rows, columns]]
    )
    top_k = np.lexsort([-cosines, targets])[
        positions_within(new_link_counts + DEGREE) < DEGREE
    ]
    back_links[affected_nodes] = sources[top_k].reshape(-1, DEGREE)
    back_cosines[affected_nodes] = cosines[top_k].reshape(-1, DEGREE)
