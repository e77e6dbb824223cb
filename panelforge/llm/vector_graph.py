"""A directed graph over the vectors of one shard, searched with a beam.

Every vector links to a few others: near ones, but in different directions, so
that a walk along the links gets closer to any query from anywhere. Walks start
from vectors that lie far apart, so that a large group of near copies neither
traps them nor stays unseen. Walks of many queries advance together in numpy.
"""

from __future__ import annotations

import numpy as np

#: Links of a vector, beam of the searches that propose them, and how much longer than the direct way a detour may be.
DEGREE, BUILD_BEAM, DETOUR = 32, 64, 1.2
#: Starting vectors of a walk, and vectors that each step of a walk expands.
STARTS, EXPANDED = 32, 4
#: Components (queries times dimensions) that walk together; bounds the memory of a step.
WALKING = 16_384


def _batch(vectors: np.ndarray) -> int:
    return int(np.clip(WALKING // vectors.shape[1], 8, 256))


def far_apart(vectors: np.ndarray, count: int = STARTS) -> np.ndarray:
    """Places of vectors that lie far apart: the most central one, then always the farthest from all before."""
    chosen = [int(((vectors - vectors.mean(0)) ** 2).sum(1).argmin())]
    away = ((vectors - vectors[chosen[0]]) ** 2).sum(1)
    while len(chosen) < count and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, ((vectors - vectors[chosen[-1]]) ** 2).sum(1))
    return np.array(chosen)


def walk(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, asked: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and inner products of the best vectors that a beam search finds for each row of ``asked``.

    Places without a finite product hold -inf. Each step expands the best
    vectors of the beam whose links were not followed yet; the walk ends when none is left.
    """
    rows = np.arange(len(asked))[:, None]
    places = np.tile(starts, (len(asked), 1))
    seen = np.zeros((len(asked), len(vectors)), bool)
    seen[:, starts] = True
    scores = asked @ vectors[starts].T
    scores[~np.isfinite(scores)] = -np.inf
    fresh = scores > -np.inf
    while fresh.any():
        waiting = np.where(fresh, scores, -np.inf)
        several = min(EXPANDED, waiting.shape[1])
        best = np.argpartition(-waiting, several - 1, axis=1)[:, :several]
        near = np.where(fresh[rows, best][:, :, None], links[places[rows, best]], -1).reshape(len(asked), -1)
        fresh[rows, best] = False
        near.sort(axis=1)
        new = (near >= 0) & ~seen[rows, near]
        new[:, 1:] &= near[:, 1:] != near[:, :-1]
        query, at = np.nonzero(new)
        seen[query, near[query, at]] = True
        found = np.full(near.shape, -np.inf)
        products = np.einsum("ij,ij->i", asked[query], vectors[near[query, at]])
        found[query, at] = np.where(np.isfinite(products), products, -np.inf)
        places, scores, fresh = np.hstack([places, near]), np.hstack([scores, found]), np.hstack([fresh, found > -np.inf])
        if places.shape[1] > beam:
            kept = np.argpartition(-scores, beam - 1, axis=1)[:, :beam]
            places, scores, fresh = places[rows, kept], scores[rows, kept], fresh[rows, kept]
    return places, scores


def diverse_links(vectors: np.ndarray, nodes: np.ndarray, proposed: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` of the ``proposed`` neighbours of each node; -1 stands for none.

    The nearest one stays and removes those that are much closer to it than to
    the node, since a walk reaches them through it; then the next nearest, and so on.
    """
    rows = np.arange(len(nodes))
    away = ((vectors[proposed] - vectors[nodes][:, None]) ** 2).sum(2)
    away[(proposed < 0) | (proposed == nodes[:, None])] = np.inf
    order = away.argsort(axis=1)
    proposed, away = np.take_along_axis(proposed, order, 1), np.take_along_axis(away, order, 1)
    own = vectors[proposed]
    squares = (own**2).sum(2)
    between = squares[:, :, None] + squares[:, None] - 2 * (own @ own.transpose(0, 2, 1))
    left, links = away < np.inf, np.full((len(nodes), DEGREE), -1)
    for link in range(DEGREE):
        if not left.any():
            break
        nearest = left.argmax(axis=1)
        some = left[rows, nearest]
        chosen = np.where(some, proposed[rows, nearest], -1)
        links[:, link] = chosen
        left &= (DETOUR * between[rows, nearest] > away) & (proposed != chosen[:, None]) & some[:, None]
    return links


def _link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Link the new neighbours of ``nodes`` to them; full ones choose again among old and new links."""
    sources, targets = np.repeat(nodes, DEGREE), links[nodes].ravel()
    order = np.argsort(targets, kind="stable")
    order = order[targets[order] >= 0]
    sources, targets = sources[order], targets[order]
    if not len(targets):
        return
    reached, first, count = np.unique(targets, return_index=True, return_counts=True)
    added = np.full((len(reached), count.max()), -1)
    added[np.repeat(np.arange(len(reached)), count), np.arange(len(targets)) - np.repeat(first, count)] = sources
    every = -np.sort(-np.hstack([links[reached], added]), axis=1)
    full = (every >= 0).sum(axis=1) > DEGREE
    links[reached[~full]] = every[~full, :DEGREE]
    some = _batch(vectors)
    for at in range(0, int(full.sum()), some):
        chosen = np.flatnonzero(full)[at : at + some]
        links[reached[chosen]] = diverse_links(vectors, reached[chosen], every[chosen])


def build(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links of every vector (``DEGREE`` places each, -1 for none) and the places where walks start.

    Links join vectors of near directions, whatever their lengths. Vectors join
    in random order, in batches: a search of the graph so far proposes
    neighbours, diverse ones stay and link back. Walks start from directions
    that lie far apart and from the longest vectors, which are near to many queries.
    """
    largest = np.abs(vectors).max(axis=1, keepdims=True)
    lengths = np.sqrt(((vectors / largest) ** 2).sum(axis=1, keepdims=True))
    even = vectors / largest / lengths
    starts = far_apart(even)
    links, order = np.full((len(vectors), DEGREE), -1), np.random.default_rng(0).permutation(len(vectors))
    at = 0
    while at < len(order):
        nodes = order[at : at + min(_batch(vectors), max(16, at))]
        places, scores = walk(even, links, starts, even[nodes], BUILD_BEAM)
        links[nodes] = diverse_links(even, nodes, np.hstack([np.where(scores > -np.inf, places, -1), links[nodes]]))
        _link_back(even, links, nodes)
        at += len(nodes)
    longest = np.argsort(-np.log(largest[:, 0]) - np.log(lengths[:, 0]), kind="stable")[:STARTS]
    return links, np.union1d(starts, longest)


def search(vectors: np.ndarray, links: np.ndarray, starts: np.ndarray, asked: np.ndarray, wanted: int, beam: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``wanted`` best vectors found for each query: (query, place, inner product), ties to the smaller place."""
    queries, places, products = [], [], []
    for at in range(0, len(asked), _batch(vectors)):
        found, scores = walk(vectors, links, starts, asked[at : at + _batch(vectors)], max(beam, wanted))
        best = np.lexsort((found, -scores))[:, :wanted]
        found, scores = np.take_along_axis(found, best, 1), np.take_along_axis(scores, best, 1)
        query, column = np.nonzero(scores > -np.inf)
        queries.append(at + query)
        places.append(found[query, column])
        products.append(scores[query, column])
    return np.concatenate(queries), np.concatenate(places), np.concatenate(products)
