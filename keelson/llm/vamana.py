"""A directed nearest-neighbour graph over the vectors of one shard, searched greedily.

Nodes are inserted in batches. A greedy search from the entry node proposes
neighbours for each new node; pruning keeps a candidate only if no kept one
is nearer to it, by the factor ``RELAXED``, than the new node is. So short
and long edges both stay, in many directions. Edges are also added backwards,
and a node that gets too many is pruned by the same rule.

All functions take many queries or nodes at once, as matrices.
"""

from __future__ import annotations

import numpy as np

DEGREE = 32
ROOM = 16  # edges that a node may hold beyond DEGREE before it is pruned
RELAXED = 1.2
BATCH = 256


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The ``width`` nearest nodes found for each query, and all nodes that the search went through.

    Both come with squared distances; places without a node hold -1 and
    infinity. Node 0 is the entry. A search ends when every node of its beam
    has been followed.
    """
    rows = np.arange(len(queries))
    size = np.einsum("ij,ij->i", vectors, vectors)
    own = np.einsum("ij,ij->i", queries, queries)
    seen = np.zeros((len(queries), len(vectors) + 1), bool)  # the last column takes the places without a node
    seen[:, [0, -1]] = True
    beam = np.full((len(queries), width), -1)
    distance = np.full((len(queries), width), np.inf, vectors.dtype)
    done = np.ones((len(queries), width), bool)
    beam[:, 0], done[:, 0] = 0, False
    distance[:, 0] = size[0] + own - 2 * (queries @ vectors[0])
    path, path_distance = [], []
    while len(rows):
        place = np.argmin(done[rows], axis=1)  # beams are sorted: the nearest node not followed yet
        node = beam[rows, place]
        done[rows, place] = True
        step, step_distance = np.full(len(queries), -1), np.full(len(queries), np.inf, vectors.dtype)
        step[rows], step_distance[rows] = node, distance[rows, place]
        path.append(step)
        path_distance.append(step_distance)
        near = edges[node]
        fresh = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        gap = size[near] + own[rows, None] - 2 * np.matmul(vectors[near], queries[rows, :, None])[:, :, 0]
        gap = np.where(fresh, gap, np.inf)
        all_distance = np.concatenate([distance[rows], gap], axis=1)
        best = np.argsort(all_distance, axis=1)[:, :width]
        distance[rows] = np.take_along_axis(all_distance, best, 1)
        beam[rows] = np.take_along_axis(np.concatenate([beam[rows], near], axis=1), best, 1)
        done[rows] = np.take_along_axis(np.concatenate([done[rows], ~fresh], axis=1), best, 1)
        rows = rows[~done[rows].all(1)]
    beam[np.isinf(distance)] = -1
    return beam, distance, np.stack(path, 1), np.stack(path_distance, 1)


def prune(vectors: np.ndarray, nodes: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Up to ``DEGREE`` diverse ones of each row's candidate ``nodes`` (-1: none), given their squared distances."""
    order = np.argsort(np.where(nodes < 0, np.inf, distance), axis=1)
    nodes, distance = np.take_along_axis(nodes, order, 1), np.take_along_axis(distance, order, 1)
    own = vectors[nodes]
    size = np.einsum("ijk,ijk->ij", own, own)
    between = size[:, :, None] + size[:, None] - 2 * np.matmul(own, own.transpose(0, 2, 1))
    left = nodes >= 0
    kept = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        rows = rows[left[rows].any(1)]
        if not len(rows):
            break
        nearest = np.argmax(left[rows], axis=1)
        kept[rows, k] = nodes[rows, nearest]
        left[rows] &= RELAXED**2 * between[rows, nearest] > distance[rows]
        left[rows, nearest] = False
    return kept


def _add_backwards(vectors: np.ndarray, edges: np.ndarray, batch: np.ndarray) -> None:
    """Add an edge from each neighbour of the nodes in ``batch`` back to them."""
    target, source = edges[batch].ravel(), np.repeat(batch, edges.shape[1])
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, count = np.unique(target, return_index=True, return_counts=True)
    held = (edges[nodes] >= 0).sum(1)
    by_width = np.argsort(held + count)
    for part in np.array_split(by_width, -(-len(nodes) // BATCH)):
        width = int((held + count)[part].max())
        table = np.full((len(part), max(width, edges.shape[1])), -1)
        table[:, :edges.shape[1]] = edges[nodes[part]]
        row = np.repeat(np.arange(len(part)), count[part])
        column = np.arange(len(row)) - np.repeat(np.cumsum(count[part]) - count[part], count[part])
        table[row, held[part][row] + column] = source[first[part][row] + column]
        full = (held + count)[part] > edges.shape[1]
        edges[nodes[part[~full]]] = table[~full, :edges.shape[1]]
        if full.any():
            gap = vectors[table[full]] - vectors[nodes[part[full]]][:, None]
            edges[nodes[part[full]]] = -1
            edges[nodes[part[full]], :DEGREE] = prune(vectors, table[full], np.einsum("ijk,ijk->ij", gap, gap))


def build(vectors: np.ndarray, width: int) -> np.ndarray:
    """The edges (one row per node, -1: none) of a graph over different ``vectors``; node 0 is the entry.

    Put the vectors in random order, but a central one first.
    """
    edges = np.full((len(vectors), DEGREE + ROOM), -1)
    start = 1
    while start < len(vectors):
        batch = np.arange(start, min(len(vectors), start + min(start, BATCH)))
        _, _, path, distance = beam_search(vectors[:start], edges[:start], vectors[batch], width)
        edges[batch, :DEGREE] = prune(vectors, path, distance)
        _add_backwards(vectors, edges, batch)
        start = int(batch[-1]) + 1
    return edges
