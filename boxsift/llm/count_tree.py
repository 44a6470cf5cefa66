"""An R-tree over count vectors, for sets with a large overlap.

A set's elements are hashed into groups; its point is how many fall into each.
Two sets share at most the sum of their smaller counts, and so do any two sets
of two boxes with the boxes' upper corners. Pairs that cannot reach the wanted
similarity are left out by whole boxes first, then one by one.
"""

from __future__ import annotations

import numpy as np

GROUPS = 256
NODE = 64


def point(elements: np.ndarray) -> bytes:
    return np.bincount((elements & np.uint64(GROUPS - 1)).astype(np.int64), minlength=GROUPS).astype(np.uint32).tobytes()


def points(packed: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(packed), np.uint32).reshape(-1, GROUPS)


def least_overlap(sizes: np.ndarray, others: np.ndarray, percent: int) -> np.ndarray:
    """Shared elements times ``100 + percent`` that a similarity of ``percent`` takes."""
    return percent * (sizes + others)


def may_match(a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Row by row, whether two points' bound reaches the wanted similarity."""
    bound = np.minimum(a, b).sum(1, dtype=np.int64)
    return (100 + percent) * bound >= least_overlap(a.sum(1, dtype=np.int64), b.sum(1, dtype=np.int64), percent)


def shared_counts(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The bound on shared elements of each point of ``a`` with each of ``b``."""
    levels = int(min(a.max(), b.max()))
    if levels > 16:
        return np.stack([np.minimum(one, b).sum(1, dtype=np.int64) for one in a])
    # min(x, y) is how many levels both reach, so the sum of minima is a sum of products
    return sum(((a >= n).astype(np.float32) @ (b >= n).astype(np.float32).T for n in range(1, levels + 1)),
               np.zeros((len(a), len(b)), np.float32)).astype(np.int64)


def matches(found: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (i < j by packed order) of points whose bound reaches the wanted similarity."""
    sizes = found.sum(1, dtype=np.int64)
    # packed by size, then by how the elements lean to the first half of the groups
    order = np.lexsort((found[:, : GROUPS // 2].sum(1), np.log2(np.maximum(sizes, 1)) // 0.25))
    packed, sizes = found[order], sizes[order]
    starts = np.arange(0, len(packed), NODE)
    corners, smallest = np.maximum.reduceat(packed, starts), np.minimum.reduceat(sizes, starts)
    left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for n, start in enumerate(starts):
        own = slice(start, start + NODE)
        bound = np.minimum(corners[n], corners[n:]).sum(1, dtype=np.int64)
        near = np.flatnonzero((100 + percent) * bound >= least_overlap(smallest[n], smallest[n:], percent)) + n
        other = (starts[near, None] + np.arange(NODE)).ravel()
        other = other[other < len(packed)]
        if len(other):
            shared = shared_counts(packed[own], packed[other])
            i, j = np.nonzero((100 + percent) * shared >= least_overlap(sizes[own, None], sizes[None, other], percent))
            i, j = i + start, other[j]
            left.append(i[i < j])
            right.append(j[i < j])
    return order[np.concatenate(left)], order[np.concatenate(right)]
