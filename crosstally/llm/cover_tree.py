"""Cover trees (Beygelzimer, Kakade and Langford 2006) over one block of vectors, stored as flat arrays of nodes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Factor by which the covering radius shrinks from one level to the next.
BASE = 1.3

_CENTRE_BATCH_SIZE = 256


@dataclass(frozen=True)
class CoverTree:
    """A hierarchy of nested balls centred on data points. Node 0 is the root.

    ``points`` and ``ids`` are ordered so that a node covers ``size`` consecutive points from ``start``. The first is
    its centre, and all lie within ``radius`` of it. Its children are the ``children`` consecutive nodes from
    ``first_child``. The first child shares its parent's centre, and no centre lies within a sibling's covering radius.
    """

    ids: np.ndarray
    points: np.ndarray
    start: np.ndarray
    size: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    children: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, points: np.ndarray) -> CoverTree:
        order = np.arange(len(points))
        spans = [(0, len(points))]
        nodes = []
        while len(nodes) < len(spans):
            start, size = spans[len(nodes)]
            if size == 1:
                nodes.append((0.0, 0, 0))
                continue
            members = order[start : start + size]
            radius, centres = _greedy_cover(points[members].astype(float))
            members[:] = members[np.argsort(centres, kind="stable")]
            child_sizes = np.unique(centres, return_counts=True)[1]
            nodes.append((radius, len(spans), len(child_sizes)))
            spans += zip(
                (start + np.cumsum(child_sizes) - child_sizes).tolist(),
                child_sizes.tolist(),
            )
        return cls(
            ids[order],
            points[order],
            *map(np.array, zip(*spans)),
            *map(np.array, zip(*nodes)),
        )


def _greedy_cover(points: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the radius around the first point and each point's centre in a greedy cover one level down."""
    distances = np.linalg.norm(points - points[0], axis=1)
    radius = distances.max()
    if radius == 0:
        return 0.0, np.arange(len(points))
    cover_radius = BASE ** (np.ceil(np.log(radius) / np.log(BASE) - 1e-9) - 1)
    centres = np.where(distances <= cover_radius, 0, -1)
    sq_norms = np.square(points).sum(1)
    while len(remaining := np.flatnonzero(centres < 0)):
        candidates = remaining[:_CENTRE_BATCH_SIZE]
        uncovered = np.ones(len(remaining), bool)
        covers = (
            sq_norms[candidates, None]
            + sq_norms[remaining]
            - 2 * points[candidates] @ points[remaining].T
            <= cover_radius**2
        )
        np.fill_diagonal(covers, True)
        for i, candidate in enumerate(candidates):
            if uncovered[i]:
                centres[remaining[covers[i] & uncovered]] = candidate
                uncovered &= ~covers[i]
    return radius, centres
