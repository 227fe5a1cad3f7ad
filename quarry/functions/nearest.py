"""Nearest of many centres for blocks of points, by matrix arithmetic.

One matrix product gives rough squared distances from a block of points to all
centres. Centres that rounding may have put in the wrong order are then compared
by plain sums of squared differences, so distances and ties are those of the
direct formula.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Distances held at once.
ENTRIES = 1 << 20


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Squared distance of each point to the centre in the same row."""
    total = np.zeros(len(points))
    with np.errstate(invalid="ignore", over="ignore"):
        for d in range(points.shape[1]):
            total += (points[:, d] - centres[:, d]) ** 2
    return total


def nearest(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place of each point's nearest centre, its squared distance, and a lower bound of that to all others.

    Ties go to the first centre.
    """
    place, squared, others = np.zeros(len(points), np.int64), np.zeros(len(points)), np.full(len(points), np.inf)
    size = (centres * centres).sum(1)
    step = max(1, ENTRIES // len(centres))
    for at in range(0, len(points), step):
        some = points[at:at + step]
        with np.errstate(invalid="ignore", over="ignore"):
            own = (some * some).sum(1)
            rough = size - 2 * (some @ centres.T)
            slack = 8 * (points.shape[1] + 4) * np.finfo(float).eps * (own + size.max())
            # Written so that distances that are no numbers stay in.
            close = ~(rough > (rough.min(1) + slack)[:, None])
            if len(centres) > 1:
                others[at:at + step] = np.partition(rough, 1, axis=1)[:, 1] + own - slack
        row, centre = np.nonzero(close)
        exact = squared_distances(some[row], centres[centre])
        if len(row) > len(some):
            order = np.lexsort((centre, exact, row))
            first = order[np.flatnonzero(np.diff(row[order], prepend=-1))]
            centre, exact = centre[first], exact[first]
        place[at:at + step], squared[at:at + step] = centre, exact
    return place, squared, others


def most_alike(points: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of the centre that differs from each point in the fewest positions, and their number."""
    place, fewest = np.zeros(len(points), np.int64), np.zeros(len(points))
    step = max(1, ENTRIES // len(centres))
    for at in range(0, len(points), step):
        different = sum((points[at:at + step, d, None] != centres[:, d]).astype(np.int32) for d in range(points.shape[1]))
        place[at:at + step] = different.argmin(1)
        fewest[at:at + step] = different.min(1)
    return place, fewest


def point_rows(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors have ``dim`` coordinates at least, none of them null, and a matrix of these."""
    size = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    begins = np.cumsum(size) - size
    values = pc.list_flatten(vectors)
    missing = np.append(0, np.cumsum(values.is_null().to_numpy(zero_copy_only=False)))
    usable = size >= dim
    usable[usable] = missing[begins[usable] + dim] == missing[begins[usable]]
    flat = values.to_numpy(zero_copy_only=False).astype(float, copy=False)
    return usable, flat[begins[usable][:, None] + np.arange(dim)]
