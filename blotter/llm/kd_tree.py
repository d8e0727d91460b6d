"""A balanced kd-tree that yields its leaves or points in order of distance from a query."""

import heapq
import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_LEAF_SIZE = 256
_INITIAL_BATCH_SIZE = 32


@dataclass(frozen=True)
class KdCuts:
    """The splitting planes. Node ``i`` splits ``axes[i]`` at ``values[i]`` and has children ``2i + 1``, ``2i + 2``."""

    axes: list[int]
    values: list[float]

    @classmethod
    def fit(
        cls, points: np.ndarray, target_leaves: float
    ) -> tuple["KdCuts", list[np.ndarray]]:
        """Median-split on the widest axis until ``target_leaves`` is reached. Also return each leaf's row indices."""
        axes = []
        values = []
        partitions = [np.arange(len(points))]
        while len(partitions) < target_leaves and 2 * len(partitions) <= len(points):
            children = []
            for rows in partitions:
                axis = int(np.ptp(points[rows], axis=0).argmax())
                lower, upper = np.split(
                    rows[np.argsort(points[rows, axis], kind="stable")],
                    [len(rows) // 2],
                )
                axes.append(axis)
                values.append(float(points[upper[0], axis]))
                children += lower, upper
            partitions = children
        return cls(axes, values), partitions

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf containing each point."""
        axes = np.array(self.axes)
        values = np.array(self.values)
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(axes).bit_length()):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), axes[nodes]] >= values[nodes])
            )
        return nodes - len(axes)

    def leaves_within(self, point: np.ndarray, max_sq_distance: float) -> list[int]:
        """Return the leaves whose bounding boxes are within the given squared distance of ``point``."""
        in_range = itertools.takewhile(
            lambda entry: entry[0] <= max_sq_distance, self.leaves_by_distance(point)
        )
        return [leaf for _, leaf in in_range]

    def leaves_by_distance(self, point: np.ndarray) -> Iterator[tuple[float, int]]:
        """Yield (squared distance from ``point`` to the bounding box, leaf index) for each leaf, nearest first."""
        coords, queue = point.tolist(), [(0.0, 0, {})]
        while queue:
            lower_bound, node, sq_offsets = heapq.heappop(queue)
            while node < len(self.axes):
                offset = coords[self.axes[node]] - self.values[node]
                far_sq_offsets = {**sq_offsets, self.axes[node]: offset * offset}
                heapq.heappush(
                    queue,
                    (
                        sum(far_sq_offsets.values()),
                        2 * node + 1 + (offset < 0),
                        far_sq_offsets,
                    ),
                )
                node = 2 * node + 1 + (offset >= 0)
            yield lower_bound, node - len(self.axes)


class KdTree:
    """An incremental nearest-neighbour search (Hjaltason and Samet) over points in memory."""

    def __init__(self, points: np.ndarray):
        self._cuts, self._rows = KdCuts.fit(points, len(points) / _LEAF_SIZE)
        self._points = [points[rows] for rows in self._rows]

    def by_distance(self, point: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Yield growing batches of rows, nearest first, each with a lower bound on the remaining squared distances.

        A leaf is scanned only when no pending point is closer than its bounding box.
        """
        rows = np.empty(0, np.int64)
        sq_distances = np.empty(0)
        batch_size = _INITIAL_BATCH_SIZE
        for lower_bound, leaf in itertools.chain(
            self._cuts.leaves_by_distance(point), [(math.inf, None)]
        ):
            is_ready = sq_distances <= lower_bound
            ready = np.flatnonzero(is_ready)
            ready = ready[np.argsort(sq_distances[ready])]
            while len(ready) > batch_size:
                yield rows[ready[:batch_size]], sq_distances[ready[batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            yield rows[ready], lower_bound
            if leaf is not None:
                offsets = self._points[leaf] - point
                rows = np.concatenate([rows[~is_ready], self._rows[leaf]])
                sq_distances = np.concatenate(
                    [sq_distances[~is_ready], np.einsum("ij,ij->i", offsets, offsets)]
                )
