"""Pivot-based Voronoi partitioning with overlapping boundary windows for the Jaccard similarity join.

Jaccard distance (one minus the similarity) is a metric. If x is nearest to pivot p, and y lies within r of x, then
y is at most 2r farther from p than from its own nearest pivot. Replicating each such y into p's region co-locates
every similar pair (see Jacox and Samet, "Metric space similarity joins", and Das Sarma, He and Chaudhuri,
"ClusterJoin").
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from blotter.llm.arrays import unpack_list_array, lengths_to_offsets, concat_ranges

PIVOT_CANDIDATES = 16
# Split a region only if at most this fraction of its pairwise comparisons remains.
MAX_SPLIT_COST_RATIO = 0.9

# A virtual last pivot, at this distance from every set, collects the outliers that are far from all real pivots.
_FAR_THRESHOLD = 0.5
_EPSILON = 1e-9

Edges = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class Sets:
    """Non-empty sets with dictionary-encoded elements. Only sets from the same table are comparable."""

    nodes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray
    _marks: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Sets":
        """Build sets from the ``node`` and ``shingles`` columns."""
        shingles, offsets = unpack_list_array(table["shingles"])
        encoded = pa.array(shingles).dictionary_encode()
        elements = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            table["node"].to_numpy(),
            elements,
            offsets,
            np.zeros(len(encoded.dictionary), np.int32),
        )

    def __len__(self) -> int:
        return len(self.nodes)

    def take(self, rows: np.ndarray) -> "Sets":
        """Select sets by row indices or a boolean mask."""
        sizes = np.diff(self.offsets)[rows]
        elements = self.elements[concat_ranges(self.offsets[:-1][rows], sizes)]
        return Sets(self.nodes[rows], elements, lengths_to_offsets(sizes), self._marks)

    def compare(
        self, others: "Sets", threshold: Fraction
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each set's Jaccard distances to ``others`` and a match mask computed in exact integer arithmetic."""
        other_sizes = np.diff(others.offsets)
        for start, end in zip(self.offsets, self.offsets[1:], strict=False):
            self._marks[self.elements[start:end]] = 1
            intersection = np.add.reduceat(
                self._marks.take(others.elements), others.offsets[:-1], dtype=np.int32
            )
            self._marks[self.elements[start:end]] = 0
            intersection = intersection.astype(np.int64)
            union = other_sizes + (end - start) - intersection
            yield 1 - intersection / union, intersection * threshold.denominator >= union * threshold.numerator


@dataclass(frozen=True)
class Split:
    """Region assignments, where ``inside[i]`` is the membership mask of region ``i``, including boundary replicas.

    A member flagged in ``is_anchored`` matches its entry in ``anchors``, which in turn matches the central pivot.
    Anchored members are therefore already connected, so large near-duplicate clusters skip pairwise comparison.
    """

    inside: np.ndarray
    is_anchored: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, members: Sets, candidates: Sets, threshold: Fraction) -> "Split":
        """Partition around pivots from ``candidates``, chosen most central first and over a window's width apart."""
        window_width = 2 * float(1 - threshold) + _EPSILON
        pairwise_distances, adjacency = map(
            np.array, zip(*candidates.compare(candidates, threshold), strict=True)
        )
        centrality_order = np.argsort(pairwise_distances.sum(axis=1), kind="stable")
        pivots = []
        for candidate in centrality_order:
            if (pairwise_distances[candidate, pivots] > window_width).all():
                pivots.append(candidate)

        pivot_distances = [
            distances
            for distances, _ in candidates.take(np.array(pivots)).compare(
                members, threshold
            )
        ]
        distances = np.array([*pivot_distances, np.full(len(members), _FAR_THRESHOLD)])
        # Of two neighbouring regions, only the lower-indexed one needs replicas from the other.
        is_eligible = np.arange(len(distances))[:, None] <= distances.argmin(axis=0)
        region_masks = is_eligible & (distances <= distances.min(axis=0) + window_width)

        neighbours = candidates.take(
            centrality_order[adjacency[pivots[0], centrality_order]]
        )
        is_anchored = np.zeros(len(members), bool)
        anchors = members.nodes.copy()
        for node, (_, is_match) in zip(
            neighbours.nodes, neighbours.compare(members, threshold), strict=True
        ):
            anchors[is_match & ~is_anchored] = node
            is_anchored |= is_match
            if is_anchored.all():
                break
        return cls(region_masks, is_anchored, anchors)


def find_region_edges(region: Sets, threshold: Fraction) -> Iterator[Edges]:
    """Yield edges spanning an in-memory region's connected components, splitting it while that reduces the cost."""
    pending, rng = [region], np.random.default_rng(0)
    while pending:
        members = pending.pop()
        split = Split.of(
            members,
            members.take(rng.permutation(len(members))[:PIVOT_CANDIDATES]),
            threshold,
        )
        yield members.nodes[split.is_anchored], split.anchors[split.is_anchored]
        unresolved_masks = [
            mask
            for mask in split.inside
            if mask.sum() > 1 and not split.is_anchored[mask].all()
        ]
        if (
            sum(mask.sum() ** 2 for mask in unresolved_masks)
            <= MAX_SPLIT_COST_RATIO * len(members) ** 2
        ):
            pending += map(members.take, unresolved_masks)
        else:
            yield from find_probe_edges(
                members.take(~split.is_anchored), members, split.is_anchored, threshold
            )


def find_probe_edges(
    probes: Sets, members: Sets, is_anchored: np.ndarray, threshold: Fraction
) -> Iterator[Edges]:
    """Compare each probe with every member and yield one edge per connected component that it matches."""
    components = np.where(is_anchored, -1, np.arange(len(members)))
    for node, (_, is_match) in zip(
        probes.nodes, probes.compare(members, threshold), strict=True
    ):
        matched_components, first_indices = np.unique(
            components[is_match], return_index=True
        )
        if len(matched_components):
            components[np.isin(components, matched_components)] = matched_components[0]
            yield np.full(len(first_indices), node), members.nodes[is_match][
                first_indices
            ]
