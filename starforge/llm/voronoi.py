"""Partitioning and similarity join for one region of sets under the Jaccard distance (Jacox and Samet, 2008).

A region is either a self-join over all its points or a cross join between its left and right sides.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starforge.llm.arrays import (
    binary_values,
    distinct,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    ranges,
)

BOTH, LEFT, RIGHT = 0, 1, 2
PIVOTS = 6
SAMPLE_POINTS = 30
# Maximum number of cells in a dense point-by-element matrix.
_MATRIX_CELLS = 1 << 22
# Tolerance for floating-point error in distances. It only widens windows; matching uses integer arithmetic.
_EPSILON = 1e-9


@dataclass(frozen=True)
class Points:
    """A batch of sets. `sizes` holds their full sizes; `elements` lists only those that may occur in another set.

    `tokens` are distinct per-point hashes used for deterministic sampling and tie-breaking.
    """

    ids: np.ndarray
    tokens: np.ndarray
    sides: np.ndarray
    sizes: np.ndarray
    elements: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Points":
        ids, hashes, sides, sizes = (
            table[name].to_numpy() for name in ("doc_id", "token", "side", "n_shingles")
        )
        return cls(
            ids,
            hashes.view(np.uint64),
            sides,
            sizes,
            *binary_values(table["shared"], np.uint64),
        )

    def __len__(self) -> int:
        return len(self.ids)

    def take(self, indices: np.ndarray, sides: np.ndarray | None = None) -> "Points":
        counts = np.diff(self.offsets)[indices]
        elements = self.elements[ranges(self.offsets[indices], counts)]
        sides = self.sides[indices] if sides is None else sides
        return Points(
            self.ids[indices],
            self.tokens[indices],
            sides,
            self.sizes[indices],
            elements,
            lengths_to_offsets(counts),
        )

    @property
    def pair_count(self) -> int:
        n_both, n_left, n_right = np.bincount(self.sides, minlength=3).tolist()
        return n_both * (n_both - 1) // 2 + n_left * n_right

    def overlaps(self, other: "Points") -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise intersection and union sizes between these sets and those in `other`."""
        encoded = pa.array(other.elements).dictionary_encode()
        codes = pc.index_in(self.elements, encoded.dictionary).fill_null(-1).to_numpy()
        intersection = np.zeros((len(self), len(other)), np.int64)
        block_size = max(1, _MATRIX_CELLS // (len(self) + len(other)))
        for start in range(0, len(encoded.dictionary), block_size):
            columns = range(start, min(start + block_size, len(encoded.dictionary)))
            counts = (
                self._indicators(codes, columns)
                @ other._indicators(encoded.indices.to_numpy(), columns).T
            )
            intersection += counts.astype(np.int64)
        return intersection, self.sizes[:, None] + other.sizes - intersection

    def _indicators(self, codes: np.ndarray, columns: range) -> np.ndarray:
        matrix = np.zeros((len(self), len(columns)), np.float32)
        in_range = (codes >= columns.start) & (codes < columns.stop)
        matrix[
            offsets_to_row_indices(self.offsets)[in_range],
            codes[in_range] - columns.start,
        ] = 1
        return matrix


@dataclass(frozen=True)
class Subregion:
    """A region produced by a split. If `centre` is set, every left-side point matches the point with that ID."""

    number: int
    members: np.ndarray
    sides: np.ndarray
    centre: int | None = None


def _self_join_subregion(number: int, mask: np.ndarray) -> Subregion:
    return Subregion(number, np.flatnonzero(mask), np.full(mask.sum(), BOTH, np.int8))


def _cross_join_subregion(
    number: int, is_left: np.ndarray, is_right: np.ndarray, centre: int | None = None
) -> Subregion:
    members = np.flatnonzero(is_left | is_right)
    return Subregion(
        number, members, np.where(is_left[members], LEFT, RIGHT).astype(np.int8), centre
    )


@dataclass(frozen=True)
class MetricJoin:
    """Similarity join that matches sets with a Jaccard similarity of at least `percent` / 100.

    If `spanning` is set, only connected components are needed, so already connected pairs are not compared.
    """

    percent: int
    spanning: bool
    leaf_pairs: int = 2_048

    @property
    def _window(self) -> float:
        return 2 * (100 - self.percent) / 100 + _EPSILON

    def _measure(self, left: Points, right: Points) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairwise Jaccard distances and a mask of the matching pairs."""
        intersection, union = left.overlaps(right)
        return 1 - intersection / union, 100 * intersection >= self.percent * union

    def split(self, points: Points, sample: Points, depth: int) -> Iterator[Subregion]:
        """Assign points to subregions that together cover every matching pair exactly once.

        The split depends only on the region's `sample`, so multiple tasks can assign its points independently.
        """
        distances, is_match = self._measure(sample, sample)
        centre_index = is_match.sum(axis=0).argmax(keepdims=True)
        has_dense_cluster = is_match[:, centre_index].sum() >= max(
            2, len(sample) / PIVOTS
        )
        if self.spanning and sample.sides[0] == BOTH and has_dense_cluster:
            return self._around_centre(points, sample.take(centre_index))
        # Pick pivots in proportion to their share of the sample. Duplicate pivots split their cell by hash.
        nearest = np.sort(
            _find_nearest_pivots(distances[:, :PIVOTS], sample.tokens, depth)
        )
        pivots = sample.take(
            nearest[(2 * np.arange(PIVOTS) + 1) * len(sample) // (2 * PIVOTS)]
        )
        return self._by_pivots(points, pivots, depth)

    def _by_pivots(
        self, points: Points, pivots: Points, depth: int
    ) -> Iterator[Subregion]:
        """Yield a subregion for each Voronoi cell, and one for the boundary windows of each pair of cells.

        If x and y are within r of each other and p and q are their nearest pivots, the triangle inequality gives
        d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r. A point any farther from q has no match in q's cell.
        """
        distances, _ = self._measure(points, pivots)
        cell_ids = _find_nearest_pivots(distances, points.tokens, depth)
        in_window = distances <= distances.min(axis=1, keepdims=True) + self._window
        for number, (i, j) in enumerate(product(range(len(pivots)), repeat=2)):
            mask_i = (cell_ids == i) & in_window[:, j]
            mask_j = (cell_ids == j) & in_window[:, i]
            if points.sides[0] != BOTH:
                yield _cross_join_subregion(
                    number,
                    mask_i & (points.sides == LEFT),
                    mask_j & (points.sides == RIGHT),
                )
            elif i == j:
                yield _self_join_subregion(number, mask_i)
            elif i < j:
                yield _cross_join_subregion(number, mask_i, mask_j)

    def _around_centre(self, points: Points, centre: Points) -> Iterator[Subregion]:
        """Split off the points matching `centre`. It connects them, so a near-duplicate cluster takes linear time."""
        distances, is_match = (matrix[:, 0] for matrix in self._measure(points, centre))
        yield _cross_join_subregion(
            0, is_match, ~is_match & (distances <= self._window), int(centre.ids[0])
        )
        yield _self_join_subregion(1, ~is_match)

    def links(self, points: Points, depth: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a region's matching ID pairs, smaller ID first.

        If `spanning` is set, pair the minimum ID of each connected component with each of its other IDs instead.
        """
        forest = _Forest(points.ids)
        pairs = [(points.ids[:0], points.ids[:0])]
        for left_ids, right_ids in self._search(points, depth, forest):
            if self.spanning:
                forest.connect(left_ids, right_ids)
            else:
                pairs.append(
                    (np.minimum(left_ids, right_ids), np.maximum(left_ids, right_ids))
                )
        return (
            forest.stars() if self.spanning else tuple(map(np.concatenate, zip(*pairs)))
        )

    def _search(
        self, points: Points, depth: int, forest: "_Forest"
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if points.pair_count > self.leaf_pairs:
            sample = points.take(
                np.argsort(mix64(points.tokens + np.uint64(depth)))[:SAMPLE_POINTS]
            )
            for subregion in self.split(points, sample, depth):
                if subregion.centre is not None:
                    cluster_ids = points.ids[subregion.members[subregion.sides == LEFT]]
                    yield cluster_ids, np.full(len(cluster_ids), subregion.centre)
                if not forest.connects(points.ids[subregion.members]):
                    yield from self._search(
                        points.take(subregion.members, subregion.sides),
                        depth + 1,
                        forest,
                    )
        elif points.pair_count:
            left, right = (
                points.take(np.flatnonzero(points.sides != side))
                for side in (RIGHT, LEFT)
            )
            _, is_match = self._measure(left, right)
            left_indices, right_indices = np.nonzero(
                np.triu(is_match, 1) if points.sides[0] == BOTH else is_match
            )
            yield left.ids[left_indices], right.ids[right_indices]


def _find_nearest_pivots(
    distances: np.ndarray, hashes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the column index of each row's minimum distance, breaking ties by hash."""
    tiebreakers = mix64(
        mix64(hashes + np.uint64(depth))[:, None]
        + np.arange(distances.shape[1], dtype=np.uint64)
    ) | np.uint64(1)
    return (tiebreakers * (distances == distances.min(axis=1, keepdims=True))).argmax(
        axis=1
    )


class _Forest:
    """Union-find structure that tracks the connected components of a region's IDs as matches are found."""

    def __init__(self, ids: np.ndarray):
        self._ids = distinct(ids)
        self._roots = np.arange(len(self._ids))

    def connects(self, ids: np.ndarray) -> bool:
        roots = self._roots[np.searchsorted(self._ids, ids)]
        return bool((roots == roots[:1]).all())

    def connect(self, left_ids: np.ndarray, right_ids: np.ndarray) -> None:
        endpoints = np.searchsorted(self._ids, [left_ids, right_ids])
        while ((roots := self._roots[endpoints])[0] != roots[1]).any():
            np.minimum.at(self._roots, roots.max(axis=0), roots.min(axis=0))
            while (self._roots[self._roots] != self._roots).any():
                self._roots = self._roots[self._roots]

    def stars(self) -> tuple[np.ndarray, np.ndarray]:
        is_non_root = self._roots != np.arange(len(self._ids))
        return self._ids[self._roots[is_non_root]], self._ids[is_non_root]
