"""In-memory metric similarity join for one task's block: pivot selection, Voronoi partitioning and exact comparison.

Jaccard distance, one minus the similarity, satisfies the triangle inequality. A region compares its *probes* with its
*targets*. Partitioning it assigns each probe to one cell and replicates each target to every cell in which it could
have a match, so each ordered pair is examined exactly once regardless of recursion depth.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from sharetide.llm.words import distinct

PIVOT_SAMPLE = 32
# A cell is split again only if it retains at most this fraction of its parent's targets.
PROGRESS = 0.8

# Nearly all sets are at distance 1 from nearly all pivots. Sets with no pivot within this distance share an outer cell.
_REACH = 0.5
_ROUNDING = 1e-9
_LEAF_PAIRS = 256
_TILE = 512
_MATRIX_CELLS = 4_000_000


class ShingleSets(NamedTuple):
    """Sets of shingles. ``members`` may omit shingles unique to one set, while ``sizes`` holds the full set sizes."""

    members: Sequence[np.ndarray]
    sizes: np.ndarray

    @classmethod
    def of(cls, members: Sequence[np.ndarray]) -> ShingleSets:
        return cls(members, np.array([len(shingles) for shingles in members], np.int64))

    def take(self, rows: np.ndarray) -> ShingleSets:
        return ShingleSets([self.members[row] for row in rows], self.sizes[rows])


class Cell(NamedTuple):
    """Boolean masks over a region's rows. In a ``clique`` all rows are known to be similar without being compared."""

    name: str
    probes: np.ndarray
    targets: np.ndarray
    clique: bool = False


def overlaps(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying incidence matrices over the shingles common to both sides."""
    flat = [np.concatenate(side.members) for side in (left, right)]
    shared = np.intersect1d(*map(distinct, flat), assume_unique=True)
    row_indices = [
        np.repeat(np.arange(len(side.sizes)), [len(s) for s in side.members])
        for side in (left, right)
    ]
    counts = np.zeros((len(left.sizes), len(right.sizes)), np.int64)
    chunk_size = max(1, _MATRIX_CELLS // sum(counts.shape))
    for start in range(0, len(shared), chunk_size):
        columns = shared[start : start + chunk_size]
        incidence = []
        for shingles, rows, n_rows in zip(flat, row_indices, counts.shape, strict=True):
            in_range = np.flatnonzero(
                (shingles >= columns[0]) & (shingles <= columns[-1])
            )
            positions = np.searchsorted(columns, shingles[in_range])
            found = columns[positions] == shingles[in_range]
            incidence.append(np.zeros((n_rows, len(columns)), np.float32))
            incidence[-1][rows[in_range[found]], positions[found]] = 1
        counts += (incidence[0] @ incidence[1].T).astype(np.int64)
    return counts


def jaccard_distances(left: ShingleSets, right: ShingleSets) -> np.ndarray:
    intersection = overlaps(left, right)
    return 1 - intersection / (left.sizes[:, None] + right.sizes - intersection)


def choose_pivots(sample: ShingleSets) -> ShingleSets:
    """Return one pivot per cluster in the sample, approximating its centre by a majority vote on shingles."""
    is_near = jaccard_distances(sample, sample) <= _REACH
    unassigned = np.ones(len(sample.sizes), bool)
    pivots = []
    np.fill_diagonal(is_near, True)
    while unassigned.any():
        cluster = np.flatnonzero(is_near[unassigned.argmax()] & unassigned)
        shingles, counts = np.unique(
            np.concatenate(sample.take(cluster).members), return_counts=True
        )
        pivots.append(shingles[2 * counts > len(cluster)])
        unassigned[cluster] = False
    return ShingleSets.of(pivots)


def cells(
    sets: ShingleSets,
    probes: np.ndarray,
    targets: np.ndarray,
    pivots: ShingleSets,
    threshold: Fraction,
) -> Iterator[Cell]:
    """Assign probes to their nearest pivot and replicate targets to every cell the triangle inequality cannot prune.

    A matching target is at most twice the radius further from the probe's pivot than from its own. Rows within half
    the radius of a pivot are all similar, so those probes only need to be compared with the surrounding ring.
    """
    radius = float(1 - threshold)
    pivot_distances = jaccard_distances(sets, pivots)
    nearest_pivot = pivot_distances.argmin(axis=1)
    min_distance = pivot_distances.min(axis=1)
    yield Cell(
        "outer",
        probes & (min_distance > _REACH),
        targets & (min_distance > _REACH - radius - _ROUNDING),
    )
    for pivot_id, distance in enumerate(pivot_distances.T):
        assigned = probes & (nearest_pivot == pivot_id) & (distance <= _REACH)
        in_core = distance <= radius / 2 - _ROUNDING
        in_window = (
            distance
            <= np.minimum(min_distance + 2 * radius, _REACH + radius) + _ROUNDING
        )
        yield Cell(f"{pivot_id}", assigned & ~in_core, targets & in_window)
        yield Cell(
            f"{pivot_id}core", assigned & in_core, targets & in_core, clique=True
        )
        yield Cell(
            f"{pivot_id}ring",
            assigned & in_core,
            targets & ~in_core & (distance <= 1.5 * radius + _ROUNDING),
        )


class RegionJoin:
    """Joins one region, storing each row's match count (``links``) and union-find ``root`` instead of the pairs.

    Each row represents ``copies`` documents. The two rows of the same ``node`` are never matched with each other.
    """

    def __init__(
        self,
        sets: ShingleSets,
        nodes: np.ndarray,
        copies: np.ndarray,
        threshold: Fraction,
    ) -> None:
        self.sets = _keep_shared_shingles(sets)
        self.nodes = nodes
        self.copies = copies
        self.threshold = threshold
        self.links = np.zeros(len(nodes), np.int64)
        self.root = np.arange(len(nodes))

    def run(self, probes: np.ndarray, targets: np.ndarray) -> None:
        n_shared = ShingleSets.of(self.sets.members).sizes
        rows = np.flatnonzero(
            n_shared * self.threshold.denominator
            >= self.sets.sizes * self.threshold.numerator
        )
        self._join(rows, probes[rows], targets[rows], np.inf)

    def _join(
        self,
        rows: np.ndarray,
        probes: np.ndarray,
        targets: np.ndarray,
        n_parent_targets: float,
    ) -> None:
        n_targets = targets.sum()
        if (
            probes.sum() * n_targets <= _LEAF_PAIRS
            or n_targets > PROGRESS * n_parent_targets
        ):
            self._compare(rows[probes], rows[targets])
            return
        pivots = choose_pivots(
            self.sets.take(
                np.random.default_rng(0).permutation(rows[probes])[:PIVOT_SAMPLE]
            )
        )
        for cell in cells(
            self.sets.take(rows), probes, targets, pivots, self.threshold
        ):
            in_cell = cell.probes | cell.targets
            if not cell.clique:
                self._join(
                    rows[in_cell],
                    cell.probes[in_cell],
                    cell.targets[in_cell],
                    n_targets,
                )
            elif cell.probes.any():
                probe_rows = rows[cell.probes]
                target_rows = rows[cell.targets]
                self_matches = self.copies[probe_rows] * np.isin(
                    self.nodes[probe_rows], self.nodes[target_rows]
                )
                self.links[probe_rows] += self.copies[target_rows].sum() - self_matches
                self._unite(rows[in_cell], np.full(in_cell.sum(), probe_rows[0]))

    def _compare(self, probe_rows: np.ndarray, target_rows: np.ndarray) -> None:
        for left in (
            probe_rows[i : i + _TILE] for i in range(0, len(probe_rows), _TILE)
        ):
            for right in (
                target_rows[i : i + _TILE] for i in range(0, len(target_rows), _TILE)
            ):
                intersection = overlaps(self.sets.take(left), self.sets.take(right))
                union = (
                    self.sets.sizes[left, None] + self.sets.sizes[right] - intersection
                )
                is_match = (
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                )
                is_match &= self.nodes[left, None] != self.nodes[right]
                self.links[left] += is_match @ self.copies[right]
                left_indices, right_indices = np.nonzero(is_match)
                self._unite(left[left_indices], right[right_indices])

    def _unite(self, src: np.ndarray, dst: np.ndarray) -> None:
        while (roots_differ := self.root[src] != self.root[dst]).any():
            src = self.root[src[roots_differ]]
            dst = self.root[dst[roots_differ]]
            np.minimum.at(self.root, np.maximum(src, dst), np.minimum(src, dst))
            while (self.root[self.root] != self.root).any():
                self.root = self.root[self.root]


def _keep_shared_shingles(sets: ShingleSets) -> ShingleSets:
    flat = np.concatenate(sets.members)
    order = np.argsort(flat)
    duplicates = np.flatnonzero(flat[order[1:]] == flat[order[:-1]])
    is_shared = np.zeros(len(flat), bool)
    is_shared[order[duplicates]] = is_shared[order[duplicates + 1]] = True
    end_offsets = np.cumsum(is_shared)[np.cumsum(sets.sizes) - 1]
    return ShingleSets(np.split(flat[is_shared], end_offsets[:-1]), sets.sizes)
