"""Growing binary trees on binned rows that fit in one task.

Trees are numbered from 1. A root is node 1, and the children of node n are 2n and 2n + 1. All that
is random is a hash, so a node gets the same split wherever it is grown.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

from courtcast.execution import register_module_by_value
from courtcast.functions.metrics import MODEL_FEATURES
from courtcast.functions.numeric import POISSON_BOUNDS
from courtcast.models.forest import features_per_split

register_module_by_value(__name__)

N_CANDIDATE_FEATURES = features_per_split(len(MODEL_FEATURES))
FEATURE_SUBSETS = np.array(
    list(combinations(range(len(MODEL_FEATURES)), N_CANDIDATE_FEATURES))
)


def _murmur3(*fields: np.ndarray) -> np.ndarray:
    """The 32-bit MurmurHash3 of numbers of 4 or 8 bytes, which SQL's ``hash`` gives too."""

    def rotated(words: np.ndarray, bits: int) -> np.ndarray:
        return words << bits | words >> 32 - bits

    state = np.uint32([42])
    for field in fields:
        for words in np.moveaxis(field[..., None].view(np.uint32), -1, 0):
            mixed = rotated(words * 0xCC9E2D51, 15) * 0x1B873593
            state = rotated(state ^ mixed, 13) * 5 + 0xE6546B64
        state ^= field.itemsize
        state = (state ^ state >> 16) * 0x85EBCA6B
        state = (state ^ state >> 13) * 0xC2B2AE35
        state ^= state >> 16
    return state.view(np.int32)


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    is_last = np.ones(len(values), bool)
    is_last[:-1] = values[:-1] != values[1:]
    return np.flatnonzero(is_last)


def unpack_class_counts(drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The negative and the positive counts that ``TreeGrower.draw`` packs into a byte."""
    return drawn & 15, drawn >> 4 & 15


def weighted_positive_fraction(
    negative: np.ndarray, positive: np.ndarray, balance: float
) -> np.ndarray:
    """The share of positive rows when each weighs ``balance``; NaN without rows."""
    weight = positive * balance
    with np.errstate(invalid="ignore"):
        return weight / (negative + weight)


def average_tree_probabilities(by_tree: Iterable[np.ndarray]) -> pa.Array:
    """Each column's mean over matrices with a row per tree. Trees that drew nothing don't count."""
    total = n_trees = 0
    for shares in by_tree:
        total += np.nansum(shares, axis=0, dtype=np.float64)
        n_trees += np.isfinite(shares).sum(axis=0)
    return pa.array(total / np.maximum(n_trees, 1), mask=n_trees == 0)


@dataclass(frozen=True)
class TreeGrower:
    """The steps of a task, under the values of ``ForestSettings``."""

    num_trees: int
    seed: int
    max_depth: int
    min_leaf_rows: int
    max_bins: int

    def _hash(self, trees: np.ndarray, *fields: np.ndarray) -> np.ndarray:
        seed = np.array(
            [self.seed], np.int32 if -(2**31) <= self.seed < 2**31 else np.int64
        )
        return _murmur3(seed, np.int32(trees), *fields)

    def draw(
        self, trees: np.ndarray, labels: np.ndarray, *identity: np.ndarray
    ) -> np.ndarray:
        """How often each tree draws each row: a Poisson count from the row's ``identity``."""
        hashed = self._hash(np.reshape(trees, (-1, 1)), *identity)
        counts = sum((hashed >= bound).view(np.uint8) for bound in POISSON_BOUNDS)
        return counts << np.uint8(4 * labels)

    def candidates(self, trees: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """For each node, the features that it may split on."""
        return FEATURE_SUBSETS[
            self._hash(trees, np.int64(nodes)) % len(FEATURE_SUBSETS)
        ]

    def best_cuts(
        self, cells: np.ndarray, so_far: list[np.ndarray], balance: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The cut of least Gini impurity for each node that has one, and its two sides' shares.

        ``cells`` number the filled bins by node, candidate and bin, in rising order, and ``so_far``
        has each class's running count over them. A cut is given as the last cell on its left.
        """
        ends = _find_run_ends(cells // self.max_bins)
        lengths = np.diff(ends, prepend=-1)
        left = [n - np.repeat(np.append(0, n[ends[:-1]]), lengths) for n in so_far]
        right = [np.repeat(n[ends], lengths) - n for n in so_far]
        shares = weighted_positive_fraction(*left, balance), weighted_positive_fraction(
            *right, balance
        )
        impurity = left[0] * shares[0] + right[0] * shares[1]
        impurity[
            np.minimum(np.add(*left), np.add(*right)) < max(self.min_leaf_rows, 1)
        ] = np.inf

        per_node = lengths.reshape(-1, N_CANDIDATE_FEATURES).sum(axis=1)
        least = np.minimum.reduceat(impurity, np.cumsum(per_node) - per_node)
        least[np.isinf(least)] = np.nan
        tied = np.flatnonzero(impurity == np.repeat(least, per_node))[::-1]
        best = tied[
            _find_run_ends(cells[tied] // (N_CANDIDATE_FEATURES * self.max_bins))
        ]
        return cells[best], np.column_stack([side[best] for side in shares])

    def leaf_shares(
        self,
        bins: np.ndarray,
        drawn: np.ndarray,
        trees: np.ndarray,
        root: int,
        balance: float,
    ) -> np.ndarray:
        """Grow ``trees`` from node ``root`` down, and give each row its leaf's share in each.

        ``bins`` has a column per feature, and ``drawn`` a row per tree. Rows that a tree has not
        drawn ride along without a say.
        """
        trees, nodes = np.int32(trees), np.full(len(trees), root)
        shares = weighted_positive_fraction(
            *(n.sum(axis=1) for n in unpack_class_counts(drawn)), balance
        )
        reached = np.repeat(shares, len(bins))
        is_mixed = ((shares > 0) & (shares < 1))[:, None]
        # Drawn rows come first and stay first, so that they are always a slice.
        samples, riders = (
            np.flatnonzero(is_mixed & part) for part in (drawn > 0, drawn == 0)
        )
        places = np.append(samples, riders)
        counts = drawn.take(samples)
        slots = places // len(bins)
        offsets = places % len(bins) * bins.shape[1]
        for _ in range(root.bit_length() - 1, self.max_depth):
            if not len(counts):
                break
            candidates = self.candidates(trees, nodes)
            runs = (
                slots[: len(counts)] * N_CANDIDATE_FEATURES
                + np.arange(N_CANDIDATE_FEATURES)[:, None]
            )
            cells = runs * self.max_bins + bins.take(
                offsets[: len(counts)] + candidates.take(runs)
            )
            packed = np.sort(cells << 8 | counts, axis=None)
            ends = _find_run_ends(packed >> 8)
            so_far = [
                np.float64(np.cumsum(n)[ends]) for n in unpack_class_counts(packed)
            ]
            cuts, sides = self.best_cuts(packed[ends] >> 8, so_far, balance)

            split = cuts // (N_CANDIDATE_FEATURES * self.max_bins)
            feature, last_bin = np.zeros((2, len(nodes)), np.int64)
            feature[split] = candidates.take(cuts // self.max_bins)
            last_bin[split] = cuts % self.max_bins
            shares, is_mixed = np.column_stack([shares, shares]), np.zeros(
                (len(nodes), 2), bool
            )
            shares[split], is_mixed[split] = sides, (sides > 0) & (sides < 1)
            children = 2 * slots + (
                bins.take(offsets + feature[slots]) > last_bin[slots]
            )
            reached[places] = shares.take(children)

            going_on = np.flatnonzero(is_mixed.take(children))
            kept = np.flatnonzero(is_mixed)
            counts = counts[going_on[: np.searchsorted(going_on, len(counts))]]
            places = places[going_on]
            offsets = offsets[going_on]
            slots = (np.cumsum(is_mixed) - 1)[children[going_on]]
            trees = trees[kept // 2]
            nodes = 2 * nodes[kept // 2] + kept % 2
            shares = shares.take(kept)
        return reached.reshape(drawn.shape)
