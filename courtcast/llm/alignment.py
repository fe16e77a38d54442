"""Bounded edit distance checks on sequences of integer-encoded words."""

import numpy as np

from courtcast.execution import register_module_by_value
from courtcast.llm.hashing import GOLDEN_GAMMA

register_module_by_value(__name__)

_STRIP_COLUMNS = 128
_INITIAL_BAND_WIDTH = 128


def label_occurrences(values: np.ndarray) -> np.ndarray:
    """Give duplicates distinct labels. A value's n-th occurrence has the same label in any text."""
    order = np.argsort(values, kind="stable")
    sorted_values = values[order]
    occurrence_index = np.empty(len(values), np.uint64)
    occurrence_index[order] = np.arange(len(values)) - np.searchsorted(
        sorted_values, sorted_values
    )
    return values + occurrence_index * GOLDEN_GAMMA


def count_unmatched_words(left: np.ndarray, right: np.ndarray) -> int:
    """Count the longer text's unmatched words, which gives a lower bound on the edit distance."""
    shared = np.intersect1d(
        label_occurrences(left), label_occurrences(right), assume_unique=True
    )
    return max(len(left), len(right)) - len(shared)


def banded_edit_distance(left: np.ndarray, right: np.ndarray, band: int) -> int:
    """Return the edit distance if it is at most ``band``, otherwise some value above ``band``.

    Uses the bit-parallel algorithm of Myers (1999), computing only cells within ``band`` of the
    diagonal. Each column is stored as two bit vectors, ``vp`` and ``vn``, of positive and negative
    vertical deltas; ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks zero diagonal
    deltas. The row window slides down after each strip of columns.
    """
    if abs(len(left) - len(right)) > band:
        return band + 1
    top = bottom = top_distance = vp = vn = 0
    for start in range(0, len(right), _STRIP_COLUMNS):
        strip = right[start : start + _STRIP_COLUMNS]
        new_top = max(start - band, 0)
        new_bottom = min(start + len(strip) + band, len(left))
        vp |= (1 << (new_bottom - top)) - (1 << (bottom - top))
        dropped_mask = (1 << (new_top - top)) - 1
        top_distance += (
            (vp & dropped_mask).bit_count()
            - (vn & dropped_mask).bit_count()
            + len(strip)
        )
        vp = vp >> (new_top - top)
        vn = vn >> (new_top - top)
        top, bottom = new_top, new_bottom

        window_mask = (1 << (bottom - top)) - 1
        for match_bytes in np.packbits(
            strip[:, None] == left[top:bottom], axis=1, bitorder="little"
        ):
            matches = int.from_bytes(match_bytes.tobytes(), "little")
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            hp = (vn | (window_mask ^ (d0 | vp))) << 1 | 1
            hn = (vp & d0) << 1
            vp = (hn | (window_mask ^ (d0 | hp))) & window_mask
            vn = hp & d0 & window_mask
    return top_distance + vp.bit_count() - vn.bit_count() + len(left) - bottom


def is_within_edit_distance(
    left: np.ndarray, right: np.ndarray, max_edits: int
) -> bool:
    """Check whether the Levenshtein distance between two sequences is at most ``max_edits``.

    The band starts narrow and doubles, so long texts with few differences are cheap to compare.
    """
    lower_bound = count_unmatched_words(left, right)
    if lower_bound > max_edits:
        return False
    band = min(max(2 * lower_bound, _INITIAL_BAND_WIDTH), max_edits)
    while banded_edit_distance(left, right, band) > max_edits:
        if band == max_edits:
            return False
        band = min(2 * band, max_edits)
    return True
