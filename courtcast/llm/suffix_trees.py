"""Word-level suffix trees, built and searched inside a task for one group of suffixes.

A tree is stored as a suffix array and a longest common prefix (LCP) array: its leaves from left to
right, and the depth at which each leaf branches off from the previous one. The subtree under an
internal node is then a contiguous range of leaves (Abouelhoda, Kurtz and Ohlebusch, 2004), so all
nodes at a given depth are found in one vectorized operation.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import list_lengths, lengths_to_offsets

register_module_by_value(__name__)

_END_SENTINEL = -1


@dataclass(frozen=True)
class SuffixTree:
    leaves: np.ndarray
    branch_depths: np.ndarray

    @classmethod
    def of(cls, suffixes: np.ndarray) -> "SuffixTree":
        """Build a tree from a matrix of word codes with one suffix per row, terminated by -1."""
        sort_keys = suffixes.view(f"V{suffixes.shape[1] * suffixes.itemsize}").ravel()
        leaves = np.argsort(sort_keys)
        sorted_suffixes = suffixes[leaves]
        is_mismatch = (sorted_suffixes[1:] != sorted_suffixes[:-1]) | (
            sorted_suffixes[1:] == _END_SENTINEL
        )
        return cls(leaves, np.concatenate([[0], is_mismatch.argmax(axis=1)]))

    def nodes_at(self, depth: int) -> np.ndarray:
        """For each suffix, return the id of the shallowest node on its path at or below ``depth``."""
        node_ids = np.empty(len(self.leaves), np.int64)
        node_ids[self.leaves] = np.cumsum(self.branch_depths < depth)
        return node_ids


def _gather_codes(
    codes: np.ndarray, starts: np.ndarray, counts: np.ndarray, step: int
) -> np.ndarray:
    """Gather ``counts`` codes from each start, forwards or backwards, into sentinel-padded rows."""
    offsets = np.arange(counts.max() + 1, dtype=np.int32)
    gathered = codes.take(starts[:, None] + step * offsets, mode="clip")
    return np.where(offsets < counts[:, None], gathered, _END_SENTINEL)


def find_maximal_repeats(
    suffixes: pa.RecordBatch, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the word range around each suffix's start that also occurs in a document with a smaller id.

    Each row is the suffix at word ``position`` of ``doc_id``. Its ``passage`` holds the
    ``n_before`` words before that position, followed by the leading words of the suffix.

    The leaves under an internal node of depth d share d words to the right. If they also share the
    ``min_words - d`` words to the left, according to the tree of reversed left contexts, they are
    occurrences of the same repeat, and all occurrences outside its first document are duplicates.
    Returns the start and stop of one word range per suffix, covering all such matches. The range is
    empty if there are none.
    """
    doc_ids, positions, n_before = (
        suffixes[name].to_numpy() for name in ("doc_id", "position", "n_before")
    )
    words = pc.split_pattern(suffixes["passage"], " ")
    codes = words.flatten().dictionary_encode().indices.to_numpy()
    lengths = list_lengths(words)
    starts = (lengths_to_offsets(lengths)[:-1] + n_before).astype(np.int32)
    n_after = lengths - n_before
    right_tree = SuffixTree.of(_gather_codes(codes, starts, n_after, 1))
    left_tree = SuffixTree.of(_gather_codes(codes, starts - 1, n_before, -1))

    left_extent, right_extent = np.zeros((2, len(suffixes)), np.int32)
    for left_depth in range(n_before.max() + 1):
        right_depth = min_words - left_depth
        candidates = np.flatnonzero((n_before >= left_depth) & (n_after >= right_depth))
        node_pair_keys = right_tree.nodes_at(right_depth) * (
            len(suffixes) + 1
        ) + left_tree.nodes_at(left_depth)
        unique_keys, group_ids = np.unique(
            node_pair_keys[candidates], return_inverse=True
        )
        min_doc_ids = np.full(len(unique_keys), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids[candidates])
        duplicates = candidates[doc_ids[candidates] > min_doc_ids[group_ids]]
        left_extent[duplicates], right_extent[duplicates] = left_depth, np.maximum(
            right_extent[duplicates], right_depth
        )
    return positions - left_extent, positions + right_extent
