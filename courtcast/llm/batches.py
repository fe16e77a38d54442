"""Help for tasks that work on Arrow batches with numpy."""

import ctypes
import sys
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.execution import register_module_by_value

register_module_by_value(__name__)


def release_freed_memory() -> None:
    """Hand back to the system what Arrow's and the C library's allocators keep for later use."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Where each of some runs starts when they are laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of ``range(start, start + length)`` for each run, end to end."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values`` along the first axis; zero for an empty run."""
    sums = np.zeros((len(lengths), *values.shape[1:]), values.dtype)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(values, lengths_to_offsets(lengths)[:-1][filled])
    return sums


def build_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | Sequence[int]
) -> pa.ListArray:
    """``values`` cut into lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    """The length of each list; zero for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def padded(
    values: np.ndarray, lengths: np.ndarray, width: int, filler: int = 0
) -> np.ndarray:
    """Runs of ``values`` as the rows of a matrix, filled up on the right."""
    matrix = np.full((len(lengths), width), filler, values.dtype)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix


def slice_by_weight(weights: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut rows into slices that, but for their last row, weigh less than ``budget``."""
    starts = np.flatnonzero(
        np.diff(lengths_to_offsets(weights)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(weights)])
    )


def slice_by_bytes(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut texts into slices of about ``max_bytes``, which bounds a task's working memory."""
    return slice_by_weight(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def find_group_starts(rows: pa.RecordBatch, key: Sequence[str]) -> np.ndarray:
    """The first row of each run of equal keys. Keys must not be null."""
    starts = np.arange(rows.num_rows) == 0
    for name in key:
        starts[1:] |= pc.not_equal(rows[name][1:], rows[name][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.flatnonzero(starts)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that none ends within a group.

    Many small groups then share one call, where a grouped map would pay for a call each.
    """
    unfinished = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*unfinished, batch])
        last_start = find_group_starts(rows, key)[-1]
        if last_start:
            yield rows[:last_start]
        unfinished = [rows[last_start:]]
    yield from unfinished
