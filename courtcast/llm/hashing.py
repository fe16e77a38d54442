"""Word and n-gram hashes that are deterministic across processes."""

from collections.abc import Sequence

import numpy as np
import xxhash

from courtcast.execution import register_module_by_value

register_module_by_value(__name__)

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIER_1
    values = (values ^ (values >> 27)) * _MIX_MULTIPLIER_2
    return values ^ (values >> 31)


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_ngrams(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return an order-sensitive hash of each sliding window of ``n`` consecutive hashes."""
    n_windows = max(len(hashes) - n + 1, 0)
    ngram_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(n):
        ngram_hashes += hashes[offset : offset + n_windows]
        ngram_hashes *= GOLDEN_GAMMA
    return mix64(ngram_hashes)
