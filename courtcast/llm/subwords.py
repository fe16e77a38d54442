"""Text features as bags of hashed character n-grams, which are robust to misspellings."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import (
    build_list_array,
    list_lengths,
    lengths_to_offsets,
    concat_ranges,
    segment_sums,
)
from courtcast.llm.hashing import GOLDEN_GAMMA, hash_ngrams, mix64

register_module_by_value(__name__)


@dataclass(frozen=True)
class SubwordBags:
    """A batch of texts as lists of word ids, with each distinct word as a list of hash buckets.

    This is the sparse matrix that averages each text's subwords, stored as two factors so that each
    word is expanded into subwords only once, however often it occurs.
    """

    words_per_text: np.ndarray
    words: np.ndarray
    subwords_per_word: np.ndarray
    buckets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, ngram_lengths: tuple[int, ...], n_buckets: int
    ) -> "SubwordBags":
        """Hash each word and its n-grams into buckets, lowercased and with boundary markers."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        trimmed = pc.ascii_trim(encoded.dictionary, string.punctuation)
        normalized = pc.utf8_lower(trimmed).dictionary_encode()
        delimited = "".join(f"<{word}>" for word in normalized.dictionary.to_pylist())
        code_points = np.frombuffer(delimited.encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        lengths = pc.utf8_length(normalized.dictionary).to_numpy() + 2

        word_hashes = segment_sums(
            mix64(
                code_points + concat_ranges(0, lengths).astype(np.uint64) * GOLDEN_GAMMA
            ),
            lengths,
        )
        counts = [np.int32(lengths > 2)]
        hashes = [word_hashes[lengths > 2]]
        for ngram_length in ngram_lengths:
            counts.append(np.maximum(lengths - ngram_length + 1, 0))
            ngram_starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts[-1])
            hashes.append(hash_ngrams(code_points, ngram_length)[ngram_starts])
        write_offsets = lengths_to_offsets(sum(counts))
        buckets = np.empty(write_offsets[-1], np.int32)
        for count, subword_hashes in zip(counts, hashes):
            buckets[concat_ranges(write_offsets[:-1], count)] = (
                subword_hashes % n_buckets
            )
            write_offsets[:-1] += count
        word_ids = normalized.indices.to_numpy()[encoded.indices.to_numpy()]
        return cls(list_lengths(tokens), word_ids, sum(counts), buckets)

    def average(self, bucket_values: np.ndarray) -> np.ndarray:
        """Return the mean of ``bucket_values`` over each text's subwords, or zero if it has none."""
        word_sums = segment_sums(bucket_values[self.buckets], self.subwords_per_word)
        return (
            segment_sums(word_sums[self.words], self.words_per_text) / self._bag_sizes()
        )

    def spread(self, text_values: np.ndarray, n_buckets: int) -> np.ndarray:
        """Scatter-add each text's value to its subwords' buckets (the transpose of ``average``)."""
        token_values = np.repeat(text_values / self._bag_sizes(), self.words_per_text)
        word_sums = np.bincount(self.words, token_values)
        return np.bincount(
            self.buckets, np.repeat(word_sums, self.subwords_per_word), n_buckets
        )

    def text_counts(self, mask: np.ndarray, n_buckets: int) -> np.ndarray:
        """Return each bucket's document frequency among the texts selected by ``mask``."""
        word_buckets = build_list_array(self.buckets, self.subwords_per_word)
        counts = np.zeros(n_buckets, np.int32)
        for word_ids in build_list_array(self.words, self.words_per_text).filter(mask):
            counts[word_buckets.take(word_ids.values).flatten().to_numpy()] += 1
        return counts

    def _bag_sizes(self) -> np.ndarray:
        return np.maximum(
            segment_sums(self.subwords_per_word[self.words], self.words_per_text), 1
        )
