"""Task-local batch tokenization from a ``tokenizers`` definition."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from courtcast.execution import register_module_by_value
from courtcast.llm.batches import (
    build_list_array,
    list_lengths,
    segment_sums,
    slice_by_weight,
    slice_by_bytes,
)

register_module_by_value(__name__)

_MAX_JOINED_TEXT_BYTES = 1 << 8
_BYTES_PER_CALL = 1 << 15
_LOOKUP_BYTES = 1 << 24
_SLICE_WORDS = 1 << 18
_MAX_REMEMBERED_BYTES = 1 << 26
_SEPARATOR = " \x00 "


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer's JSON definition, serialized with each task.

    Set ``by_words`` if the tokenizer drops ASCII whitespace and never merges across it, as with
    end-of-word-suffix tokenizers. The ids are the same, but each task caches them per distinct word.
    """

    definition: str
    by_words: bool = False

    @classmethod
    def from_file(cls, path: str, by_words: bool = False) -> "TokenizerSpec":
        return cls(Path(path).read_text(encoding="utf-8"), by_words)

    def load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class TextEncoder:
    """Encodes whole texts without adding special tokens."""

    def __init__(self, spec: TokenizerSpec):
        self._tokenizer = spec.load()
        self._by_words = spec.by_words
        self._separator_ids = self._encode_each([_SEPARATOR]).flatten().to_numpy()
        self._forget()

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text in batches, preserving input order."""
        if not self._by_words:
            for text_slice in slice_by_bytes(texts, _BYTES_PER_CALL):
                yield self._encode_each(texts[text_slice].to_pylist())
            return
        for text_slice in slice_by_bytes(texts, _LOOKUP_BYTES):
            words = pc.ascii_split_whitespace(texts[text_slice])
            dict_encoded = words.flatten().dictionary_encode()
            word_ids = self._look_up(dict_encoded.dictionary)
            # Arrow's pool would otherwise retain the hash table memory, which NumPy cannot reuse.
            pa.default_memory_pool().release_unused()
            codes = build_list_array(dict_encoded.indices, list_lengths(words))
            for chunk in slice_by_weight(list_lengths(codes), _SLICE_WORDS):
                ids = word_ids.take(codes[chunk].flatten())
                ids_per_text = segment_sums(
                    list_lengths(ids), list_lengths(codes[chunk])
                )
                yield build_list_array(ids.flatten(), ids_per_text)

    def _forget(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, calling the tokenizer only for cache misses."""
        if self._words.nbytes + self._word_ids.nbytes > _MAX_REMEMBERED_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        misses = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = (misses[chunk] for chunk in slice_by_bytes(misses, _BYTES_PER_CALL))
        self._words = pa.concat_arrays([self._words, misses])
        self._word_ids = pa.concat_arrays(
            [self._word_ids, *map(self._encode_joined, batches)]
        )
        return self._word_ids.take(cache_indices)

    def _encode_joined(self, words: pa.Array) -> pa.ListArray:
        """Encode words as concatenated texts for speed, or singly if any contains the separator."""
        if len(self._separator_ids) == 1:
            sizes = [
                chunk.stop - chunk.start
                for chunk in slice_by_bytes(words, _MAX_JOINED_TEXT_BYTES)
            ]
            texts = pc.binary_join(
                build_list_array(words, sizes), _SEPARATOR
            ).to_pylist()
            ids = (
                self._encode_each([text + _SEPARATOR for text in texts])
                .flatten()
                .to_numpy()
            )
            word_ends = np.flatnonzero(ids == self._separator_ids)
            if len(word_ends) == len(words):
                return build_list_array(
                    np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
                )
        return self._encode_each(words.to_pylist())

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return build_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )
