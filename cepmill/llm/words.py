"""Vectorized word tokenization for a batch of texts."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from cepmill.llm.arrays import from_byte_buffer, to_byte_buffer, expand_ranges

SPACE = 0x20


def _build_translation_table(separators: bytes) -> bytes:
    return bytes.maketrans(separators, b" " * len(separators))


# Translation tables that map separators to spaces. Non-ASCII bytes count as word characters.
PRESERVE_CASE = _build_translation_table(b"\t\n\v\f\r")
LOWER_CASE = PRESERVE_CASE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(
    bytes(c for c in range(128) if not chr(c).isalnum())
).lower()
LOWER_LETTERS = _build_translation_table(
    bytes(c for c in range(128) if not chr(c).isalpha())
).lower()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    `data` holds every word followed by one space, and `offsets` holds the word boundaries in
    `data`. Text i spans word indices `bounds[i]` to `bounds[i + 1]` (exclusive).
    """

    data: np.ndarray
    offsets: np.ndarray
    bounds: np.ndarray
    _padded_ends: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, translation_table: bytes = PRESERVE_CASE
    ) -> TokenizedTexts:
        """Apply `translation_table` and split into words. `texts` must not contain nulls."""
        raw_bytes, text_offsets = to_byte_buffer(texts)
        translated = np.frombuffer(
            raw_bytes.tobytes().translate(translation_table), np.uint8
        )
        padded = np.insert(translated, text_offsets[1:], SPACE)
        word_mask = padded != SPACE
        keep_mask = word_mask.copy()
        keep_mask[1:] |= word_mask[:-1]
        ends = np.flatnonzero(keep_mask ^ word_mask)
        data = padded[keep_mask]
        offsets = np.concatenate([[0], np.flatnonzero(data == SPACE) + 1])
        return cls(
            data,
            offsets,
            np.searchsorted(ends, text_offsets + np.arange(len(text_offsets))),
            ends,
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self) -> np.ndarray:
        """Return the word count of each text."""
        return np.diff(self.bounds)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in bytes."""
        return np.diff(self.offsets) - 1

    def rows(self) -> np.ndarray:
        """Return the row index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def source_starts(self) -> np.ndarray:
        """Return each word's start offset in the original byte buffer."""
        return self._padded_ends - self.lengths() - self.rows()

    def window_starts(self, window: int) -> np.ndarray:
        """Return the start index of every n-gram of `window` words within a single text."""
        return expand_ranges(
            self.bounds[:-1], np.maximum(self.counts() - window + 1, 0)
        )

    def values(self) -> pa.Array:
        """Return the words, each with its trailing space."""
        return from_byte_buffer(self.data, self.offsets)

    def ids(self) -> np.ndarray:
        """Return each word's dictionary ID. IDs are only comparable within this batch."""
        return self._encoded.indices.to_numpy()

    def vocabulary(self) -> pa.Array:
        """Return the distinct words, ordered by ID."""
        return self._encoded.dictionary

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        distinct_words = self.vocabulary().to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct_words),
            np.uint64,
            len(distinct_words),
        )
        return hashes[self.ids()]

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values().dictionary_encode()
