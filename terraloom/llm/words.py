"""Tokenization on ASCII whitespace, as column expressions and as array operations inside tasks."""

import string
from collections.abc import Callable, Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import array_remove, coalesce, lit, split, translate

from terraloom.functions import ColumnOrName
from terraloom.llm.batches import (
    buffer_to_byte_strings,
    sizes_to_offsets,
    concat_ranges,
    texts_to_buffer,
)

HASH_SEED = 42
_SPACE_BYTE = 0x20
_SPANS_PER_BATCH = 1 << 16


def extract_words(text: ColumnOrName) -> Column:
    """Split text into an array of words. Null text returns an empty array."""
    return array_remove(split(coalesce(text, lit("")), r"[\x20\x09-\x0D]+"), "")


def ascii_lower(text: ColumnOrName) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mix of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string, hashing each distinct value only once."""
    encoded = strings.dictionary_encode()
    distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )[encoded.indices.to_numpy()]


class TokenizedTexts:
    """A batch of tokenized texts, with words indexed consecutively across the batch.

    `raw` holds the input texts, each followed by a space, and text t is `raw[borders[t]:borders[t + 1]]`.
    Its word indices run from `firsts[t]` to `firsts[t + 1]` (exclusive), and word w starts at `raw[origins[w]]`.
    `data` holds only the words, each followed by one space: word w and its space are `data[bounds[w]:bounds[w + 1]]`.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = texts.cast(pa.string()).fill_null("")
        padded_texts = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", " "
        )
        self.raw, self.borders = texts_to_buffer(padded_texts)
        is_word_byte = (self.raw != _SPACE_BYTE) & (
            self.raw - np.uint8(0x09) > 0x0D - 0x09
        )
        prev_is_word_byte = np.roll(is_word_byte, 1)
        word_boundaries = np.flatnonzero(is_word_byte != prev_is_word_byte)
        self.origins = word_boundaries[::2]
        self.firsts = np.searchsorted(self.origins, self.borders)
        self.bounds = sizes_to_offsets(word_boundaries[1::2] - self.origins + 1)
        self.data = self.raw[is_word_byte | prev_is_word_byte]
        self.data[self.bounds[1:] - 1] = _SPACE_BYTE

    def __len__(self) -> int:
        return len(self.origins)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def strings(self) -> pa.Array:
        """Return each word as a byte string, including its trailing space."""
        return buffer_to_byte_strings(self.data, self.bounds)

    def digests(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        hash_fn: Callable[[bytes, int], object],
    ) -> Iterator:
        """Apply `hash_fn` to the words in each [start, end) span, joined by single spaces."""
        text = self.data.tobytes()

        def hash_batch(offset: int) -> Iterator:
            byte_starts = self.bounds[
                starts[offset : offset + _SPANS_PER_BATCH]
            ].tolist()
            byte_ends = (
                self.bounds[ends[offset : offset + _SPANS_PER_BATCH]] - 1
            ).tolist()
            return map(
                hash_fn,
                [text[start:end] for start, end in zip(byte_starts, byte_ends)],
                repeat(HASH_SEED),
            )

        return chain.from_iterable(
            map(hash_batch, range(0, len(starts), _SPANS_PER_BATCH))
        )

    def shingle_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of every `length`-word shingle, and each text's offsets into the hashes.

        A text shorter than `length` words produces one shingle, and a text without words produces none.
        """
        widths = np.minimum(self.counts, length)
        shingle_counts = np.where(widths > 0, self.counts - widths + 1, 0)
        starts = concat_ranges(self.firsts[:-1], shingle_counts)
        hashes = self.digests(
            starts, starts + np.repeat(widths, shingle_counts), xxhash.xxh64_intdigest
        )
        return np.fromiter(hashes, np.uint64, len(starts)), sizes_to_offsets(
            shingle_counts
        )
