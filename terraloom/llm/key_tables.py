"""Count keys in texts, such as words or n-grams, and sum a lookup table's values over each text's keys.

The lookup table can be any size. A bounded number of its most frequent keys are broadcast, which resolves nearly
all occurrences map-side. The remaining keys go through a shuffle join, which is not skewed because each is rare.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    length,
    lit,
    log2,
)

from terraloom.llm.batches import lists, pieces
from terraloom.llm.shuffles import materialize
from terraloom.operators.joins import skew_safe_join

_MAX_BUFFERED_KEYS = 1 << 19
_ROWS_PER_BATCH = 1 << 16
_MAX_FREQUENT_KEY_LENGTH = 64


class Occurrences(NamedTuple):
    """The distinct `keys` in a block of texts, with the key index and text index of each occurrence."""

    keys: pa.Array
    key_of: np.ndarray
    text_of: np.ndarray


# Yields the key occurrences in an array of texts block by block, in text order.
KeyExtractor = Callable[[pa.Array], Iterable[Occurrences]]


def _merge_counts(partial_counts: list[pa.Table]) -> pa.Table:
    combined = pa.concat_tables(partial_counts)
    encoded = combined["key"].combine_chunks().dictionary_encode()
    key_idx = encoded.indices.to_numpy()
    sums = {
        name: np.bincount(key_idx, combined[name].to_numpy()).astype(np.int64)
        for name in ("n_train", "n_all")
    }
    # Arrow's pool would otherwise retain the hash table's memory on top of NumPy's allocations.
    pa.default_memory_pool().release_unused()
    return pa.table({"key": encoded.dictionary, **sums})


def _count_per_block(
    batches: Iterable[pa.RecordBatch], find: KeyExtractor
) -> Iterator[pa.Table]:
    for chunk in pieces(batches):
        is_held_out = ~chunk["learns"].to_numpy(zero_copy_only=False)
        for keys, key_idx, text_idx in find(chunk["text"]):
            n_all = np.bincount(key_idx, minlength=len(keys))
            n_train = n_all - np.bincount(
                key_idx[is_held_out[text_idx]], minlength=len(keys)
            )
            yield pa.table({"key": keys, "n_train": n_train, "n_all": n_all})


def _count_per_partition(
    batches: Iterable[pa.RecordBatch], find: KeyExtractor
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate key counts within a partition, flushing the less frequent half when the buffer is too large."""
    buffer: list[pa.Table] = []
    for block_counts in _count_per_block(batches, find):
        buffer.append(block_counts)
        if sum(map(len, buffer)) > 2 * _MAX_BUFFERED_KEYS:
            buffer = [_merge_counts(buffer)]
            if len(buffer[0]) > _MAX_BUFFERED_KEYS:
                counts = buffer[0]["n_all"].to_numpy()
                should_flush = counts <= np.median(counts)
                yield from buffer[0].filter(should_flush).to_batches(_ROWS_PER_BATCH)
                buffer = [buffer[0].filter(~should_flush)]
    if buffer:
        yield from _merge_counts(buffer).to_batches(_ROWS_PER_BATCH)


def count_keys(
    docs: DataFrame, is_train: Column, find: KeyExtractor, key_type: str
) -> DataFrame:
    """Return materialized (key, n_train, n_all) rows: each key's count in rows matching `is_train` and in all rows."""
    flagged_df = docs.select("text", coalesce(is_train, lit(False)).alias("learns"))
    counts_df = flagged_df.mapInArrow(
        partial(_count_per_partition, find=find),
        f"key {key_type}, n_train long, n_all long",
    )
    return materialize(
        counts_df.groupBy("key").agg(
            F.sum("n_train").alias("n_train"), F.sum("n_all").alias("n_all")
        )
    )


class FrequentKeys:
    """In-memory lookup for up to `size` of the most frequent short keys in a (key, n_train, n_all, log10_p) table."""

    def __init__(self, lookup_df: DataFrame, size: int):
        short_df = lookup_df.where(length("key") <= _MAX_FREQUENT_KEY_LENGTH)
        # Bucket frequencies on a log scale, eight buckets per power of two, which gives at most 512 buckets.
        bucket = floor(8 * log2("n_all"))
        buckets, bucket_sizes = np.reshape(
            sorted(short_df.groupBy(bucket).count().collect(), reverse=True), (-1, 2)
        ).T
        cutoff = buckets[np.cumsum(bucket_sizes) > size].max(initial=-1)
        frequent_df = short_df.where(bucket > int(cutoff)).select(
            "key", "log10_p", (col("n_train") > 0).alias("known")
        )
        keys, values, known = (
            array.to_numpy() for array in frequent_df.toArrow().columns
        )
        self._index = pd.Index(keys)
        # Missing keys resolve to index -1, so append a sentinel that contributes nothing.
        self._values = np.append(values, 0)
        self._known = np.append(known, False)

    def sum_up(
        self, blocks: Iterable[Occurrences], n_texts: int
    ) -> list[np.ndarray | pa.Array]:
        """Return each text's key count, known frequent-key count, sum of frequent-key values and remaining keys."""
        n_keys, n_unknown, sums = np.zeros((3, n_texts))
        rare_keys, rare_text_idx = [], []
        for keys, key_idx, text_idx in blocks:
            lookup_idx = self._index.get_indexer(keys.to_numpy(zero_copy_only=False))
            n_keys += np.bincount(text_idx, minlength=n_texts)
            n_unknown += np.bincount(
                text_idx[~self._known[lookup_idx][key_idx]], minlength=n_texts
            )
            sums += np.bincount(text_idx, self._values[lookup_idx][key_idx], n_texts)
            rare_idx = np.flatnonzero((lookup_idx < 0)[key_idx])
            rare_idx = rare_idx[np.argsort(text_idx[rare_idx], kind="stable")]
            rare_keys.append(keys.take(key_idx[rare_idx]))
            rare_text_idx.append(text_idx[rare_idx])
        offsets = np.searchsorted(np.concatenate(rare_text_idx), np.arange(n_texts + 1))
        return [
            n_keys,
            n_keys - n_unknown,
            sums,
            lists(pa.concat_arrays(rare_keys), offsets),
        ]


def aggregate_rare_keys(
    materialized_df: DataFrame, keys_col: str, lookup_df: DataFrame
) -> DataFrame:
    """For each `row_id` with keys in `keys_col`, count the known keys (`rare_known`) and sum all values (`rare_sum`)."""
    exploded_df = materialized_df.select("row_id", explode(keys_col).alias("key"))
    # Cast to decimal so that the sum does not depend on row order.
    value = col("log10_p").cast("decimal(18, 12)")
    return (
        skew_safe_join(
            exploded_df, lookup_df.select("key", "n_train", "log10_p"), ["key"]
        )
        .groupBy("row_id")
        .agg(
            count_if(col("n_train") > 0).alias("rare_known"),
            F.sum(value).cast("double").alias("rare_sum"),
        )
    )
