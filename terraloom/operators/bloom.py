"""Bloom filters stored as tables, built and probed with column expressions.

Each key sets five bits in a single 64-bit word (Putze, Sanders and Singler, 2007), so a probe reads one array
element. At two bytes per key, the false positive rate is about 0.5%. There are no false negatives.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_repeat,
    bit_or,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    get,
    lit,
    pmod,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from terraloom.operators.columns import with_columns_evaluated_once

KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
# Number of hash bits needed to select a bit position in a 64-bit word.
_CHOICE_BITS = 6


def _bit_mask(key_hash: Column) -> Column:
    positions = (
        shiftright(key_hash, _CHOICE_BITS * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)


def _word_index(key_hash: Column, n_words_col: str) -> Column:
    return (
        shiftrightunsigned(key_hash, _CHOICE_BITS * _BITS_PER_KEY) % col(n_words_col)
    ).cast("int")


def _to_dense_words(words: Column) -> Column:
    """Convert sorted (word_no, bits) structs to a dense array indexed by `word_no`, filling gaps with zeros."""

    def pad_with_zeros(word: Column, index: Column) -> Column:
        n_skipped = word.word_no - coalesce(get(words, index - 1).word_no + 1, lit(0))
        return array_append(array_repeat(lit(0).cast("long"), n_skipped), word.bits)

    return flatten(transform(words, pad_with_zeros))


@dataclass(frozen=True)
class BloomFilters:
    """Bloom filters on `key`, one for each group of the `per` columns, each sharded into `n_shards` rows."""

    key: Sequence[str]
    per: Sequence[str]
    n_shards: int

    def _shard(self, key_hash: Column) -> Column:
        return pmod(xxhash64(key_hash), self.n_shards)

    def build(self, df: DataFrame, n_tasks: int | None = None) -> DataFrame:
        """Build filters as (per, shard, n_words, words) rows, each sized for its key count. Only hashes are shuffled.

        The union of two datasets' filters is a valid filter for both, with the false positives of both.
        """
        key_hash = col("hashed")
        shard_cols = [*self.per, "shard"]
        hashes = df.select(*self.per, xxhash64(*self.key).alias("hashed")).withColumn(
            "shard", self._shard(key_hash)
        )
        return (
            (hashes.repartition(n_tasks, *shard_cols) if n_tasks else hashes)
            .withColumn(
                "n_words",
                ceil(count("*").over(Window.partitionBy(*shard_cols)) / KEYS_PER_WORD),
            )
            .groupBy(
                *shard_cols,
                "n_words",
                _word_index(key_hash, "n_words").alias("word_no"),
            )
            .agg(bit_or(_bit_mask(key_hash)).alias("bits"))
            .groupBy(*shard_cols, "n_words")
            .agg(sort_array(collect_list(struct("word_no", "bits"))).alias("words"))
            .withColumn("words", _to_dense_words(col("words")))
        )

    def passing(self, df: DataFrame, filters: DataFrame) -> DataFrame:
        """Return rows whose keys may be present, without shuffling `df`. Filters must be small enough to broadcast."""
        return self._sifted(df, filters, "left_semi", lit(True))

    def rejected(self, df: DataFrame, filters: DataFrame, also: Column) -> DataFrame:
        """Return rows whose keys are definitely absent, plus rows that match the `also` condition."""
        return self._sifted(df, filters, "left_anti", ~also)

    def _sifted(
        self, df: DataFrame, filters: DataFrame, how: str, should_probe: Column
    ) -> DataFrame:
        key_hash = col("_hashed")
        broadcast_df = broadcast(
            filters.toDF(*(f"_{name}" for name in filters.columns))
        )
        word = get("_words", _word_index(key_hash, "_n_words"))
        mask = _bit_mask(key_hash)
        conditions = [col(name) == col(f"_{name}") for name in self.per]
        conditions += [
            col("_shard") == self._shard(key_hash),
            should_probe,
            word.bitwiseAND(mask) == mask,
        ]
        return (
            with_columns_evaluated_once(df, _hashed=xxhash64(*self.key))
            .join(broadcast_df, conditions, how)
            .drop("_hashed")
        )
