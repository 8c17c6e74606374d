"""Text scoring with a byte-level context-tree model and a word unigram baseline."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from terraloom.llm.batches import (
    CHUNK_BYTES,
    annotate,
    offsets_to_group_ids,
    sizes_to_offsets,
    run_starts,
)
from terraloom.llm.context_tree import compute_gram_probabilities
from terraloom.llm.key_tables import (
    FrequentKeys,
    Occurrences,
    count_keys,
    aggregate_rare_keys,
)
from terraloom.llm.sharing import share
from terraloom.llm.shuffles import materialize
from terraloom.llm.words import TokenizedTexts

# An n-gram and its text's index within the batch must fit in 63 bits together.
MAX_DEPTH = 5
_TEXT_BITS = 15
SMOOTHING = 0.1
_END_BYTE = ord("\n")


def _words(texts: pa.Array) -> Iterator[Occurrences]:
    words = TokenizedTexts(texts, lower=True)
    encoded = words.strings().dictionary_encode()
    yield Occurrences(
        encoded.dictionary.cast(pa.binary()),
        encoded.indices.to_numpy(),
        offsets_to_group_ids(words.firsts),
    )


def extract_byte_ngrams(texts: pa.Array, depth: int) -> Iterator[Occurrences]:
    """Yield the n-grams ending at each byte of the normalized texts (space-separated words plus a final newline).

    Each text is left-padded with newlines to provide context for its first bytes.
    """
    words = TokenizedTexts(texts, lower=True)
    starts = words.bounds[words.firsts[:-1]]
    ends = words.bounds[words.firsts[1:]]
    words.data[ends[ends > starts] - 1] = _END_BYTE
    offsets = sizes_to_offsets(np.maximum(ends - starts, 1))
    padded = np.insert(
        words.data,
        np.repeat([*starts, len(words.data)], [*(depth + (ends == starts)), 8]),
        _END_BYTE,
    )
    # Each position's n-gram is the bytes ending there, read as a little-endian integer.
    int64_view = np.ndarray(len(padded) - 7, "<i8", padded, strides=(1,))
    n_chunks = max(round(offsets[-1] / CHUNK_BYTES), 1)
    for start, end in pairwise(
        np.linspace(0, offsets[-1], n_chunks + 1).astype(np.int64)
    ):
        text_ids = offsets_to_group_ids(offsets.clip(start, end))
        ngrams = int64_view[np.arange(start, end) + depth * text_ids] & (
            (1 << 8 * (depth + 1)) - 1
        )
        packed_keys = np.sort(ngrams << _TEXT_BITS | text_ids)
        key_starts = run_starts(packed_keys >> _TEXT_BITS)
        key_ids = offsets_to_group_ids(np.append(key_starts, len(packed_keys)))
        yield Occurrences(
            pa.array(packed_keys[key_starts] >> _TEXT_BITS),
            key_ids,
            packed_keys & ((1 << _TEXT_BITS) - 1),
        )


def score_texts(
    docs: DataFrame,
    is_train: Column,
    depth: int = MAX_DEPTH,
    broadcast_keys: int = 1 << 20,
) -> DataFrame:
    """Score every text with models trained on all rows where `is_train` is true. Texts are ASCII-lowercased.

    Returns per row: doc_id; `n_tokens`, its words plus an end token; `n_known`, its tokens seen in training;
    `train_tokens`, the total training token count; `base_score`, its smoothed unigram log10 probability; `score`, its
    log10 probability under context-tree weighting over `depth` bytes; and `bits_per_byte`, the equivalent code length.

    Counts are never pruned; `broadcast_keys` only controls how many are looked up without a shuffle. Null texts are
    treated as empty, and empty texts have only the end token. Duplicate rows are kept in both training and output.
    With no training rows, every byte costs 8 bits. Other columns are ignored, and empty input gives empty output.
    Texts are never truncated for training or scoring.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise ValueError(f"The depth must lie between 0 and {MAX_DEPTH}.")
    ngram_counts = count_keys(
        docs, is_train, lambda texts: extract_byte_ngrams(texts, depth), "long"
    )
    ngrams = materialize(
        compute_gram_probabilities(ngram_counts.withColumnRenamed("key", "gram"), depth)
    )
    ngrams = ngrams.withColumnRenamed("gram", "key")

    word_counts = count_keys(docs, is_train, _words, "binary")
    n_end_tokens = docs.filter(is_train).count()
    n_words, vocab_size = word_counts.agg(
        zeroifnull(F.sum("n_train")), count_if(col("n_train") > 0)
    ).first()
    smoothed_total = (
        n_words + n_end_tokens + SMOOTHING * (vocab_size + (n_end_tokens > 0) + 1)
    )
    words = word_counts.withColumn(
        "log10_p", log10((col("n_train") + SMOOTHING) / smoothed_total)
    )

    # A word takes about four times the memory of an n-gram.
    shared = share(
        docs.sparkSession,
        (
            FrequentKeys(words, broadcast_keys // 4),
            FrequentKeys(ngrams, broadcast_keys),
        ),
    )

    def aggregate_frequent_keys(batch: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        frequent_words, frequent_ngrams = shared()
        return [
            *frequent_words.sum_up(_words(batch["text"]), len(batch)),
            *frequent_ngrams.sum_up(
                extract_byte_ngrams(batch["text"], depth), len(batch)
            ),
        ]

    schema = """n_words long, known_words long, word_sum double, rare_words array<binary>,
                n_bytes long, known_grams long, gram_sum double, rare_grams array<long>"""
    partial_scores = annotate(docs, aggregate_frequent_keys, schema, ["doc_id"])
    partial_scores = materialize(
        partial_scores.withColumn("row_id", monotonically_increasing_id())
    )
    rare_words = aggregate_rare_keys(partial_scores, "rare_words", words).toDF(
        "row_id", "rare_known", "rare_word_sum"
    )
    rare_ngrams = aggregate_rare_keys(partial_scores, "rare_grams", ngrams).select(
        "row_id", "rare_sum"
    )
    score = col("gram_sum") + zeroifnull("rare_sum")
    end_score = math.log10((n_end_tokens + SMOOTHING) / smoothed_total)
    return (
        partial_scores.join(rare_words, "row_id", "left")
        .join(rare_ngrams, "row_id", "left")
        .select(
            "doc_id",
            (col("n_words") + 1).alias("n_tokens"),
            (
                col("known_words") + zeroifnull("rare_known") + int(n_end_tokens > 0)
            ).alias("n_known"),
            lit(n_words + n_end_tokens).cast("long").alias("train_tokens"),
            (col("word_sum") + zeroifnull("rare_word_sum") + end_score).alias(
                "base_score"
            ),
            score.alias("score"),
            (-score / math.log10(2) / col("n_bytes")).alias("bits_per_byte"),
        )
    )
