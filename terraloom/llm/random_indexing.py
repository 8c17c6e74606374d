"""Random-indexing word vectors (Kanerva, Kristofersson and Holst, 2000) and per-document pooling.

Each token has a fixed, sparse index vector of random +1 and -1 entries. Its word vector is the sum of the index
vectors of its left and right neighbours across the corpus, so tokens in similar contexts get similar vectors. Tokens
are hashed to a fixed number of rows, which bounds the size of the embedding table regardless of vocabulary size.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from terraloom.llm.batches import buffer_to_byte_strings, pieces
from terraloom.llm.words import TokenizedTexts, hash_strings, mix64

N_ROWS = 1 << 15
DIMENSIONS = 64
N_POOLED = 2 * DIMENSIONS + 4
_INDEX_ENTRIES = 2
_N_BLOCKS = 64
_TASKS_PER_MERGE_GROUP = 512
_TOKENS_AT_ONCE = 1 << 12
_IS_SYMBOL = np.array(
    [0x20 < byte < 0x7F and not chr(byte).isalnum() for byte in range(256)]
)


def tokenize_to_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's row index in the embedding table, and the token offsets of the texts.

    Tokens are words, further split at ASCII punctuation boundaries, so `word!!` shares one token with `word` and
    one with `other!!`. Case is preserved because it is a strong quality signal.
    """
    words = TokenizedTexts(texts)
    is_symbol = _IS_SYMBOL[words.data]
    is_boundary = np.append(
        (is_symbol != np.roll(is_symbol, 1)) & (words.data != 0x20), True
    )
    is_boundary[words.bounds] = True
    byte_offsets = np.flatnonzero(is_boundary)
    token_ids = hash_strings(buffer_to_byte_strings(words.data, byte_offsets)) % N_ROWS
    return token_ids.astype(np.int64), np.searchsorted(
        byte_offsets, words.bounds[words.firsts]
    )


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Return index vector positions and signs by (side, entry, row). Left and right contexts use separate vectors."""
    hashes = mix64(
        np.arange(1, 2 * _INDEX_ENTRIES * N_ROWS + 1, dtype=np.uint64)
    ).reshape(2, _INDEX_ENTRIES, -1)
    return (hashes % DIMENSIONS).astype(np.int64), np.where(hashes >> 63, 1, -1)


def _compute_partial_sums(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    sums, (positions, signs) = np.zeros(N_ROWS * DIMENSIONS, np.int64), _index_vectors()
    for chunk in pieces(batches):
        token_ids, offsets = tokenize_to_indices(chunk["text"])
        has_left = np.ones(len(token_ids) + 1, bool)
        has_left[offsets] = False
        left_ids = token_ids[has_left[1:]]
        right_ids = token_ids[has_left[:-1]]
        for side, (tokens, neighbours) in enumerate(
            [(right_ids, left_ids), (left_ids, right_ids)]
        ):
            for position, sign in zip(positions[side], signs[side]):
                np.add.at(
                    sums, tokens * DIMENSIONS + position[neighbours], sign[neighbours]
                )
    group = TaskContext.get().partitionId() // _TASKS_PER_MERGE_GROUP
    for block, values in enumerate(sums.reshape(_N_BLOCKS, -1)):
        if values.any():
            yield _compress_block(block, group, values)


def _compress_block(block: int, group: int, values: np.ndarray) -> pa.RecordBatch:
    """Compress a block of sums into a single-row batch. Most sums are small, so they compress about 10x."""
    return pa.record_batch(
        {
            "block": [block],
            "group": [group],
            "sums": [pa.compress(values, "zstd", asbytes=True)],
        }
    )


def _decompress_block(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        pa.decompress(packed, 8 * N_ROWS * DIMENSIONS // _N_BLOCKS, "zstd"), np.int64
    )


def _sum_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = {}
    for batch in batches:
        for block, packed in zip(batch["block"].to_pylist(), batch["sums"]):
            totals[block] = totals.get(block, 0) + _decompress_block(packed.as_py())
    return (_compress_block(block, 0, values) for block, values in totals.items())


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit the embedding table on all texts in `docs`. Each word vector has unit norm or is zero.

    Each task computes partial sums, which are merged block by block in a two-level aggregation. The sums are
    integers, so the result doesn't depend on the partitioning.
    """
    partial = docs.select("text").mapInArrow(
        _compute_partial_sums, "block long, group long, sums binary"
    )
    grouped = partial.repartition("block", "group").mapInArrow(
        _sum_blocks, partial.schema
    )
    table = np.zeros((_N_BLOCKS, N_ROWS * DIMENSIONS // _N_BLOCKS))
    for block, _, packed in (
        grouped.repartition(col("block"))
        .mapInArrow(_sum_blocks, partial.schema)
        .collect()
    ):
        table[block] = _decompress_block(packed)
    # Take the signed square root so that the most frequent neighbours don't dominate.
    damped = (np.sign(table) * np.sqrt(np.abs(table))).reshape(N_ROWS, DIMENSIONS)
    return (
        damped / np.maximum(np.linalg.norm(damped, axis=1, keepdims=True), 1)
    ).astype(np.float32)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Return `N_POOLED` features per text, all 0 if the text has no tokens.

    The features are the mean and standard deviation of its word vectors, the norm of the mean, the mean similarity
    between vectors at lags 2 and 1, and log1p of the token count.
    """
    token_ids, offsets = tokenize_to_indices(texts)
    sums = np.zeros((len(texts), 2 * DIMENSIONS + 2))
    for text_sums, start, end in zip(sums, offsets[:-1].tolist(), offsets[1:].tolist()):
        for i in range(start, end, _TOKENS_AT_ONCE):
            window = vectors.take(
                token_ids[i : min(i + _TOKENS_AT_ONCE + 2, end)], axis=0
            )
            block = window[:_TOKENS_AT_ONCE]
            text_sums[:DIMENSIONS] += np.einsum("td->d", block)
            text_sums[DIMENSIONS:-2] += np.einsum("td,td->d", block, block)
            for lag in (1, 2):
                shifted = window[lag : lag + _TOKENS_AT_ONCE]
                text_sums[-lag] += np.vdot(block[: len(shifted)], shifted)
    counts = np.diff(offsets)[:, None]
    means, mean_squares, similarities = np.hsplit(
        sums / np.maximum(counts, 1), [DIMENSIONS, 2 * DIMENSIONS]
    )
    std_devs = np.sqrt(np.maximum(mean_squares - means**2, 0))
    features = [
        means,
        std_devs,
        np.linalg.norm(means, axis=1, keepdims=True),
        similarities,
        np.log1p(counts),
    ]
    return np.hstack(features).astype(np.float32)
