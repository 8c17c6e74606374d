"""Exact substring deduplication, which removes passages that already occur in an earlier document.

Texts are stored as blocks of dictionary-encoded words and processed in several Spark rounds:

1. The first round assigns global IDs to words. Each later round does so for the runs and pairs of the level below.
2. Windows whose anchor occurs in another document are candidates. Equal windows share an anchor, so none is missed.
3. Candidates are grouped by signature, which verifies exact matches and finds the first document containing each.

Words in windows that occur in an earlier document are then removed. Matches are joined back to the texts on doc_id
and `version`, a hash that distinguishes texts with the same ID. This is the only join that may shuffle the texts.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, xxhash64, zeroifnull

from terraloom.llm.batches import (
    annotate,
    buffer_to_byte_strings,
    carried,
    offsets_to_group_ids,
    sizes_to_offsets,
    pieces,
    concat_ranges,
    run_starts,
    texts_to_buffer,
)
from terraloom.llm.naming import (
    FIRST_DOCUMENT,
    IS_IN_ANOTHER_BLOCK,
    GLOBAL_ID,
    Block,
    LookupRequest,
    LookupRounds,
    serialize_block,
    min_by_code,
    packed,
    encode_keys,
    split_keys,
)
from terraloom.llm.recompression import ParseHierarchy, estimate_rounds
from terraloom.llm.shuffles import materialize, shard_count
from terraloom.llm.words import TokenizedTexts

WINDOW_WORDS = 13
_TEXT_BYTES_PER_BUCKET = 8 << 20
_BLOCK_BYTES = 1 << 20
# Anchors are only used to find candidates, so their hashes can be truncated to eight encoded bytes.
_ANCHOR_MASK = (1 << 55) - 1
_WORDS_PER_ENCODE_BATCH = 1 << 20
_TEXT_KEY = ["doc_id", "version"]
_REPEATS_SCHEMA = "doc_id long, version long, windows binary"
_RANGE_DTYPE = np.dtype([("start", "<i4"), ("size", "<i4")])


def _text_version_hash() -> Column:
    return xxhash64("text").alias("version")


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches to produce fewer, larger blocks."""
    buffered: list[pa.RecordBatch] = []
    for batch in pieces(batches):
        buffered.append(batch)
        if sum(chunk.nbytes for chunk in buffered) >= _BLOCK_BYTES:
            yield pa.concat_batches(buffered)
            buffered = []
    if buffered:
        yield pa.concat_batches(buffered)


def _build_initial_blocks(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield blocks whose words are dictionary-encoded with a block-local vocabulary."""
    for batch in _coalesce_batches(batches):
        words = TokenizedTexts(batch["text"])
        encoded = words.strings().dictionary_encode()
        block = {
            "vocabulary": texts_to_buffer(encoded.dictionary)[0],
            "words": encoded.indices.to_numpy(),
        }
        keys = {name: batch[name].to_numpy() for name in _TEXT_KEY}
        yield from serialize_block(
            {**keys, **block, "firsts": words.firsts}
        ).to_batches()


@dataclass(frozen=True)
class _RepeatSearch:
    """Per-block request builders and response handlers for each lookup round."""

    window: int
    n_rounds: int

    def _rounds(self, block: Block) -> list[tuple[np.ndarray, np.ndarray]]:
        completed_levels = (
            level for level in range(1, self.n_rounds + 1) if f"names {level}" in block
        )
        return [
            (block[f"sizes {level}"], block[f"names {level}"])
            for level in completed_levels
        ]

    def _parse(self, block: Block) -> ParseHierarchy:
        return ParseHierarchy(block["words"], self._rounds(block))

    def _on_level(self, symbol_ids: np.ndarray, level: int) -> np.ndarray:
        """Make symbol IDs unique across levels, since each round assigns IDs starting from 0."""
        return symbol_ids * (self.n_rounds + 1) + level

    def _windows(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word offset and text index of each remaining candidate window."""
        counts = np.maximum(np.diff(block["firsts"]) - self.window + 1, 0)
        active = (
            np.flatnonzero(block["candidates"])
            if "candidates" in block
            else slice(None)
        )
        return (
            concat_ranges(block["firsts"][:-1], counts)[active],
            offsets_to_group_ids(sizes_to_offsets(counts))[active],
        )

    def words(self, block: Block) -> LookupRequest:
        return LookupRequest(split_keys(block["vocabulary"]))

    def name_words(
        self, block: Block, word_ids: np.ndarray, codes: np.ndarray
    ) -> pa.Table:
        del block["vocabulary"]
        return serialize_block(
            block | {"words": self._on_level(word_ids[codes], 0)[block["words"]]}
        )

    def merges(self, block: Block) -> LookupRequest:
        hierarchy = self._parse(block)
        sizes, merges = hierarchy.next_round()
        keys = encode_keys(merges.ravel(), np.arange(len(merges) + 1) * merges.shape[1])
        return LookupRequest(keys, memo={f"sizes {len(hierarchy.levels)}": sizes})

    def name_merges(
        self, block: Block, symbol_ids: np.ndarray, codes: np.ndarray
    ) -> pa.Table:
        level = len(self._rounds(block)) + 1
        return serialize_block(
            block | {f"names {level}": self._on_level(symbol_ids, level)[codes]}
        )

    def anchors(self, block: Block) -> LookupRequest:
        hashes = self._parse(block).anchors(self._windows(block)[0], self.window)
        run_offsets = run_starts(hashes)
        keys = encode_keys(
            hashes[run_offsets] & _ANCHOR_MASK, np.arange(len(run_offsets) + 1)
        )
        return LookupRequest(
            keys, memo={"n_anchored": np.diff(run_offsets, append=len(hashes))}
        )

    def mark_candidates(
        self, block: Block, in_other_block: np.ndarray, codes: np.ndarray
    ) -> pa.Table:
        """Flag candidate windows, and zero the symbols outside them to save space; no signature lookup uses those."""
        (starts, text_idx), codes = self._windows(block), np.repeat(
            codes, block.pop("n_anchored")
        )
        doc_ids = block["doc_id"][text_idx]
        is_shared = in_other_block.copy()
        is_shared[codes[doc_ids > min_by_code(codes, doc_ids)[codes]]] = True
        is_candidate = is_shared[codes]
        starts = starts[is_candidate]
        is_needed = np.zeros(len(block["words"]), bool)
        is_needed[
            concat_ranges(
                starts, np.minimum(np.diff(starts, append=len(is_needed)), self.window)
            )
        ] = True
        block["words"] *= is_needed
        for sizes, symbol_ids in self._rounds(block):
            is_needed = is_needed[sizes_to_offsets(sizes)[:-1]]
            symbol_ids *= np.compress(sizes > 1, is_needed)
        return serialize_block(block | {"candidates": is_candidate.view(np.uint8)})

    def signatures(self, block: Block) -> LookupRequest:
        hierarchy, (starts, text_idx) = self._parse(block), self._windows(block)
        chunks = np.array_split(
            starts, len(starts) * self.window // _WORDS_PER_ENCODE_BATCH + 1
        )
        keys = [
            encode_keys(*hierarchy.signatures(chunk, self.window)) for chunk in chunks
        ]
        return LookupRequest(pa.concat_arrays(keys), block["doc_id"][text_idx])

    def findings(
        self, block: Block, first_doc_ids: np.ndarray, codes: np.ndarray
    ) -> pa.Table:
        starts, text_idx = self._windows(block)
        is_repeat = first_doc_ids[codes] < block["doc_id"][text_idx]
        starts, text_idx = starts[is_repeat], text_idx[is_repeat]
        run_offsets = np.union1d(
            run_starts(starts - np.arange(len(starts))), run_starts(text_idx)
        )
        sizes, text_idx = (
            np.diff(run_offsets, append=len(starts)),
            text_idx[run_offsets],
        )
        ranges = np.column_stack(
            [starts[run_offsets] - block["firsts"][text_idx], sizes]
        ).astype("<i4")
        text_offsets = run_starts(text_idx)
        keys = {name: block[name][text_idx[text_offsets]] for name in _TEXT_KEY}
        return pa.table(
            {**keys, "windows": packed(ranges, np.append(text_offsets, len(ranges)))}
        )


def find_repeated_windows(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Return (doc_id, version, windows) for each text with windows that also occur under a smaller doc_id.

    `version` is the text's `xxhash64`. `windows` holds (start, size) pairs of little-endian 32-bit integers: a
    zero-based word offset and the number of consecutive windows starting there. Duplicate rows are reported once.
    """
    texts = docs.select(
        col("doc_id").cast("long"), _text_version_hash(), "text"
    ).filter(col("doc_id").isNotNull())
    (n_bytes,) = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()
    search = _RepeatSearch(window, estimate_rounds(window))
    n_buckets = shard_count(docs, n_bytes, _TEXT_BYTES_PER_BUCKET)
    with closing(
        LookupRounds(texts.mapInArrow(_build_initial_blocks, "state binary"), n_buckets)
    ) as rounds:
        rounds.advance(search.words, GLOBAL_ID, search.name_words)
        for _ in range(search.n_rounds):
            rounds.advance(search.merges, GLOBAL_ID, search.name_merges)
        rounds.advance(search.anchors, IS_IN_ANOTHER_BLOCK, search.mark_candidates)
        return materialize(
            rounds.results(
                search.signatures, FIRST_DOCUMENT, search.findings, _REPEATS_SCHEMA
            ).distinct()
        )


def _covered(words: TokenizedTexts, windows: pa.Array, n_following: int) -> np.ndarray:
    """Return a mask of the words that start one of their text's `windows`, plus the next `n_following` words."""
    data, offsets = texts_to_buffer(windows)
    ranges = data.view(_RANGE_DTYPE)
    text_idx = offsets_to_group_ids(offsets // _RANGE_DTYPE.itemsize)
    starts = words.firsts[text_idx] + ranges["start"]
    text_ends = words.firsts[text_idx + 1]
    start_counts = np.bincount(np.minimum(starts, text_ends), minlength=len(words) + 1)
    end_counts = np.bincount(
        np.minimum(starts + ranges["size"] + n_following, text_ends),
        minlength=len(words) + 1,
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_windows(batch: pa.RecordBatch, window: int) -> list[np.ndarray | pa.Array]:
    """Remove the words covered by repeated windows, along with their trailing whitespace."""
    words = TokenizedTexts(batch["text"])
    removed = _covered(words, batch["windows"], window - 1)
    prev_removed = np.roll(removed, 1)
    next_removed = np.roll(removed, -1)
    prev_removed[words.firsts[:-1][words.counts > 0]] = next_removed[
        words.firsts[1:][words.counts > 0] - 1
    ] = False
    first_words = np.flatnonzero(removed & ~prev_removed)
    last_words = np.flatnonzero(removed & ~next_removed)
    text_ends = (
        words.borders[np.searchsorted(words.firsts, last_words, side="right")] - 1
    )
    span_ends = np.minimum(
        np.append(words.origins, len(words.raw))[last_words + 1], text_ends
    )
    keep_mask = np.ones(len(words.raw), bool)
    keep_mask[words.borders[1:] - 1] = False
    for start, end in zip(words.origins[first_words].tolist(), span_ends.tolist()):
        keep_mask[start:end] = False
    sizes = [
        np.count_nonzero(keep_mask[start:end])
        for start, end in pairwise(words.borders.tolist())
    ]
    deduped = (
        buffer_to_byte_strings(words.raw[keep_mask], sizes_to_offsets(sizes))
        .cast(pa.binary())
        .view(pa.string())
    )
    n_removed = np.diff(sizes_to_offsets(removed)[words.firsts])
    return [
        pc.if_else(batch["text"].is_valid(), deduped, None),
        words.counts,
        n_removed,
    ]


def deduplicate_substrings(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove from each `text` all word windows that also occur in a document with a smaller doc_id.

    Returns the other input columns, the deduplicated `text`, and `n_words` and `n_removed`, which replace existing
    columns of the same name. Windows are matched against the original input, not the deduplicated text. Remaining
    text keeps its whitespace. Texts without repeats, null texts, texts shorter than `window` words and rows with a
    null doc_id are unchanged. Rows with the same doc_id are not deduplicated against each other, and each has only
    its own repeated windows removed. Texts of any length are searched in full, and empty input returns an empty result.
    """
    schema = "text string, n_words long, n_removed long"
    passthrough = carried(docs.columns, ["text", "n_words", "n_removed"])
    joined = docs.select("doc_id", _text_version_hash(), "text", passthrough).join(
        find_repeated_windows(docs, window), _TEXT_KEY, "left"
    )
    deduped = annotate(
        joined,
        lambda batch: _remove_windows(batch, window),
        schema,
        ["carried"],
        windows=col("windows"),
    )
    return deduped.select("carried.*", "text", "n_words", "n_removed")
