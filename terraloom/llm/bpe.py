"""Byte-level BPE encoding and decoding, with long texts encoded by tree concatenation.

A long text is bisected recursively, ignoring word boundaries, and its leaves are encoded in separate tasks.
Adjacent halves are then merged bottom-up: the tokens around each boundary are decoded and re-encoded in a window
that doubles until the tokens at both edges are unchanged. The result equals the encoding of the whole text,
because pre-tokenization depends only on a few characters around each position, and a token sequence is a word's
encoding if and only if every adjacent pair is the encoding of its own bytes.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    lit,
    make_valid_utf8,
    md5,
    octet_length,
    sort_array,
    struct,
)
from tokenizers import Tokenizer

from terraloom.llm.batches import (
    annotate,
    buffer_to_byte_strings,
    pieces,
    texts_to_buffer,
)
from terraloom.llm.sharing import share
from terraloom.operators.columns import spread

LEAF_BYTES = 1 << 15
ID_TYPE = np.dtype("<u4")
# Pre-tokenization regex that byte-level tokenizers use to split text into words before merging.
_WORD_PATTERN = r"""(?:'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+)|\s+(?!\S)|\s+"""
# The regex inspects at most four characters, of up to four bytes each, on either side of a position.
_PATTERN_LOOKAHEAD_BYTES = 16


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Printable bytes represent themselves; the rest are numbered from U+0100."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


class ByteBpe:
    """A byte-level BPE tokenizer built from a JSON definition in the `tokenizers` library's format.

    Special tokens in the input are mapped to their ids. No tokens are added, and no truncation or padding is applied.
    """

    def __init__(self, definition: str):
        self._definition = definition
        config = json.loads(definition)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        uses_byte_level_regex = (
            pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer["use_regex"]
        )
        unsupported = [config["normalizer"], pre_tokenizer.get("add_prefix_space")]
        unsupported += [
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        ]
        unsupported += [
            token[option]
            for token in added_tokens
            for option in ("single_word", "lstrip", "rstrip")
        ]
        if model["type"] != "BPE" or not uses_byte_level_regex or any(unsupported):
            raise ValueError(
                "Only plain byte-level BPE can be encoded in parts and decoded without loss."
            )
        merged_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merged_ids != sorted(merged_ids):
            raise ValueError("The tokenizer's ids must follow the order of its merges.")
        alphabet = _byte_alphabet()
        self._special = {token["content"]: token["id"] for token in added_tokens}
        self._ranks = {
            token.translate(alphabet).encode("latin-1"): token_id
            for token, token_id in model["vocab"].items()
            if token not in self._special
        }
        bytes_to_id = self._ranks | {
            token.encode(): token_id for token, token_id in self._special.items()
        }
        id_to_bytes = {
            token_id: token_bytes for token_bytes, token_id in bytes_to_id.items()
        }
        # The last entry is an empty sentinel for out-of-vocabulary ids.
        self._spellings = pa.array(
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
            pa.large_binary(),
        )
        self._margin = _PATTERN_LOOKAHEAD_BYTES + max(
            (len(token.encode()) for token in self._special), default=0
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ByteBpe":
        """Load a tokenizer from a local file or any URL that Spark can read."""
        if "://" in path:
            return cls(spark.read.text(path, wholetext=True).first().value)
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _leaf_encoder(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "",
            pat_str=_WORD_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens=self._special,
        )

    @cached_property
    def _window_encoder(self) -> Tokenizer:
        """Encoder for boundary windows. Several times slower than the leaf encoder, but handles words of any length."""
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_leaf(self, text: str) -> np.ndarray:
        return self._leaf_encoder.encode_to_numpy(text, allowed_special="all").astype(
            ID_TYPE, copy=False
        )

    def _spelt(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return texts_to_buffer(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode packed token ids to text. Unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD."""
        data, offsets = texts_to_buffer(packed_ids)
        token_bytes, token_offsets = self._spelt(data.view(ID_TYPE))
        texts = buffer_to_byte_strings(
            token_bytes, token_offsets[offsets // ID_TYPE.itemsize]
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()],
                pa.string(),
            )

    def _character_border(self, ids: np.ndarray, index: int, step: int) -> int:
        """Find the nearest token boundary from `index`, in the direction of `step`, that does not split a character."""
        index = min(max(index, 0), len(ids))
        while (
            0 < index < len(ids) and self._spellings[ids[index]].as_py()[0] >> 6 == 0b10
        ):
            index += step
        return index

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge the encodings of two texts into the encoding of their concatenation."""
        margin, radius = self._margin, 2 * self._margin
        while True:
            start = self._character_border(left, len(left) - radius, -1)
            end = self._character_border(right, radius, 1)
            old_ids = np.concatenate([left[start:], right[:end]])
            text = self._spelt(old_ids)[0].tobytes().decode()
            new_ids = np.array(
                self._window_encoder.encode(text, add_special_tokens=False).ids, ID_TYPE
            )
            left_matches = start == 0 or np.array_equal(
                old_ids[:margin], new_ids[:margin]
            )
            right_matches = end == len(right) or np.array_equal(
                old_ids[-margin:], new_ids[-margin:]
            )
            if left_matches and right_matches:
                return np.concatenate([left[:start], new_ids, right[end:]])
            radius *= 2

    def join_tree(self, leaves: Sequence[np.ndarray]) -> np.ndarray:
        middle = len(leaves) // 2
        return (
            self.join(self.join_tree(leaves[:middle]), self.join_tree(leaves[middle:]))
            if middle
            else leaves[0]
        )


def bisect_text(text: str, leaf_bytes: int) -> list[str]:
    """Recursively halve the text until every part is a single character or fits within `leaf_bytes`."""
    if len(text) < 2 or len(text.encode()) <= leaf_bytes:
        return [text]
    return bisect_text(text[: len(text) // 2], leaf_bytes) + bisect_text(
        text[len(text) // 2 :], leaf_bytes
    )


def _encode_leaves(
    long_docs: DataFrame, encode: Callable[[pa.RecordBatch], pa.Array], leaf_bytes: int
) -> DataFrame:
    """Split each document into leaves and encode them. Return `doc_id` and `ids`, a list of packed ids per leaf."""

    def split_into_leaves(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            leaves = pa.array(
                [bisect_text(text, leaf_bytes) for text in chunk["text"].to_pylist()]
            )
            row_idx = pc.list_parent_indices(leaves)
            leaf_idx = np.arange(len(row_idx)) - leaves.offsets.to_numpy()[row_idx]
            yield pa.record_batch(
                {
                    "owner": chunk["owner"].take(row_idx),
                    "leaf": leaf_idx,
                    "text": leaves.flatten(),
                }
            )

    keyed_df = long_docs.select(
        struct("doc_id", md5("text").alias("digest")).alias("owner"), "text"
    )
    leaves_df = keyed_df.mapInArrow(
        split_into_leaves,
        keyed_df.select("owner", lit(0).cast("long").alias("leaf"), "text").schema,
    )
    encoded_df = annotate(
        spread(leaves_df, "owner", "leaf"),
        lambda chunk: [encode(chunk)],
        "ids binary",
        ["owner", "leaf"],
    )
    # Duplicate rows share the same key and leaves, so deduplicate them here and restore the copies afterwards.
    grouped_df = encoded_df.groupBy("owner").agg(
        sort_array(collect_set(struct("leaf", "ids"))).alias("leaves"),
        count_if(col("leaf") == 0).cast("int").alias("copies"),
    )
    return grouped_df.select(
        explode(array_repeat("owner.doc_id", "copies")).alias("doc_id"), "leaves.ids"
    )


def encode_texts(
    docs: DataFrame,
    bpe: ByteBpe,
    round_trip: bool = False,
    leaf_bytes: int = LEAF_BYTES,
) -> DataFrame:
    """Tokenize each row into (doc_id, n_tokens, ids), with `ids` packed as little-endian uint32, as trainers expect.

    With `round_trip`, a `decoded` column holds the text decoded from those ids. A text within `leaf_bytes` is a single
    leaf and is encoded without a shuffle. Null texts are treated as empty and have no tokens, and invalid UTF-8 is
    replaced with U+FFFD. Duplicate rows are preserved, other columns are ignored, and empty input gives empty output.
    """
    get_bpe = share(docs.sparkSession, bpe)
    schema = "n_tokens long, ids binary" + ", decoded string" * round_trip

    def encode(chunk: pa.RecordBatch) -> pa.Array:
        return pa.array(
            [
                get_bpe().encode_leaf(text).tobytes()
                for text in chunk["text"].to_pylist()
            ]
        )

    def merge_leaves(chunk: pa.RecordBatch) -> pa.Array:
        trees = (
            [np.frombuffer(leaf, ID_TYPE) for leaf in leaves]
            for leaves in chunk["text"].to_pylist()
        )
        return pa.array([get_bpe().join_tree(leaves).tobytes() for leaves in trees])

    def build_output(ids: pa.Array) -> list[pa.Array]:
        n_tokens = pc.divide(pc.binary_length(ids), ID_TYPE.itemsize)
        return [n_tokens, ids, get_bpe().decode(ids)] if round_trip else [n_tokens, ids]

    texts_df = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    is_long = octet_length("text") > leaf_bytes
    short_df = annotate(
        texts_df.filter(~is_long),
        lambda chunk: build_output(encode(chunk)),
        schema,
        ["doc_id"],
    )
    leaves_df = _encode_leaves(texts_df.filter(is_long), encode, leaf_bytes)
    long_df = annotate(
        leaves_df,
        lambda chunk: build_output(merge_leaves(chunk)),
        schema,
        ["doc_id"],
        text=col("ids"),
    )
    return short_df.unionByName(long_df)


def decode_ids(
    df: DataFrame, bpe: ByteBpe, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from packed `ids`. Null `ids` decode to an empty string."""
    get_bpe = share(df.sparkSession, bpe)
    return annotate(
        df,
        lambda chunk: [get_bpe().decode(chunk["text"])],
        "text string",
        keep,
        text=col("ids"),
    )
