"""FracMinHash document sketches, which retain every shingle hash below a fixed fraction of the hash range.

Whether a shingle is retained depends only on that shingle. A sketch therefore grows with its text, and the sketch of
a union is the union of the sketches. Unlike fixed-size sketches, they can estimate the containment of a short text
in one a thousand times as long. A sketch is an ascending array of distinct hashes.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_union,
    count,
    explode,
    explode_outer,
    lit,
    lower,
    lpad,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from terraloom.functions import ColumnOrName
from terraloom.functions.text import null_to_empty
from terraloom.llm.batches import annotate, carried, column, offsets_to_group_ids, lists
from terraloom.llm.shuffles import salted_join
from terraloom.llm.words import TokenizedTexts
from terraloom.scratch import stage

SHINGLE_WORDS = 5
SCALE = 8


def _compute_sketches(texts: pa.Array, shingle_words: int, scale: int) -> pa.Array:
    hashes, offsets = TokenizedTexts(texts, lower=True).shingle_hashes(shingle_words)
    is_sampled = hashes <= (2**64 - 1) // scale
    text_idx = offsets_to_group_ids(offsets)[is_sampled]
    hashes = hashes[is_sampled].view(np.int64)
    order = np.lexsort((hashes, text_idx))
    text_idx, hashes = text_idx[order], hashes[order]
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    return lists(
        hashes[is_first], np.searchsorted(text_idx[is_first], np.arange(len(texts) + 1))
    )


def sketch_texts(
    docs: DataFrame,
    text_cols: Sequence[str] = ("text",),
    keep: Sequence[str] = ("doc_id",),
    shingle_words: int = SHINGLE_WORDS,
    scale: int = SCALE,
) -> DataFrame:
    """Return the `keep` columns and a `<name>_sketch` column for each of `text_cols`.

    A sketch samples about one in `scale` of the distinct shingles of the full, ASCII-lowercased text. A text shorter
    than `shingle_words` is a single shingle. Null and empty texts have empty sketches, as may texts not much longer
    than `scale` words. Equal texts have equal sketches, duplicate rows are preserved, output columns replace `keep`
    columns of the same name, and empty input returns an empty result.
    """

    def sketch_batch(batch: pa.RecordBatch) -> list[pa.Array]:
        sketches = _compute_sketches(batch["text"].flatten(), shingle_words, scale)
        return [sketches[i :: len(text_cols)] for i in range(len(text_cols))]

    schema = ", ".join(f"`{name}_sketch` array<bigint>" for name in text_cols)
    return annotate(
        docs, sketch_batch, schema, keep, text=array(*map(column, text_cols))
    )


def merged(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Return the union of two sketches."""
    return sort_array(array_union(first, second))


def _intersection_size(first: ColumnOrName, second: ColumnOrName) -> Column:
    return size(array_intersect(first, second))


def containment(part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Estimate the fraction of shingles in `part` that also occur in `whole`; null if the `part` sketch is empty."""
    return try_divide(_intersection_size(part, whole), size(part))


def resemblance(first: ColumnOrName, second: ColumnOrName) -> Column:
    """Estimate the Jaccard similarity of two texts' shingles; null if both sketches are empty."""
    n_shared = _intersection_size(first, second)
    return try_divide(n_shared, size(first) + size(second) - n_shared)


def sketch_to_hex(sketch: ColumnOrName) -> Column:
    """Encode a sketch as a string with 16 lowercase hex digits per hash."""
    return lower(
        array_join(transform(sketch, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def compare_texts(
    docs: DataFrame, other_cols: Sequence[str], keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compare each row's `text` with the texts in `other_cols`.

    Returns the `keep` columns, the `fingerprint` of `text`, and three columns for each of `other_cols`:
    `<name>_fingerprint`, `near_<name>` (Jaccard similarity of the fingerprints, 0 to 1) and `contained_in_<name>`.

    A fingerprint is the hex-encoded sketch, falling back to the full text's hash if the sketch is empty. Equal texts
    therefore always have similarity 1, and unrelated texts have 0, however short they are. Null texts are treated as
    empty, texts are never truncated, duplicate rows are preserved, and empty input returns an empty result.
    """
    text_cols = ["text", *other_cols]
    text_hashes = array(
        *(xxhash64(null_to_empty(column(name))) for name in text_cols)
    ).alias("wholes")
    sketches = {name: column(f"{name}_sketch") for name in text_cols}
    fingerprints = {
        name: when(size(sketch) > 0, sketch).otherwise(F.slice("wholes", i + 1, 1))
        for i, (name, sketch) in enumerate(sketches.items())
    }
    output_cols = {
        "fingerprint": sketch_to_hex(fingerprints["text"]),
        **{
            f"{name}_fingerprint": sketch_to_hex(fingerprints[name])
            for name in other_cols
        },
        **{
            f"near_{name}": resemblance(fingerprints["text"], fingerprints[name])
            for name in other_cols
        },
        **{
            f"contained_in_{name}": containment(sketches["text"], sketches[name])
            for name in other_cols
        },
    }
    input_df = docs.select(
        carried(keep, output_cols).alias("kept"), text_hashes, *map(column, text_cols)
    )
    sketched = sketch_texts(input_df, text_cols, ["kept", "wholes"])
    return sketched.select(
        "kept.*", *(expr.alias(name) for name, expr in output_cols.items())
    )


def compute_corpus_containment(docs: DataFrame, corpus: DataFrame) -> DataFrame:
    """Return (doc_id, n_hashes, containment), estimating how much of each document occurs anywhere in `corpus`.

    Both inputs need a `text_sketch` column. The merged corpus sketch is stored as one row per hash, so it has no size
    limit. Rows with the same doc_id count as one document. Containment is null for documents with an empty sketch.
    """
    corpus_hashes = (
        corpus.select(explode("text_sketch").alias("hash"))
        .distinct()
        .withColumn("known", lit(True))
    )
    doc_hashes = stage(
        docs.select("doc_id", explode_outer("text_sketch").alias("hash")).distinct()
    )
    grouped = salted_join(doc_hashes, corpus_hashes, "hash", "doc_id").groupBy("doc_id")
    n_hashes = count("hash")
    return grouped.agg(
        n_hashes.alias("n_hashes"),
        try_divide(count("known"), n_hashes).alias("containment"),
    )
