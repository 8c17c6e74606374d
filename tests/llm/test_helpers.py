import itertools

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, spark_partition_id

from terraloom.llm import sharing
from terraloom.llm.batches import CHUNK_BYTES, pieces
from terraloom.llm.shuffles import salted_join, with_prefix_sums
from terraloom.llm.words import TokenizedTexts, extract_words
from tests.building import make_df
from tests.llm.corpora import EDGE_CASE_TEXTS, by_id, documents, shingles, split

TEXTS = st.lists(st.none() | st.text(" \t\n\x0b\x1c\x85aBé漢", max_size=30), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 4))
def test_words_and_shingles_match_reference_split(texts, length):
    words = TokenizedTexts(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    assert words.strings().to_pylist() == [
        word + b" " for text in texts for word in split(text, lower=True)
    ]
    hashes, offsets = words.shingle_hashes(length)
    expected = [
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles(text, length)]
        for text in texts
    ]
    assert [
        hashes[start:end].tolist() for start, end in itertools.pairwise(offsets)
    ] == expected


def test_extract_words_matches_reference_split(spark):
    actual = by_id(
        documents(spark, EDGE_CASE_TEXTS).withColumn("words", extract_words("text"))
    )
    assert [[word.encode() for word in row["words"]] for row in actual] == [
        split(text) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize("text", ["x" * 100_000, ["x" * 50_000] * 2])
def test_chunks_are_size_bounded_and_preserve_all_rows(text):
    chunks = list(pieces([pa.record_batch({"text": [text] * 50, "number": range(50)})]))
    assert [
        number for chunk in chunks for number in chunk["number"].to_pylist()
    ] == list(range(50))
    assert max(map(len, chunks)) * 100_000 <= CHUNK_BYTES + 100_000


def test_broadcast_rejects_oversized_model(spark, monkeypatch):
    monkeypatch.setattr(sharing, "MOST_BYTES", 1000)
    with pytest.raises(ValueError, match="too large"):
        sharing.share(spark, np.zeros(1000))


def test_salted_join_distributes_hot_key_and_matches_null_keys(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = make_df(
        spark,
        [(n, "hot") for n in range(4000)] + [(-1, None), (-2, "unknown")],
        "id long, key string",
    )
    joined = salted_join(
        skewed_df,
        make_df(spark, [("hot", 1), (None, 2)], "key string, fact int"),
        "key",
        "id",
    )
    actual = by_id(joined.withColumn("task", spark_partition_id()), "id")
    assert [row["fact"] for row in actual] == [None, 2] + [1] * 4000
    assert max(np.bincount([row["task"] for row in actual])) < 2500


def test_prefix_sums_carry_across_partition_boundaries(spark):
    rows = [(n, None if n % 5 == 0 else "hot", n % 7) for n in range(500)]
    df = make_df(spark, rows, "n long, kind string, size long")
    actual = by_id(
        with_prefix_sums(df, ["n"], {"before": col("size")}, per=["kind"]), "n"
    )
    assert [row["before"] for row in actual] == [
        sum(s for m, k, s in rows[:n] if k == kind) for n, kind, _ in rows
    ]
