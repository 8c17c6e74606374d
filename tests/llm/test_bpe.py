import hashlib
import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from terraloom.llm.bpe import ID_TYPE, ByteBpe, decode_ids, encode_texts, bisect_text
from terraloom.llm.queries import TOKENIZER_FILE, bpe_round_trip, load_tokenizer
from tests.building import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = [
    "a",
    "the",
    " ",
    "  ",
    "\n",
    "'",
    "'ll",
    "s",
    "7",
    "é",
    "漢",
    "🙂",
    "!",
    "<|endoftext|>",
    "<|",
    "\u3000",
    "\x00",
]


@pytest.fixture(scope="module")
def bpe(spark):
    return load_tokenizer(spark)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def packed(tokenizer, text):
    return np.array(
        tokenizer.encode(text or "", add_special_tokens=False).ids, ID_TYPE
    ).tobytes()


def encode_with_tree(bpe, text, leaf_bytes):
    return bpe.join_tree(
        [bpe.encode_leaf(leaf) for leaf in bisect_text(text, leaf_bytes)]
    ).tobytes()


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.tuples(st.sampled_from(TEXT_FRAGMENTS), st.sampled_from([1, 1, 2, 3, 90])),
        max_size=80,
    ),
    st.integers(5, 400),
)
def test_tree_encoding_matches_whole_text_encoding(bpe, library, runs, leaf_bytes):
    text = "".join(fragment * repeats for fragment, repeats in runs)
    assert encode_with_tree(bpe, text, leaf_bytes) == packed(library, text)


@pytest.mark.parametrize(
    "unit", ["a", "ab", "\n", " ", "0", "=", "漢", "'s", "<|endoftext|>"]
)
def test_merge_windows_expand_across_long_runs(bpe, library, unit):
    text = "x" + unit * 3001
    assert encode_with_tree(bpe, text, 500) == packed(library, text)


def test_leaf_character_classes_match_reference_tokenizer(bpe, library):
    code_points = [
        cp
        for cp in range(0x34000)
        if not 0xD800 <= cp < 0xE000 and (cp < 0x3400 or cp % 5 == 0)
    ]
    for start in range(0, len(code_points), 8):
        text = "".join(f"{chr(cp)}'s" for cp in code_points[start : start + 8])
        assert bpe.encode_leaf(text).tobytes() == packed(library, text), hex(
            code_points[start]
        )


def test_round_trips_edge_case_long_and_duplicate_rows(spark, bpe, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT[:300_000], "a<|endoftext|>b"]),
        *[(20, "é🙂 " * 900), (3, "one")] * 2,
    ]
    rows += [(20, "other " * 900), (None, "no id " * 900)]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    actual = encode_texts(docs, bpe, round_trip=True, leaf_bytes=2000).collect()
    expected = [
        (doc_id, len(ids := packed(library, text)) // 4, ids, text or "")
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, actual), key=repr) == sorted(expected, key=repr)


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, bpe, library):
    sequences = [
        *np.random.default_rng(8).integers(400, size=(20, 30)).tolist(),
        [50256, 70_000, 64],
        [],
    ]
    rows = [
        (doc_id, np.array(ids, ID_TYPE).tobytes())
        for doc_id, ids in enumerate(sequences)
    ] + [(99, None)]
    actual = by_id(decode_ids(make_df(spark, rows, "doc_id long, ids binary"), bpe))
    assert [row["text"] for row in actual] == [
        *library.decode_batch(sequences, skip_special_tokens=False),
        "",
    ]


def test_rejects_lossy_tokenizer_loaded_from_url(spark):
    with pytest.raises(ValueError, match="byte-level"):
        ByteBpe.load(spark, f"file://{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def test_empty_input_returns_no_rows(spark, bpe):
    assert encode_texts(documents(spark, []), bpe).count() == 0


def test_sample_data_matches_reference_tokenizer(
    spark, sample_dir, sample_docs, library
):
    for row, doc in zip(
        by_id(bpe_round_trip(spark, sample_dir)), by_id(sample_docs), strict=True
    ):
        assert (
            row["ids_sha256"]
            == hashlib.sha256(packed(library, doc["text"])).hexdigest()
        )
        assert row["decoded_sha256"] == hashlib.sha256(doc["text"].encode()).hexdigest()
