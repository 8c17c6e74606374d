import random
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terraloom.llm.naming import deserialize_block, serialize_block, encode_keys
from terraloom.llm.queries import repeated_passages
from terraloom.llm.recompression import ParseHierarchy, estimate_rounds
from terraloom.llm.substrings import deduplicate_substrings, find_repeated_windows
from tests.building import make_df
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    split,
    with_conflicting_columns,
)


def parse_words(words, n_rounds):
    """Parse word IDs below 2,000 using an in-memory symbol table; return the hierarchy and each symbol's expansion."""
    words, symbol_table, levels, expansions = (
        np.array(words),
        {},
        [],
        {word: [word] for word in words},
    )
    for level in range(n_rounds):
        sizes, merges = ParseHierarchy(words, levels).next_round()
        levels.append(
            (
                sizes,
                [
                    symbol_table.setdefault((level, *merge), 2000 + len(symbol_table))
                    for merge in merges.tolist()
                ],
            )
        )
        for symbol, (left, n_left, right, n_right) in zip(
            levels[-1][1], merges.tolist()
        ):
            expansions[symbol] = expansions[left] * n_left + expansions[right] * n_right
    return ParseHierarchy(words, levels), expansions


def reference_kept_words(texts, window):
    seen_windows, kept_words = set(), []
    for words in map(split, texts):
        windows = [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        removed = {
            i + offset
            for i, passage in enumerate(windows)
            if passage in seen_windows
            for offset in range(window)
        }
        kept_words.append([word for i, word in enumerate(words) if i not in removed])
        seen_windows.update(windows)
    return kept_words


@settings(deadline=None, database=None, max_examples=500)
@given(st.data(), st.integers(1, 30), st.sampled_from([1, 2, 5, 1000]))
def test_window_signature_is_lossless_and_context_independent(
    data, window, max_word_id
):
    word_ids = st.integers(0, max_word_id)
    passage = data.draw(st.lists(word_ids, min_size=window, max_size=window))
    prefix, gap, suffix = (data.draw(st.lists(word_ids, max_size=20)) for _ in range(3))
    hierarchy, expansions = parse_words(
        prefix + passage + gap + passage + suffix, data.draw(st.integers(1, 6))
    )
    starts = np.array([len(prefix), len(prefix + passage + gap)])
    symbols, offsets = hierarchy.signatures(starts, window)
    first, second = (symbols[start:end].tolist() for start, end in pairwise(offsets))
    assert (
        first == second
        and [word for symbol in first for word in expansions[symbol]] == passage
    )
    assert len(set(hierarchy.anchors(starts, window))) == 1


def test_signatures_are_short_and_only_neighbouring_windows_share_anchors():
    hierarchy, _ = parse_words(
        np.random.default_rng(7).integers(500, size=50_012).tolist(),
        estimate_rounds(13),
    )
    starts = np.arange(50_000)
    assert len(hierarchy.signatures(starts, 13)[0]) < 0.75 * 13 * len(starts)
    anchors = hierarchy.anchors(starts, 13)
    assert len(np.unique(anchors)) < 0.55 * len(anchors)
    assert len(np.intersect1d(anchors[:24_000], anchors[26_000:])) < 5


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(
            st.integers(0, 200) | st.integers(0, 2**63 - 1), min_size=1, max_size=4
        ),
        max_size=20,
    )
)
def test_key_encoding_round_trips(sequences):
    def decode_key(key):
        number = 0
        for byte in key.removesuffix(b" "):
            if byte < 0x80:
                yield number << 6 | byte & 0x3F
            number = number << 7 | byte & 0x7F if byte >= 0x80 else 0

    keys = encode_keys(
        np.array(sum(sequences, []), np.int64), np.cumsum([0, *map(len, sequences)])
    )
    assert [list(decode_key(key)) for key in keys.to_pylist()] == sequences


def test_block_serialization_round_trips():
    block = {
        "none": np.empty(0, np.int64),
        "wide": np.array([-3, 2**62]),
        "small": np.array([0, 70_000], np.int32),
    }
    for name, values in deserialize_block(serialize_block(block)["state"][0]).items():
        np.testing.assert_array_equal(values, block[name], strict=True)


def test_different_run_lengths_and_reordered_pairs_are_not_duplicates(spark):
    texts = [
        f"s t u v {middle} w x y z"
        for middle in ("a a b b b", "a a a b b", "b b b a a", "a a a b b")
    ]
    assert [
        row["text"] for row in by_id(deduplicate_substrings(documents(spark, texts)))
    ] == [*texts[:3], ""]


@pytest.mark.parametrize("window, vocabulary", [(13, 2), (13, 400), (4, 9), (50, 3)])
def test_deduplication_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    passages = [
        random_text(seed, window + seed % 9 - 3, vocabulary) for seed in range(20)
    ] + ["x " * 60, "x y " * 40]
    texts = [
        "\n".join(
            rng.choice(
                [rng.choice(passages), random_text(rng.random(), 30, vocabulary)]
            )
            for _ in range(n % 6)
        )
        for n in range(120)
    ]
    actual = by_id(deduplicate_substrings(documents(spark, texts), window))
    expected = reference_kept_words(texts, window)
    assert [split(row["text"]) for row in actual] == expected
    assert [row["n_words"] - row["n_removed"] for row in actual] == list(
        map(len, expected)
    )
    assert all(
        row["text"] == text for row, text in zip(actual, texts) if row["n_removed"] == 0
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = ["a b c", " x\n\na  b\tc y\nz ", "w a b c\n", "a b c"]
    actual = by_id(deduplicate_substrings(documents(spark, texts), window=3))
    assert [row["text"] for row in actual] == ["a b c", " x\n\ny\nz ", "w ", ""]


def test_long_words_differing_only_in_the_middle_are_not_duplicates(spark):
    texts = [
        " ".join(f"beginning-{middle}-and-ending{n}" for n in range(20))
        for middle in "aba"
    ]
    assert [
        row["text"] for row in by_id(deduplicate_substrings(documents(spark, texts)))
    ] == [*texts[:2], ""]


def test_handles_edge_case_long_and_duplicate_rows(spark):
    passage = random_text(1, 20)
    unchanged = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT], -3),
        (20, passage),
        (20, passage),
    ]
    rows = [
        *unchanged,
        (21, passage),
        (21, passage),
        (2**62, f"new {LONG_TEXT} end"),
        (None, passage),
    ]
    actual = by_id(
        deduplicate_substrings(
            with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
        )
    )
    assert [row["text"] for row in actual] == [
        *(text for _, text in unchanged),
        "",
        "",
        "new end",
        passage,
    ]
    assert actual[-2]["n_removed"] == 200_000 and {
        row["windows"] for row in actual
    } == {"mine"}


def test_distinct_texts_sharing_an_id_are_deduplicated_independently(spark):
    passage = random_text(1, 20)
    clean = random_text(2, 40)
    other = random_text(3, 20)
    rows = [
        (1, passage),
        (2, f"{passage} {other}"),
        (2, clean),
        (2, f"{other} {passage}"),
        (3, clean),
    ]
    actual = deduplicate_substrings(
        make_df(spark, rows, "doc_id long, text string").repartition(2)
    ).select("doc_id", "text")
    assert sorted(actual.collect()) == sorted(
        [(1, passage), (2, other), (2, clean), (2, f"{other} "), (3, "")]
    )


def test_duplicate_rows_do_not_inflate_repeated_windows(spark):
    passage = random_text(1, 20)
    rows = [(1, passage), *[(2, f"new {passage} {random_text(2, 400)}")] * 3000]
    (actual,) = find_repeated_windows(
        make_df(spark, rows, "doc_id long, text string").repartition(3)
    ).collect()
    assert (actual.doc_id, np.frombuffer(actual.windows, "<i4").tolist()) == (2, [1, 8])


def test_empty_input_yields_no_rows(spark):
    assert deduplicate_substrings(documents(spark, [])).count() == 0


def test_sample_data_matches_sql(spark, sample_dir):
    assert_matches_sql(
        repeated_passages(spark, sample_dir), "repeated_passages", sample_dir
    )
