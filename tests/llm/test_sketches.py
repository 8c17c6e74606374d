import pytest
import xxhash

from terraloom.llm.sketches import (
    sketch_to_hex,
    compare_texts,
    containment,
    compute_corpus_containment,
    merged,
    resemblance,
    sketch_texts,
)
from tests.building import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    shingles,
    with_conflicting_columns,
)


def reference_sketch(*texts):
    hashes = {
        xxhash.xxh64_intdigest(shingle, 42)
        for text in texts
        for shingle in shingles(text, 5)
    }
    return sorted(value for value in hashes if value < 2**61)


def reference_fingerprint(text):
    return reference_sketch(text) or [xxhash.xxh64_intdigest((text or "").encode(), 42)]


def jaccard_similarity(left, right):
    left = set(reference_fingerprint(left))
    right = set(reference_fingerprint(right))
    return len(left & right) / len(left | right)


def test_similarity_distinguishes_equal_and_unrelated_short_texts(spark):
    pairs = [
        (None, ""),
        ("one", "one"),
        ("one", "two"),
        ("", "one"),
        (random_text(1, 400), random_text(1, 300)),
    ]
    assert not reference_sketch("one", "two")
    docs = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, text string, other string",
    )
    actual = by_id(
        compare_texts(
            with_conflicting_columns(docs),
            ["other"],
            keep=["doc_id", "fingerprint", "a.b"],
        )
    )
    assert [row["near_other"] for row in actual] == [
        1,
        1,
        0,
        0,
        jaccard_similarity(*pairs[-1]),
    ]
    for row, (text, _) in zip(actual, pairs):
        assert row["fingerprint"] == "".join(
            f"{value:016x}" for value in reference_fingerprint(text)
        )


def test_sketch_contains_exactly_the_hashes_below_threshold(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, LONG_TEXT, *(f"short {n}" for n in range(30))]),
        (3, "one"),
        (None, random_text(1, 99)),
    ]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    actual = (
        sketch_texts(docs, keep=docs.columns)
        .withColumn("hex", sketch_to_hex("text_sketch"))
        .collect()
    )
    assert len(actual) == len(rows)
    for row in actual:
        assert row.text_sketch == reference_sketch(row.text)
        assert row.hex == "".join(f"{value:016x}" for value in row.text_sketch)


def test_containment_detects_short_text_in_long_text(spark):
    passage = random_text(1, 600)
    other = random_text(2, 600)
    pairs = [
        (passage, LONG_TEXT + " " + passage),
        (passage + " " + other, passage + " " + LONG_TEXT),
        (passage, passage),
        (None, ""),
    ]
    pairs_df = make_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "doc_id long, a string, b string",
    )
    measures = {
        measure.__name__: measure("a_sketch", "b_sketch")
        for measure in (containment, resemblance, merged)
    }
    contained, half_contained, identical, empty = by_id(
        sketch_texts(pairs_df, ["a", "b"]).withColumns(measures)
    )
    assert contained["containment"] == 1 and contained["resemblance"] < 0.02
    assert half_contained["containment"] == pytest.approx(
        0.5, abs=0.1
    ) and half_contained["merged"] == reference_sketch(*pairs[1])
    assert identical["resemblance"] == 1
    assert (empty["containment"], empty["resemblance"]) == (None, None)


def test_corpus_containment(spark):
    corpus = sketch_texts(
        documents(
            spark, [random_text(1, 800), random_text(2, 800), random_text(2, 800), None]
        )
    )
    docs = documents(
        spark,
        [
            *(f"{random_text(1, 400)} {random_text(seed, 400)}" for seed in (2, 3)),
            random_text(4, 99),
            "",
        ],
    )
    scores = [
        row["containment"]
        for row in by_id(compute_corpus_containment(sketch_texts(docs), corpus))
    ]
    assert scores == [pytest.approx(1, abs=0.03), pytest.approx(0.5, abs=0.12), 0, None]


def test_empty_input_yields_no_sketches(spark):
    assert sketch_texts(documents(spark, [])).count() == 0
