import math
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from terraloom.llm.context_tree import compute_gram_probabilities
from terraloom.llm.language_model import extract_byte_ngrams, score_texts
from terraloom.llm.queries import language_model_scores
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


def extract_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, context bytes with the most recent first, bit) for each bit of a text."""
    data = b"\n" * depth + b" ".join(split(text, lower=True)) + b"\n"
    for i in range(depth, len(data)):
        bits = f"{data[i]:08b}"
        yield from (
            (bits[:n], data[i - depth : i][::-1], int(bits[n])) for n in range(8)
        )


def log_weighted_probability(observations, depth):
    """Compute the context-tree weighted log probability of (context, bit) pairs from its recursive definition."""
    counts = [0, 0]
    log_kt = 0.0
    children = defaultdict(list)
    for context, bit in observations:
        log_kt += math.log((counts[bit] + 0.5) / (sum(counts) + 1))
        counts[bit] += 1
        children[context[:1]].append((context[1:], bit))
    if depth == 0:
        return log_kt
    log_children = sum(
        log_weighted_probability(child, depth - 1) for child in children.values()
    )
    return max(log_kt, log_children) + math.log(
        (1 + math.exp(-abs(log_kt - log_children))) / 2
    )


def reference_score(train_texts, text, depth):
    """Sum each bit's log10 probability: the ratio of the training bits' weighted probability with and without it."""
    trees = defaultdict(list)
    for prefix, context, bit in (
        item
        for train_text in train_texts
        for item in extract_bit_contexts(train_text, depth)
    ):
        trees[prefix].append((context, bit))
    log_ratios = (
        log_weighted_probability([*trees[prefix], (context, bit)], depth)
        - log_weighted_probability(trees[prefix], depth)
        for prefix, context, bit in extract_bit_contexts(text, depth)
    )
    return sum(log_ratios) / math.log(10)


@pytest.mark.parametrize("depth, broadcast_keys", [(5, 40), (2, 0)])
def test_scores_match_reference_implementation(spark, depth, broadcast_keys):
    train_texts = [
        "the cat sat on the mat",
        "The cat ate the hat",
        "the cat sat on the mat",
        None,
        "é " + "x" * 70,
    ]
    texts = [*train_texts, "the rat SAT", "", "漢 zz", "x" * 70]
    docs = with_conflicting_columns(documents(spark, texts))
    actual = by_id(
        score_texts(docs, col("doc_id") < len(train_texts), depth, broadcast_keys)
    )

    counts = Counter(
        token for text in train_texts for token in [*split(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row, text in zip(actual, texts, strict=True):
        tokens = [*split(text, lower=True), None]
        assert (row["n_tokens"], row["n_known"]) == (
            len(tokens),
            sum(token in counts for token in tokens),
        )
        assert row["train_tokens"] == counts.total()
        assert row["base_score"] == pytest.approx(
            sum(math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens)
        )
        assert row["score"] == pytest.approx(
            reference_score(train_texts, text, depth), rel=1e-5
        )


def test_next_byte_probabilities_sum_to_one(spark):
    (batch,) = extract_byte_ngrams(pa.array([random_text(1, 400, vocabulary=30)]), 3)
    counts = Counter(batch.keys.take(batch.key_of).to_pylist())
    context = int.from_bytes(b" w1", "little")
    grams = set(counts) | {byte << 24 | context for byte in range(256)}
    counts_df = make_df(
        spark,
        [(gram, counts[gram], 1) for gram in grams],
        "gram long, n_train long, n_all long",
    )
    probs = [
        10**row.log10_p
        for row in compute_gram_probabilities(counts_df, 3).collect()
        if row.gram & 0xFFFFFF == context
    ]
    assert len(probs) == 256 and sum(probs) == pytest.approx(1, abs=1e-5)


def test_untrained_model_scores_edge_case_rows_at_eight_bits_per_byte(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (3, "one"), (None, "no id")]
    actual = by_id(
        score_texts(
            make_df(spark, rows, "doc_id long, text string"),
            lit(None).cast("boolean"),
            depth=1,
        )
    )
    assert [row["bits_per_byte"] for row in actual] == pytest.approx([8] * len(rows))
    assert {(row["n_known"], row["train_tokens"]) for row in actual} == {(0, 0)}


def test_empty_input_returns_no_rows(spark):
    assert score_texts(documents(spark, []), lit(True), depth=2).count() == 0


def test_sample_baseline_matches_sql_and_model_outperforms_it_on_held_out_texts(
    spark, sample_dir, tmp_path
):
    scores = language_model_scores(spark, sample_dir).toArrow()
    docs = pq.read_table(f"{sample_dir}/documents.parquet")
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id in docs["doc_id"].to_pylist()
    ]
    pq.write_table(
        docs.append_column("held_out", [is_held_out]), tmp_path / "documents.parquet"
    )
    assert_matches_sql(
        scores.drop_columns(["score", "bits_per_byte"]), "unigram_scores", str(tmp_path)
    )
    held_out = [row for row in scores.to_pylist() if row["held_out"]]
    assert sum(row["score"] for row in held_out) > sum(
        row["base_score"] for row in held_out
    )
