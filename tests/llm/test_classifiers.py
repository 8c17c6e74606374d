import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from terraloom.llm import random_indexing
from terraloom.llm.language_id import (
    FILTER_WIDTHS,
    FILTERS_PER_WIDTH,
    WINDOW_BYTES,
    ByteCNN,
    fit_language_network,
    identify_languages,
    filter_by_language,
    sample_per_language,
)
from terraloom.llm.networks import softmax
from terraloom.llm.quality import TwoLayerNetwork, fit_quality_model, score_quality
from terraloom.llm.queries import document_languages, quality_scores, read_table
from terraloom.llm.random_indexing import (
    DIMENSIONS,
    N_POOLED,
    N_ROWS,
    pool_word_vectors,
    tokenize_to_indices,
    fit_word_vectors,
)
from tests.building import make_df
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    by_id,
    documents,
    random_text,
    with_conflicting_columns,
)

# Two synthetic languages.
OPEN = "ala ola ilo ulu aia "
CLOSED = "krt psk trk skt prk "


def assert_gradients(layers, gradients, logits_fn, labels):
    """Check each layer's largest-magnitude gradient against a finite difference of the cross-entropy loss."""

    def loss():
        return -np.log(softmax(logits_fn())[np.arange(len(labels)), labels]).mean()

    for layer, gradient in zip(layers, gradients, strict=True):
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = loss()
        layer[max_index] += 1e-3
        assert (loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.05
        )
        layer[max_index] -= 1e-3


def test_byte_cnn_gradients_match_finite_differences():
    network = ByteCNN("abc")
    labels = np.array([0, 1, 2, 1])
    windows = np.random.default_rng(0).integers(
        256, size=(4, WINDOW_BYTES), dtype=np.uint8
    )
    layers = [network.embeddings, network.filters, network.output, network.bias]
    assert_gradients(
        layers,
        network.gradients(windows, labels),
        lambda: network.logits(windows),
        labels,
    )


def test_byte_cnn_matches_naive_loop_implementation():
    network = ByteCNN("abc")
    text = "Mixed CASE é " * 21
    padded = b" " + text.encode().lower()
    weighted_logits = np.zeros(3)
    for start in range(0, len(padded), 124):
        window, pooled = padded[start : start + 128].ljust(128), []
        for filter_index, weights in enumerate(network.filters.T):
            width = FILTER_WIDTHS[filter_index // FILTERS_PER_WIDTH]
            patches = (
                network.embeddings[list(window[i : i + width])].ravel()
                for i in range(124)
            )
            pooled.append(max(patch @ weights[: len(patch)] for patch in patches))
        weighted_logits += min(len(padded) - start, 124) * (
            pooled @ network.output + network.bias
        )
    assert network.probabilities(pa.array([text]))[0] == pytest.approx(
        softmax(weighted_logits / len(padded)), abs=1e-5
    )


def test_quality_network_gradients_match_finite_differences():
    network = TwoLayerNetwork()
    labels = np.array([0, 1, 1, 1])
    rng = np.random.default_rng(0)
    network.output += rng.normal(size=network.output.shape) / 4
    inputs = rng.normal(size=(4, N_POOLED))
    layers = [network.hidden, network.hidden_bias, network.output, network.output_bias]
    gradients = network.gradients(network.standardised(inputs), labels)
    assert_gradients(layers, gradients, lambda: network.logits(inputs), labels)


def test_calibration_recovers_true_temperature():
    network = TwoLayerNetwork()
    rng = np.random.default_rng(1)
    network.output += rng.normal(size=network.output.shape)
    pooled = rng.normal(size=(5000, N_POOLED))
    network.calibrate(
        pooled,
        (rng.random(5000) < softmax(network.logits(pooled) / 3)[:, 1]).astype(int),
    )
    assert network.temperature == pytest.approx(3, rel=0.15)


def test_word_vectors_reflect_context_similarity_regardless_of_partitioning(spark):
    docs = documents(
        spark, ["the cat sleeps", "the dog sleeps", "we ran home", None, ""] * 3
    )
    vectors = fit_word_vectors(docs)
    cat, dog, ran = vectors[tokenize_to_indices(pa.array(["cat dog ran"]))[0]]
    assert cat @ dog == pytest.approx(1) and abs(cat @ ran) < 0.6
    assert np.array_equal(vectors, fit_word_vectors(docs.coalesce(1)))


def test_word_vectors_match_naive_neighbour_sums(spark):
    texts = [random_text(1, 300, 20), "alone", None, random_text(2, 50, 20)]
    sums = np.zeros((N_ROWS, DIMENSIONS))
    positions, signs = random_indexing._index_vectors()
    for text in texts:
        token_indices = tokenize_to_indices(pa.array([text], pa.string()))[0].tolist()
        for left, right in zip(token_indices, token_indices[1:]):
            for entry in range(positions.shape[1]):
                sums[right, positions[0, entry, left]] += signs[0, entry, left]
                sums[left, positions[1, entry, right]] += signs[1, entry, right]
    signed_sqrt = np.sign(sums) * np.sqrt(np.abs(sums))
    expected = signed_sqrt / np.maximum(
        np.linalg.norm(signed_sqrt, axis=1, keepdims=True), 1
    )
    assert np.allclose(fit_word_vectors(documents(spark, texts)), expected, atol=1e-6)


def test_blockwise_pooling_covers_all_tokens(monkeypatch):
    monkeypatch.setattr(random_indexing, "_TOKENS_AT_ONCE", 3)
    embeddings = (
        np.random.default_rng(2).normal(size=(N_ROWS, DIMENSIONS)).astype(np.float32)
    )
    texts = pa.array(["one, two!! three four five six", None])
    vectors = embeddings[tokenize_to_indices(texts)[0]]
    pooled, empty = pool_word_vectors(texts, embeddings)
    assert len(vectors) == 8 and not empty.any()
    assert pooled[: 2 * DIMENSIONS] == pytest.approx(
        [*vectors.mean(axis=0), *vectors.std(axis=0)], abs=1e-5
    )
    assert pooled[-3:-1] == pytest.approx(
        [(vectors[lag:] * vectors[:-lag]).sum() / 8 for lag in (2, 1)], abs=1e-4
    )


def test_quality_per_class_recall_on_held_out_documents(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    held_out = scores.filter("held_out").collect()
    for label in (0, 1):
        assert (
            np.mean(
                [row.predicted == label for row in held_out if row.quality == label]
            )
            >= 0.85
        )


def test_quality_scoring_handles_edge_case_rows(spark):
    rows = [*enumerate([*EDGE_CASE_TEXTS, LONG_TEXT]), (3, "one"), (None, "no id")]
    docs = with_conflicting_columns(make_df(spark, rows, "doc_id long, text string"))
    labels = make_df(
        spark,
        [(0, 0), (3, 1), (3, 1), (4, None), (5, 7), (None, 1), (99, 0)],
        "doc_id long, quality int",
    )
    scores = [
        row["score"]
        for row in by_id(
            score_quality(docs, fit_quality_model(docs, labels), docs.columns)
        )
    ]
    assert len(scores) == len(rows) and all(0 <= score <= 1 for score in scores)
    assert scores[0] == scores[1] == scores[2] < 0.5 < scores[3] == scores[4]


def test_quality_without_labels_or_documents(spark):
    empty_df = documents(spark, [])
    model = fit_quality_model(empty_df, make_df(spark, [], "doc_id long, quality int"))
    assert score_quality(empty_df, model).count() == 0
    assert score_quality(documents(spark, ["anything"]), model).first().score == 0.5


def test_language_id_accuracy_on_held_out_documents(spark, sample_dir, sample_docs):
    held_out = (
        document_languages(spark, sample_dir)
        .filter("held_out")
        .join(sample_docs, "doc_id")
        .collect()
    )
    assert np.mean([row.lang_pred == row.lang for row in held_out]) >= 0.97


@pytest.fixture(scope="module")
def two_languages(spark):
    rows = [(1, OPEN * 9, "open"), (2, CLOSED * 9, "closed"), (2, CLOSED * 9, "closed")]
    rows += [
        (3, None, "silent"),
        (4, "123", "digits"),
        (5, OPEN, None),
        (None, OPEN, "nameless"),
    ]
    return fit_language_network(
        with_conflicting_columns(
            make_df(spark, rows, "doc_id long, text string, lang string")
        )
    )


def test_language_id_uses_full_text(spark, two_languages):
    texts = [
        OPEN * 50 + CLOSED * 60_000,
        CLOSED * 50 + OPEN * 200,
        OPEN.upper(),
        None,
        "",
        "12 + 34 €",
        "漢",
    ]
    actual = by_id(identify_languages(documents(spark, texts), two_languages))
    assert two_languages.languages == ["closed", "open"]
    assert [row["lang_pred"] for row in actual[:6]] == [
        "closed",
        "open",
        "open",
        "und",
        "und",
        "und",
    ]
    assert [row["score"] for row in actual[3:6]] == [0, 0, 0] and actual[6][
        "lang_pred"
    ] != "und"


def test_language_filter_returns_matching_rows_unchanged(spark, two_languages):
    docs = with_conflicting_columns(documents(spark, [OPEN, CLOSED, None, "42"]))
    assert (
        by_id(filter_by_language(docs.union(docs), two_languages))
        == by_id(docs.union(docs))[:4]
    )
    assert (
        by_id(filter_by_language(docs, two_languages, languages=["closed"]))
        == by_id(docs)[1:2]
    )


def test_language_is_undetermined_without_training_data(spark):
    empty_df = documents(spark, []).withColumn("lang", lit("en"))
    network = fit_language_network(empty_df)
    assert identify_languages(empty_df, network).count() == 0
    assert tuple(identify_languages(documents(spark, [OPEN]), network).first()) == (
        0,
        "und",
        0,
    )


def test_sampling_keeps_all_rows_for_language_below_cap(spark):
    labelled = spark.range(3500).selectExpr(
        "id AS doc_id", "if(id < 1100, 'small', 'large') AS lang"
    )
    counts = sample_per_language(labelled, 1200, 9000).groupBy("lang").count()
    assert dict(counts.collect()) == {"small": 1100, "large": 1200}


def test_learns_language_from_single_late_window_regardless_of_partitioning(spark):
    # Each text has 16 windows, and only the tenth contains letters.
    rows = [
        (i, " " * 1130 + words * 5 + " " * 750, "oc"[i])
        for i, words in enumerate([OPEN, CLOSED])
    ]
    labelled = make_df(spark, rows, "doc_id long, text string, lang string")
    network, refitted = (
        fit_language_network(docs, docs_per_language=9)
        for docs in (labelled, labelled.repartition(2))
    )
    assert (
        network.probabilities(pa.array([CLOSED * 5, OPEN * 5])).diagonal().min() > 0.9
    )
    assert all(map(np.array_equal, network.layers, refitted.layers))


def test_ties_resolve_to_first_language(spark):
    network = ByteCNN(["a", "b"])
    network.output[:] = 0
    assert tuple(identify_languages(documents(spark, [OPEN]), network).first()) == (
        0,
        "a",
        0.5,
    )
