"""Language identification with a byte-level convolutional network over fixed-length windows.

The model is first warmed up on a few megabytes of windows, sampled evenly across languages. All windows of the
labelled texts are then split into shards. Each task fine-tunes on one shard, and the weights are averaged.
"""

import copy
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from terraloom.llm.batches import (
    annotate,
    buffer_to_byte_strings,
    carried,
    offsets_to_group_ids,
    lists,
    sizes_to_offsets,
    texts_to_buffer,
)
from terraloom.llm.networks import (
    train_with_adam,
    init_weights,
    softmax,
    cross_entropy_gradient,
)
from terraloom.llm.sharing import share
from terraloom.llm.shuffles import group_by_partition_id
from terraloom.operators.joins import skew_safe_join
from terraloom.operators.ranking import top_rows
from terraloom.scratch import stage

UNDETERMINED = "und"
WINDOW_BYTES = 128
FILTER_WIDTHS = (2, 3, 5)
FILTERS_PER_WIDTH = 16
_WIDEST = max(FILTER_WIDTHS)
# Windows overlap enough for the widest filter to cover every position in the text.
_STRIDE = WINDOW_BYTES - _WIDEST + 1
_BYTE_DIMENSIONS = 8
_PADDING = ord(" ")
_BATCH_WINDOWS = 32
_WARMUP_WINDOWS = 1 << 14
_WARMUP_STEPS = 800
_SHARD_WINDOWS = 1 << 13
# Shard windows and replayed warm-up windows per fine-tuning step. Replay prevents forgetting rare languages.
_FRESH_WINDOWS, _REHEARSED_WINDOWS = 48, 16
# Weights are averaged in fixed point with this resolution, so the result doesn't depend on shard order.
_WEIGHT_UNIT = 2.0**-20

# Byte windows and their language label indices.
Examples = tuple[np.ndarray, np.ndarray]


class ByteCNN:
    """A CNN with byte embeddings, filters of several widths, max pooling over each window, and a softmax layer.

    All filters share one matrix, with the narrower ones zero-padded, so a convolution is one matrix product.
    """

    def __init__(self, languages: Sequence[str], seed: int = 0):
        self.languages = list(languages)
        self._random = np.random.default_rng(seed)
        widths = np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)
        self._within_width = (
            np.arange(_WIDEST * _BYTE_DIMENSIONS)[:, None] < widths * _BYTE_DIMENSIONS
        )
        self.embeddings = (
            self._random.standard_normal((256, _BYTE_DIMENSIONS), np.float32) / 4
        )
        self.filters = (
            init_weights(self._random, *self._within_width.shape) * self._within_width
        )
        self.output = init_weights(self._random, len(widths), len(languages))
        self.bias = np.zeros(len(languages), np.float32)

    def _responses(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the input byte patches and filter activations, both indexed by position and window."""
        patches = sliding_window_view(windows.T, _WIDEST, axis=0)
        inputs = self.embeddings.take(patches, axis=0).reshape(-1, len(self.filters))
        return patches, (inputs @ self.filters).reshape(_STRIDE, len(windows), -1)

    def logits(self, windows: np.ndarray) -> np.ndarray:
        return self._responses(windows)[1].max(axis=0) @ self.output + self.bias

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the embedding, filter, output and bias gradients. Only each filter's argmax position contributes."""
        patches, activations = self._responses(windows)
        pooled = activations.max(axis=0)
        grad_logits = cross_entropy_gradient(pooled @ self.output + self.bias, labels)
        grad_pooled = grad_logits @ self.output.T
        max_patches = patches[
            activations.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        inputs = self.embeddings[max_patches].reshape(*pooled.shape, -1)
        grad_filters = np.einsum("wfi,wf->if", inputs, grad_pooled) * self._within_width
        flat_indices = max_patches.astype(np.int64)[
            ..., None
        ] * _BYTE_DIMENSIONS + np.arange(_BYTE_DIMENSIONS)
        grad_inputs = grad_pooled[..., None] * self.filters.T
        grad_embeddings = np.bincount(
            flat_indices.ravel(), grad_inputs.ravel(), self.embeddings.size
        ).reshape(256, -1)
        return [
            grad_embeddings,
            grad_filters,
            pooled.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    @property
    def layers(self) -> list[np.ndarray]:
        return [self.embeddings, self.filters, self.output, self.bias]

    def examples(self, table: pa.Table) -> Examples:
        """Convert (draw, lang, window) rows to training examples, sorted by the `draw` hash."""
        table = table.sort_by(
            [(name, "ascending") for name in ("draw", "lang", "window")]
        )
        labels = pc.index_in(table["lang"], pa.array(self.languages)).to_numpy()
        return (
            texts_to_buffer(table["window"].combine_chunks())[0].reshape(
                -1, WINDOW_BYTES
            ),
            labels,
        )

    def _drawn(self, examples: Examples, n_windows: int) -> Examples:
        """Sample a mini-batch, randomly truncating about half the windows so the model also learns short texts."""
        indices = self._random.integers(len(examples[0]), size=n_windows)
        lengths = self._random.integers(
            2 * _WIDEST, 2 * WINDOW_BYTES, size=(n_windows, 1)
        )
        return (
            np.where(
                np.arange(WINDOW_BYTES) < lengths,
                examples[0][indices],
                np.uint8(_PADDING),
            ),
            examples[1][indices],
        )

    def start(self, warmup_set: Examples) -> None:
        batch_gradients = (
            self.gradients(*self._drawn(warmup_set, _BATCH_WINDOWS))
            for _ in range(_WARMUP_STEPS)
        )
        train_with_adam(
            self.layers,
            lambda: next(batch_gradients),
            _WARMUP_STEPS,
            rate=0.02,
            decay=0.01,
        )

    def refine(self, shard: Examples, warmup_set: Examples) -> None:
        """Fine-tune for one epoch on a shard's untruncated windows."""

        def compute_gradients(offset: int) -> list[np.ndarray]:
            shard_batch = (array[offset : offset + _FRESH_WINDOWS] for array in shard)
            return self.gradients(
                *map(
                    np.concatenate,
                    zip(shard_batch, self._drawn(warmup_set, _REHEARSED_WINDOWS)),
                )
            )

        self._random = np.random.default_rng(shard[0][0].tolist())
        offsets = range(0, len(shard[0]), _FRESH_WINDOWS)
        batch_gradients = map(compute_gradients, offsets)
        train_with_adam(
            self.layers,
            lambda: next(batch_gradients),
            len(offsets),
            rate=0.005,
            decay=0.01,
        )

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's language probabilities: the softmax of its length-weighted mean window logits."""
        windows, text_ids, lengths = _windows(texts)
        logits = (
            np.concatenate([self.logits(batch) for batch in _iter_batches(windows)])
            * lengths[:, None]
        )
        sums = np.stack(
            [np.bincount(text_ids, language_logits) for language_logits in logits.T],
            axis=1,
        )
        return softmax(sums / np.bincount(text_ids, lengths)[:, None])


def _iter_batches(windows: np.ndarray) -> Iterator[np.ndarray]:
    return (
        windows[offset : offset + _BATCH_WINDOWS]
        for offset in range(0, len(windows), _BATCH_WINDOWS)
    )


def _windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return ASCII-lowercased windows covering the texts, with each window's text index and non-overlapping length."""
    lowered = pc.ascii_lower(texts.cast(pa.string()).fill_null(""))
    data, offsets = texts_to_buffer(
        pc.binary_join_element_wise(
            chr(_PADDING), lowered, chr(_PADDING) * WINDOW_BYTES, ""
        )
    )
    sizes = np.diff(offsets) - WINDOW_BYTES
    window_offsets = sizes_to_offsets(-(-sizes // _STRIDE))
    text_ids = offsets_to_group_ids(window_offsets)
    starts = (np.arange(len(text_ids)) - window_offsets[text_ids]) * _STRIDE
    windows = sliding_window_view(data, WINDOW_BYTES)[offsets[text_ids] + starts]
    return windows, text_ids, np.minimum(sizes[text_ids] - starts, _STRIDE)


def _has_letter() -> Column:
    return coalesce(col("text").rlike(r"\p{L}"), lit(False))


def _extract_window_lists(piece: pa.RecordBatch) -> list[pa.Array]:
    windows, text_ids, _ = _windows(piece["text"])
    window_strings = buffer_to_byte_strings(
        windows.ravel(), WINDOW_BYTES * np.arange(len(windows) + 1)
    )
    return [lists(window_strings, np.searchsorted(text_ids, np.arange(len(piece) + 1)))]


def sample_per_language(
    labelled: DataFrame, docs_per_language: int, max_docs: int, seed: int = 0
) -> DataFrame:
    """Return the rows of up to `docs_per_language` ids per language, sampled by hash. Smaller languages are kept whole.

    If the sample exceeds `max_docs`, ids are selected round-robin across languages.
    """
    ids = labelled.select("doc_id", "lang").dropna().distinct()
    ranked = top_rows(
        ids,
        [xxhash64("doc_id", lit(seed)), "doc_id"],
        docs_per_language,
        "place",
        per=["lang"],
    )
    sampled_ids = stage(ranked.orderBy("place", "lang").limit(max_docs))
    return labelled.join(broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")


def _fine_tune_on_shards(
    network: ByteCNN, warmup_set: Examples, windows: DataFrame, n_windows: int
) -> None:
    shared = share(windows.sparkSession, (network, warmup_set))
    n_shards = math.ceil(n_windows / _SHARD_WINDOWS)

    def fine_tune_shard(shard: pa.Table) -> pa.Table:
        local_network = copy.deepcopy(shared()[0])
        local_network.refine(local_network.examples(shard), shared()[1])
        quantized = np.rint(
            np.concatenate(local_network.layers, axis=None) / _WEIGHT_UNIT
        ).astype(np.int64)
        return pa.table(
            {"place": np.arange(len(quantized)), "units": quantized * len(shard)}
        )

    shards = group_by_partition_id(
        windows.withColumn("shard", pmod("draw", n_shards).cast("int")),
        "shard",
        n_shards,
    )
    sums = (
        shards.applyInArrow(fine_tune_shard, "place long, units long")
        .groupBy("place")
        .agg(F.sum("units").alias("units"))
    )
    means = (
        sums.toArrow().sort_by("place")["units"].to_numpy() * _WEIGHT_UNIT / n_windows
    )
    for layer, values in zip(
        network.layers,
        np.split(means, np.cumsum([layer.size for layer in network.layers])),
    ):
        layer[:] = values.reshape(layer.shape)


def fit_language_network(
    labelled: DataFrame,
    docs_per_language: int = 2000,
    max_docs: int = 20_000,
    seed: int = 0,
) -> ByteCNN:
    """Train on the (doc_id, text, lang) rows from `sample_per_language`, skipping any without id, language or letters.

    The two limits only cap the number of documents: every window of each sampled text is used, regardless of text
    length, and duplicate rows count once. The result is deterministic and independent of partitioning. With no
    training text, the network has no languages.
    """
    texts = sample_per_language(labelled, docs_per_language, max_docs, seed).filter(
        _has_letter()
    )
    window_lists = annotate(
        texts, _extract_window_lists, "windows array<binary>", ["doc_id", "lang"]
    )
    exploded = window_lists.select(
        "doc_id", "lang", posexplode("windows").alias("window_no", "window")
    )
    windows = stage(
        exploded.select(
            xxhash64(*exploded.columns, lit(seed)).alias("draw"), "lang", "window"
        ).distinct()
    )
    counts_df = stage(windows.groupBy("lang").count())
    counts = dict(counts_df.collect())
    network = ByteCNN(sorted(counts), seed)
    if counts:
        interleaved = skew_safe_join(windows, counts_df, ["lang"]).orderBy(
            pmod("draw", "count"), "draw"
        )
        warmup_set = network.examples(interleaved.limit(_WARMUP_WINDOWS).toArrow())
        network.start(warmup_set)
        _fine_tune_on_shards(network, warmup_set, windows, sum(counts.values()))
    return network


def identify_languages(
    docs: DataFrame, network: ByteCNN, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep` columns, its predicted language `lang_pred` and that language's probability `score`.

    Prediction uses the full text and no other column. If the text is null or has no letters, or the network has no
    languages, the result is 'und' with score 0. Ties go to the first language by code point. Duplicate rows are
    preserved, `keep` columns that clash with the output columns are replaced, and empty input gives empty output.
    """
    shared = share(docs.sparkSession, network)

    def predict_batch(piece: pa.RecordBatch) -> list[np.ndarray | pa.Array]:
        model = shared()
        probs = np.zeros((len(piece), len(model.languages) + 1))
        if model.languages:
            probs[:, 1:] = model.probabilities(piece["text"])
            probs[~piece["has_letter"].to_numpy(zero_copy_only=False)] = 0
        return [
            pa.array([UNDETERMINED, *model.languages]).take(probs.argmax(axis=1)),
            probs.max(axis=1),
        ]

    return annotate(
        docs,
        predict_batch,
        "lang_pred string, score double",
        keep,
        has_letter=_has_letter(),
    )


def filter_by_language(
    docs: DataFrame,
    network: ByteCNN,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of `languages` (default: any) with at least `min_score`, preserving all columns."""
    wrapped = docs.select("text", carried(docs.columns).alias("row"))
    matches_language = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(list(languages))
    )
    predictions = identify_languages(wrapped, network, keep=["row"])
    return predictions.filter(matches_language & (col("score") >= min_score)).select(
        "row.*"
    )
