"""Document quality classifier: a two-layer network over pooled random-indexing vectors, with temperature scaling."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from terraloom.llm.batches import annotate
from terraloom.llm.networks import (
    train_with_adam,
    init_weights,
    softmax,
    cross_entropy_gradient,
)
from terraloom.llm.random_indexing import (
    DIMENSIONS,
    N_POOLED,
    pool_word_vectors,
    fit_word_vectors,
)
from terraloom.llm.sharing import share
from terraloom.scratch import stage

HIDDEN_UNITS = 32
# Every nth sampled document is held out of training to calibrate the temperature.
_CALIBRATION_STEP = 5
_TEMPERATURES = np.geomspace(0.25, 16, 61)
_BATCH_DOCS = 128
_TRAINING_STEPS = 1500
_INPUT_NOISE = 0.3
_MAX_Z_SCORE = 6
# Give each pooled vector the same total weight as each of the scalar features that follow the vectors.
_INPUT_SCALES = np.where(
    np.arange(N_POOLED) < 2 * DIMENSIONS, 2 / DIMENSIONS**0.5, 2
).astype(np.float32)


class TwoLayerNetwork:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a softmax over the labels 0 and 1."""

    def __init__(self, seed: int = 0):
        self._random = np.random.default_rng(seed)
        self.centre = 0.0
        self.spread = 1.0
        self.temperature = 1.0
        self.hidden = init_weights(self._random, N_POOLED, HIDDEN_UNITS)
        self.hidden_bias = np.zeros(HIDDEN_UNITS, np.float32)
        self.output = np.zeros((HIDDEN_UNITS, 2), np.float32)
        self.output_bias = np.zeros(2, np.float32)

    def standardised(self, features: np.ndarray) -> np.ndarray:
        return (
            np.clip((features - self.centre) / self.spread, -_MAX_Z_SCORE, _MAX_Z_SCORE)
            * _INPUT_SCALES
        )

    def _forward(self, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.maximum(inputs @ self.hidden + self.hidden_bias, 0)
        return activations, activations @ self.output + self.output_bias

    def logits(self, features: np.ndarray) -> np.ndarray:
        return self._forward(self.standardised(features).astype(np.float64))[1]

    def gradients(self, inputs: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the hidden weights, hidden bias, output weights and output bias."""
        activations, logits = self._forward(inputs)
        grad_logits = cross_entropy_gradient(logits, labels)
        grad_hidden = grad_logits @ self.output.T * (activations > 0)
        return [
            inputs.T @ grad_hidden,
            grad_hidden.sum(axis=0),
            activations.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def train(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Train with Adam, adding input noise to avoid overfitting a small sample."""
        self.centre, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-4
        inputs = self.standardised(features)

        def compute_batch_gradients() -> list[np.ndarray]:
            batch_indices = self._random.integers(len(inputs), size=_BATCH_DOCS)
            noise = _INPUT_NOISE * self._random.standard_normal(
                (_BATCH_DOCS, N_POOLED), np.float32
            )
            return self.gradients(inputs[batch_indices] + noise, labels[batch_indices])

        params = [self.hidden, self.hidden_bias, self.output, self.output_bias]
        train_with_adam(
            params, compute_batch_gradients, _TRAINING_STEPS, rate=0.01, decay=0.1
        )

    def calibrate(self, features: np.ndarray, labels: np.ndarray) -> None:
        """Choose the temperature that minimises cross-entropy on held-out documents.

        Labels use add-one smoothing, so a small sample with no errors doesn't make the model overconfident.
        """
        logits = self.logits(features)
        margins = (logits[:, 1] - logits[:, 0]) / _TEMPERATURES[:, None]
        targets = (labels * len(labels) + 1) / (len(labels) + 2)
        self.temperature = _TEMPERATURES[
            (np.logaddexp(0, margins) - targets * margins).sum(axis=1).argmin()
        ]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return softmax(self.logits(features) / self.temperature)[:, 1]


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: TwoLayerNetwork


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, seed: int = 0
) -> QualityModel:
    """Fit word vectors on all texts in `docs` and train the network on a bounded sample of the labelled ones.

    `labels` has doc_id and `quality`. Values other than 0 and 1 are ignored, and an id with both is labelled 0. At
    most `max_docs` documents are sampled, by the hash of their ids. If the sample is empty, every score will be 0.5.
    """
    vectors = fit_word_vectors(docs)
    get_vectors = share(docs.sparkSession, vectors)

    def pack_features(batch: pa.RecordBatch) -> list[pa.Array]:
        return [
            pa.array(
                row.tobytes() for row in pool_word_vectors(batch["text"], get_vectors())
            )
        ]

    order = [xxhash64("doc_id", lit(seed)), "doc_id"]
    valid = labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    selected = (
        valid.groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("label"))
        .orderBy(*order)
        .limit(max_docs)
    )
    labelled = docs.select("doc_id", "text").join(broadcast(stage(selected)), "doc_id")
    features_df = annotate(
        labelled, pack_features, "pooled binary", ["doc_id", "label"]
    )
    sample = features_df.orderBy(*order, "pooled").limit(max_docs).collect()

    features = np.frombuffer(
        b"".join(row.pooled for row in sample), np.float32
    ).reshape(-1, N_POOLED)
    targets = np.array([row.label for row in sample], np.int64)
    is_held_out = np.arange(1, len(sample) + 1) % _CALIBRATION_STEP == 0
    network = TwoLayerNetwork(seed)
    if sample:
        network.train(features[~is_held_out], targets[~is_held_out])
    if is_held_out.any():
        network.calibrate(features[is_held_out], targets[is_held_out])
    return QualityModel(vectors, network)


def score_quality(
    docs: DataFrame, model: QualityModel, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's `keep_cols` and `score`, the probability of label 1 based only on its full text.

    Null and empty texts are scored as texts with no tokens. Duplicate rows are preserved, a kept column named
    `score` is overwritten, and empty input gives an empty result.
    """
    get_model = share(docs.sparkSession, model)

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            get_model().network.probabilities(
                pool_word_vectors(batch["text"], get_model().vectors)
            )
        ]

    return annotate(docs, score_batch, "score double", keep_cols)
