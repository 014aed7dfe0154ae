"""Autoencoder anomaly detector: flags the customers with the highest reconstruction error.

The encoder and decoder each add a single-hidden-layer residual to the PCA projection. Training
starts with a zero residual and keeps the weights with the lowest measured loss, so the result is
never worse than PCA. In every epoch, each task trains on its own partition and Spark averages the
resulting weights.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from returnrisk.config import DetectorSettings
from returnrisk.features.scaling import FeatureScaler
from returnrisk.functions.columns import named_columns
from returnrisk.functions.vectors import to_matrix, to_vectors
from returnrisk.operators.quantiles import exact_quantile
from returnrisk.session import materialize

HIDDEN_UNITS = 24
MINIBATCH_SIZE = 128
STEPS_PER_BATCH = 300
LEARNING_RATE = 0.01

MatmulFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


def _rowwise_matmul(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Multiply matrices so that a row's result does not depend on its position in the batch."""
    return sum(rows[:, [index]] * weights[index] for index in range(len(weights)))


class _Subnetwork:
    """Encoder or decoder: a fixed linear map plus a bounded, trainable residual.

    The bound keeps extreme outliers, such as the guest account, from destabilizing training.
    """

    def __init__(self, linear: np.ndarray, weights: np.ndarray):
        input_dim, output_dim = linear.shape
        split_indices = [input_dim * HIDDEN_UNITS, (input_dim + 1) * HIDDEN_UNITS]
        hidden_weights, self.bias, output_weights = np.split(weights, split_indices)
        self.linear = linear
        self.inner = hidden_weights.reshape(input_dim, -1)
        self.outer = output_weights.reshape(-1, output_dim)

    def forward(self, rows: np.ndarray, matmul: MatmulFn) -> np.ndarray:
        pre_activation = matmul(rows, self.inner) + self.bias
        self.rows, self.hidden = rows, pre_activation / (1 + np.abs(pre_activation))
        return matmul(rows, self.linear) + matmul(self.hidden, self.outer)

    def backward(self, grad_output: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the loss gradients for the weights and the input of the last ``forward`` call."""
        grad_pre_activation = (grad_output @ self.outer.T) * np.square(
            1 - np.abs(self.hidden)
        )
        param_grads = (
            self.rows.T @ grad_pre_activation,
            grad_pre_activation.sum(axis=0),
            self.hidden.T @ grad_output,
        )
        grad_input = grad_output @ self.linear.T + grad_pre_activation @ self.inner.T
        return np.concatenate([grad.ravel() for grad in param_grads]), grad_input


class _Autoencoder:
    """An encoder and a decoder whose parameters are views of one flat weight vector."""

    def __init__(self, axes: np.ndarray, weights: np.ndarray):
        self.encoder, self.decoder = map(
            _Subnetwork, (axes, axes.T), np.split(weights, 2)
        )

    def run(
        self, rows: np.ndarray, matmul: MatmulFn = np.matmul
    ) -> tuple[np.ndarray, np.ndarray]:
        latent = self.encoder.forward(rows, matmul)
        return latent, self.decoder.forward(latent, matmul)

    def slope(self, rows: np.ndarray) -> np.ndarray:
        grad_decoder, grad_latent = self.decoder.backward(
            (self.run(rows)[1] - rows) / len(rows)
        )
        return np.concatenate([self.encoder.backward(grad_latent)[0], grad_decoder])


def _initial_weights(axes: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    weights = np.zeros(2 * HIDDEN_UNITS * (sum(axes.shape) + 1))
    network = _Autoencoder(axes, weights)
    for subnetwork in (network.encoder, network.decoder):
        subnetwork.inner[:] = rng.normal(
            0, len(subnetwork.inner) ** -0.5, subnetwork.inner.shape
        )
        subnetwork.bias[:] = rng.normal(0, 0.5, HIDDEN_UNITS)
    return weights


def _train_with_adam(
    axes: np.ndarray, weights: np.ndarray, rows: np.ndarray, seed: list[int]
) -> None:
    """Update ``weights`` in place with Adam (Kingma and Ba, 2015), using each row at least once."""
    network = _Autoencoder(axes, weights)
    first_moment = 0.0
    second_moment = 0.0
    num_samples = max(len(rows), STEPS_PER_BATCH * MINIBATCH_SIZE)
    shuffled_indices = np.resize(
        np.random.default_rng(seed).permutation(len(rows)), num_samples
    )
    for step, minibatch_indices in enumerate(
        np.array_split(shuffled_indices, STEPS_PER_BATCH), start=1
    ):
        grad = network.slope(rows[minibatch_indices])
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * np.square(grad)
        learning_rate = LEARNING_RATE * (1 - (step - 1) / STEPS_PER_BATCH)
        weights -= (
            learning_rate
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )


def _average_over_tasks(
    vectors: DataFrame,
    partition_fn: Callable[[Iterator[np.ndarray]], tuple[int, np.ndarray]],
) -> np.ndarray:
    """Average the per-partition (row count, array) results in Spark, weighted by row count."""

    def summarize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        row_count, values = partition_fn(
            to_matrix(batch["vector"]) for batch in batches
        )
        if row_count:
            counts = np.full(len(values), row_count)
            yield pa.record_batch(
                {"index": np.arange(len(values)), "value": values, "n": counts}
            )

    partials_df = vectors.select("vector").mapInArrow(
        summarize_partition, "index bigint, value double, n bigint"
    )
    means_df = partials_df.groupBy("index").agg(
        *named_columns(mean="sum(value * n) / sum(n)")
    )
    return means_df.toArrow().sort_by("index")["mean"].to_numpy()


def _principal_axes(
    vectors: DataFrame, num_features: int, latent_dim: int
) -> np.ndarray:
    def compute_covariance(matrices: Iterator[np.ndarray]) -> tuple[int, np.ndarray]:
        row_count = 0
        gram_matrix = np.zeros((num_features, num_features))
        for rows in matrices:
            row_count = row_count + len(rows)
            gram_matrix = gram_matrix + rows.T @ rows
        return row_count, gram_matrix.ravel() / max(row_count, 1)

    _, eigenvectors = np.linalg.eigh(
        _average_over_tasks(vectors, compute_covariance).reshape(
            num_features, num_features
        )
    )
    return eigenvectors[:, ::-1][:, :latent_dim].copy()


def _run_epoch(
    vectors: DataFrame,
    axes: np.ndarray,
    start_weights: np.ndarray,
    seed: list[int],
    train: bool,
) -> tuple[float, np.ndarray]:
    """Return the mean loss of ``start_weights`` and the averaged weights after the epoch."""

    def train_partition(matrices: Iterator[np.ndarray]) -> tuple[int, np.ndarray]:
        row_count = 0
        total_loss = 0.0
        weights = start_weights.copy()
        for rows in matrices:
            row_count += len(rows)
            total_loss += (
                np.square(_Autoencoder(axes, start_weights).run(rows)[1] - rows)
                .mean(axis=1)
                .sum()
            )
            if train:
                _train_with_adam(axes, weights, rows, seed)
        return row_count, np.append(weights, total_loss / max(row_count, 1))

    averaged = _average_over_tasks(vectors, train_partition)
    return averaged[-1], averaged[:-1]


def autoencoder_outliers(
    features: DataFrame,
    scale: FeatureScaler,
    settings: DetectorSettings = DetectorSettings(),
    latent_dim: int = 4,
    epochs: int = 3,
) -> DataFrame:
    """Train on all customers and flag the ``contamination`` fraction with the largest errors."""
    vectors = scale.vectors(features)
    seed = settings.seed % 2**64
    schema = (
        "customer_id string, code array<double>, reconstruction array<double>,"
        " reconstruction_error double"
    )
    if not scale.customers:
        return features.sparkSession.createDataFrame(
            [], f"{schema}, autoencoder_anomaly boolean"
        )

    axes = _principal_axes(vectors, len(scale.names), latent_dim)
    weights = _initial_weights(axes, np.random.default_rng(seed))
    history = []
    for epoch in range(epochs + 1):
        loss, next_weights = _run_epoch(
            vectors, axes, weights, [seed, epoch], train=epoch < epochs
        )
        history.append((loss, weights))
        weights = next_weights
    _, best_weights = min(history, key=lambda entry: entry[0])

    def reconstruct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = to_matrix(batch["vector"])
            latent, reconstruction = _Autoencoder(axes, best_weights).run(
                rows, _rowwise_matmul
            )
            yield pa.record_batch(
                {
                    "customer_id": batch["customer_id"],
                    "code": to_vectors(latent),
                    "reconstruction": to_vectors(reconstruction),
                    "reconstruction_error": np.square(reconstruction - rows).mean(
                        axis=1
                    ),
                }
            )

    scored_df = materialize(vectors.mapInArrow(reconstruct, schema))
    quantile = 1.0 - settings.contamination
    cutoff = exact_quantile(
        scored_df, "reconstruction_error", quantile, scale.customers
    )
    return scored_df.withColumn(
        "autoencoder_anomaly", scored_df.reconstruction_error > cutoff
    )
