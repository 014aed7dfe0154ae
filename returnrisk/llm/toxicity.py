"""A toxicity classifier on character n-grams scaled by naive Bayes ratios (Wang and Manning, 2012).

Each n-gram is measured by its log-scaled frequency per thousand characters, so that short and long
texts are comparable. Tasks sum these frequencies separately over the toxic and clean examples. The
n-grams most significantly associated with toxicity are selected as features, scaled by their
log-count ratios and weighted by logistic regression. N-grams typical of clean examples are
excluded, so that a text is not flagged just for being out of distribution.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnrisk.functions.columns import named_columns
from returnrisk.llm.frames import (
    column,
    slice_by_bytes,
    make_text_udf,
    text_or_empty,
    with_struct_fields,
)
from returnrisk.llm.minhash import compute_band_keys, compute_minhashes, shingle_sets
from returnrisk.llm.words import to_list_array, lengths_to_offsets
from returnrisk.session import materialize, stage_as_parquet

NGRAM_LENGTHS = range(3, 8)
BUCKET_BITS = 21
# Added to each text's length when computing frequencies, to reduce noise from very short texts.
LENGTH_SMOOTHING_CHARS = 200

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18
_COUNTING_TASKS = 8
# Minimum G statistic for a feature, and the number of top-ranked n-grams exempt from it.
_SIGNIFICANCE, _ALWAYS_CHOSEN = 7.5, 64
# A feature must also occur in this many toxic examples. Relaxed if no n-gram does.
_MIN_DOC_FREQUENCY = 3
# Frequencies are summed as integer multiples of this step, so the sums are order-independent.
_QUANTIZATION_STEP = 1 / 256


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the toxicity classifier.

    Training uses at most ``max_examples`` labelled rows, half per class, sampled by hash. It holds
    a float32 matrix of ``max_examples`` by ``max_features`` in memory. ``penalty`` is the L2
    regularization strength.
    """

    max_examples: int = 16_000
    max_features: int = 1024
    penalty: float = 5.0


@dataclass(frozen=True)
class ToxicityModel:
    """The selected n-gram buckets with their log-count ratios and weights."""

    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return the texts' character offsets and, per n-gram length, the bucket at each position.

    Case and whitespace are normalized. N-grams that cross a text boundary get bucket 0.
    """
    raw_texts = texts.cast(pa.large_binary()).to_pylist()
    padded = [f" {text.decode(errors='replace').lower()} " for text in raw_texts]
    offsets = lengths_to_offsets([len(text) for text in padded])
    code_points = np.maximum(
        np.frombuffer("".join(padded).encode("utf-32-le"), "<u4"), ord(" ")
    )

    def iter_buckets() -> Iterator[np.ndarray]:
        hashes = code_points * _HASH_MULTIPLIER
        for length in range(2, NGRAM_LENGTHS.stop):
            hashes = (
                (hashes ^ hashes >> 15)[:-1] + code_points[length - 1 :]
            ) * _HASH_MULTIPLIER
            if length in NGRAM_LENGTHS:
                buckets = hashes >> 32 - BUCKET_BITS
                crossing_idx = offsets[1:, None] - np.arange(1, length)
                buckets[
                    crossing_idx[(crossing_idx >= 0) & (crossing_idx < len(buckets))]
                ] = 0
                yield buckets

    return offsets, iter_buckets()


def _log_scaled_frequency(
    counts: np.ndarray, num_chars: np.ndarray | int
) -> np.ndarray:
    return np.log1p(1000 * counts / (num_chars + LENGTH_SMOOTHING_CHARS))


def _count_ngrams_by_class(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each bucket's per-class frequency sums and toxic document frequency for a partition."""
    sums = np.zeros((3, 1 << BUCKET_BITS), np.int32)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _SLICE_BYTES):
            offsets, buckets_by_length = _hash_ngrams(batch["text"][row_slice])
            buckets_by_length = list(buckets_by_length)
            for label, start, end in zip(
                batch["label"][row_slice].to_pylist(), offsets, offsets[1:]
            ):
                text_buckets = np.concatenate(
                    [bucket_ids[start:end] for bucket_ids in buckets_by_length]
                )
                buckets, counts = np.unique(text_buckets, return_counts=True)
                sums[label, buckets] += (
                    _log_scaled_frequency(counts, end - start) / _QUANTIZATION_STEP
                ).astype(np.int32)
                sums[2, buckets] += label
    nonzero_buckets = np.flatnonzero(sums[:2].any(axis=0)).astype(np.int32)
    yield pa.record_batch(
        [nonzero_buckets, *sums[:, nonzero_buckets]],
        ["bucket", "clean", "toxic", "holders"],
    )


def _select_features(examples: DataFrame, max_features: int) -> ToxicityModel:
    """Select buckets by G-test and return a model with their log-count ratios and zero weights."""
    counts = (
        examples.select("text", "label")
        .coalesce(_COUNTING_TASKS)
        .mapInArrow(
            _count_ngrams_by_class, "bucket int, clean int, toxic int, holders int"
        )
        .filter("bucket > 0")
        .groupBy("bucket")
        .agg(
            *named_columns(
                clean="sum(clean)", toxic="sum(toxic)", holders="int(sum(holders))"
            )
        )
        .toArrow()
        .sort_by("bucket")
    )
    observed = (
        np.stack([counts["clean"], counts["toxic"]]).astype(np.float32)
        * _QUANTIZATION_STEP
    )
    class_totals = observed.sum(axis=1, keepdims=True) + 1
    class_shares = class_totals / class_totals.sum()
    expected = observed.sum(axis=0) * class_shares
    g_statistic = 2 * (
        observed * np.log(np.maximum(observed, _QUANTIZATION_STEP) / expected)
    ).sum(axis=0)
    log_p_clean, log_p_toxic = np.log((observed + class_shares) / class_totals)
    doc_frequency = counts["holders"].to_numpy()
    is_frequent = doc_frequency >= min(_MIN_DOC_FREQUENCY, doc_frequency.max(initial=0))
    candidates = np.flatnonzero((log_p_toxic > log_p_clean) & is_frequent)
    selected = candidates[
        np.argsort(-g_statistic[candidates], kind="stable")[:max_features]
    ]
    selected = selected[
        (g_statistic[selected] >= _SIGNIFICANCE)
        | (np.arange(len(selected)) < _ALWAYS_CHOSEN)
    ]
    buckets = counts["bucket"].to_numpy()[selected]
    ratios = (log_p_toxic - log_p_clean)[selected]
    return ToxicityModel(buckets, ratios, np.zeros(len(selected)), 0.0)


class _FeatureExtractor:
    """Converts texts to sparse feature vectors. The lookup table is built lazily on the worker."""

    def __init__(self, model: ToxicityModel):
        self._model, self._numbers = model, None

    def _entries(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        if self._numbers is None:
            self._numbers = np.zeros(
                1 << BUCKET_BITS, np.min_scalar_type(len(self._model.buckets))
            )
            self._numbers[self._model.buckets] = np.arange(len(self._model.buckets)) + 1
        offsets, buckets_by_length = _hash_ngrams(texts)
        matches = []
        for buckets in buckets_by_length:
            positions = np.flatnonzero(
                (feature_ids := self._numbers.take(buckets)) != 0
            )
            matches.append(
                (np.searchsorted(offsets, positions, side="right") - 1) << 32
                | feature_ids[positions] - 1
            )
        packed_pairs, counts = np.unique(np.concatenate(matches), return_counts=True)
        text_idx, feature_idx = np.divmod(packed_pairs, 1 << 32)
        frequencies = _log_scaled_frequency(counts, np.diff(offsets)[text_idx])
        return text_idx, feature_idx, frequencies * self._model.ratios[feature_idx]

    def rows(self, texts: pa.Array) -> dict:
        text_idx, feature_idx, feature_values = self._entries(texts)
        entries = {
            "features": feature_idx.astype(np.int32),
            "values": feature_values.astype(np.float32),
        }
        return {
            name: to_list_array(text_idx, len(texts), values)
            for name, values in entries.items()
        }

    def scores(self, texts: pa.Array) -> dict:
        text_idx, feature_idx, feature_values = self._entries(texts)
        margins = np.bincount(
            text_idx,
            feature_values * self._model.weights[feature_idx],
            minlength=len(texts),
        )
        return {"toxicity": _sigmoid(margins + self._model.bias)}


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit logistic regression by damped Newton steps. The last feature column is the intercept."""
    l2_penalties = np.append(np.full(features.shape[1] - 1, penalty), 1e-3)
    blocks = np.array_split(np.arange(len(features)), len(features) // 2048 + 1)

    def loss(coefficients: np.ndarray) -> float:
        margins = features @ coefficients.astype(np.float32)
        return (
            sample_weights @ np.logaddexp(0, margins * (1 - 2 * labels))
            + l2_penalties @ coefficients**2 / 2
        )

    coefficients = np.zeros(len(l2_penalties))
    for _ in range(50):
        probs = _sigmoid(features @ coefficients.astype(np.float32))
        gradient = (sample_weights * (probs - labels)).astype(
            np.float32
        ) @ features + l2_penalties * coefficients
        sqrt_hessian_weights = np.sqrt(sample_weights * probs * (1 - probs))
        scaled_blocks = (
            features[block] * sqrt_hessian_weights[block, None] for block in blocks
        )
        step = np.linalg.solve(
            sum(rows.T @ rows for rows in scaled_blocks) + np.diag(l2_penalties),
            gradient,
        )
        current_loss = loss(coefficients)
        while gradient @ step > 1e-3 and loss(coefficients - step) > current_loss:
            step /= 2
        coefficients -= step
        if gradient @ step <= 1e-3:
            break
    return coefficients


def _compute_lsh_keys(texts: pa.Array) -> dict:
    return {
        "keys": compute_band_keys(
            compute_minhashes(shingle_sets(texts, 5), 12), bands=6, rows=2
        )
    }


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of earlier examples, so repeated texts do not dominate the features."""
    lsh_keys = make_text_udf(_compute_lsh_keys, "keys array<bigint>")("text")["keys"]
    keys_table = (
        examples.select("id", "label", lsh_keys.alias("keys")).toArrow().sort_by("id")
    )
    key_matrix = (
        keys_table["keys"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(keys_table), 6)
    )
    _, first_indices = np.unique(
        key_matrix + keys_table["label"].to_numpy()[:, None], return_index=True
    )
    unique_ids = keys_table.select(["id"]).filter(
        np.bincount(first_indices // 6, minlength=len(keys_table)) == 6
    )
    return examples.join(
        F.broadcast(examples.sparkSession.createDataFrame(unique_ids)), "id", "semi"
    )


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> DataFrame:
    """Return (id, label, text) for at most ``max_per_class`` labelled documents of each class."""
    hash_order = F.xxhash64("id"), "id"
    clean, toxic = (
        labels.filter(f"label = {n}").orderBy(*hash_order).limit(max_per_class)
        for n in (0, 1)
    )
    by_id = texts.join(F.broadcast(clean.union(toxic)), "id").groupBy("id", "label")
    return _deduplicate_examples(
        stage_as_parquet(
            by_id.agg(*named_columns(text="min(text)")), "toxicity-examples"
        )
    )


def _build_feature_matrix(
    examples: DataFrame, model: ToxicityModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense feature matrix, with a trailing intercept column, and the labels."""
    schema = "features array<int>, values array<float>"
    features_udf = make_text_udf(_FeatureExtractor(model).rows, schema, _SLICE_BYTES)
    rows = (
        with_struct_fields(examples, features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("id")
    )
    features = rows["features"].combine_chunks()
    values = rows["values"].combine_chunks()
    matrix = np.zeros((len(rows), len(model.buckets) + 1), np.float32)
    matrix[features.value_parent_indices(), features.flatten()] = values.flatten()
    matrix[:, -1] = 1
    return matrix, rows["label"].to_numpy()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a classifier on the full text of the documents that ``labels`` marks as 1 or 0.

    Null labels and ids are ignored. Duplicate ids are collapsed into one example, which is toxic
    if any of its labels is and uses the lexicographically smallest text. Classes are weighted by
    the square root of their size, which boosts the minority class without causing too many false
    positives. If either class has no examples, all texts get the same score, which is below 0.5
    unless the only examples are toxic.
    """
    doc_id = column(id_column).alias("id")
    texts = docs.select(doc_id, text_or_empty(text_column).alias("text"))
    valid_labels = materialize(
        labels.select(doc_id, column(label_column).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .join(texts, "id", "semi")
        .groupBy("id")
        .agg(*named_columns(label="max(label)"))
    )
    class_counts = np.array(
        valid_labels.selectExpr("count_if(label = 0)", "count_if(label = 1)").first()
    )
    if not class_counts.all():
        empty = np.zeros(0, np.int64)
        prior_odds = (class_counts[1] + 0.5) / (class_counts[0] + 1)
        return ToxicityModel(empty, empty, empty, float(np.log(prior_odds)))

    examples = _sample_examples(texts, valid_labels, settings.max_examples // 2)
    model = _select_features(examples, settings.max_features)
    features, targets = _build_feature_matrix(examples, model)
    sample_weights = (np.sqrt(class_counts) / np.bincount(targets))[targets]
    *coefficients, bias = _fit_logistic_regression(
        features, targets, sample_weights / sample_weights.mean(), settings.penalty
    )
    return replace(model, weights=np.array(coefficients), bias=float(bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed from each row's full text alone.

    Null and empty texts are scored by the bias only, and identical texts get identical scores.
    The model is a few kilobytes, and scoring needs no shuffle.
    """
    score_udf = make_text_udf(
        _FeatureExtractor(model).scores, "toxicity double", _SLICE_BYTES
    )
    return with_struct_fields(docs, score_udf(text_or_empty(text_column)))
