"""Score text quality with a naive Bayes SVM (NBSVM; Wang and Manning, 2012).

Binary n-gram features are weighted by the log-count ratio of high- to low-quality texts, and a
linear hinge-loss model is fitted on them by dual coordinate descent (Hsieh et al., 2008).
N-grams are built from tokens and from token shapes, which capture capitalisation, repetition and
stray symbols regardless of vocabulary. Scoring takes one pass and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from comptoir.llm.batches import hash_pairs, map_texts, to_utf8
from comptoir.llm.fitting import SampleLimit, calibrate, fit_on_sample, sigmoid
from comptoir.llm.tokens import Tokens

THRESHOLD = 0.7
FEATURES = 2**20
TOKEN_NGRAMS, SHAPE_NGRAMS = (1, 2), (2, 3, 4)
SMOOTHING, PENALTY = 1.0, 1.0
MAX_EPOCHS, TOLERANCE = 30, 0.05
CALIBRATION_FOLDS = 3
TEXTS_PER_SLICE = 100
_WORD, _SYMBOLS = 1, 2


@dataclass(frozen=True)
class QualityModel:
    """Log-count ``ratios`` and ``weights`` per hashed n-gram, plus calibration parameters."""

    ratios: np.ndarray
    weights: np.ndarray
    slope: float
    intercept: float

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is high quality. Null is treated as empty."""
        return map_texts(self._scores, "double", text)

    def _scores(self, texts: pa.Array) -> pa.Array:
        text_ids, features = _extract_ngrams(to_utf8(texts))
        values = self.ratios[features].astype(np.float64)
        norms = np.sqrt(1 + np.bincount(text_ids, np.square(values), len(texts)))
        margins = (
            np.bincount(text_ids, values * self.weights[features], len(texts)) / norms
        )
        return pa.array(sigmoid(self.slope * margins + self.intercept))


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_limit: SampleLimit = SampleLimit()
) -> QualityModel:
    """Fit a quality model on a sample of ``labels`` capped by ``sample_limit``.

    ``labels`` has columns ``doc_id`` and ``quality`` (0 or 1). Null ids and labels are skipped and
    duplicate labels count once. With no negative examples, every text is scored as high quality.
    """
    labels_df = labels.select("doc_id", col("quality").cast("boolean").alias("label"))
    return QualityModel(*fit_on_sample(docs, labels_df, _fit, sample_limit))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if score >= ``threshold``) for each row.

    Scores depend only on ``text``; see :meth:`QualityModel.score`. Duplicate rows are preserved,
    and empty input produces empty output.
    """
    scored = docs.select("doc_id", model.score(col("text")).alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows whose text scores at least ``threshold``."""
    return docs.filter(model.score(col("text")) >= threshold)


def dual_coordinate_descent(
    rows: Sequence[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    penalty: float = PENALTY,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias under L2-regularised hinge loss. Each row is (features, values)."""
    weights = np.zeros(FEATURES)
    bias = 0.0
    duals = np.zeros(len(rows))
    rng = np.random.default_rng(0)
    for _ in range(MAX_EPOCHS):
        max_violation = 0.0
        for row in rng.permutation(len(rows)):
            features, values = rows[row]
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            step = (
                min(max(duals[row] - gradient / (values @ values + 1), 0), penalty)
                - duals[row]
            )
            if step:
                max_violation = max(max_violation, abs(gradient))
                duals[row] += step
                weights[features] += step * signs[row] * values
                bias += step * signs[row]
        if max_violation < TOLERANCE:
            break
    return weights, bias


def _char_class(character: str) -> int:
    return 0 if character.isspace() else _WORD if character.isalnum() else _SYMBOLS


def _token_shapes(tokens: Tokens) -> np.ndarray:
    """Encode each word by its case or as a repeat of the previous word; symbols keep their hash."""
    case = tokens.table(lambda character: character.isupper() + 2 * character.isdigit())
    words = np.flatnonzero(tokens.kind == _WORD)
    is_repeat = (
        np.diff(hash_pairs(tokens.hashes[words], tokens.text[words]), prepend=1) == 0
    )
    first = tokens.points[tokens.start[words]]
    last = tokens.points[tokens.end[words] - 1]
    shapes = tokens.hashes.copy()
    shapes[words] = 1 + np.where(is_repeat, 16, 4 * case[first] + case[last])
    return shapes


def _extract_ngrams(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct (text index, hashed n-gram) pairs as two arrays."""
    tokens, chunks = Tokens(texts, _char_class), []
    for symbols, lengths in (
        (tokens.hashes, TOKEN_NGRAMS),
        (_token_shapes(tokens), SHAPE_NGRAMS),
    ):
        hashes = np.full(len(tokens) + 1, max(lengths))
        for n in range(1, max(lengths) + 1):
            hashes = hash_pairs(hashes[:-1], symbols[n - 1 :])
            text_ids = tokens.text[n - 1 :]
            if n in lengths:
                pairs = text_ids * FEATURES + (hashes & FEATURES - 1)
                chunks.append(pairs[text_ids == tokens.text[: len(text_ids)]])
    pairs = np.sort(np.concatenate(chunks))
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs // FEATURES, pairs & FEATURES - 1


def _fit(examples: list[dict]) -> tuple:
    labels = np.array([example["label"] for example in examples], bool)
    if labels.all() or not labels.any():
        zeros = np.zeros(FEATURES, np.float32)
        return zeros, zeros, 0.0, np.inf if labels.all() else -np.inf
    ngrams = []
    for batch in batched(examples, TEXTS_PER_SLICE):
        text_ids, features = _extract_ngrams([example["text"] for example in batch])
        ngrams += np.split(
            features.astype(np.int32), text_ids.searchsorted(range(1, len(batch)))
        )

    # Calibrate on out-of-fold margins so that scores reflect performance on unseen examples.
    folds = np.arange(len(labels)) % CALIBRATION_FOLDS
    margins = np.zeros(len(labels))
    for fold in range(CALIBRATION_FOLDS):
        ratios, weights, bias = _fit_svm(ngrams, labels, np.flatnonzero(folds != fold))
        for row in np.flatnonzero(folds == fold):
            margins[row] = (
                weights[ngrams[row]] @ _scale_features(ratios, ngrams[row]) + bias
            )
    slope, intercept = calibrate(margins, examples)
    ratios, weights, bias = _fit_svm(ngrams, labels, np.arange(len(labels)))
    return ratios, weights.astype(np.float32), slope, intercept + slope * bias


def _scale_features(ratios: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Weight binary features by their ratios, normalised so that long texts do not dominate."""
    values = ratios[features]
    return values / np.sqrt(1 + values @ values)


def _fit_svm(
    ngrams: list[np.ndarray], labels: np.ndarray, train_indices: np.ndarray
) -> tuple:
    counts = np.zeros((2, FEATURES), np.float32)
    for row in train_indices:
        counts[int(labels[row])][ngrams[row]] += 1
    seen = counts.any(0)
    ratios = np.zeros(FEATURES, np.float32)
    smoothed = counts[:, seen] + SMOOTHING
    negative_probs, positive_probs = smoothed / smoothed.sum(1, keepdims=True)
    ratios[seen] = np.log(positive_probs / negative_probs)
    rows = [
        (ngrams[row], _scale_features(ratios, ngrams[row])) for row in train_indices
    ]
    return ratios, *dual_coordinate_descent(
        rows, np.where(labels[train_indices], 1.0, -1.0)
    )
