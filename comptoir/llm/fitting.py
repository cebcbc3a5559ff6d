"""Fit a classifier on a size-limited, class-balanced sample of labelled documents."""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from comptoir.operators.joins import join_lookup

NEWTON_STEPS, DAMPING = 50, 1e-3


@dataclass(frozen=True)
class SampleLimit:
    """Training sample limits: at most ``rows`` untruncated documents and ``text_bytes`` of text."""

    rows: int = 4_000
    text_bytes: int = 16 * 2**20


def fit_on_sample(
    docs: DataFrame,
    labels: DataFrame,
    fit: Callable[[list[dict]], tuple],
    limit: SampleLimit,
) -> tuple:
    """Run ``fit`` on an executor and return its result, a tuple of plain values and arrays.

    ``labels`` has ``doc_id``, ``label`` and any other columns ``fit`` needs; rows with a null id
    or label are dropped. Each example is one of these rows with its UTF-8 ``text`` and its class
    size, ``population``. The sample and its order do not depend on partitioning.
    """
    labels = labels.dropna(subset=["doc_id", "label"])
    label_counts = labels.groupBy("label").agg(count("*").alias("population"))
    # Sorting by each row's expected rank within its label interleaves and balances the classes.
    rank = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53 * col("population")
    ranked = join_lookup(labels, label_counts, "label").withColumn("rank", rank)
    order = ["rank", *labels.columns]
    selected = (
        ranked.filter(col("rank") < limit.rows)
        .distinct()
        .orderBy(order)
        .limit(limit.rows)
    )
    texts = docs.select(
        "doc_id", coalesce("text", lit("")).cast("binary").alias("text")
    )
    sample = (
        texts.join(broadcast(selected), "doc_id")
        .orderBy(*order, "text")
        .limit(limit.rows)
    )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples, remaining_bytes = [], limit.text_bytes
        for example in (row for batch in batches for row in batch.to_pylist()):
            if len(example["text"]) <= remaining_bytes:
                remaining_bytes -= len(example["text"])
                examples.append(example)
        yield pa.record_batch({"model": [pickle.dumps(fit(examples))]})

    model_rows = (
        sample.drop("doc_id", "rank")
        .mapInArrow(fit_partition, "model binary")
        .collect()
    )
    return pickle.loads(model_rows[0].model) if model_rows else fit([])


def calibrate(scores: np.ndarray, examples: list[dict]) -> tuple[float, float]:
    """Fit the slope and intercept that map ``scores`` to positive-class log odds (Platt, 1999).

    Examples in the balanced sample are reweighted to match the original class distribution.
    """
    y_true = np.array([example["label"] for example in examples], np.int64)
    sample_counts = np.bincount(y_true, minlength=2)[y_true]
    weights = np.array([example["population"] for example in examples]) / sample_counts
    weights /= weights.mean()
    targets = np.abs(y_true - 1 / (sample_counts + 2))
    inputs = np.c_[scores, np.ones(len(y_true))]
    coefs = np.zeros(2)
    for _ in range(NEWTON_STEPS):
        probs = sigmoid(inputs @ coefs)
        hessian = inputs.T * (
            weights * probs * (1 - probs)
        ) @ inputs + DAMPING * np.eye(2)
        coefs += np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
    return float(coefs[0]), float(coefs[1])


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))
