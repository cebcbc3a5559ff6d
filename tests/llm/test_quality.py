"""Tests for the quality classifier on held-out texts. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from comptoir.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    fit_quality,
    score_quality,
)
from tests.compare import collect_column
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    degrade_text,
    generate_text,
    with_conflicting_columns,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, quality int"


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ((n, generate_text(rng, rng.randint(20, 120))) for n in range(count))
    return [
        (n, text, 1) if n % 4 else (n, degrade_text(rng, text), 0) for n, text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_rows = [
        (*row, label) for row, label in zip(EDGE_CASE_DOCUMENTS, [1, 0, None] * 3)
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(
            make_labelled_documents(0, 400) + edge_case_rows, LABELLED_SCHEMA
        )
    )
    return fit_quality(docs_df, docs_df)


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 2))
    labels = np.sign(points @ [1, -2] + 0.5 + rng.normal(size=60))
    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], labels
    )

    def compute_loss(coefficients: np.ndarray) -> np.ndarray:
        margins = labels * (coefficients @ np.c_[points, np.ones(60)].T)
        return np.square(coefficients).sum(-1) / 2 + np.maximum(1 - margins, 0).sum(-1)

    grid = np.mgrid[-3:3:0.1, -3:3:0.1, -2:2:0.1].reshape(3, -1).T
    assert compute_loss(np.r_[weights[:2], bias]) <= 1.02 * compute_loss(grid).min()


def test_classifies_held_out_documents_correctly_regardless_of_partitioning(
    spark, model
):
    rows = make_labelled_documents(1, 300)
    docs_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    scored_df = score_quality(docs_df, model)
    assert collect_column(scored_df, "predicted") == [quality for *_, quality in rows]
    assert (
        sorted(score_quality(docs_df.repartition(3), model).collect())
        == scored_df.collect()
    )
    assert (
        drop_low_quality(docs_df, model).collect()
        == docs_df.filter("quality = 1").collect()
    )


def test_handles_edge_case_documents(spark, model):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    )
    results = score_quality(docs_df, model).collect()
    assert [row.doc_id for row in results] == [
        doc_id for doc_id, _ in EDGE_CASE_DOCUMENTS
    ]
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in results
    )
    assert results[0].score == results[1].score
    assert score_quality(docs_df.filter("doc_id = 0"), model).isEmpty()


@pytest.mark.parametrize(
    ("rows", "score"), [([], 1), ([(1, "a", 1)], 1), ([(1, "a", 0)], 0)]
)
def test_single_class_training_data_produces_constant_score(spark, rows, score):
    train_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    held_out_df = spark.sql("SELECT 2 doc_id, 'b' text")
    assert collect_column(
        score_quality(held_out_df, fit_quality(train_df, train_df)), "score"
    ) == [score]
