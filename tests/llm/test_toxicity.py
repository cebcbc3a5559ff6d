"""Tests for toxicity scoring on held-out texts. The toxic words are synthetic nonsense words."""

import random
from collections import Counter

import pytest

from comptoir.llm.fitting import SampleLimit, fit_on_sample
from comptoir.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.compare import collect_column, plan_of
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    TOXIC_WORDS,
    LONG_TEXT,
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    generate_text,
    with_conflicting_columns,
    inject_toxic_words,
)

LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, toxic int"


def make_labelled_documents(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    texts = ((n, generate_text(rng, rng.randint(10, 80))) for n in range(count))
    return [
        (n, text, 0) if n % 5 else (n, inject_toxic_words(rng, text), 1)
        for n, text in texts
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = make_labelled_documents(0, 400)
    near_duplicates = [(1000 + n, f"{rows[0][1]} bystander {n}", 1) for n in range(60)]
    edge_cases = [
        (*row, label)
        for row, label in zip(EDGE_CASE_DOCUMENTS, [1, 0, None, 0, 0, None, 1, 0])
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows + near_duplicates + edge_cases, LABELLED_SCHEMA)
    )
    return fit_toxicity(docs_df, docs_df)


def test_predicts_labels_and_toxic_spans_for_held_out_documents(spark, model):
    rows = make_labelled_documents(1, 200)
    scored_df = score_toxicity(spark.createDataFrame(rows, LABELLED_SCHEMA), model)
    assert "Exchange" not in plan_of(scored_df)
    for (_, text, label), result in zip(rows, scored_df.collect(), strict=True):
        span_text = " ".join(text[span.start : span.end] for span in result.spans)
        assert result.predicted == label
        assert span_text.split() == [
            word for word in text.split() if word in TOXIC_WORDS
        ]


def test_detects_toxicity_at_end_of_long_text_and_ignores_cooccurring_words(
    spark, model
):
    rows = [
        (1, f"😀{LONG_TEXT} SPLUG, splug grobnik"),
        (2, "bystander bystander bystander"),
    ]
    long_result, benign_result = score_toxicity(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), model
    ).collect()
    assert (long_result.predicted, benign_result.predicted) == (1, 0)
    assert [span[:2] for span in long_result.spans] == [
        (len(LONG_TEXT) + 2, len(rows[0][1]))
    ]


def test_score_is_length_invariant_for_dense_and_isolated_toxic_words(spark, model):
    filler = generate_text(random.Random(4), 600)
    sparse_text = f"{filler} splug {filler} "
    dense_text = f"{filler} splug ta splug ta splug {filler} "
    texts = [sparse_text, sparse_text * 30, dense_text, f"{filler} " * 60 + dense_text]
    docs_df = spark.createDataFrame(list(enumerate(texts)), DOCUMENT_SCHEMA)
    sparse_score, repeated_score, dense_score, padded_score = collect_column(
        score_toxicity(docs_df, model), "score"
    )
    assert repeated_score == pytest.approx(
        sparse_score, abs=1e-4
    ) and padded_score == pytest.approx(dense_score, abs=1e-4)
    assert repeated_score < padded_score and padded_score > 0.5


def test_learns_rare_toxic_words_despite_one_non_toxic_occurrence(spark):
    rng = random.Random(5)
    rare_words = ["".join(rng.choices("bfghjkqwxyz", k=8)) for _ in range(20)]
    rows = [(generate_text(rng, 30), 0) for _ in range(2400)]
    for word in rare_words:
        rows += [
            (f"{generate_text(rng, 15)} {word} {generate_text(rng, 15)}", int(n > 0))
            for n in range(8)
        ]
    train_df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)], LABELLED_SCHEMA
    )
    test_df = spark.createDataFrame(
        [(1, f"ta re {word} mo lin") for word in rare_words], DOCUMENT_SCHEMA
    )
    spans = collect_column(
        score_toxicity(test_df, fit_toxicity(train_df, train_df)), "spans"
    )
    assert [[span[:2] for span in doc_spans] for doc_spans in spans] == [
        [(6, 14)]
    ] * len(rare_words)


def test_edge_case_documents_are_scored_and_retained(spark, model):
    docs_df = with_conflicting_columns(
        spark.createDataFrame(EDGE_CASE_DOCUMENTS, DOCUMENT_SCHEMA)
    )
    scores = collect_column(score_toxicity(docs_df, model), "score")
    assert scores[:3] == [0, 0, 0] and all(0 <= score < 0.5 for score in scores)
    assert collect_row_counts(
        drop_toxic(docs_df, model).select("doc_id", "text")
    ) == Counter(EDGE_CASE_DOCUMENTS)
    assert score_toxicity(docs_df.filter("doc_id = 0"), model).isEmpty()


def test_learns_toxic_word_from_single_span_annotation(spark):
    rows = [
        (n, text, 0, None)
        for n, text, is_toxic in make_labelled_documents(2, 20)
        if not is_toxic
    ]
    rows.append((99, "you are a vexmug my friend", 1, [(10, 16)]))
    train_df = spark.createDataFrame(
        rows, f"{LABELLED_SCHEMA}, spans array<struct<start: int, end: int>>"
    )
    test_df = spark.createDataFrame([(1, "friend, Vexmug")], DOCUMENT_SCHEMA)
    (spans,) = collect_column(
        score_toxicity(test_df, fit_toxicity(train_df, train_df)), "spans"
    )
    assert [span[:2] for span in spans] == [(8, 14)]


@pytest.mark.parametrize("rows", [[], [(1, None, 0)], [(1, "fine words", 0)]])
def test_predicts_non_toxic_when_trained_without_toxic_examples(spark, rows):
    train_df = spark.createDataFrame(rows, LABELLED_SCHEMA)
    scored_df = score_toxicity(
        spark.sql("SELECT 1 doc_id, 'splug' text"), fit_toxicity(train_df, train_df)
    )
    assert list(scored_df.first()) == [1, 0, 0, []]


def test_sample_is_bounded_balanced_and_independent_of_partitioning(spark):
    docs_df = spark.range(5000).selectExpr(
        "id AS doc_id", "lpad(id, 10) text", "id < 100 AS label"
    )

    def collect_sample(df, limit):
        return fit_on_sample(df, df.drop("text"), tuple, limit)

    examples = collect_sample(docs_df, SampleLimit(rows=100))
    assert (
        len(examples) == 100 and 35 < sum(example["label"] for example in examples) < 65
    )
    assert (
        collect_sample(docs_df.repartition(7), SampleLimit(rows=100, text_bytes=305))
        == examples[:30]
    )
