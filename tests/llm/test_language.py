"""Tests for language identification on held-out texts in three synthetic languages."""

import random

import pytest

from comptoir.llm.language import fit_languages, identify_languages
from tests.compare import collect_column, collect_tuples
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    generate_text,
    make_vocabulary,
    with_conflicting_columns,
)

LANGUAGES = {
    "aa": make_vocabulary("ta re mo lin sa ve de"),
    "bb": make_vocabulary("sch ung ber zü keit ach de"),
    "cc": make_vocabulary("ко да жи ну вал ст"),
}
LABELLED_SCHEMA = f"{DOCUMENT_SCHEMA}, lang string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    labels = rng.choices(list(LANGUAGES), [10, 2, 1], k=300)
    rows = [
        (n, generate_text(rng, 60, LANGUAGES[lang][:150]), lang)
        for n, lang in enumerate(labels)
    ]
    rows += [
        (None, "ta re", "xx"),
        (900, "ta re", None),
        (901, None, "yy"),
        (902, "12 34", "zz"),
    ]
    return fit_languages(
        with_conflicting_columns(spark.createDataFrame(rows, LABELLED_SCHEMA))
    )


def test_identifies_short_texts_of_unseen_words(spark, model):
    rng = random.Random(1)
    labels = list(LANGUAGES) * 50
    rows = [
        (n, generate_text(rng, 3, LANGUAGES[lang][150:]))
        for n, lang in enumerate(labels)
    ]
    predictions_df = identify_languages(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), model
    )
    assert (
        model.languages == list(LANGUAGES)
        and collect_column(predictions_df, "lang_pred") == labels
    )


def test_locates_language_switch_and_labels_ambiguous_word_from_context(spark, model):
    aa_text = "tare molin de sata vemo"
    bb_text = "berung keitach de schzü ungach berber zükeit"
    docs_df = spark.createDataFrame([(1, f"{aa_text}. {bb_text}")], DOCUMENT_SCHEMA)
    (result,) = identify_languages(docs_df, model).collect()
    assert result.lang_pred == "bb" and result.score == pytest.approx(7 / 12, abs=0.05)
    assert [tuple(span) for span in result.spans] == [
        (0, len(aa_text), "aa"),
        (len(aa_text) + 2, len(aa_text) + 2 + len(bb_text), "bb"),
    ]


def test_handles_edge_case_documents(spark, model):
    long_bilingual_doc = (5, "tare molin " * 20_000 + "berung keitach " * 30_000)
    rows = [*EDGE_CASE_DOCUMENTS, (4, "12 + 3 = 15 😀"), long_bilingual_doc]
    docs_df = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    results = identify_languages(docs_df, model).collect()
    for (doc_id, text), result in zip(rows, results, strict=True):
        assert result.doc_id == doc_id and 0 <= result.score <= 1
        assert (result.lang_pred == "und") != any(map(str.isalpha, text or ""))
    assert results[-1].lang_pred == "bb"
    assert identify_languages(docs_df.filter("doc_id = 0"), model).isEmpty()


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    model = fit_languages(spark.createDataFrame([], LABELLED_SCHEMA))
    predictions_df = identify_languages(
        spark.createDataFrame([(1, "tare")], DOCUMENT_SCHEMA), model
    )
    assert collect_tuples(predictions_df.select("lang_pred")) == [("und",)]
