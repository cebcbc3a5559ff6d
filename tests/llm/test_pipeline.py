"""Tests for the corpus pipeline on synthetic documents with injected defects."""

import random

import pytest

import corpus_pipeline
from tests.compare import collect_column
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    degrade_text,
    generate_text,
    with_conflicting_columns,
    inject_toxic_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
CLEAN = range(200)
TOXIC = range(200, 260)
JUNK = range(260, 320)
COPIES, LEAKS = range(320, 350), range(350, 355)


def write_tables(spark, output_dir, docs, labels, items) -> str:
    tables = {
        "documents": with_conflicting_columns(
            spark.createDataFrame(docs, DOCUMENTS_SCHEMA)
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame(items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.coalesce(2).write.parquet(str(output_dir / f"{name}.parquet"))
    return str(output_dir)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    texts = {doc_id: generate_text(rng, 100) for doc_id in range(LEAKS.stop)}
    texts |= {doc_id: inject_toxic_words(rng, texts[doc_id]) for doc_id in TOXIC}
    texts |= {
        doc_id: degrade_text(rng, f"no{doc_id} {texts[doc_id]}") for doc_id in JUNK
    }
    texts |= {
        doc_id: texts[doc_id % 3].replace(" ", "\n", doc_id % 5) for doc_id in COPIES
    }
    docs = [(doc_id, text, "ab"[doc_id % 10 > 0]) for doc_id, text in texts.items()]
    labels = [(n, int(n not in JUNK), int(n in TOXIC)) for n in range(JUNK.stop)]
    items = [(doc_id, " ".join(texts[doc_id].split()[40:60])) for doc_id in LEAKS]
    return write_tables(spark, tmp_path_factory.mktemp("corpus"), docs, labels, items)


def test_mix_contains_only_clean_documents_and_upsamples_small_source(
    spark, corpus_dir
):
    mixed_df = corpus_pipeline.run(spark, corpus_dir)
    assert set(collect_column(mixed_df, "doc_id")) <= set(CLEAN)
    assert dict(mixed_df.groupBy("source").count().collect()) == {"a": 60, "b": 140}


@pytest.mark.parametrize(
    ("stage", "planted"),
    [
        ("toxicity", TOXIC),
        ("quality", JUNK),
        ("near_dedup", COPIES),
        ("decontamination", LEAKS),
    ],
)
def test_stage_drops_expected_documents_and_handles_edge_cases(
    spark, corpus_dir, stage, planted
):
    edge_case_df = spark.createDataFrame(
        [(*row, None) for row in EDGE_CASE_DOCUMENTS], DOCUMENTS_SCHEMA
    )
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet").union(
        with_conflicting_columns(edge_case_df)
    )
    filtered_df = dict(corpus_pipeline.STAGES)[stage](spark, docs_df, corpus_dir)
    assert filtered_df.dtypes == docs_df.dtypes
    assert set(range(LEAKS.stop)) - set(collect_column(filtered_df, "doc_id")) == set(
        planted
    )


def test_empty_tables_produce_empty_mix(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_tables(spark, tmp_path, [], [], [])
    ).isEmpty()
