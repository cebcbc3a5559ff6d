"""Tests for the corpus queries on sample tables, using reference SQL or held-out accuracy."""

import duckdb
import pytest
from pyspark.sql.functions import avg, coalesce, col, expr, when

from comptoir.llm import queries, queries_sql
from tests.compare import assert_same_rows, collect_tuples


@pytest.fixture(scope="module")
def data_dir(samples) -> str:
    return str(samples / "sf0.01")


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.run_warc_round_trip, queries_sql.ARCHIVED_PAGES),
        (queries.run_decontamination, queries_sql.CONTAMINATION),
    ],
    ids=["archives", "contamination"],
)
def test_query_matches_reference_sql(spark, data_dir, query, statement):
    result_df = query(spark, data_dir)
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.execute(statement)
        assert result_df.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_tuples(result_df), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "table", "is_right", "least"),
    [
        (queries.run_toxicity, "labels", "predicted = toxic", 0.95),
        (queries.run_quality_classifier, "labels", "predicted = quality", 0.95),
        (queries.run_language_id, "documents", "lang_pred = lang", 0.98),
        (queries.run_language_model_scoring, "documents", "score > base_score", 0.85),
    ],
    ids=["toxicity", "quality", "language", "trigrams"],
)
def test_model_meets_minimum_held_out_accuracy(
    spark, data_dir, query, table, is_right, least
):
    held_out_df = query(spark, data_dir).filter("held_out")
    evaluation_df = held_out_df.join(
        queries.read_table(spark, data_dir, table), "doc_id"
    )
    assert evaluation_df.agg(avg(expr(is_right).cast("int"))).first()[0] >= least


def test_held_out_labels_do_not_leak_into_training(spark, data_dir, tmp_path):
    flipped_label = when(queries.held_out(*queries.QUALITY_FOLD), 1 - col("quality"))
    labels_df = queries.read_table(spark, data_dir, "labels")
    labels_df = labels_df.withColumn("quality", coalesce(flipped_label, "quality"))
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    baseline_df, flipped_df = (
        queries.run_quality_classifier(spark, str(d)) for d in (data_dir, tmp_path)
    )
    assert baseline_df.collect() == flipped_df.collect()
