"""Turn raw documents into a training mix: filter, deduplicate, decontaminate and mix them.

Each stage consumes the previous stage's output. The classifiers are trained on the labelled
documents in ``sf_dir``, including any that earlier stages removed. Every stage handles nulls, empty
and very long texts, duplicate rows and empty input, and passes extra columns through.
"""

from pyspark.sql import DataFrame, SparkSession

from comptoir.llm.decontamination import drop_contaminated
from comptoir.llm.quality import drop_low_quality
from comptoir.llm.queries import (
    train_quality_model,
    read_table,
    plan_source_mix,
    train_toxicity_model,
)
from comptoir.llm.simhash import drop_near_duplicates
from comptoir.llm.toxicity import drop_toxic
from comptoir.sources import scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a toxic span. Documents with no words are kept."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects. Null text is treated as empty."""
    return drop_low_quality(docs, train_quality_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per SimHash cluster, by lowest id. Documents with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose benchmark overlap reaches 5%. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample to match the source weights. Documents with no words are dropped.

    Adds or replaces ``epoch``, ``slot``, ``position`` and ``taken``; sorting by slot and
    position gives the order in which documents start.
    """
    return plan_source_mix(docs).apply(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_low_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing each result as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        path = scratch.temporary_path(spark)
        with scratch.scope(spark):
            apply_stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
