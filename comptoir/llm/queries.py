"""Queries that run each operator with production settings on a directory of Parquet tables.

Models are trained on all but one fold, which is flagged as ``held_out`` in the results for
evaluation. Documents with a null id belong to no fold and are excluded from training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad

from comptoir.llm.decontamination import find_contamination
from comptoir.llm.embedding_dedup import find_near_duplicate_vectors
from comptoir.llm.language import fit_languages, identify_languages
from comptoir.llm.mixing import MixPlan, assign_cyclic_weights, plan_mix
from comptoir.llm.ngram_model import score_texts, train_model
from comptoir.llm.quality import QualityModel, fit_quality, score_quality
from comptoir.llm.simhash import find_near_duplicate_groups
from comptoir.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from comptoir.llm.warc import (
    PAGE_ID_FIELD,
    read_archives,
    with_originals,
    write_archives,
)
from comptoir.sources.scratch import stage, temporary_path

# (number of folds, held-out fold index) for each model.
TOXICITY_FOLD = (5, 0)
LANGUAGE_FOLD = (4, 2)
QUALITY_FOLD = (4, 2)
NGRAM_FOLD = (10, 0)
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(num_folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % num_folds == fold).alias("held_out")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(*TOXICITY_FOLD))
    return fit_toxicity(
        read_table(spark, data_dir, "documents"), labels.select("doc_id", "toxic")
    )


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(*QUALITY_FOLD))
    return fit_quality(read_table(spark, data_dir, "documents"), labels)


def plan_source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC with payload deduplication, and list the records read back."""
    archive_dir = output or temporary_path(spark)
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    index = read_archives(spark, archive_dir).selectExpr(
        *("record_id", "record_type", "refers_to", "payload_digest"),
        f"bigint(fields['{PAGE_ID_FIELD.lower()}']) AS page_id",
        "bigint(length(payload)) AS payload_bytes",
    )
    return with_originals(
        stage(index), ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(payload_bytes, original.payload_bytes) AS payload_bytes",
        "coalesce(payload_digest, original.payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def run_embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and keep one per group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def run_simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and report its toxic spans."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_toxicity(docs, train_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id", held_out(*TOXICITY_FOLD), "score", "predicted", "spans"
    )


def run_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and per-language spans."""
    docs = read_table(spark, data_dir, "documents")
    tagged = identify_languages(
        docs, fit_languages(docs.filter(~held_out(*LANGUAGE_FOLD)))
    )
    return tagged.select(
        "doc_id", held_out(*LANGUAGE_FOLD), "lang_pred", "score", "spans"
    )


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the source mix."""
    return plan_source_mix(read_table(spark, data_dir, "documents")).usage()


def run_quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    return scored.select("doc_id", held_out(*QUALITY_FOLD), "score", "predicted")


def run_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "contaminated",
    )


def run_language_model_scoring(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train a trigram model on the documents and compute each one's log10 probability."""
    docs = read_table(spark, data_dir, "documents")
    model = train_model(
        docs.filter(~held_out(*NGRAM_FOLD)), output or temporary_path(spark)
    )
    return score_texts(docs, model).select(
        *("doc_id", held_out(*NGRAM_FOLD), "n_tokens", "n_known"),
        lit(model.tokens).cast("long").alias("train_tokens"),
        *("base_score", "score"),
    )
