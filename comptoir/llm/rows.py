"""Join results from a narrow table back to full document rows, even with duplicate ids."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, isnull, row_number, struct, to_json, xxhash64

from comptoir.operators.tables import quoted, unique_column_name


def document_key(*columns: str) -> Column:
    """Build a row key from ``doc_id``, a text hash and ``columns``. Sorts by id, nulls last."""
    return struct(
        isnull("doc_id").alias("no_id"),
        "doc_id",
        xxhash64("text").alias("text_hash"),
        *columns
    )


def fetch_documents(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Join each row of ``keys_df`` to one deterministically chosen row of ``docs`` on ``key``.

    The other columns of ``keys_df`` are added, replacing any columns with the same name.
    This shuffles ``docs`` once.
    """
    key_col, tie_col, rank_col = (
        unique_column_name(docs, name) for name in ("key", "tie", "place")
    )
    metadata_json = to_json(struct(*map(quoted, docs.drop("text").columns)))
    return (
        docs.withColumns({key_col: key, tie_col: xxhash64(metadata_json)})
        .drop(*keys_df.drop("key").columns)
        .withColumn(
            rank_col, row_number().over(Window.partitionBy(key_col).orderBy(tie_col))
        )
        .filter(col(rank_col) == 1)
        .join(keys_df.withColumnRenamed("key", key_col), key_col)
        .drop(key_col, tie_col, rank_col)
    )
