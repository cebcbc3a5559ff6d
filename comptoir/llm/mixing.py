"""Mix corpus sources to target weights, interleaving them evenly across the training order.

Each source's documents are randomly ordered, concatenated and split into fixed-size blocks. A
golden-ratio sequence, mapped through the cumulative targets, assigns a source to each slot of
the training order; a source's n-th slot gets its n-th block. Any contiguous range of slots thus
approximates the target weights. Only Spark SQL functions are used, and planning does not shuffle
the text column.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    shiftrightunsigned,
    struct,
    try_divide,
    xxhash64,
)

from comptoir.llm.rows import document_key, fetch_documents
from comptoir.operators.joins import join_lookup
from comptoir.session import get_shuffle_partitions
from comptoir.sources.scratch import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
GOLDEN_SECTION = (math.sqrt(5) - 1) / 2
STRIDE_SEARCH = 100
BUCKETS_PER_PARTITION = 4


@dataclass(frozen=True)
class MixPlan:
    """Sampling and ordering plan for a data mix.

    ``documents`` identifies each input row by ``row_no``. ``pieces`` is the training order: each
    row places ``words`` words of a document, from ``first_word`` on, at ``position`` in ``slot``.
    """

    documents: DataFrame
    pieces: DataFrame

    def usage(self) -> DataFrame:
        """Return ``doc_id``, ``size``, ``source_size``, ``target`` and words ``taken`` per row."""
        words_used = self.pieces.groupBy("row_no").agg(F.sum("words").alias("taken"))
        return self.documents.join(words_used, "row_no", "left").selectExpr(
            "key.doc_id", "size", "source_size", "target", "coalesce(taken, 0) AS taken"
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the sampled rows of ``docs``, one per occurrence. Shuffles the texts once.

        Adds or replaces ``epoch``, the ``slot`` and ``position`` where the occurrence starts, and
        the number of words ``taken``. A document is only partly used when its source reaches
        its quota.
        """
        first_pieces = self.pieces.filter("first_word = 0")
        occurrences = first_pieces.select("key", "epoch", "slot", "position", "taken")
        return fetch_documents(docs, document_key("source"), occurrences)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign weights from a repeating ``pattern`` to sources in code point order, null last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit(list(pattern))[source_index % len(pattern)]
    return docs.select("source").distinct().withColumn("weight", weight)


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``docs`` (``doc_id``, ``source``, ``text``) with ``fraction`` of their words.

    ``weights`` has a ``weight`` per ``source``. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight. Every source
    meets its target to the nearest word, and the mix is deterministic for a given ``seed``.

    Null is treated as a regular source; sources without a positive weight are excluded. Null and
    empty texts have size 0 and are never sampled, and long texts span multiple blocks. Rows with
    null or duplicate ids count as separate documents. Other columns are ignored, and empty input
    produces an empty mix.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    doc_sizes = stage(
        docs.select(
            monotonically_increasing_id().alias("row_no"),
            document_key("source").alias("key"),
            # Wrap the source in a struct to make the join key null-safe.
            struct("source").alias("origin"),
            word_count.alias("size"),
        )
    )
    sources = stage(
        _with_blocks(
            _compute_targets(doc_sizes, weights, fraction, max_epochs), block_words
        )
    )
    documents = join_lookup(doc_sizes, sources, "origin")
    blocks = _split_into_blocks(documents, block_words, seed)
    pieces = blocks.join(_schedule_blocks(sources), ["source_no", "block"]).drop(
        "source_no", "block"
    )
    return MixPlan(documents, pieces)


def golden_stride(num_slots: int) -> int:
    """Return a stride coprime to ``num_slots`` and close to ``num_slots * GOLDEN_SECTION``.

    The smaller the continued fraction terms of stride / num_slots, the more evenly the points are
    spread. The stride permutes ``range(num_slots)``, so every source gets its exact slot count.
    """

    def sum_continued_fraction_terms(stride: int) -> int:
        total, dividend = 0, num_slots
        while stride:
            total, dividend, stride = (
                total + dividend // stride,
                stride,
                dividend % stride,
            )
        return total

    ideal = round(num_slots * GOLDEN_SECTION)
    candidates = range(max(1, ideal - STRIDE_SEARCH), ideal + STRIDE_SEARCH)
    coprime = (stride for stride in candidates if math.gcd(stride, num_slots) == 1)
    return min(
        coprime,
        key=lambda stride: (sum_continued_fraction_terms(stride), abs(stride - ideal)),
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target by water-filling: weight times a shared level, up to its cap."""
    weights_by_source = weights.filter("weight > 0").groupBy(
        struct("source").alias("origin")
    )
    sources = (
        doc_sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights_by_source.agg(F.sum("weight").cast("double").alias("weight")),
            "origin",
            "left",
        )
        .withColumn("cap", expr(f"if(weight > 0, {max_epochs} * source_size, 0)"))
    )
    global_window = Window.partitionBy()
    cap_ratio_window = Window.orderBy(col("cap") / col("weight"), "origin")
    budget = fraction * F.sum("source_size").over(global_window)
    capped_words = F.sum("cap").over(cap_ratio_window) - col("cap")
    capped_weight = F.sum("weight").over(cap_ratio_window) - col("weight")
    # Candidate level, assuming all preceding sources are capped. It increases while that
    # assumption holds, so the maximum is the actual level.
    level = try_divide(
        budget - capped_words, F.sum("weight").over(global_window) - capped_weight
    )
    target = least(col("cap"), col("weight") * F.max("level").over(global_window))
    source_levels = sources.withColumn("level", level)
    return source_levels.select("origin", "source_size", target.alias("target"))


def _with_blocks(targets: DataFrame, block_words: int) -> DataFrame:
    source_window = Window.orderBy("origin")
    return (
        targets.withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", ceil(col("quota") / block_words))
        .withColumn("first_point", F.sum("blocks").over(source_window) - col("blocks"))
        .withColumn("source_no", row_number().over(source_window))
    )


def _schedule_blocks(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a ``source_no`` and a ``block``, its rank within that source."""
    active_sources = sources.filter("blocks > 0").select(
        "source_no", "first_point", "blocks"
    )
    num_sources, num_slots = active_sources.selectExpr(
        "count(*)", "coalesce(sum(blocks), 0)"
    ).first()
    # Bin the points and intervals to turn the range join into an equi-join.
    bin_size = (
        num_slots // max(num_sources, get_shuffle_partitions(sources.sparkSession)) + 1
    )
    bins_expr = f"sequence(first_point div {bin_size}, (first_point + blocks - 1) div {bin_size})"
    point_expr = f"bigint(cast(id AS decimal(19)) * {golden_stride(num_slots)} % {max(num_slots, 1)})"
    points = sources.sparkSession.range(num_slots).selectExpr(
        "id AS slot", f"{point_expr} AS point", f"{point_expr} div {bin_size} AS cell"
    )
    assignments = (
        join_lookup(
            points, active_sources.withColumn("cell", explode(expr(bins_expr))), "cell"
        )
        .filter("point - first_point BETWEEN 0 AND blocks - 1")
        .select("source_no", "slot")
    )
    ranked = _with_start_offset(
        assignments, col("slot") / max(num_slots, 1), ["slot"], lit(1)
    )
    return ranked.selectExpr("source_no", "start AS block", "slot")


def _split_into_blocks(documents: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Split each source into blocks up to its quota, with a new random order for every epoch."""
    epochs = explode(expr("sequence(0, int((quota - 1) div source_size))"))
    random_value = shiftrightunsigned(xxhash64(lit(seed), "epoch", "key"), 11) / 2**53
    occurrences = (
        documents.filter("size > 0 AND quota > 0")
        .select("source_no", "row_no", "key", "size", "quota", epochs.alias("epoch"))
        .withColumn("progress", col("epoch") + random_value)
    )
    blocks_expr = (
        f"sequence(start div {block_words}, (start + taken - 1) div {block_words})"
    )
    return (
        _with_start_offset(
            occurrences, col("progress"), ["progress", "key", "row_no"], col("size")
        )
        .filter("start < quota")
        .withColumn("taken", expr("least(size, quota - start)"))
        .withColumn("block", explode(expr(blocks_expr)))
        .withColumn("cut", greatest("start", col("block") * block_words))
        .selectExpr(
            *(
                "source_no",
                "block",
                "row_no",
                "key",
                "key.doc_id",
                "key.source",
                "epoch",
                "taken",
            ),
            f"cut % {block_words} AS position",
            "cut - start AS first_word",
            f"least(start + taken, (block + 1) * {block_words}) - cut AS words",
        )
    )


def _with_start_offset(
    df: DataFrame, progress: Column, order_by: list[str], amount: Column
) -> DataFrame:
    """Add ``start``, the running total of ``amount`` over the source's preceding rows.

    ``progress`` increases in ``order_by`` order, by about one per epoch. It range-partitions each
    source into independently sorted buckets, so a large source never ends up in a single task.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    bucketed = df.withColumn("bucket", floor(progress * num_buckets))
    totals = bucketed.groupBy("source_no", "bucket").agg(F.sum(amount).alias("total"))
    running_total = F.sum("total").over(
        Window.partitionBy("source_no").orderBy("bucket")
    )
    offsets = totals.select(
        "source_no", "bucket", (running_total - col("total")).alias("start")
    )
    in_bucket_total = F.sum(amount).over(
        Window.partitionBy("source_no", "bucket").orderBy(*order_by)
    )
    joined = bucketed.join(offsets, ["source_no", "bucket"])
    return joined.withColumn("start", col("start") + in_bucket_total - amount).drop(
        "bucket"
    )
