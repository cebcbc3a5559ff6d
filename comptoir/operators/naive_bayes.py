"""Multinomial naive Bayes with out-of-fold predictions to prevent label leakage.

The model is a table of counts, so the vocabulary size needs no limit, and all folds are trained
in one pass: each fold's model sums the counts of the other folds. Unlabelled items are assigned
to an extra fold, whose model is therefore trained on all labelled items.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    ln,
    log1p,
    size,
    struct,
    when,
)

from comptoir.operators.joins import join_lookup
from comptoir.operators.partitions import partition_by
from comptoir.operators.tables import union_all
from comptoir.sources.scratch import stage

NUM_FOLDS = 5
# Additive smoothing: the pseudocount added to every (feature, label) pair.
SMOOTHING = 0.3
# Synthetic features added to every item. They hold a label's log prior and its normalization term
# per unit of weight, so each item is scored against every label while the model stays sparse.
_PRIOR, _LENGTH = "#prior", "#length"
# Maximum number of model rows to broadcast, starting with the most frequent features.
MAX_BROADCAST_GAINS = 100_000


def predict_out_of_fold(items: DataFrame) -> DataFrame:
    """Predict the most likely ``label`` for each ``id``.

    ``items`` has ``id``, ``labels`` (an array, empty if unknown) and ``features`` (an array of
    ``feature`` and ``weight``). A multi-label item's weights are split evenly across its labels.
    An item gets no prediction if no other fold has labelled items.
    The input is scanned several times.
    """
    features = items.selectExpr(
        "id",
        "labels",
        f"if(size(labels) > 0, int(pmod(xxhash64(id), {NUM_FOLDS})), {NUM_FOLDS}) AS fold",
        "inline(concat(features, array("
        f" named_struct('feature', '{_PRIOR}', 'weight', 1D),"
        f" named_struct('feature', '{_LENGTH}', 'weight',"
        "  aggregate(features.weight, 0D, (sum, weight) -> sum + weight)))))",
    )
    vocab_size = features.agg(approx_count_distinct("feature")).scalar()
    scaled_count = F.sum("count") / SMOOTHING
    gain = (
        when(col("feature") == _PRIOR, ln(scaled_count))
        .when(col("feature") == _LENGTH, -ln(scaled_count + vocab_size))
        .otherwise(log1p(scaled_count))
    )
    model = stage(
        features.withColumn("label", explode("labels"))
        .groupBy("feature", "label", "fold")
        .agg(F.sum(col("weight") / size("labels")).alias("count"))
        .withColumn(
            "fold", explode(expr(f"array_remove(sequence(0, {NUM_FOLDS}), fold)"))
        )
        .groupBy("feature", "fold", "label")
        .agg(gain.alias("gain"))
    )
    return (
        _scores(features.drop("labels"), model, items.count())
        .groupBy("id")
        .agg(F.min(struct(-F.round("score", 9), "label"))["label"].alias("label"))
    )


def _scores(features: DataFrame, model: DataFrame, n_items: int) -> DataFrame:
    """Compute the ``score`` for each ``id`` and ``label``, partitioned by ``id``.

    Frequent features have a model row for nearly every label, so their join fans out. They are
    joined after repartitioning by ``id``, so the expanded rows are aggregated without a shuffle.
    """
    keys = ["feature", "fold"]
    n_labels = max(
        model.filter(col("feature") == _PRIOR).select("label").distinct().count(), 1
    )
    feature_counts = (
        features.groupBy("feature").count().orderBy(desc("count"), "feature")
    )
    max_broadcast_features = MAX_BROADCAST_GAINS // (n_labels * (NUM_FOLDS + 1))
    common = broadcast(
        stage(feature_counts.limit(max_broadcast_features).select("feature"))
    )
    common_gains = model.join(common, "feature").select(
        *keys, struct("label", "gain").alias("shared")
    )
    rare = join_lookup(features.join(common, "feature", "left_anti"), model, keys).drop(
        *keys
    )
    return (
        partition_by(
            union_all([features.join(common, "feature"), rare]),
            ["id"],
            n_items * n_labels,
        )
        .join(broadcast(common_gains), keys, "left")
        .withColumns(
            {name: coalesce(name, f"shared.{name}") for name in ("label", "gain")}
        )
        .filter("label IS NOT NULL")
        .groupBy("id", "label")
        .agg(F.sum(col("weight") * col("gain")).alias("score"))
    )
