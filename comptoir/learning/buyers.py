"""Predict each buyer's churn and spend over the next year.

Both models train on the last complete year: features are computed as of twelve months before
the forecast start, and labels come from the twelve months that follow. Purchases on or after
the forecast start are used only for evaluation.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    ceil,
    col,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    lit,
    percentile,
    when,
)

from comptoir.functions.money import amount_or_zero, total
from comptoir.learning.models import FORECAST_START, save_model
from comptoir.operators.joins import join_lookup
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Adding 90 days to a buyer's tenure smooths the visit rate, which is inflated for new buyers.
CHURN_FEATURES = {
    "log_recency": "log1p(recence)",
    "silence": "tanh(recence / 730)",
    "log_visit_rate": "ln(visites / (anciennete + 90))",
    "log_recent_visits": "log1p(visites_an)",
    "log_missed_visits": "log1p(recence * visites / (anciennete - recence + 90))",
}
# Recency band boundaries, in days since the last visit.
RECENCY_BANDS = (30, 90, 180, 365)
SPEND_SEGMENT_COLUMNS = ["tranche_recence", "tranche_visites"]


def build_buyer_snapshots(
    purchases: DataFrame, start: date
) -> tuple[DataFrame, DataFrame]:
    """Snapshot buyers a year before ``start`` and at ``start``, each with next-year labels."""
    snapshot_dates = array(add_months(lit(start), -12), lit(start))
    visits = (
        purchases.groupBy("id_client", "date_achat")
        .agg(total("prix_total").alias("montant"))
        .withColumn("debut", explode(snapshot_dates))
    )
    visit_date = col("date_achat")
    amount = col("montant")
    is_past = visit_date < col("debut")
    is_last_year = is_past & (visit_date >= add_months("debut", -12))
    is_next_year = ~is_past & (visit_date < add_months("debut", 12))
    snapshots = stage(
        visits.groupBy("id_client", "debut")
        .agg(
            datediff("debut", F.max(when(is_past, visit_date))).alias("recence"),
            datediff("debut", F.min(visit_date)).alias("anciennete"),
            count_if(is_past).alias("visites"),
            count_if(is_last_year).alias("visites_an"),
            total(when(is_past, amount)).alias("depense"),
            amount_or_zero(total(when(is_last_year, amount))).alias("depense_an"),
            amount_or_zero(total(when(is_next_year, amount))).alias("depense_suivante"),
            (count_if(is_next_year) == 0).alias("perdu"),
        )
        .filter("visites > 0")
    )
    return snapshots.filter(col("debut") < start), snapshots.filter(
        col("debut") == start
    )


def _with_churn_features(buyers: DataFrame) -> DataFrame:
    return buyers.withColumns(
        {name: expr(formula) for name, formula in CHURN_FEATURES.items()}
    )


def fit_churn_model(training: DataFrame) -> PipelineModel:
    """Fit a logistic regression with IRLS (Newton's method), which needs few data passes."""
    examples = _with_churn_features(training).selectExpr(
        *CHURN_FEATURES, "double(perdu) AS label", "1D AS weight"
    )
    # Add one low-weight example per class, so the model predicts 50% without training data.
    prior = training.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0D AS {name}" for name in CHURN_FEATURES),
        "double(id) AS label",
        "0.001D AS weight",
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        predictionCol="probabilite",
        regParam=1e-3,
        tol=1e-3,
    )
    assembler = VectorAssembler(inputCols=list(CHURN_FEATURES), outputCol="features")
    return Pipeline(stages=[assembler, regression]).fit(examples.unionByName(prior))


def predict_churn(model: PipelineModel, buyers: DataFrame) -> DataFrame:
    return model.transform(_with_churn_features(buyers)).select(
        "id_client", "perdu", "probabilite"
    )


def publish_churn_predictions(
    warehouse: Warehouse, start: date = FORECAST_START
) -> DataFrame:
    """Fit and save the churn model, then publish its predictions and evaluation metrics."""
    training, current = build_buyer_snapshots(warehouse["purchases"], start)
    model = fit_churn_model(training)
    predictions = predict_churn(model, current)
    outcomes = predictions.selectExpr("probabilite", "double(perdu) AS label")
    errors = outcomes.selectExpr(
        "avg(pow(probabilite - label, 2)) AS squared_error",
        "var_pop(label) AS squared_error_of_best_constant",
    )
    metrics = errors.collect()[0].asDict()
    if metrics["squared_error_of_best_constant"]:
        evaluator = BinaryClassificationEvaluator(rawPredictionCol="probabilite")
        metrics["area_under_roc"] = evaluator.evaluate(outcomes)
    log.info("Churn model on the year from %s: %s", start, metrics)
    notes = {**save_model(warehouse, "churn_model", model), "churn_quality": metrics}
    warehouse.publish(replace={"churn_predictions": predictions}, notes=notes)
    return warehouse["churn_predictions"]


def _with_spend_rate(buyers: DataFrame) -> DataFrame:
    """Add segment columns and ``rythme``, the mean of annualised lifetime and last-year spend."""
    annualized_spend = "double(depense) * 365 / greatest(anciennete + 60, 180)"
    return buyers.selectExpr(
        "*",
        f"greatest(0D, ({annualized_spend} + depense_an) / 2) AS rythme",
        " + ".join(f"int(recence >= {days})" for days in RECENCY_BANDS)
        + " AS tranche_recence",
        "floor(log2(visites_an + 1)) AS tranche_visites",
    )


def fit_spend_model(training: DataFrame) -> DataFrame:
    """Fit ``facteur``, the ratio of next-year spend to spend rate, per recency/visit segment.

    The median ratio weighted by spend rate minimises the absolute error. Ratios are rounded to
    about 0.01 on a log scale, so the median tracks few distinct values even in large segments.
    """
    ratio = expr("sinh(round(asinh(depense_suivante / rythme), 2))")
    return (
        _with_spend_rate(training)
        .filter("rythme > 0")
        .groupBy(*SPEND_SEGMENT_COLUMNS)
        .agg(
            greatest(percentile(ratio, 0.5, ceil("rythme")), lit(0.0)).alias("facteur")
        )
    )


def predict_spend(model: DataFrame, buyers: DataFrame) -> DataFrame:
    """Add ``prevision``. Segments unseen in training fall back to the buyer's spend rate."""
    with_factors = join_lookup(
        _with_spend_rate(buyers), model, SPEND_SEGMENT_COLUMNS, "left"
    )
    return with_factors.selectExpr(
        *buyers.columns, "rythme * coalesce(facteur, 1D) AS prevision"
    )


def forecast_spend(warehouse: Warehouse, start: date = FORECAST_START) -> DataFrame:
    """Fit, save and apply the spend model, recording its MAE and that of a last-year baseline."""
    training, current = build_buyer_snapshots(warehouse["purchases"], start)
    warehouse.publish(replace={"spend_model": fit_spend_model(training)})
    forecast = predict_spend(warehouse["spend_model"], current)
    errors = forecast.selectExpr(
        "avg(abs(prevision - depense_suivante)) AS mean_error",
        "avg(abs(double(depense_an - depense_suivante))) AS mean_error_of_last_year",
    )
    metrics = errors.collect()[0].asDict()
    log.info("Spend forecast for the year from %s: %s", start, metrics)
    warehouse.publish(notes={"spend_quality": metrics})
    return forecast.selectExpr(
        "id_client",
        f"depense_an AS depense_{start.year - 1}",
        f"depense_suivante AS depense_{start.year}",
        "prevision",
    )


def run_churn_prediction(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Predict which buyers will not buy in the coming year."""
    return publish_churn_predictions(open_warehouse(spark, data_dir, output), start)


def run_customer_spend_forecast(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FORECAST_START,
) -> DataFrame:
    """Predict each buyer's spend in the coming year, to find high-potential customers."""
    return forecast_spend(open_warehouse(spark, data_dir, output), start)
