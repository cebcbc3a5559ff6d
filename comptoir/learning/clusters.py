"""K-means clustering of buyers, as an alternative to the fixed RFM score bands."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from comptoir.learning.models import save_model
from comptoir.plans import rfm
from comptoir.sources.scratch import stage
from comptoir.sources.tables import open_warehouse
from comptoir.sources.warehouse import Warehouse

CLUSTER_MODEL = "rfm_cluster_model"


def _with_log_features(metrics: DataFrame) -> DataFrame:
    """Add the RFM vector. Log scaling keeps a few resellers from forming their own clusters."""
    features = "array(double(recence), ln(frequence), log1p(greatest(montant, 0)))"
    return metrics.withColumn("point", array_to_vector(expr(features)))


def fit_clusters(metrics: DataFrame, clusters: int, seed: int = 0) -> PipelineModel:
    scaler = StandardScaler(inputCol="point", outputCol="features", withMean=True)
    # The default block solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=clusters,
        seed=seed,
        predictionCol="groupe",
        maxIter=60,
        tol=5e-3,
        solver="row",
    )
    return Pipeline(stages=[scaler, k_means]).fit(_with_log_features(metrics))


def assign_clusters(model: PipelineModel, metrics: DataFrame) -> DataFrame:
    """Add ``groupe``, the nearest centroid, to the RFM metrics of existing or new buyers."""
    return model.transform(_with_log_features(metrics)).select(
        *metrics.columns, "groupe"
    )


def cluster_buyers(
    warehouse: Warehouse, clusters: int = 5, as_of: date = rfm.SCORING_DATE
) -> DataFrame:
    """Cluster all buyers, and save the scaler and centroids for assigning new buyers."""
    metrics = stage(rfm.rfm_metrics(warehouse["purchases"], as_of))
    if metrics.isEmpty():
        return metrics.withColumn("groupe", lit(0))
    model = fit_clusters(metrics, clusters)
    warehouse.publish(notes=save_model(warehouse, CLUSTER_MODEL, model))
    return assign_clusters(model, metrics)


def run_rfm_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None, clusters: int = 5
) -> DataFrame:
    """Cluster buyers by recency, frequency and spend."""
    return cluster_buyers(open_warehouse(spark, data_dir, output), clusters)
