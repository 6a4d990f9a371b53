"""Cluster customers by orders, spend and activity."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, log1p, struct

from furrowlake.gold.customers import exported_customer_view
from furrowlake.session import checkpoint_dataframe, run_concurrently

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("total_orders", "total_spent_eur", "total_events")

# K-means can converge to a poor local optimum, so fit with several seeds and keep the lowest-cost model.
_KMEANS_RESTARTS = 4


def segment_customers(
    customers: DataFrame, num_segments: int = 5, max_iterations: int = 500
) -> DataFrame:
    """Assign a ``segment`` to each customer with a non-null ID, using k-means on standardised log features.

    Training stops at convergence or ``max_iterations``. A warning is logged if the best model reached that limit.
    """
    features_df = checkpoint_dataframe(
        customers.dropna(subset=["customer_id"]).select("customer_id", *FEATURE_COLUMNS)
    )
    log_features = features_df.withColumn(
        "logs", array_to_vector(array(*map(log1p, FEATURE_COLUMNS)))
    )
    (has_variance,) = features_df.agg(
        F.min(struct(*FEATURE_COLUMNS)) < F.max(struct(*FEATURE_COLUMNS))
    ).first()
    if not has_variance:
        return features_df.withColumn("segment", lit(0))
    scaled_features = (
        StandardScaler(inputCol="logs", outputCol="point", withMean=True)
        .fit(log_features)
        .transform(log_features)
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments,
            featuresCol="point",
            predictionCol="segment",
            seed=seed,
            maxIter=max_iterations,
            tol=5e-3,
        )
        return kmeans.fit(scaled_features)

    best_model = min(
        run_concurrently(customers.sparkSession, fit_kmeans, range(_KMEANS_RESTARTS)),
        key=lambda model: model.summary.trainingCost,
    )
    if best_model.summary.numIter >= max_iterations:
        log.warning("The segments had not settled after %d iterations.", max_iterations)
    return best_model.transform(scaled_features).select(*features_df.columns, "segment")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the customers in the gold view into five segments."""
    return segment_customers(exported_customer_view(spark, data_dir))
