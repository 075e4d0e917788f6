"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.business import PERSON, PURCHASED
from marketlens.functions.times import day_of
from marketlens.learning.order_model import log_scale
from marketlens.plans.views import customer_metrics
from marketlens.session import run_concurrently
from marketlens.sources.scratch import checkpoint

# Grid cell width, in standard deviations.
_GRID_CELL_SIZE = 0.05


def customer_segments(
    orders: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Assign a k-means ``segment`` to each identified buyer in the order summary view.

    Buyers are first binned into a fine grid, so k-means iterates over weighted cells whose count
    does not scale with the number of buyers. The best model across restarts then assigns each buyer
    using their unbinned features. Segments are numbered in ascending order of lifetime value.
    """
    buyers = checkpoint(
        customer_metrics(orders.dropna(subset=[PERSON, PURCHASED])).select(
            PERSON,
            F.unix_date(day_of("last_order_at")).alias("last_day"),
            "order_count",
            F.col("customer_lifetime_value").alias("lifetime_value"),
        )
    )
    # Recency equals -last_day plus a constant, which standardisation removes.
    rfm_cols = [
        -F.col("last_day"),
        log_scale("order_count"),
        log_scale("lifetime_value"),
    ]
    latest_day, means, stddevs = buyers.agg(
        F.max("last_day"),
        F.array(*map(F.avg, rfm_cols)),
        F.array(*map(F.stddev_pop, rfm_cols)),
    ).first()
    features = [
        (column - mean) / stddev if stddev and stddev > 1e-9 else F.lit(0.0)
        for column, mean, stddev in zip(rfm_cols, means, stddevs)
    ]
    if latest_day is None:
        segmented = buyers.withColumn("segment", F.lit(0))
    else:
        segmented = _cluster_buyers(buyers, features, num_segments, num_restarts)
    recency = (F.lit(latest_day).cast("int") - F.col("last_day")).alias("recency_days")
    return segmented.select(PERSON, recency, "order_count", "lifetime_value", "segment")


def _cluster_buyers(
    buyers: DataFrame, features: list[Column], num_segments: int, num_restarts: int
) -> DataFrame:
    cells = checkpoint(
        buyers.groupBy(
            F.array(*(F.floor(feature / _GRID_CELL_SIZE) for feature in features))
        ).agg(
            array_to_vector(F.array(*map(F.avg, features))).alias("features"),
            F.count("*").alias("buyers"),
        )
    )
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            tol=0.005,
            weightCol="buyers",
            predictionCol="cluster",
        )
        for seed in range(num_restarts)
    ]
    models = run_concurrently(
        buyers.sparkSession, lambda kmeans: kmeans.fit(cells), estimators
    )
    best_model = min(models.values(), key=lambda model: model.summary.trainingCost)
    monetary_values = [centre[-1] for centre in best_model.clusterCenters()]
    clusters_by_value = F.lit(
        sorted(range(len(monetary_values)), key=monetary_values.__getitem__)
    )
    clustered = best_model.transform(
        buyers.withColumn("features", array_to_vector(F.array(*features)))
    )
    rank = F.array_position(clusters_by_value, F.col("cluster")) - 1
    return clustered.withColumn("segment", rank.cast("int"))
