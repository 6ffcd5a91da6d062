"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
)

from ordermill.analytics.customers import rfm_values
from ordermill.operators.joins import global_aggregate
from ordermill.sources.scratch import materialize

_MEASURES = ("recency_days", "orders", "revenue")


def segment_customers(
    report: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each buyer a k-means ``segment``, numbered from 1 by ascending mean revenue.

    Features are log-transformed and standardised so that they carry equal weight and the largest
    accounts do not form their own clusters.
    """
    rfm = rfm_values(report)
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(1))

    feature_cols = []
    for measure in _MEASURES:
        log_value = expr(f"log1p(greatest({measure}, 0))")
        centred = log_value - global_aggregate(rfm, avg(log_value))
        standardised = try_divide(centred, global_aggregate(rfm, stddev_pop(log_value)))
        feature_cols.append(coalesce(standardised, lit(0.0)))
    features = materialize(rfm.withColumn("point", array(*feature_cols)))
    features = features.withColumn("features", array_to_vector(col("point")))

    # The default solver fails if there are fewer distinct points than segments.
    k_means = KMeans(k=num_segments, seed=seed, maxIter=40, tol=0.01, solver="row")
    clustered = (
        k_means.fit(features)
        .transform(features)
        .withColumnRenamed("prediction", "cluster")
    )
    clusters = clustered.groupBy("cluster").agg(avg("revenue").alias("mean_revenue"))
    ids_by_revenue = sort_array(collect_list(struct("mean_revenue", "cluster")))[
        "cluster"
    ]
    segment = array_position(global_aggregate(clusters, ids_by_revenue), col("cluster"))
    return clustered.select(*rfm.columns, segment.cast("int").alias("segment"))
