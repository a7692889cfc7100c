"""Customer segmentation with k-means on recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillhouse.operators.buyers import compute_rfm_metrics
from tillhouse.relational.frames import materialize

# Convergence tolerance in standard deviations. Smaller centroid shifts rarely change assignments.
TOLERANCE = 0.005


def segment_customers(
    purchases: DataFrame, as_of: date, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's RFM metrics with a zero-based `segment` id.

    The metrics are heavy-tailed, so they are log-transformed and standardised before clustering.
    """
    rfm = materialize(compute_rfm_metrics(purchases, as_of))
    log_metrics = [
        log1p(greatest(name, lit(0))) for name in ("recency_days", "purchases", "spend")
    ]
    num_buyers, *stats = rfm.agg(
        count("*"), *(struct(avg(metric), stddev_pop(metric)) for metric in log_metrics)
    ).first()
    if num_buyers == 0:
        return rfm.withColumn("segment", lit(0))
    scaled = [
        (metric - mean) / (stddev or 1.0)
        for metric, (mean, stddev) in zip(log_metrics, stats)
    ]
    features = rfm.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=50, tol=TOLERANCE, predictionCol="segment"
    )
    return kmeans.fit(features).transform(features).drop("features")
