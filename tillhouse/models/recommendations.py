"""Product recommendations by cluster-based collaborative filtering.

Customers are grouped into a few clusters by preference, and the full catalogue is ranked per
cluster. Each customer gets their cluster's top-ranked products that they have not already bought.
This is exact for the model and avoids scoring every customer against every product.
"""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Normalizer, StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    sequence,
)

from tillhouse.operators.buyers import filter_purchases_before
from tillhouse.relational.frames import materialize
from tillhouse.relational.ordered import Lag, RowNumber, apply_window_ops
from tillhouse.relational.skew import (
    HotKeys,
    find_hot_keys,
    find_hot_keys_from_counts,
    salted_join,
)
from tillhouse.session import get_shuffle_partitions

# Number of latent factors, learnt from all purchases. Customers are clustered by factor direction.
ALS_RANK = 8
NUM_CLUSTERS = 16

# A single-customer cluster gives no collaborative signal, so use fewer clusters for few buyers.
MIN_AVG_CLUSTER_SIZE = 10

# Implicit-feedback confidence (ALS alpha): the extra weight of a purchase over a non-purchase.
PURCHASE_CONFIDENCE = 5.0


def recommend_products(
    purchases: DataFrame, as_of: date, top_n: int = 10, seed: int = 0
) -> DataFrame:
    """Recommend the `top_n` products not yet purchased to each customer who bought before `as_of`.

    The `score` is the product's buyer count in the customer's cluster, plus a fractional
    tie-breaker that increases with the product's overall popularity.
    """
    interactions = materialize(
        filter_purchases_before(purchases, as_of)
        .select("customer_id", "product_name")
        .dropna()
        .distinct()
    )
    catalogue = materialize(
        interactions.groupBy("product_name").agg(count("*").alias("buyers"))
    )
    hot_products = find_hot_keys_from_counts(catalogue, ["product_name"], "buyers")
    hot_customers = find_hot_keys(interactions, ["customer_id"])
    clusters = materialize(
        _cluster_customers(interactions, catalogue, hot_customers, hot_products, seed)
    )
    clustered_interactions = salted_join(
        interactions, clusters, ["customer_id"], hot=hot_customers
    )
    rankings = materialize(_rank_products_by_cluster(clustered_interactions, catalogue))

    purchased_ranks = salted_join(
        clustered_interactions, rankings, ["taste", "product_name"], hot=hot_products
    )
    # A sentinel rank just past the catalogue closes each customer's last gap of unpurchased ranks.
    sentinels = clusters.withColumn("place", lit(catalogue.count() + 1))
    gaps = apply_window_ops(
        purchased_ranks.select(*sentinels.columns).unionByName(sentinels),
        ["customer_id"],
        ["place"],
        {"number": RowNumber(), "previous": Lag("place")},
        hot_customers,
    )
    num_skipped = col("number") - 1
    gap_start = coalesce("previous", lit(0)) + 1
    gap_end = least(col("place") - 1, num_skipped + top_n)
    candidates = gaps.where(gap_start <= gap_end).withColumn(
        "place", explode(sequence(gap_start, gap_end))
    )
    hot_ranks = HotKeys(col("place") <= 2 * top_n)
    return salted_join(candidates, rankings, ["taste", "place"], hot=hot_ranks).select(
        "customer_id",
        (col("place") - num_skipped).cast("int").alias("rank_no"),
        "product_name",
        "score",
    )


def _cluster_customers(
    interactions: DataFrame,
    catalogue: DataFrame,
    hot_customers: HotKeys,
    hot_products: HotKeys,
    seed: int,
) -> DataFrame:
    """Cluster buyers by implicit-feedback factors and return `customer_id` and cluster id `taste`."""
    buyers = interactions.select("customer_id").distinct()
    if catalogue.isEmpty():
        return buyers.withColumn("taste", lit(0))
    users = apply_window_ops(buyers, [], ["customer_id"], {"user": RowNumber()})
    items = apply_window_ops(catalogue, [], ["product_name"], {"item": RowNumber()})
    user_items = salted_join(interactions, users, ["customer_id"], hot=hot_customers)
    user_items = salted_join(user_items, items, ["product_name"], hot=hot_products)
    als = ALS(
        rank=ALS_RANK,
        maxIter=4,
        implicitPrefs=True,
        alpha=PURCHASE_CONFIDENCE,
        seed=seed,
    ).setNumBlocks(get_shuffle_partitions(interactions.sparkSession))
    model = als.fit(user_items.select("user", "item", lit(1.0).alias("rating")))
    vectors = model.userFactors.select("id", array_to_vector("features"))
    factors = materialize(vectors.toDF("user", "raw"))
    num_clusters = min(max(factors.count() // MIN_AVG_CLUSTER_SIZE, 2), NUM_CLUSTERS)
    # Mean-centring removes the popularity bias shared by all customers.
    stages = [
        Normalizer(inputCol="raw", outputCol="direction"),
        StandardScaler(withMean=True, inputCol="direction", outputCol="features"),
        KMeans(k=num_clusters, maxIter=10, tol=0.01, seed=seed, predictionCol="taste"),
    ]
    assignments = Pipeline(stages=stages).fit(factors).transform(factors)
    return users.join(assignments, "user").select("customer_id", "taste")


def _rank_products_by_cluster(
    clustered_interactions: DataFrame, catalogue: DataFrame
) -> DataFrame:
    """Return the rank (`place`) and `score` of every product in each of the few clusters."""
    buyer_counts = clustered_interactions.groupBy("taste", "product_name").count()
    score = coalesce("count", lit(0)) + col("buyers") / (col("buyers") + 1)
    scored = materialize(
        catalogue.withColumn("taste", explode(sequence(lit(0), lit(NUM_CLUSTERS - 1))))
        .join(buyer_counts, ["taste", "product_name"], "left")
        .select("taste", "product_name", score.alias("score"))
    )
    return apply_window_ops(
        scored, ["taste"], [desc("score"), "product_name"], {"place": RowNumber()}
    )
