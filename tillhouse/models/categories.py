"""Impute missing product categories from product names."""

from datetime import datetime

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    desc,
    get,
    lit,
    lower,
    regexp_extract_all,
)

from tillhouse.functions.times import timestamp_lit
from tillhouse.relational.frames import materialize
from tillhouse.relational.skew import broadcast_if_small, salted_join
from tillhouse.relational.versions import get_top_n_by_key
from tillhouse.schemas import STRING

NUM_HASH_FEATURES = 2**16


def fill_missing_categories(
    purchases: DataFrame, rules: DataFrame, holdout_start: datetime
) -> DataFrame:
    """Return a `predicted_category` for each purchase that has no category or is `held_out`.

    Purchases in listed categories form the training set. Those on or after `holdout_start` are
    held out and predicted as well, so that accuracy can be measured.
    """
    listed_categories = broadcast_if_small(rules).select(
        "product_category", lit(True).alias("listed")
    )
    is_holdout = col("listed") & (col("purchase_date") >= timestamp_lit(holdout_start))
    flagged = purchases.join(listed_categories, "product_category", "left").withColumn(
        "held_out", is_holdout.eqNullSafe(True)
    )
    is_blank = coalesce("product_category", lit("")) == ""
    to_predict = flagged.where(col("held_out") | is_blank)
    return predict_categories(
        flagged.where(col("listed") & ~col("held_out")),
        to_predict.select("customer_id", "purchase_id", "held_out", "product_name"),
    ).drop("product_name")


def predict_categories(train_df: DataFrame, df: DataFrame) -> DataFrame:
    """Add `predicted_category` to `df` from `product_name`. Assumes `train_df` has few categories.

    Known names get their most frequent category, unseen names are classified by their words, and
    null names get the most frequent category overall. Predictions are null if `train_df` is empty.
    """
    counts = materialize(train_df.groupBy("product_name", "product_category").count())
    category_counts = (
        counts.groupBy("product_category").agg(F.sum("count").alias("count")).collect()
    )
    categories = [
        name for name, _ in sorted(category_counts, key=lambda row: (-row[1], row[0]))
    ]
    most_frequent = lit(categories[0] if categories else None).cast(STRING)
    name_counts = counts.dropna()
    if name_counts.isEmpty():
        return df.withColumn("predicted_category", most_frequent)

    top_categories = get_top_n_by_key(
        name_counts, ["product_name"], [desc("count"), "product_category"], 1
    )
    names = df.select("product_name").dropna().distinct()
    predictions = (
        _classify_with_naive_bayes(name_counts, names, categories)
        .join(top_categories, "product_name", "left")
        .select("product_name", coalesce("product_category", "guess").alias("answer"))
    )
    return salted_join(df, predictions, ["product_name"], "left").select(
        *df.columns, coalesce("answer", most_frequent).alias("predicted_category")
    )


def _classify_with_naive_bayes(
    labelled_names: DataFrame, names: DataFrame, categories: list[str]
) -> DataFrame:
    """Classify `names`, weighting training names equally since unseen names resemble rare ones."""
    labels = lit(categories)
    label = array_position(labels, col("product_category")) - 1
    # NaiveBayes only indexes labels seen in training, so add an empty example for every label.
    placeholders = labelled_names.sparkSession.range(
        len(categories), numPartitions=1
    ).select(lit("").alias("product_name"), col("id").alias("label"))
    train_df = labelled_names.select("product_name", label.alias("label")).unionByName(
        placeholders
    )
    model = NaiveBayes(smoothing=0.05).fit(_with_features(train_df))
    predicted_category = get(labels, col("prediction").cast("int"))
    return model.transform(_with_features(names)).select(
        "product_name", predicted_category.alias("guess")
    )


def _with_features(names: DataFrame) -> DataFrame:
    """Add hashed unigram and bigram features, excluding model numbers as uninformative."""
    words = regexp_extract_all(
        lower("product_name"), lit(r"(?U)\b\p{L}[\p{L}\p{M}]*\b"), 0
    )
    ngram = NGram(n=2, inputCol="words", outputCol="pairs")
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    with_bigrams = ngram.transform(names.withColumn("words", words))
    return hashing_tf.transform(
        with_bigrams.withColumn("terms", concat("words", "pairs"))
    )
