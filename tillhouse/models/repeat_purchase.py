"""Predict repeat-purchase probability with logistic regression on purchase history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    exp,
    lit,
    log1p,
    struct,
    when,
)

from tillhouse.functions.times import utc_day
from tillhouse.relational.frames import materialize

# Lookback windows for counting visits (days with a purchase) before the cutoff.
LOOKBACK_DAYS = (90, 180, 365)


def predict_repeat_purchase(purchases: DataFrame, start: date, end: date) -> DataFrame:
    """Predict the `probability` of a purchase in [`start`, `end`) for each buyer before `start`.

    The model is trained on the period of equal length just before `start`, with features as of its
    beginning and labels from purchases during it. Later purchases only populate `bought_again`,
    for evaluation. Unless both classes are present, the probability just decays with `recency_days`.
    """
    train_cutoff = start - (end - start)
    buyers = materialize(
        purchases.select("customer_id", utc_day("purchase_date").alias("day"))
        .distinct()
        .groupBy("customer_id")
        .agg(
            _aggregate_history(train_cutoff).alias("then"),
            _has_purchase_between(train_cutoff, start).cast("double").alias("label"),
            _aggregate_history(start).alias("now"),
            _has_purchase_between(start, end).alias("bought_again"),
        )
        .where(col("now.visits") > 0)
    )
    train_df = buyers.where(col("then.visits") > 0).select(
        "label", array_to_vector(array(*_build_features("then"))).alias("features")
    )
    if train_df.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        terms = [
            float(weight) * x
            for weight, x in zip(model.coefficients, _build_features("now"))
        ]
        odds_against = exp(-sum(terms, model.intercept))
    else:
        odds_against = col("now.recency_days") / (end - start).days
    probability = (1 / (1 + odds_against)).alias("probability")
    return buyers.select("customer_id", "now.recency_days", probability, "bought_again")


def _aggregate_history(cutoff: date) -> Column:
    """Aggregate a customer's visits before `cutoff` into recency, tenure and visit counts."""
    days_ago = when(col("day") < cutoff, datediff(lit(cutoff), "day"))
    return struct(
        F.min(days_ago).alias("recency_days"),
        F.max(days_ago).alias("tenure_days"),
        count(days_ago).alias("visits"),
        *(count_if(days_ago <= days).alias(f"last_{days}") for days in LOOKBACK_DAYS),
    )


def _has_purchase_between(start: date, end: date) -> Column:
    return count_if((col("day") >= start) & (col("day") < end)) > 0


def _build_features(history_col: str) -> list[Column]:
    history = col(history_col)
    names = [
        "recency_days",
        "tenure_days",
        "visits",
        *(f"last_{d}" for d in LOOKBACK_DAYS),
    ]
    # Expected number of visits since the last one, at the customer's average visit rate.
    missed_visits = history["recency_days"] * history["visits"] / history["tenure_days"]
    return [*(log1p(history[name]) for name in names), log1p(missed_visits)]
