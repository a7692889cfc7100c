"""Customer analytics: demographics, value, retention and spend over time."""

from datetime import date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    datediff,
    desc,
    greatest,
    lit,
    months_between,
    posexplode,
    try_divide,
    when,
)

from tillhouse.functions.money import avg_order_value, sum_money
from tillhouse.functions.text import first_match
from tillhouse.functions.times import (
    age_on,
    timestamp_lit,
    seconds_between,
    utc_day,
    utc_month,
)
from tillhouse.relational.frames import materialize
from tillhouse.relational.ordered import Lag, RowNumber, RunningSum, apply_window_ops
from tillhouse.schemas import INT, MONEY_SUM

# Inclusive upper bound of each age band; anyone older is "over_80".
AGE_BANDS = {"under_18": 17, "18_29": 29, "30_44": 44, "45_59": 59, "60_80": 80}

MAX_RFM_SCORE = 5


def filter_purchases_before(purchases: DataFrame, day: date) -> DataFrame:
    """Return the purchases dated before the start of the given UTC day."""
    return purchases.where(
        col("purchase_date") < timestamp_lit(datetime.combine(day, time()))
    )


def compute_rfm_metrics(purchases: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's recency in days, purchase count and spend at the start of `as_of`."""
    return (
        filter_purchases_before(purchases, as_of)
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), utc_day(F.max("purchase_date"))).alias("recency_days"),
            F.count("*").alias("purchases"),
            sum_money().alias("spend"),
        )
    )


def compute_revenue_by_demographics(
    purchases: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate buyers, purchases and revenue by state, gender and age band.

    Buyers missing from `customers` are included.
    """
    buyer_totals = purchases.groupBy("customer_id").agg(
        F.count("*").alias("purchases"), sum_money().alias("revenue")
    )
    age = age_on("date_of_birth", as_of)
    bands = {
        "unknown": age.isNull(),
        **{name: age <= upper for name, upper in AGE_BANDS.items()},
    }
    return (
        buyer_totals.join(
            customers.withColumn("known", lit(True)), "customer_id", "left"
        )
        .groupBy(
            col("known").isNotNull().alias("known_customer"),
            "state",
            "gender",
            first_match(bands, otherwise="over_80").alias("age_band"),
        )
        .agg(
            F.count("*").alias("buyers"),
            F.sum("purchases").alias("purchases"),
            sum_money("revenue").alias("revenue"),
        )
        .withColumn("average_order_value", avg_order_value("revenue", "purchases"))
    )


def compute_rfm_scores(purchases: DataFrame, as_of: date) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend.

    A score is `1 + floor(5 * fraction of buyers ranked strictly lower)`, so ties get the same
    score. The exact quintile thresholds are computed once and then compared with every buyer,
    which avoids sorting or joining the buyers.
    """
    buyers = materialize(compute_rfm_metrics(purchases, as_of))
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("purchases"),
        "monetary_score": col("spend"),
    }
    scores = dict.fromkeys(metrics, lit(1))
    for name, score, threshold in _compute_score_thresholds(buyers, metrics):
        scores[name] = greatest(scores[name], when(metrics[name] >= threshold, score))
    return buyers.withColumns(scores)


def _compute_score_thresholds(
    buyers: DataFrame, metrics: dict[str, Column]
) -> list[tuple]:
    """Return (name, score, minimum value) tuples, at most five per metric."""
    count = buyers.count()
    values = array(*(metric.cast(MONEY_SUM) for metric in metrics.values()))
    unpivoted = buyers.select(posexplode(values).alias("measure", "value"))
    histogram = unpivoted.groupBy("measure", "value").count()
    ranked = apply_window_ops(
        histogram, [], ["measure", "value"], {"up_to": RunningSum("count")}
    )
    # The running sum spans all metrics, so subtract the buyer count once per preceding metric.
    num_below = col("up_to") - col("count") - col("measure") * lit(count).cast("long")
    score = 1 + call_function("div", num_below * MAX_RFM_SCORE, lit(max(count, 1)))
    thresholds = ranked.groupBy("measure", score).agg(F.min("value")).collect()
    return [
        (list(metrics)[index], score, threshold)
        for index, score, threshold in thresholds
    ]


def compute_cohort_retention(purchases: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by month of first purchase."""
    # Both windows run over monthly aggregates, so partition size is bounded by the month count.
    monthly_activity = (
        purchases.where(col("purchase_date").isNotNull())
        .groupBy("customer_id", utc_month("purchase_date").alias("month"))
        .agg(sum_money().alias("revenue"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_totals = monthly_activity.groupBy(
        "cohort_month",
        F.round(months_between("month", "cohort_month")).cast(INT).alias("age"),
    ).agg(F.count("*").alias("active_customers"), sum_money("revenue").alias("revenue"))
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        col("age").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (col("active_customers") / cohort_size).alias("retention"),
        "revenue",
    )


def compute_running_spend(purchases: DataFrame) -> DataFrame:
    """Compute each customer's running spend and time since their previous purchase.

    Purchases without a date are excluded.
    """
    dated = purchases.where(col("purchase_date").isNotNull()).select(
        "customer_id", "purchase_id", "purchase_date", "total_amount"
    )
    ops = {
        "purchase_no": RowNumber(),
        "running_spend": RunningSum("total_amount"),
        "previous_date": Lag("purchase_date"),
    }
    return apply_window_ops(
        dated, ["customer_id"], ["purchase_date", "purchase_id"], ops
    ).select(
        "customer_id",
        "purchase_id",
        "purchase_date",
        "purchase_no",
        col("running_spend").cast(MONEY_SUM),
        seconds_between("previous_date", "purchase_date").alias(
            "seconds_since_previous"
        ),
    )


def compute_revenue_concentration(purchases: DataFrame) -> DataFrame:
    """Rank customers with positive spend, highest first, with their cumulative share of spend."""
    spend = purchases.groupBy("customer_id").agg(sum_money().alias("spend"))
    paying_customers = materialize(spend.where(col("spend") > 0))
    total_spend = paying_customers.agg(sum_money("spend")).first()[0]
    ops = {"rank_no": RowNumber(), "cumulative_spend": RunningSum("spend")}
    return apply_window_ops(
        paying_customers, [], [desc("spend"), "customer_id"], ops
    ).select(
        "customer_id",
        "rank_no",
        "spend",
        col("cumulative_spend").cast(MONEY_SUM),
        try_divide("cumulative_spend", lit(float(total_spend))).alias(
            "cumulative_share"
        ),
    )
