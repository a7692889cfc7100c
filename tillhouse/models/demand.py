"""Forecast daily demand per category as overall level * weekday factor * seasonal share."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    element_at,
    explode,
    get,
    lit,
    month,
    sequence,
    try_divide,
    when,
)

from tillhouse.functions.money import total
from tillhouse.functions.times import utc_day
from tillhouse.operators.sales import filter_listed_categories
from tillhouse.relational.frames import materialize

# All history is used, with time-decayed weights. These are the weighted mean ages, in days.
LEVEL_AGE = 14
PATTERN_AGE = 364

# Pseudo-count of purchases per weekday, so a short history gives near-uniform weekday factors.
WEEKDAY_PRIOR = 10


def forecast_demand(
    purchases: DataFrame, rules: DataFrame, start: date, horizon_days: int = 28
) -> DataFrame:
    """Return daily `forecast` and `actual` purchases per listed category for `horizon_days` from `start`.

    The level and weekday factors are pooled across categories, since a single category's daily
    counts are mostly noise. All days before `start` are used, with decay weights that make very
    old outlier dates negligible. Purchases on or after `start` do not affect the forecast.
    """
    last_day = start + timedelta(days=horizon_days - 1)
    day = col("forecast_day")
    daily_counts = materialize(
        filter_listed_categories(purchases, rules)
        .groupBy("product_category", utc_day("purchase_date").alias("forecast_day"))
        .agg(F.count("*").alias("actual"))
    )
    age = datediff(lit(start), day)
    history = daily_counts.where(day < start).withColumns(
        {
            "level": col("actual") * _power_decay_weight(age, LEVEL_AGE),
            "pattern": col("actual")
            * _power_decay_weight(age, PATTERN_AGE)
            * PATTERN_AGE,
        }
    )
    seasonal_factor = element_at("month_weights", month(day))
    base_demand = (
        history.join(rules, "product_category")
        .groupBy("product_category")
        .agg(F.sum(col("pattern") / seasonal_factor).alias("appeal"))
    )
    demand = col("appeal") * seasonal_factor
    share = try_divide(demand, F.sum(demand).over(Window.partitionBy(day)))
    return (
        rules.withColumn("forecast_day", explode(sequence(lit(start), lit(last_day))))
        .join(base_demand, "product_category", "left")
        .join(daily_counts, ["product_category", "forecast_day"], "left")
        .select(
            "product_category",
            day,
            coalesce(_forecast_total_demand(history) * share, lit(0.0)).alias(
                "forecast"
            ),
            coalesce("actual", lit(0)).alias("actual"),
        )
    )


def _power_decay_weight(age: Column, mean_age: int) -> Column:
    """Return power-law decay weights, which sum to 1 over ages >= 1 and never reach zero."""

    def tail_weight(days: Column) -> Column:
        return F.pow(1 + days / (3 * mean_age), -4)

    return tail_weight(age - 1) - tail_weight(age)


def _forecast_total_demand(history: DataFrame) -> Column:
    """Return the expected purchase count across all categories on `forecast_day`."""
    weekday = F.weekday("forecast_day")
    weighted_count = col("pattern")
    level, *weekday_totals = history.agg(
        total("level"),
        *(total(when(weekday == i, weighted_count)) + WEEKDAY_PRIOR for i in range(7)),
    ).first()
    return get(
        lit([7 * level * count / sum(weekday_totals) for count in weekday_totals]),
        weekday,
    )
