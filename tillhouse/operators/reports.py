"""Customer and purchase metrics, available individually or as combined reports.

Strings are compared exactly and nulls form their own group. Ties are broken by label ascending,
nulls last. Revenue is the sum of `total_amount`, which is after discount and includes tax.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    grouping,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from tillhouse.functions.money import avg_order_value, sum_money
from tillhouse.relational.versions import get_top_n_by_key
from tillhouse.schemas import INT, MONEY_SUM, STRING

TOP_LOCATIONS_LIMIT = 10


def compute_customer_totals(customers: DataFrame) -> DataFrame:
    """Count customers and distinct cities and states. Cities are identified by name only."""
    # Wrap the columns in structs so that count_distinct includes null as a value.
    return customers.agg(
        F.count("*").alias("total_customers"),
        count_distinct(struct("city")).alias("unique_cities"),
        count_distinct(struct("state")).alias("unique_states"),
    )


def count_by_value(df: DataFrame, column: str, count_alias: str) -> DataFrame:
    """Count the rows for each value of `column`."""
    return df.groupBy(column).agg(F.count("*").alias(count_alias))


def get_top_locations(
    customers: DataFrame, column: str, limit: int = TOP_LOCATIONS_LIMIT
) -> DataFrame:
    """Return the top cities or states by customer count."""
    counts = count_by_value(customers, column, "customers")
    ranked = get_top_n_by_key(counts, [], _ranking_order("customers", column), limit)
    return ranked.select("rank_no", column, "customers")


def compute_purchase_totals(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count, total revenue and average order value."""
    return purchases.agg(
        F.count("*").alias("total_purchases"), sum_money().alias("total_revenue")
    ).withColumn(
        "average_order_value", avg_order_value("total_revenue", "total_purchases")
    )


def compute_category_revenue(purchases: DataFrame) -> DataFrame:
    """Compute the purchase count and revenue per category."""
    return purchases.groupBy("product_category").agg(
        F.count("*").alias("purchases"), sum_money().alias("revenue")
    )


def rank_categories_by_revenue(purchases: DataFrame) -> DataFrame:
    """Rank all categories by descending revenue. Only the per-category totals are sorted."""
    rank = row_number().over(
        Window.orderBy(*_ranking_order("revenue", "product_category"))
    )
    return compute_category_revenue(purchases).select(rank.alias("rank_no"), "*")


def customer_report(
    customers: DataFrame, limit: int = TOP_LOCATIONS_LIMIT
) -> DataFrame:
    """Compute all customer metrics in one scan, as `section`, `label`, `rank_no` and `figure`.

    Empty input produces an empty result.
    """
    sections = {
        "gender": "gender_distribution",
        "city": "top_cities",
        "state": "top_states",
    }
    counts = (
        customers.select(
            *(col(column).alias(name) for column, name in sections.items())
        )
        .unpivot([], None, "section", "label")
        .groupBy("section", "label")
        .agg(F.count("*").alias("figure"))
    )
    is_gender = col("section") == "gender_distribution"
    # Rank each gender in its own partition, so the limit applies only to cities and states.
    partition_cols = ["section", when(is_gender, col("label"))]
    entries = get_top_n_by_key(
        counts, partition_cols, _ranking_order("figure", "label"), limit
    ).select(
        "section", "label", when(~is_gender, col("rank_no")).alias("rank_no"), "figure"
    )
    section_totals = counts.groupBy("section").agg(
        F.sum("figure").alias("rows"), F.count("*").alias("labels")
    )
    summary_entry = (
        when(is_gender, _entry("total_customers", col("rows")))
        .when(col("section") == "top_cities", _entry("unique_cities", col("labels")))
        .otherwise(_entry("unique_states", col("labels")))
    )
    return section_totals.select(inline(array(summary_entry))).unionByName(entries)


def purchase_report(purchases: DataFrame) -> DataFrame:
    """Compute all purchase metrics in one scan, as `section`, `label`, `rank_no` and `figure`.

    Empty input produces an empty result.
    """
    category = col("product_category")
    payment = col("payment_method")
    totals = (
        purchases.groupBy(category, payment)
        .agg(F.count("*").alias("purchases"), sum_money().alias("revenue"))
        .groupingSets([[category], [payment], []], category, payment)
        .agg(
            (grouping(category) == 0).alias("per_category"),
            (grouping(payment) == 0).alias("per_payment"),
            F.sum("purchases").cast(MONEY_SUM).alias("purchases"),
            sum_money("revenue").alias("revenue"),
        )
    )
    rank_window = Window.partitionBy("per_category").orderBy(
        *_ranking_order("revenue", "product_category")
    )
    count = col("purchases")
    revenue = col("revenue")
    category_entries = array(
        _entry("category_distribution", count, category),
        _entry("category_revenue", revenue, category),
        _entry("top_categories_by_revenue", revenue, category, col("rank_no")),
    )
    payment_entries = array(_entry("payment_method_distribution", count, payment))
    summary_entries = array(
        _entry("total_purchases", count),
        _entry("total_revenue", revenue),
        _entry("average_order_value", avg_order_value(revenue, count).cast(MONEY_SUM)),
    )
    entries = (
        when(col("per_category"), category_entries)
        .when(col("per_payment"), payment_entries)
        .otherwise(summary_entries)
    )
    return totals.withColumn("rank_no", row_number().over(rank_window)).select(
        inline(entries)
    )


def _ranking_order(metric_col: str, label_col: str) -> list[Column]:
    return [desc(metric_col), asc_nulls_last(label_col)]


def _entry(
    section: str,
    metric: Column,
    label: Column | None = None,
    rank_no: Column | None = None,
) -> Column:
    return struct(
        lit(section).alias("section"),
        lit(label).cast(STRING).alias("label"),
        lit(rank_no).cast(INT).alias("rank_no"),
        metric.alias("figure"),
    )
