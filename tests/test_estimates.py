"""Check that approximate aggregations match exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import product

import pyarrow.parquet as pq
import pytest

from tests.builders import collect_sorted
from tillhouse.plans import analytics


@pytest.fixture(scope="module", params=["large_shop_data", "odd_data"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def sales(folder):
    purchases = pq.read_table(f"{folder}/stored_purchases.parquet").to_pylist()
    return [
        row | {"day": row["purchase_date"] and row["purchase_date"].date()}
        for row in purchases
    ]


def assert_buyers_close(result_df, buyers: dict[tuple, list]) -> None:
    actual = {
        (a, b): (count, estimate) for a, b, count, estimate in collect_sorted(result_df)
    }
    assert actual.keys() == buyers.keys()
    assert all(actual[key][0] == len(ids) for key, ids in buyers.items())
    errors = [
        (abs(actual[key][1] - len(set(ids))), len(set(ids)))
        for key, ids in buyers.items()
    ]
    assert all(error <= max(0.1 * exact, 3) for error, exact in errors)
    assert sum(error <= max(0.05 * exact, 2) for error, exact in errors) >= 0.95 * len(
        errors
    )
    assert min(estimate for _, estimate in actual.values()) >= 1


def test_distinct_buyers_with_subtotals(spark, folder, sales):
    buyers = defaultdict(list)
    for row in sales:
        if row["day"] and row["product_category"] is not None:
            for key in product(
                [row["day"].replace(day=1), None], [row["product_category"], None]
            ):
                buyers[key].append(row["customer_id"])
    assert_buyers_close(analytics.approx_distinct_buyers(spark, folder), buyers)


def test_rolling_buyers(spark, folder, sales):
    daily_buyers = defaultdict(list)
    for row in sales:
        if row["day"] and row["store_location"] is not None:
            daily_buyers[row["store_location"], row["day"]].append(row["customer_id"])
    buyers = {
        (store, day): [
            c
            for n in range(30)
            for c in daily_buyers.get((store, day - timedelta(n)), [])
        ]
        for store, day in daily_buyers
    }
    assert_buyers_close(analytics.approx_rolling_buyers(spark, folder), buyers)


def test_order_value_quantiles(spark, folder, sales):
    amounts = defaultdict(list)
    for row in sales:
        if row["total_amount"] is not None:
            amounts[row["product_category"]].append(row["total_amount"])
    actual = collect_sorted(analytics.approx_order_value_quantiles(spark, folder))
    assert Counter(row[:2] for row in actual) == Counter(
        product(amounts, [25, 50, 75, 90, 99])
    )
    for category, percentile, count, amount in actual:
        sorted_amounts = sorted(amounts[category])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = 0.001 * count + 1
        assert count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_keys_are_detected_with_exact_counts(spark, folder, sales):
    key_cols = ("customer_id", "product_category", "product_name")
    counts = Counter(
        (col, row[col]) for row in sales for col in key_cols if row[col] is not None
    )
    counts.update(("date_bucket", str(row["day"])) for row in sales if row["day"])
    hot_keys = [
        (*key, count) for key, count in counts.items() if count * 500 >= len(sales)
    ]
    assert collect_sorted(analytics.approx_hot_keys(spark, folder)) == sorted(hot_keys)
