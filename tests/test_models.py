"""Verify that models outperform simple baselines on held-out data without leaking future data."""

from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.builders import make_df, purchase, rows, collect_sorted, utc
from tests.odd_data import category_rules
from tillhouse.models.anomalies import score_purchases
from tillhouse.models.categories import fill_missing_categories
from tillhouse.models.demand import forecast_demand
from tillhouse.models.recommendations import recommend_products
from tillhouse.models.repeat_purchase import predict_repeat_purchase
from tillhouse.plans import learning
from tillhouse.schemas import CATEGORY_RULE_SCHEMA, PURCHASE_SCHEMA
from tillhouse.sources.dataset import read_input

CUTOFF = utc(2024, 10, 1)


def read_stored_purchases(data_dir) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/stored_purchases.parquet")


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_segments_have_lower_inertia_than_spend_quintiles(spark, shop_data):
    result = learning.customer_segments(spark, shop_data).toArrow().to_pandas()
    result = result.sort_values(["spend", "customer_id"], ignore_index=True)
    log_features = np.log1p(
        result[["recency_days", "purchases", "spend"]].astype(float).clip(lower=0)
    )
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(result.segment).mean().to_numpy()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert sorted(set(result.segment)) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == result.segment).mean() >= 0.95
    assert compute_inertia(result.segment) <= 0.8 * compute_inertia(
        result.index * 5 // len(result)
    )


def get_validated_recommendations(spark, data_dir) -> tuple[dict, dict, list]:
    """Run the recommendation job and validate its output.

    Return the recommended products per customer, the products each customer purchased
    before the cutoff, and all of those purchased products sorted by popularity.
    """
    purchases = read_stored_purchases(data_dir).dropna(
        subset=["purchase_date", "product_name"]
    )
    history = (
        purchases[purchases.purchase_date < CUTOFF]
        .groupby("customer_id")
        .product_name.agg(set)
        .to_dict()
    )
    buyer_counts = Counter(name for names in history.values() for name in names)
    rankings = defaultdict(list)
    for customer_id, *entry in collect_sorted(
        learning.recommend_products(spark, data_dir)
    ):
        rankings[customer_id].append(entry)
    assert set(rankings) <= set(history)
    for customer_id, purchased in history.items():
        entries, candidates = rankings[customer_id], buyer_counts.keys() - purchased
        assert [rank for rank, _, _ in entries] == list(
            range(1, min(10, len(candidates)) + 1)
        )
        assert len({name for _, name, _ in entries} & candidates) == len(entries)
        assert sorted(entries, key=lambda entry: -entry[2]) == entries
    recommended = {
        key: {name for _, name, _ in entries} for key, entries in rankings.items()
    }
    return (
        recommended,
        history,
        sorted(buyer_counts, key=lambda name: (-buyer_counts[name], name)),
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, shop_data):
    recommended, history, popular_products = get_validated_recommendations(
        spark, shop_data
    )
    purchases = read_stored_purchases(shop_data)
    holdout = (
        purchases[purchases.purchase_date >= CUTOFF]
        .groupby("customer_id")
        .product_name.agg(set)
    )
    hits = baseline_hits = 0
    for customer_id, names in holdout[holdout.index.isin(history)].items():
        best_sellers = [
            name for name in popular_products if name not in history[customer_id]
        ][:10]
        hits += bool(names & recommended[customer_id])
        baseline_hits += bool(names & set(best_sellers))
    assert hits > 1.3 * baseline_hits


def test_recommendations_handle_fewer_than_ten_products(spark, odd_data):
    get_validated_recommendations(spark, odd_data)


def test_buyers_of_only_rare_products_get_personalized_recommendations(spark):
    common = [
        (f"c{n}", f"common {k}") for n in range(12) for k in range(300) if k % 12 != n
    ]
    rare = [(f"fan {n}", f"rare {k}") for n in range(8) for k in range(8) if n != k]
    purchases = [
        purchase(name, customer_id=customer_id, product_name=name)
        for customer_id, name in common + rare
    ]
    result = recommend_products(
        make_df(spark, purchases, PURCHASE_SCHEMA), CUTOFF.date()
    )
    top_ranked_df = result.where("rank_no = 1 AND customer_id LIKE 'fan%'")
    assert collect_sorted(top_ranked_df, "product_name") == [
        (f"rare {n}",) for n in range(8)
    ]


def test_forecast_includes_category_without_recent_history(spark):
    rules_df = make_df(spark, category_rules(), CATEGORY_RULE_SCHEMA)
    purchases_df = make_df(
        spark, [purchase(purchase_date=utc(2022, 2, 1))], PURCHASE_SCHEMA
    )
    result = rows(forecast_demand(purchases_df, rules_df, CUTOFF.date()))
    assert {row["product_category"] for row in result if row["forecast"] > 0} == {
        "House & Yard"
    }


def test_repeat_purchase_model_beats_recency_and_constant_baselines(spark, shop_data):
    result = learning.predict_repeat_purchase(spark, shop_data).toArrow().to_pandas()
    purchases = read_stored_purchases(shop_data)
    assert set(result.customer_id) == set(
        purchases[purchases.purchase_date < CUTOFF].customer_id
    )
    labels = result.customer_id.isin(
        purchases[purchases.purchase_date >= CUTOFF].customer_id
    )
    assert labels.equals(result.bought_again)
    recency_auc = roc_auc(-result.recency_days, labels)
    assert roc_auc(result.probability, labels) > recency_auc
    assert ((result.probability - labels) ** 2).mean() < labels.var(ddof=0)


def test_forecast_beats_trailing_four_week_mean(spark, large_shop_data):
    result = (
        learning.forecast_category_demand(spark, large_shop_data).toArrow().to_pandas()
    )
    purchases = read_stored_purchases(large_shop_data)
    purchases = purchases[purchases.product_category.isin(result.product_category)]
    period_index = (purchases.purchase_date - CUTOFF).dt.days // 28
    baseline = result.product_category.map(
        purchases[period_index == -1].product_category.value_counts() / 28
    )
    assert len(result) == 280 and result.actual.sum() == (period_index == 0).sum()
    assert (result.forecast - result.actual).abs().sum() < 0.9 * (
        baseline - result.actual
    ).abs().sum()


def test_purchases_after_cutoff_do_not_leak_into_predictions(spark, odd_data):
    purchases_df = read_input(spark, odd_data, "stored_purchases")
    rules_df = read_input(spark, odd_data, "category_rules")

    def collect_predictions(df):
        probabilities_df = predict_repeat_purchase(
            df, date(2024, 11, 26), date(2024, 11, 30)
        )
        demand_df = forecast_demand(df, rules_df, date(2024, 11, 26))
        assert (
            collect_sorted(demand_df.where("product_category = 'Unsold'"), "forecast")
            == [(0.0,)] * 28
        )
        predictions = collect_sorted(
            probabilities_df.drop("bought_again")
        ) + collect_sorted(demand_df.drop("actual"))
        return {row[:-1]: row[-1] for row in predictions}

    history_df = purchases_df.where(col("purchase_date") < utc(2024, 11, 26))
    assert collect_predictions(purchases_df) == pytest.approx(
        collect_predictions(history_df)
    )


def test_repeat_purchase_falls_back_to_recency_with_insufficient_history(spark):
    purchases = [
        purchase(customer_id=f"c{n}", purchase_date=CUTOFF - timedelta(n))
        for n in (1, 30)
    ]
    result = predict_repeat_purchase(
        make_df(spark, purchases, PURCHASE_SCHEMA), CUTOFF.date(), date(2025, 1, 1)
    )
    recent_prob, lapsed_prob = (
        row["probability"] for row in rows(result, "recency_days")
    )
    assert 1 > recent_prob > lapsed_prob > 0


def test_category_classifier_beats_name_lookup_baseline(spark, shop_data):
    valid_categories = pd.read_parquet(
        f"{shop_data}/category_rules.parquet"
    ).product_category
    purchases = read_stored_purchases(shop_data)
    labelled = purchases[purchases.product_category.isin(valid_categories)]
    training = labelled[~(labelled.purchase_date >= CUTOFF)]
    result = (
        learning.fill_missing_categories(spark, shop_data)
        .toArrow()
        .to_pandas()
        .merge(purchases)
    )
    holdout = result[result.held_out]
    assert len(holdout) == len(labelled) - len(training)
    assert (
        len(result) - len(holdout)
        == (purchases.product_category.fillna("") == "").sum()
    )
    assert result.predicted_category.isin(valid_categories).all()

    category_by_name = training.groupby("product_name").product_category.agg(
        lambda c: c.mode()[0]
    )
    baseline = holdout.product_name.map(category_by_name).fillna(
        training.product_category.mode()[0]
    )
    accuracy = (holdout.predicted_category == holdout.product_category).mean()
    assert accuracy > max(0.9, (baseline == holdout.product_category).mean())


def test_category_classifier_fits_only_on_training_rows(spark):
    training = [
        ("Red Drone", "Gadgets"),
        ("Long Hose", "Unsold"),
        *[(None, "House & Yard")] * 2,
    ]
    to_predict = [
        ("RED DRONE M17", "Unsold"),
        ("Red Drone", "Unsold"),
        ("Short hose", ""),
        (None, None),
    ]
    purchases = [
        purchase(
            f"p{n}",
            product_name=name,
            product_category=category,
            purchase_date=purchase_date,
        )
        for purchase_date, examples in ((None, training), (CUTOFF, to_predict))
        for n, (name, category) in enumerate(examples, start=4 if purchase_date else 0)
    ]
    rules_df = make_df(spark, category_rules(), CATEGORY_RULE_SCHEMA)
    result = fill_missing_categories(
        make_df(spark, purchases, PURCHASE_SCHEMA), rules_df, CUTOFF
    )
    assert collect_sorted(result.drop("customer_id")) == [
        ("p4", True, "Gadgets"),
        ("p5", True, "Gadgets"),
        ("p6", False, "Unsold"),
        ("p7", False, "House & Yard"),
    ]


def test_injected_anomalies_score_highest_with_correct_reason(spark):
    normal = [purchase(f"p{n}", product_price=Decimal(24 + n % 3)) for n in range(60)]
    anomalies = [
        purchase("price", product_price=Decimal(900)),
        purchase("quantity", quantity=-40),
        purchase("store", store_location="Elmford, EL"),
        purchase("time", purchase_date=utc(2024, 3, 1, 9)),
    ]
    keys_only = {"customer_id": "c2", "purchase_id": "blank"}
    scored = rows(
        score_purchases(
            make_df(spark, [*normal, *anomalies, keys_only], PURCHASE_SCHEMA)
        ),
        "score",
    )
    assert (scored[0]["purchase_id"], scored[0]["score"]) == ("blank", 0)
    assert all(row["purchase_id"] == row["main_reason"] for row in scored[-4:])
    assert scored[-4]["score"] > 3 > scored[-5]["score"]


def test_anomaly_scores_detect_invalid_values_without_validation_rules(
    spark, shop_data
):
    scored = learning.score_unusual_purchases(spark, shop_data).toArrow().to_pandas()
    purchases = scored.merge(read_stored_purchases(shop_data))
    out_of_range = (purchases.quantity < 1) | (purchases.quantity > 10)
    assert roc_auc(purchases.quantity_score, out_of_range) > 0.9
    assert (
        roc_auc(purchases.price_score, purchases.product_price.astype(float) <= 0) > 0.9
    )


@pytest.mark.parametrize(
    "job",
    [
        learning.customer_segments,
        learning.fill_missing_categories,
        learning.score_unusual_purchases,
    ],
)
def test_edge_case_input_produces_no_nulls_or_duplicates(spark, odd_data, job):
    result = job(spark, odd_data).drop("main_reason").toArrow().to_pandas()
    assert len(result) > 0 and result.notna().all(axis=None)
    assert not result.filter(like="_id").duplicated().any()
