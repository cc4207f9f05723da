"""Test that models beat naive baselines on held-out data, avoid leakage and can be reloaded."""

from datetime import timedelta
from itertools import filterfalse, islice

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfline import Warehouse
from shelfline.models import delivery_time, demand, lapse, recommendations, segments
from shelfline.models.pricing import promotion_uplift
from shelfline.models.substitutes import product_substitutes
from tests.support.compare import assert_same_rows, run_sql
from tests.support.tables import NOON, make_basket_lines, collect_rows, make_id_rows


def assert_tight_clusters(points, labels, clusters, most_spread):
    centroids = np.array([points[labels == label].mean(0) for label in range(clusters)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert (squared_distances.argmin(1) == labels).mean() >= 0.98
    inertia = squared_distances[np.arange(len(points)), labels].sum()
    assert inertia <= most_spread * ((points - points.mean(0)) ** 2).sum()


def test_demand_forecast_beats_naive_two_week_baseline(spark, sample_data, target):
    forecasts = demand.demand_forecast(spark, sample_data(0.01), target).toPandas()
    log_values = np.log1p(forecasts.clip(lower=0))
    model_error, baseline_error = (
        ((log_values[column] - log_values.actual_units) ** 2).sum()
        for column in ("forecast_units", "baseline_units")
    )
    assert model_error < 0.7 * baseline_error
    stored_metrics = Warehouse(spark, target).read(demand.FORECAST_ERRORS).first()
    assert tuple(stored_metrics) == pytest.approx(
        (len(forecasts), model_error, baseline_error)
    )


def test_delivery_time_forecast_beats_median_baseline(spark, sample_data, target):
    source = sample_data(0.01)
    orders = delivery_time.delivery_time_forecast(spark, source, target).toPandas()
    lead_times = orders.actual_days
    mae = (orders.predicted_days - lead_times).abs().mean()
    assert mae < 0.65 * (lead_times - lead_times.median()).abs().mean()
    (training_stats,) = run_sql(
        source,
        """SELECT median(days) AS wait FROM (
               SELECT min(epoch(received_datetime - order_datetime)) / 86400 AS days
               FROM purchase_order JOIN stock_receipt_item USING (po_id)
               WHERE order_datetime <= received_datetime AND received_datetime < '2025-02-24'
               GROUP BY po_id)""",
    )
    assert mae <= 0.75 * (lead_times - training_stats["wait"]).abs().mean()
    rescored = delivery_time.score_delivery_times(spark, source, target).toPandas()
    joined = orders.merge(rescored, on="po_id")
    assert len(joined) and np.allclose(joined.predicted_days_x, joined.predicted_days_y)


def test_lapse_scores_meet_auc_and_calibration_thresholds(spark, sample_data, target):
    source = sample_data(0.01)
    scores_df = lapse.member_lapse_scores(spark, source, target)
    members = scores_df.toPandas()
    lapsed, retained = (
        members.lapse_probability[members.lapsed == flag] for flag in (True, False)
    )
    assert (lapsed.to_numpy()[:, None] > retained.to_numpy()).mean() > 0.78
    assert members.lapse_probability.mean() == pytest.approx(
        members.lapsed.mean(), abs=0.06
    )
    rescored_df = lapse.score_member_lapse(spark, source, target, lapse.DEFAULT_CUTOFF)
    assert_same_rows(rescored_df, collect_rows(scores_df.drop("lapsed")))


def test_member_segments_have_low_inertia(spark, sample_data, target):
    segments_df = segments.member_segments(spark, sample_data(0.01), target)
    members = segments_df.toPandas()
    features = members[["recency_days", "sale_count", "total_spend"]].astype(float)
    log_features = np.log(features.clip(lower=1))
    points = ((log_features - log_features.mean()) / log_features.std()).to_numpy()
    assert_tight_clusters(
        points, members.segment.to_numpy(), clusters=5, most_spread=0.3
    )
    reassigned_df = segments.assign_member_segments(spark, sample_data(0.01), target)
    assert_same_rows(reassigned_df, collect_rows(segments_df))


def test_store_traffic_clusters_have_low_inertia(spark, sample_data, target):
    source = sample_data(0.01)
    stores = segments.store_traffic_clusters(spark, source, target).toPandas()
    sales = pd.DataFrame(
        run_sql(source, "SELECT DISTINCT *, hour(sale_datetime) AS h FROM sale")
    )
    counts = pd.crosstab(sales.store_id, sales.h).loc[stores.store_id]
    assert list(stores.peak_hour) == list(counts.idxmax(axis=1))
    assert list(stores.sale_count) == list(counts.sum(axis=1))
    profiles = counts.div(counts.sum(axis=1), axis=0).to_numpy()
    assert_tight_clusters(
        profiles, stores.store_type.to_numpy(), clusters=4, most_spread=0.4
    )
    mean_profiles = (
        Warehouse(spark, target).read(segments.STORE_TYPE_PROFILES).toPandas()
    )
    assert list(mean_profiles.groupby("store_type").mean_share.sum()) == pytest.approx(
        [1] * 4
    )


def test_fewer_distinct_points_than_clusters(spark, dataset):
    timestamps = {1: NOON, 2: NOON, 3: NOON - timedelta(days=9, hours=1)}
    source = dataset(
        chain_store=make_id_rows("store_id", *timestamps),
        loyalty_member=make_id_rows("customer_id", *timestamps),
        sale=[
            {
                "sale_id": key,
                "store_id": key,
                "customer_id": key,
                "sale_datetime": timestamp,
            }
            for key, timestamp in timestamps.items()
        ],
    )
    for job in (segments.store_traffic_clusters, segments.member_segments):
        first, second, third = (row[-1] for row in sorted(job(spark, source).collect()))
        assert first == second != third


def test_recommendations_exclude_past_purchases_and_beat_popularity(
    spark, sample_data, target
):
    source = sample_data(0.01)
    actual = recommendations.member_recommendations(spark, source, target).toPandas()
    purchases = pd.DataFrame(
        run_sql(
            source,
            """SELECT customer_id, product_id, min(sale_datetime) < '2025-02-24' AS early,
                      max(sale_datetime) >= '2025-02-24' AS late
               FROM sale_item JOIN sale USING (sale_id) JOIN product USING (product_id)
               JOIN loyalty_member USING (customer_id) WHERE quantity > 0 GROUP BY 1, 2""",
        )
    )
    scores = actual.pivot(index="customer_id", columns="ranking", values="score")
    assert set(scores.index) == set(purchases.customer_id[purchases.early])
    assert list(scores.columns) == [1, 2, 3, 4, 5] and (np.diff(scores) <= 0).all()
    hits = actual.merge(purchases)
    assert (
        not hits.early.any()
        and hits.bought_later.all()
        and len(hits) == actual.bought_later.sum()
    )
    hit_counts = dict(
        Warehouse(spark, target).read(recommendations.RECOMMENDATION_HITS).collect()
    )
    assert hit_counts["model"] == len(hits) > 1.1 * hit_counts["popularity"]

    products_by_member = (
        purchases[purchases.early].groupby("customer_id").product_id.agg(set)
    )
    buyer_counts = purchases[purchases.early].groupby("product_id").size()
    popular = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (member, product)
        for member, purchased in products_by_member.items()
        for product in islice(filterfalse(purchased.__contains__, popular), 5)
    }
    holdout = purchases[purchases.late]
    assert hit_counts["popularity"] == len(
        baseline & set(zip(holdout.customer_id, holdout.product_id))
    )


def test_recommendations_handle_member_id_hash_collisions(spark, dataset):
    by_hash = (
        spark.range(400_000).select(F.xxhash64("id").alias("id")).groupBy(F.hash("id"))
    )
    colliding_ids = (
        by_hash.agg(F.collect_list("id").alias("ids"))
        .where(F.size("ids") == 2)
        .first()
        .ids
    )
    purchases = dict.fromkeys(range(10), [1, 2, 3]) | dict.fromkeys(
        range(10, 20), [4, 5, 6]
    )
    purchases |= dict(zip(colliding_ids, [[1, 2], [4, 5]]))
    source = dataset(
        product=make_id_rows("product_id", *range(1, 7)),
        loyalty_member=make_id_rows("customer_id", *purchases),
        sale=[
            {
                "sale_id": key,
                "customer_id": member_id,
                "sale_datetime": NOON - timedelta(30),
            }
            for key, member_id in enumerate(purchases, start=1)
        ],
        sale_item=make_basket_lines(*purchases.values()),
    )
    result_df = recommendations.member_recommendations(spark, source, limit=1)
    product_by_member = dict(result_df.select("customer_id", "product_id").collect())
    assert [product_by_member[member_id] for member_id in colliding_ids] == [3, 6]


def test_year_old_sale_affects_demand_forecast(spark, dataset):
    # Both products have identical recent sales and differ only in the oldest sale.
    days_ago = [365, *range(0, 126, 14)]
    source = dataset(
        inventory=make_id_rows("product_id", 1, 2),
        sale=[
            {"sale_id": key, "sale_datetime": NOON - timedelta(days)}
            for key, days in enumerate(days_ago, start=1)
        ],
        sale_item=make_basket_lines([2], *[[1, 2]] * 9),
    )
    without_old_sale, with_old_sale = sorted(
        demand.demand_forecast(spark, source).collect()
    )
    assert with_old_sale.forecast_units != pytest.approx(
        without_old_sale.forecast_units
    )


@pytest.mark.parametrize("block_size", [2, 100])
def test_best_unowned_is_independent_of_block_size(spark, block_size):
    products_df = spark.createDataFrame(
        enumerate([[5.0], [3.0], [3.0], [9.0], [-1.0]]),
        "item bigint, features array<double>",
    )
    members_df = spark.createDataFrame(
        [(1, [3], [1.0]), (2, [0, 1, 2, 3], [1.0]), (3, [0, 1, 2, 3, 4], [1.0])],
        "customer_id bigint, owned array<bigint>, features array<double>",
    )
    result_df = recommendations.best_unowned(
        members_df, products_df, limit=3, block_size=block_size
    )
    assert sorted(result_df.collect()) == [
        (1, 1, 0, 5),
        (1, 2, 1, 3),
        (1, 3, 2, 3),
        (2, 1, 4, -1),
    ]


def test_promotion_uplift_recovers_known_effect(spark, dataset):
    sales, lines = [], []
    for week in range(16):
        is_promo = week in (5, 6, 12)
        for sale_id in range(week * 10, week * 10 + 10):
            sales.append(
                {"sale_id": sale_id, "sale_datetime": NOON + timedelta(weeks=week)}
            )
            basket = (
                {1: (8, 70), 2: (3, 100)} if is_promo else {1: (4, 100), 2: (4, 100)}
            )
            basket[3] = (4, 100 if week < 8 else 120)
            lines += [
                {
                    "sale_id": sale_id,
                    "product_id": product,
                    "quantity": units,
                    "unit_price": price,
                }
                for product, (units, price) in basket.items()
            ]
    products = [
        {"product_id": product, "categories": [{"category_id": category}]}
        for product, category in ((1, 7), (2, 7), (3, None))
    ]
    result_df = promotion_uplift(
        spark, dataset(sale=sales * 2, sale_item=lines * 2, product=products)
    )
    assert_same_rows(
        result_df,
        [
            {
                "product_id": 1,
                "start_week": (NOON + timedelta(weeks=start)).date(),
                "week_count": weeks,
                "price_cut": 0.3,
                "line_count": 10 * weeks,
                "units": 80 * weeks,
                "standard_error": (640 * weeks + (weeks / 13) ** 2 * 130 * 16) ** 0.5,
                "gross_uplift": 40.0 * weeks,
                "cannibalized_units": 10.0 * weeks,
                "net_uplift": 30.0 * weeks,
            }
            for start, weeks in ((5, 2), (12, 1))
        ],
    )


def test_detects_low_volume_promotion_and_ignores_store_price_differences(
    spark, dataset
):
    # Product 1 sells weekly. Product 2 sells at a high-priced store, but twice at a low-priced one.
    sales = [
        (week, 1, 1, 3, 70) if week == 5 else (week, 1, 1, 1, 100) for week in range(12)
    ]
    sales += [
        (week, 2, 2, 1, 60) if week in (3, 8) else (week, 1, 2, 1, 100)
        for week in range(12)
    ]
    source = dataset(
        sale=[
            {
                "sale_id": key,
                "store_id": store,
                "sale_datetime": NOON + timedelta(weeks=week),
            }
            for key, (week, store, *_) in enumerate(sales)
        ],
        sale_item=[
            {
                "sale_id": key,
                "product_id": product,
                "quantity": units,
                "unit_price": price,
            }
            for key, (_, _, product, units, price) in enumerate(sales)
        ],
    )
    (promotion,) = promotion_uplift(spark, source).collect()
    assert (promotion.product_id, promotion.start_week) == (
        1,
        (NOON + timedelta(weeks=5)).date(),
    )
    assert (promotion.line_count, promotion.gross_uplift) == (1, pytest.approx(2))


def test_substitutes_share_co_purchases_and_are_in_stock(spark, dataset):
    cola, other_cola, water, crisps, bread, candle = range(1, 7)
    baskets = (
        [[cola, crisps]] * 20 + [[other_cola, crisps]] * 10 + [[water, bread]] * 60
    )
    drink_categories = [{"category_id": 1, "parent_category_id": None}, None]
    stock = {
        1: {cola: 0, other_cola: 4, water: 9, crisps: 9},
        2: {cola: -1, other_cola: 0, water: 9, candle: 0},
    }
    source = dataset(
        sale_item=make_basket_lines(*baskets) * 2,
        product=[
            {
                "product_id": product,
                "categories": drink_categories if product <= water else None,
            }
            for product in range(1, 7)
        ],
        inventory=[
            {"store_id": store, "product_id": product, "stock_quantity": units}
            for store, units_by_product in stock.items()
            for product, units in units_by_product.items()
        ],
    )
    assert sorted(product_substitutes(spark, source).collect()) == [
        (1, cola, other_cola, 4, "baskets", 1.0),
        (2, cola, water, 9, "category", None),
        (2, other_cola, water, 9, "category", None),
        (2, candle, None, None, None, None),
    ]
