from collections import Counter, defaultdict
from datetime import date, timedelta
from decimal import Decimal as D
from random import Random
from shutil import copy

import numpy as np
import pytest

from tests.support import assert_results_equal, query, rows_of, write_tables
from tillhouse.operators.clustering import segment_by_feature_shares
from tillhouse.operators.forecasting import fit_global_curve, forecast_counts
from tillhouse.plans.models.demand import (
    daily_demand_forecast,
    discount_response_model,
    sampled_category_estimate,
)
from tillhouse.plans.models.stores import assortment_recommendations, store_segments
from tillhouse.sources.readers import literal_rows


def copy_star_with_facts(source_dir, target_dir, facts):
    """Copy the dimension tables from ``source_dir`` to ``target_dir`` and write ``facts`` as the fact table."""
    table_names = ("dim_calendar", "dim_product", "dim_store")
    dimensions = {
        name: rows_of(query(source_dir, f"FROM {name}")) for name in table_names
    }
    return write_tables(target_dir, fact_sales=facts, **dimensions)


def test_discount_regression_is_undefined_for_zero_variance(spark, in_dir):
    points_by_product = {
        1: [(0, 1), (10, 3), (20, 5), (101, 9), (5, -1)],
        2: [(5, 1), (5, 2)],
        3: [(0, 4), (9, 4)],
    }
    input_dir = write_tables(
        in_dir,
        dim_product=[
            (product_id, "", str(product_id), "", "", None)
            for product_id in points_by_product
        ],
        fact_sales=[
            (1, 1, product_id, 1, quantity, D(1), D(discount), D(1))
            for product_id, points in points_by_product.items()
            for discount, quantity in points
        ],
    )
    assert rows_of(discount_response_model(spark, input_dir)) == [
        ("1", 3, pytest.approx(1), pytest.approx(0.2), pytest.approx(1)),
        ("2", 2, None, None, None),
        ("3", 2, 4, 0, None),
    ]


def test_forecast_beats_mean_baseline_without_data_leakage(spark, medium_dir, in_dir):
    forecast = rows_of(daily_demand_forecast(spark, medium_dir))
    calendar_join = "fact_sales JOIN dim_calendar USING (calendar_id)"
    store_join = f"{calendar_join} JOIN dim_store USING (store_id)"
    sales = query(medium_dir, f"SELECT region_name, full_date FROM {store_join}")
    daily_counts = Counter(rows_of(sales.drop_null()))
    train_counts = Counter(
        region for region, day in daily_counts.elements() if day < date(2020, 10, 1)
    )
    assert Counter(row[0] for row in forecast) == dict.fromkeys(train_counts, 92)
    for region, day, actual, baseline, _ in forecast:
        assert (actual, baseline) == (
            daily_counts[region, day],
            train_counts[region] / 1004,
        )

    actual, baseline, predicted = np.array([row[2:] for row in forecast]).T
    assert ((predicted - actual) ** 2).sum() < 0.7 * ((baseline - actual) ** 2).sum()

    train_facts = query(
        medium_dir,
        f"SELECT fact_sales.* FROM {calendar_join} WHERE full_date < '2020-10-01'",
    )
    train_only_forecast = rows_of(
        daily_demand_forecast(
            spark, copy_star_with_facts(medium_dir, in_dir, rows_of(train_facts))
        )
    )
    assert [row[-1] for row in train_only_forecast] == list(predicted)


def test_global_curve_recovers_seasonality_despite_outlier():
    day = np.arange(900)
    seasonality = 0.3 * np.cos(2 * np.pi * day / 365.25)
    expected = 100 * np.exp(0.1 * day / 365 + seasonality) * (1 + day % 7 / 9)
    history = expected[:800].copy()
    history[400] = 10**9
    assert fit_global_curve(history, 900)[800:] == pytest.approx(
        expected[800:], rel=0.05
    )


def test_forecasts_are_robust_to_outlier_in_one_series(spark):
    days = [date(2018, 1, 1) + timedelta(offset) for offset in range(808)]
    rates = {"large": 90, "small": 10}
    counts = {(series, day): rate for series, rate in rates.items() for day in days}
    counts["small", days[300]] = 10**6
    input_rows = [(*key, count) for key, count in counts.items()]
    counts_df = literal_rows(spark, input_rows, "series string, day date, count bigint")
    forecast = forecast_counts(counts_df, days[0], days[800], days[807]).collect()
    assert len(forecast) == 14
    assert all(
        row.predicted == pytest.approx(rates[row.series], rel=0.05) for row in forecast
    )


@pytest.mark.parametrize(
    "history", [[0] * 50, [0] * 49 + [10**9], [10**9] * 5 + [0] * 45, [3]]
)
def test_global_curve_is_finite_for_degenerate_history(history):
    curve = fit_global_curve(np.array(history, float), 400)
    assert np.isfinite(curve).all() and (curve >= 0).all()


def test_segments_are_compact_with_exact_counts_and_distances(spark, medium_dir):
    segments_pdf = store_segments(spark, medium_dir).toArrow().to_pandas()
    assignments = segments_pdf.set_index("store_id").sort_index()
    sales_join = (
        "fact_sales JOIN dim_product USING (product_id) JOIN dim_store USING (store_id)"
    )
    sales_pdf = (
        query(medium_dir, f"SELECT store_id, category_name FROM {sales_join}")
        .drop_null()
        .to_pandas()
    )
    counts = sales_pdf.value_counts().unstack(fill_value=0).sort_index()
    assert assignments.line_count.to_dict() == counts.sum(axis=1).to_dict()
    assert list(assignments.segment.unique()) == [1, 2, 3, 4]

    shares = counts.div(counts.sum(axis=1), axis=0)
    centroids = shares.groupby(assignments.segment).mean().to_numpy()
    distances = np.linalg.norm(shares.to_numpy()[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(assignments)), assignments.segment - 1]
    assert assignments.distance.to_numpy() == pytest.approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.98
    assert (assigned_distances**2).sum() <= 0.5 * (
        (shares - shares.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("sizes", [[300, 200, 1, 1], [5, 5], [1]])
def test_distinct_share_vectors_get_separate_segments_up_to_limit(spark, sizes):
    labels = [label for label, size in enumerate(sizes) for _ in range(size)]
    counts = [
        (member, f"feature {label}", member + 1) for member, label in enumerate(labels)
    ]
    counts_df = literal_rows(
        spark, counts, "member bigint, feature string, count bigint"
    )
    segments_df = segment_by_feature_shares(counts_df, segments=4, seed=1).select(
        "member", "segment", "distance"
    )
    assert rows_of(segments_df) == [
        (member, label + 1, 0) for member, label in enumerate(labels)
    ]


def test_segmentation_handles_high_cardinality_features(spark):
    rare_features_df = spark.range(12_000).selectExpr(
        "id % 40 member", "string(id) feature", "1L count"
    )
    shared_features_df = spark.range(40).selectExpr(
        "id", "concat('kind ', id % 4)", "700L"
    )
    segments = rows_of(
        segment_by_feature_shares(
            rare_features_df.union(shared_features_df), segments=4, seed=1
        )
    )
    expected_distance = pytest.approx((300 * 0.0009**2 + 2_700 * 0.0001**2) ** 0.5)
    assert segments == [
        (member, 1_000, member % 4 + 1, expected_distance) for member in range(40)
    ]


def test_sampling_is_independent_of_file_names(spark, small_dir, in_dir):
    renamed_dir = copy_star_with_facts(small_dir, in_dir, [])
    copy(
        f"{small_dir}/fact_sales.parquet",
        f"{renamed_dir}/fact_sales.parquet/other_name.parquet",
    )
    estimates = (
        sampled_category_estimate(spark, input_dir)
        for input_dir in (small_dir, renamed_dir)
    )
    assert_results_equal(*estimates)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, medium_dir, in_dir):
    matched_facts_sql = """
        FROM fact_sales
        SEMI JOIN dim_product USING (product_id)
        SEMI JOIN dim_store USING (store_id)
    """
    facts = rows_of(query(medium_dir, matched_facts_sql))
    pairs = sorted({(fact[3], fact[2]) for fact in facts})
    holdout_pairs = set(Random(1).sample(pairs, len(pairs) // 5))
    train_pairs = set(pairs) - holdout_pairs
    train_dir = copy_star_with_facts(
        medium_dir,
        in_dir,
        [fact for fact in facts if (fact[3], fact[2]) in train_pairs],
    )

    recs_by_store = defaultdict(list)
    for row in assortment_recommendations(spark, train_dir).orderBy("place").collect():
        recs_by_store[row.store_id].append(row)
    assert len(recs_by_store) == len(query(train_dir, "FROM dim_store"))
    segment_by_store = {store: recs[0].segment for store, recs in recs_by_store.items()}
    store_counts = Counter(
        (segment, product)
        for store, product in train_pairs
        for segment in (0, segment_by_store[store])
    )
    for store, recs in recs_by_store.items():
        candidate_counts = [
            count
            for (segment, product), count in store_counts.most_common()
            if segment == segment_by_store[store]
            and (store, product) not in train_pairs
        ]
        assert [row.peer_stores for row in recs] == candidate_counts[:10]
        assert [row.place for row in recs] == list(range(1, len(recs) + 1))

    recommended_pairs = {
        (store, row.product_id) for store, recs in recs_by_store.items() for row in recs
    }
    assert not recommended_pairs & train_pairs
    popular_products = [
        product for (segment, product), _ in store_counts.most_common() if segment == 0
    ]
    baseline_pairs = {
        pair
        for store in recs_by_store
        for pair in [
            (store, product)
            for product in popular_products
            if (store, product) not in train_pairs
        ][:10]
    }
    assert len(recommended_pairs & holdout_pairs) > 1.1 * len(
        baseline_pairs & holdout_pairs
    )
