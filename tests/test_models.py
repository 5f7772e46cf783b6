"""Tests for models, using closed-form solutions where available and held-out trips otherwise."""

from __future__ import annotations

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, lit, sqrt

from tests import made_up
from tests.compare import assert_same_rows, connect
from tests.made_up import report
from tripmetrics.models import (
    anomalies,
    clustering,
    destination,
    duration,
    forecast,
    payment,
)
from tripmetrics.models.features import CategoricalFeature, FeatureSet
from tripmetrics.models.holdout import split_by_date
from tripmetrics.models.tariff import fit_tariffs
from tripmetrics.queries import predictions
from tripmetrics.queries.catalog import discover_queries
from tripmetrics.queries.tables import SourceTables
from tripmetrics.queries.views import LAYER_CTES, in_city


def view(tables: str, from_clause: str) -> pd.DataFrame:
    return connect(tables).sql(f"{LAYER_CTES} FROM {from_clause}").df()


def create_single_zone_trips(spark, rows):
    return made_up.trips(spark, rows).withColumn("pickup_zone", lit("Oeste"))


@pytest.fixture(params=["city_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize(
    "name", [name for name in discover_queries() if hasattr(predictions, name)]
)
def test_empty_input_returns_empty_result(spark, tables_without_trips, name):
    assert discover_queries()[name](spark, tables_without_trips).isEmpty()


def test_tariffs_match_least_squares_solution(spark, tables):
    gold_pdf = view(tables, "gold WHERE trip_distance_km <= 200 AND fare_amount <= 500")
    actual = predictions.fit_fare_tariff(spark, tables).collect()
    assert {row.pickup_zone: row.trips for row in actual} == dict(
        gold_pdf.pickup_zone.value_counts()
    )
    for zone, trip_count, *fit in (row for row in actual if row.trips >= 10):
        zone_pdf = gold_pdf[gold_pdf.pickup_zone == zone]
        design_matrix = np.column_stack(
            [np.ones(trip_count), zone_pdf.trip_distance_km, zone_pdf.trip_duration_min]
        )
        coefficients, (rss,), *_ = np.linalg.lstsq(design_matrix, zone_pdf.fare_amount)
        assert fit == pytest.approx(
            [*coefficients, np.sqrt(rss / trip_count)], rel=1e-8
        )


@pytest.mark.parametrize(
    "rows",
    [
        [report(minutes=n * n, trip_distance=n) for n in range(1, 10)],
        [report(minutes=n, trip_distance=0.1) for n in range(1, 30)],
        [report(minutes=3 * n + 1, trip_distance=n / 10) for n in range(1, 30)],
    ],
    ids=["too few", "one distance", "one speed"],
)
def test_tariff_is_null_for_insufficient_or_collinear_data(spark, rows):
    assert fit_tariffs(create_single_zone_trips(spark, rows)).collect() == [
        ("Oeste", len(rows), *[None] * 4)
    ]


def test_scoring_expression_matches_model_transform(spark):
    features = FeatureSet(
        numbers={"km": col("trip_distance_km")},
        categories={"origin": CategoricalFeature(col("pulocationid"), 4)},
    )
    origins = (0, 3, None, 3, 0)
    rows = [
        report(trip_distance=n, pulocationid=origin)
        for n, origin in enumerate(origins, start=1)
    ]
    trips_df = made_up.trips(spark, rows)
    train_df = features.examples(
        trips_df, sqrt("trip_distance"), ["trip_distance"], [0.0]
    )
    model = LinearRegression(regParam=0.1).fit(train_df)
    expected_df = model.transform(train_df.where("km > 0")).select("prediction")
    assert_same_rows(
        trips_df.select(features.score(model)).collect(), expected_df.collect()
    )
    with pytest.raises(ValueError, match="other features"):
        FeatureSet(features.numbers, {}).score(model)


def test_duration_model_outperforms_median_baseline(spark, city_tables):
    trips_pdf = view(city_tables, "gps_silver")
    train_pdf = trips_pdf[trips_pdf.pickup_datetime < "2023-12-11"]
    scored_pdf = predictions.predict_trip_duration(spark, city_tables).toPandas()
    assert len(scored_pdf) == len(trips_pdf) - len(train_pdf)
    assert scored_pdf.predicted_min.between(0, 180).all()
    baseline_mae = (
        (scored_pdf.trip_duration_min - train_pdf.trip_duration_min.median())
        .abs()
        .mean()
    )
    assert (
        scored_pdf.trip_duration_min - scored_pdf.predicted_min
    ).abs().mean() <= 0.5 * baseline_mae


def test_evaluation_metrics_match_hand_computed_values(spark):
    train_rows = [
        report(minutes=n, dolocationid=dest) for n, dest in [(5, 3), (10, 3), (60, 4)]
    ]
    test_rows = [
        report(minutes=n, dolocationid=dest)
        for n, dest in [(20, 3), (40, 4), (30, 4), (30, 5)]
    ]
    train_df = made_up.trips(spark, train_rows)
    test_df = made_up.trips(spark, test_rows)
    scored_df = test_df.withColumns(
        {"predicted_min": lit(30.0), "predicted_location_id": lit(4)}
    )
    assert duration.evaluate(scored_df, train_df) == {"error": 5, "baseline_error": 20}
    assert destination.evaluate(scored_df, train_df) == {
        "hit_rate": 0.5,
        "baseline_hit_rate": 0.25,
    }


@pytest.mark.parametrize("known", [0, 1, 3])
def test_duration_model_handles_nulls_and_outliers_with_minimal_training(
    spark, tmp_path, known
):
    train_df = made_up.trips(
        spark, [report(minutes=n + 5) for n in range(known)], made_up.GPS_SCHEMA
    )
    duration.train(train_df, f"{tmp_path}/model")
    test_rows = [
        report("2024-01-06 03:00", pickup_latitude=None),
        report(trip_distance=1e9),
    ]
    scored_df = duration.predict(
        made_up.trips(spark, test_rows, made_up.GPS_SCHEMA), f"{tmp_path}/model"
    )
    assert [0 <= trip.predicted_min <= 180 for trip in scored_df.collect()] == [
        True,
        True,
    ]


def test_payment_model_ranks_card_above_cash(spark, city_tables):
    scored_df = predictions.predict_card_payment(spark, city_tables)
    scored_pdf = scored_df.toPandas()
    test_pdf = view(
        city_tables,
        "silver WHERE payment_type <> 'app' AND pickup_date >= '2024-03-11'",
    )
    assert len(scored_pdf) == len(test_pdf)
    card_count = scored_pdf.paid_by_card.sum()
    ranks = scored_pdf.card_probability.rank()
    auc = (ranks[scored_pdf.paid_by_card].mean() - (card_count + 1) / 2) / (
        len(scored_pdf) - card_count
    )
    assert auc >= 0.68
    assert payment.evaluate(scored_df)["area_under_roc"] == pytest.approx(auc, abs=1e-3)


@pytest.mark.parametrize("known", [0, 5])
def test_payment_model_scores_unseen_locations_without_positive_labels(
    spark, tmp_path, known
):
    train_df = payment.label_card_payments(
        made_up.trips(spark, [report(payment_type=2)] * known)
    )
    payment.train(train_df, f"{tmp_path}/model")
    test_df = made_up.trips(
        spark, [report(pulocationid=None), report(pulocationid=999)]
    )
    scored_df = payment.predict(test_df, f"{tmp_path}/model")
    assert [0 <= trip.card_probability <= 0.5 for trip in scored_df.collect()] == [
        True,
        True,
    ]


def test_payment_model_encodes_large_origin_ids_without_collisions(spark, tmp_path):
    train_rows = [
        report(pulocationid=1),
        report(pulocationid=1025, payment_type=2),
    ] * 50
    payment.train(made_up.trips(spark, train_rows), f"{tmp_path}/model")
    test_df = made_up.trips(
        spark, [report(pulocationid=origin) for origin in (1, 1025, 2049)]
    )
    scored_df = payment.predict(test_df, f"{tmp_path}/model").orderBy("pulocationid")
    card, cash, unseen = (trip.card_probability for trip in scored_df.collect())
    assert card > 0.8 and cash < 0.2 and unseen == pytest.approx(0.5, abs=0.05)


def test_rare_origin_overrides_destination_prior_given_enough_trips(spark, tmp_path):
    train_rows = [
        report(pulocationid=100, dolocationid=dest)
        for dest in [4, 4, *range(10, 18)] * 50
    ]
    for trip_count in (1, 10, 19, 20):
        train_rows += [
            report(pulocationid=trip_count, dolocationid=200 + trip_count)
        ] * trip_count
    destination.train(made_up.trips(spark, train_rows), f"{tmp_path}/model")
    test_df = made_up.trips(
        spark, [report(pulocationid=origin) for origin in (1, 10, 19, 20)]
    )
    scored_df = destination.predict(test_df, f"{tmp_path}/model").orderBy(
        "pulocationid"
    )
    assert [trip.predicted_location_id for trip in scored_df.collect()] == [
        4,
        210,
        219,
        220,
    ]


def test_anomaly_scores_change_smoothly_with_band_sample_size(spark, tmp_path):
    long_trip = report(minutes=30, trip_distance=15.0, fare_amount=30.0)
    scores = []
    for band_size in (5, 49, 50):
        train_df = made_up.trips(
            spark, [report()] * 1000 + [long_trip] * band_size, made_up.GPS_SCHEMA
        )
        anomalies.train(train_df, f"{tmp_path}/{band_size}")
        scored_df = anomalies.score(
            made_up.trips(spark, [long_trip], made_up.GPS_SCHEMA),
            f"{tmp_path}/{band_size}",
        )
        scores.append(scored_df.first().anomaly_score)
    assert scores[0] > scores[1] > scores[2] > 0.97 * scores[1]


def test_destination_model_outperforms_most_frequent_baseline(spark, city_tables):
    train_labels = view(
        city_tables, "routed WHERE pickup_date < '2024-03-11'"
    ).dolocationid
    scored_pdf = predictions.predict_destination(spark, city_tables).toPandas()
    assert scored_pdf.predicted_location_id.isin(train_labels).all()
    baseline_hit_rate = (scored_pdf.dolocationid == train_labels.mode()[0]).mean()
    assert (
        scored_pdf.dolocationid == scored_pdf.predicted_location_id
    ).mean() > 1.3 * baseline_hit_rate


def test_destination_model_uses_origin_and_time_with_fallback(spark, tmp_path):
    morning = "2024-01-01 08:00"
    evening = "2024-01-01 20:00"
    train_rows = [report(morning)] * 30 + [report(evening, dolocationid=3)] * 20
    train_rows += [report(evening, pulocationid=5, dolocationid=4)] * 40
    destination.train(made_up.trips(spark, train_rows), f"{tmp_path}/model")
    test_rows = [report(morning), report(evening), report(evening, pulocationid=99)]
    scored_df = destination.predict(
        made_up.trips(spark, test_rows), f"{tmp_path}/model"
    )
    assert [trip.predicted_location_id for trip in scored_df.collect()] == [2, 3, 4]


@pytest.mark.parametrize(("scale", "bound"), [("sf0.01", 1.0), ("sf0.1", 0.9)])
def test_forecast_outperforms_zone_mean_baseline(spark, sample_tables, scale, bound):
    city_tables = str(sample_tables / scale)
    gold_pdf = view(
        city_tables, "gold WHERE pickup_date BETWEEN '2024-01-01' AND '2024-03-31'"
    )
    is_train = gold_pdf.pickup_datetime < "2024-03-25"
    zone_means = gold_pdf[is_train].pickup_zone.value_counts() / (12 * 168)
    forecast_pdf = predictions.forecast_zone_demand(spark, city_tables).toPandas()
    assert len(forecast_pdf) == 168 * len(zone_means)
    expected_counts = (
        gold_pdf[~is_train]
        .groupby(["pickup_zone", gold_pdf.pickup_datetime.dt.floor("h")])
        .size()
    )
    nonzero_counts = (
        forecast_pdf[forecast_pdf.actual_trips > 0]
        .set_index(["pickup_zone", "hour_start"])
        .actual_trips
    )
    assert nonzero_counts.to_dict() == expected_counts.to_dict()
    baseline_mse = (
        (forecast_pdf.actual_trips - forecast_pdf.pickup_zone.map(zone_means)) ** 2
    ).mean()
    assert (
        (forecast_pdf.actual_trips - forecast_pdf.forecast_trips) ** 2
    ).mean() < bound**2 * baseline_mse


def test_forecast_repeats_stable_weekly_pattern_without_data_leakage(spark):
    monday = made_up.parse_timestamp("2024-03-25 09:30")
    history_rows = [report(monday - timedelta(weeks=lag)) for lag in (1, 2, 3, 13)] * 4
    forecast_df = forecast.forecast_week(
        create_single_zone_trips(spark, history_rows + [report(monday)] * 50),
        "2024-03-25",
    )
    (nonzero_row,) = forecast_df.where("forecast_trips > 0").collect()
    assert nonzero_row[:4] == (
        "Oeste",
        made_up.parse_timestamp("2024-03-25 09:00"),
        50,
        pytest.approx(4),
    )
    hourly_mean = 12 / (12 * 168)
    squared_errors = {
        "error": 46**2,
        "baseline_error": (50 - hourly_mean) ** 2 + 167 * hourly_mean**2,
    }
    assert forecast.evaluate(forecast_df) == pytest.approx(
        {metric: (total / 168) ** 0.5 for metric, total in squared_errors.items()}
    )


def test_stands_are_centroids_of_nearest_pickups(spark, city_tables):
    trips_pdf = view(city_tables, f"gps_silver WHERE {in_city('pickup')}")
    points = (
        trips_pdf[["pickup_longitude", "pickup_latitude"]].to_numpy()
        * clustering.KM_PER_DEGREE
    )
    stands = sorted(predictions.cluster_pickup_points(spark, city_tables).collect())
    assert [stand.stand_id for stand in sorted(stands, key=lambda s: s[1:3])] == [
        *range(1, 21)
    ]
    centroids = np.array([stand[1:3] for stand in stands]) * clustering.KM_PER_DEGREE
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    for index, stand in enumerate(stands):
        in_cluster = squared_distances.argmin(axis=1) == index
        assert stand.trips == in_cluster.sum()
        assert stand.squared_km == pytest.approx(
            squared_distances[in_cluster, index].sum()
        )
        assert np.linalg.norm(points[in_cluster].mean(axis=0) - centroids[index]) <= 0.1
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.12 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_one_stand_per_distinct_point_when_fewer_points_than_clusters(spark):
    longitudes = (-74.1, -74.10001, -73.9)
    rows = [report(pickup_longitude=longitude) for longitude in longitudes] * 7
    stands = clustering.cluster_taxi_stands(
        made_up.trips(spark, rows, made_up.GPS_SCHEMA)
    ).collect()
    assert sorted((stand.stand_id, stand.trips) for stand in stands) == [
        (1, 7),
        (2, 7),
        (3, 7),
    ]


def test_hourly_profiles_are_assigned_to_nearest_centroid(spark, tables):
    trips_pdf = view(tables, "silver WHERE pulocationid IS NOT NULL")
    counts = pd.crosstab(trips_pdf.pulocationid, trips_pdf.hour_of_day)
    counts = counts[counts.sum(axis=1) >= 30]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    clusters_pdf = predictions.cluster_location_rhythms(spark, tables).toPandas()
    clusters_pdf = clusters_pdf.set_index("pulocationid").sort_index()
    assert clusters_pdf.trips.to_dict() == counts.sum(axis=1).to_dict()
    centroids = profiles.groupby(clusters_pdf.rhythm_id).mean()
    assert list(centroids.index) == [
        min(ids) for ids in clusters_pdf.groupby("rhythm_id").groups.values()
    ]
    assert len(centroids) == 3
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(clusters_pdf.centre_distance) == pytest.approx(
        list(distances.min(axis=1))
    )


def test_locations_with_identical_hourly_profiles_share_a_cluster(spark):
    rows = (
        [report(pulocationid=4)] * 30 + [report(pulocationid=2)] * 70 + [report()] * 29
    )
    actual = clustering.cluster_hourly_profiles(made_up.trips(spark, rows)).collect()
    assert sorted(actual) == [(2, 70, 2, 0.0), (4, 30, 2, 0.0)]


def test_injected_anomalies_are_flagged_with_main_signal(spark, city_tables, tmp_path):
    train_df, test_df = split_by_date(
        SourceTables(spark, city_tables).gps_trips(), "2023-12-11"
    )
    anomalies.train(train_df, f"{tmp_path}/model")

    def score_scaled_trips(**factors: float) -> pd.DataFrame:
        # Inject synthetic anomalies by scaling the given columns for every held-out trip.
        scaled_df = test_df.withColumns(
            {name: col(name) * factor for name, factor in factors.items()}
        )
        return anomalies.score(scaled_df, f"{tmp_path}/model").toPandas()

    baseline_pdf = score_scaled_trips(fare_amount=1)
    overcharged_pdf = score_scaled_trips(fare_amount=10)
    assert len(baseline_pdf) == test_df.count()
    assert baseline_pdf.is_suspect.mean() < 0.02
    assert overcharged_pdf.is_suspect.mean() > 0.95
    assert (overcharged_pdf.main_signal == "high_fare_per_km").mean() > 0.95
    assert score_scaled_trips(trip_distance_km=10).is_suspect.mean() > 0.95
