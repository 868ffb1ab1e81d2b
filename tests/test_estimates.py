"""Test approximate aggregations against exact values, and ML models against holdout data."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quaywatch.operators import learning, sketches
from quaywatch.plans import learning as learnt
from quaywatch.plans import reports
from quaywatch.plans.common import derive_models
from quaywatch.schemas import VISITS
from tests.comparison import assert_tables_equal, run_reference_query, run_sql
from tests.rows import make_timestamp, port, make_ports_df, values


def assert_near_quantiles(estimates: dict[float, float], population: pd.Series) -> None:
    sorted_values = population.sort_values().tolist()
    size = len(population)
    for quantile, estimate in estimates.items():
        rank_tolerance = 0.005 * size + 1
        min_rank = max(math.floor(quantile * size - rank_tolerance), 1)
        max_rank = min(math.ceil(quantile * size + rank_tolerance), size)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


@pytest.fixture(params=["awkward_data", "large_data"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_stay_quantile_rank_error_is_within_half_percent(spark, folder):
    stays = (
        run_reference_query(folder, "vessel_turnaround")
        .to_pandas()
        .query("actual_duration_hrs > 0")
    )
    with_totals = pd.concat([stays, stays.assign(cargo_type="ALL")])
    groups = dict(
        iter(with_totals.groupby(["port_code", "cargo_type"]).actual_duration_hrs)
    )
    actual = reports.approx_stay_quantiles(spark, folder).collect()
    assert {row[:2]: row.visits for row in actual} == {
        key: len(group) for key, group in groups.items()
    }
    for row in actual:
        assert_near_quantiles(
            {0.5: row.p50_hrs, 0.9: row.p90_hrs, 0.99: row.p99_hrs}, groups[row[:2]]
        )


def test_lag_quantile_rank_error_is_within_half_percent(spark, folder):
    lag_query = """SELECT source, timezone('UTC', ingested_at)::DATE AS day,
                     (epoch_us(ingested_at) - epoch_us(event_timestamp)) / 1e6 AS lag
              FROM vessel_events WHERE event_timestamp IS NOT NULL"""
    groups = dict(
        iter(run_sql(folder, lag_query).to_pandas().groupby(["source", "day"]).lag)
    )
    actual = reports.approx_ingest_lag(spark, folder).collect()
    assert {row[:2]: row[2:4] for row in actual} == {
        key: (len(group), group.max()) for key, group in groups.items()
    }
    for row in actual:
        assert_near_quantiles(
            {0.5: row.p50_lag_s, 0.95: row.p95_lag_s, 0.99: row.p99_lag_s},
            groups[row[:2]],
        )


def test_distinct_vessel_estimate_deduplicates_across_days_for_large_port(spark):
    events = spark.range(900_000).selectExpr(
        "'HUB' AS port_code",
        "date_from_unix_date(int(id div 100000)) AS event_date",
        "string(id % 250000) AS imo_number",
    )
    latest_row = (
        sketches.estimate_distinct_vessels(events).orderBy(F.desc("event_date")).first()
    )
    assert latest_row[3:] == pytest.approx((100_000, 250_000, 250_000), rel=0.1)


def test_fit_warns_when_it_does_not_converge(spark, small_data, monkeypatch):
    monkeypatch.setattr(learning, "MAX_PASSES", 2)
    with pytest.warns(UserWarning, match="did not reach a tolerance"):
        learnt.delay_risk_model(spark, small_data)


@pytest.mark.filterwarnings("error:the fit did not reach")
@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_stay_model_mae_beats_planned_duration_by_ten_percent(spark, request, data):
    predictions = learnt.stay_duration_model(
        spark, request.getfixturevalue(data)
    ).toPandas()
    holdout = predictions.query("actual_duration_hrs > 0")
    mae = (
        holdout[["predicted_hrs", "expected_duration_hrs"]]
        .sub(holdout.actual_duration_hrs, axis=0)
        .abs()
        .mean()
    )
    assert len(holdout) >= 1000
    assert mae.predicted_hrs <= 0.9 * mae.expected_duration_hrs


@pytest.mark.filterwarnings("error:the fit did not reach")
@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_delay_risk_brier_score_beats_base_rate_by_ten_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    valid_ids = (
        run_reference_query(data_dir, "vessel_turnaround")
        .to_pandas()
        .query("actual_duration_hrs > 0")
        .arrival_event_id
    )
    predictions = learnt.delay_risk_model(spark, data_dir).toPandas()
    holdout = predictions[predictions.arrival_event_id.isin(valid_ids)]
    labels = holdout.is_delayed.astype(float)
    assert ((holdout.delay_probability - labels) ** 2).mean() <= 0.9 * labels.var(
        ddof=0
    )


@pytest.mark.parametrize(
    "training",
    [
        "true",
        "false",
        "is_delayed",
        "actual_duration_hrs > 100 AND expected_duration_hrs < 1",
    ],
)
def test_predicts_every_arrival_even_with_degenerate_training_data(
    spark, awkward_data, training
):
    past_visits, arrivals = learning.split_visits(
        derive_models(spark, awkward_data).store_visits(*VISITS).visits,
        make_timestamp(150),
    )
    assert past_visits.where(F.col("departed_at") > make_timestamp(150)).isEmpty()
    train_df = past_visits.where(training)
    predictions = learning.predict_delay_risk(
        train_df, learning.predict_stays(train_df, arrivals)
    ).toPandas()
    assert len(predictions) == arrivals.count() > 0
    assert (
        predictions.predicted_hrs.between(1e-3, 1e6).all()
        and predictions.delay_probability.between(0, 1).all()
    )


@pytest.mark.parametrize("data", ["medium_data", "large_data"])
def test_forecast_beats_port_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    scores = run_reference_query(data_dir, "congestion_scores").to_pandas()
    train_scores = scores[scores.score_hour <= scores.score_hour.max() - timedelta(1)]
    port_means = train_scores.groupby("port_code").congestion_score.mean()
    forecast = learnt.congestion_forecast(spark, data_dir).toPandas()
    assert forecast.horizon_hours.value_counts().to_dict() == dict.fromkeys(
        range(1, 25), len(port_means)
    )
    assert forecast.predicted_score.between(0, 100).all()
    errors, baseline_errors = (
        predicted - forecast.actual_score
        for predicted in (forecast.predicted_score, forecast.port_code.map(port_means))
    )
    assert (errors**2).sum() < (baseline_errors**2).sum()


@pytest.mark.parametrize("hours", [10, 30, 216])
def test_holdout_day_does_not_leak_into_forecast(spark, awkward_data, hours):
    models = derive_models(spark, awkward_data)
    scores = models.scores(since=models.as_of - timedelta(hours=hours))
    is_holdout = F.col("score_hour") > models.as_of - timedelta(1)
    masked_scores = scores.withColumns(
        {
            name: F.when(is_holdout, 0).otherwise(F.col(name))
            for name in ("congestion_score", "berth_utilisation_pct")
        }
    )
    forecasts = (
        learning.backtest_last_day(df, models.as_of).drop("actual_score")
        for df in (scores, masked_scores)
    )
    assert_tables_equal(*forecasts)


def test_clusters_are_compact_and_assign_ports_to_nearest_centroid(spark, folder):
    traffic = run_reference_query(folder, "traffic_by_local_hour").to_pandas()
    arrivals = traffic.pivot(index="port_code", columns="event_hour", values="arrivals")
    arrivals = arrivals[arrivals.sum(axis=1) >= 20]
    profiles = arrivals.div(arrivals.sum(axis=1), axis=0)
    assignments = (
        learnt.port_rhythm_clusters(spark, folder)
        .toPandas()
        .set_index("port_code")
        .sort_index()
    )
    assert assignments.arrivals.to_dict() == arrivals.sum(axis=1).to_dict()

    centroids = profiles.groupby(assignments.cluster).mean()
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[assignments.cluster].values, axis=1
    )
    assert assignments.distance.tolist() == pytest.approx(assigned_distances)
    min_distances = np.linalg.norm(
        profiles.values[:, None] - centroids.values[None], axis=2
    ).min(axis=1)
    assert (assignments.distance <= min_distances + 1e-12).mean() >= 0.95
    if len(assignments) >= 100:
        assert set(assignments.cluster) == {0, 1, 2, 3}
        assert (assignments.distance**2).sum() <= 0.8 * (
            (profiles - profiles.mean()) ** 2
        ).values.sum()


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    events = spark.range(90).selectExpr(
        "'ARRIVAL' event_type", "string(id % 3) port_code", "id % 3 div 2 event_hour"
    )
    assignments = learning.cluster_ports_by_arrival_profile(
        events, make_ports_df(spark, *map(port, "012"))
    )
    assert len(set(values(assignments, "cluster"))) == 2
    assert values(assignments, "distance") == [0, 0, 0]
