"""Spark ML models for stay duration, delay risk, congestion scores and hourly arrival profiles.

Training aggregates gradients or moments per partition, so busy ports need no skew handling, and only
a fixed number of coefficients leaves the executors.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaywatch.functions import clock
from quaywatch.functions.levels import score_to_level
from quaywatch.operators.scores import FILL_POINTS
from quaywatch.operators.visits import filter_valid_stays
from quaywatch.sources.scratch import cached, materialize

# Size of the hashed feature space. With hashing, an unseen port or shipping line simply has no effect.
HASHED_FEATURES = 2**16

# Relative convergence tolerance for the loss and gradient. The iteration limit is only a safeguard.
TOLERANCE = 1e-4
MAX_PASSES = 2000

# Regularisation strength: shrink each category's effect toward zero as if it had this many extra average visits.
PRIOR_VISITS = 5

# Clip ln(actual / expected duration) to +/- this limit. Ratios above e or below 1/e are mostly mispaired events.
LOG_RATIO_LIMIT = 1.0

# Half-life of the exponentially decaying sample weights used to train the forecast.
HALF_LIFE_DAYS = 3.5

_HOURS_OF_DAY = range(24)
_PREDICTORS = (
    "usual_traffic",
    "rhythm",
    "smooth_rhythm",
    "weeks_fill",
    "days_fill",
    "fading_fill",
)


def split_visits(visits: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Return a training set of valid visits that ended by `cutoff` and a test set of all that began after it."""
    return filter_valid_stays(visits).filter(
        F.col("departed_at") <= cutoff
    ), visits.filter(F.col("arrived_at") > cutoff)


def _with_arrival_features(visits: DataFrame) -> DataFrame:
    """Add a `features` vector using only information available at arrival time."""
    derived_columns = {
        "_port_cargo": F.expr("concat(cargo_type, ' ', port_code)"),
        "_peak": clock.is_peak_hour(clock.local_hour_of_day("arrived_at")),
        "_weekend": F.weekday(clock.local_date("arrived_at")) >= 5,
        "_log_plan": F.expr("ln(expected_duration_hrs / 24)"),
    }
    input_columns = ["port_code", "shipping_line", "cargo_type", *derived_columns]
    hasher = FeatureHasher(
        inputCols=input_columns, outputCol="features", numFeatures=HASHED_FEATURES
    )
    return hasher.transform(visits.withColumns(derived_columns)).drop(*derived_columns)


def _fit(
    estimator: LinearRegression | LogisticRegression,
    examples: DataFrame,
    tolerance: float,
) -> Model:
    model = (
        estimator.setStandardization(False)
        .setTol(tolerance)
        .setMaxIter(MAX_PASSES)
        .fit(examples)
    )
    if model.summary.totalIterations >= MAX_PASSES:
        warnings.warn(
            f"the fit did not reach a tolerance of {tolerance} in {MAX_PASSES} passes",
            stacklevel=3,
        )
    return model


def predict_stays(
    training: DataFrame, arrivals: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add `predicted_hrs` to the arrivals: the expected duration times a factor learnt from `training`.

    Port, shipping line and cargo type have multiplicative effects, so this fits a ridge regression on
    ln(actual / expected duration). Falls back to the expected duration if `training` is empty.
    """

    def clip_sql(value: str) -> str:
        return f"greatest(least({value}, {LOG_RATIO_LIMIT}), -{LOG_RATIO_LIMIT})"

    label_sql = f"{clip_sql('ln(double(actual_duration_hrs) / expected_duration_hrs)')} AS label"
    with cached(
        _with_arrival_features(training).selectExpr("features", label_sql)
    ) as examples:
        if example_count := examples.count():
            # Spark scales the penalty by the label's standard deviation, which is about 1/3 here.
            ridge = LinearRegression(
                regParam=PRIOR_VISITS / example_count / 3, solver="l-bfgs"
            )
            predictions = _fit(ridge, examples, tolerance).transform(
                _with_arrival_features(arrivals)
            )
        else:
            predictions = arrivals.withColumn("prediction", F.lit(0.0))
    predicted_hrs_sql = (
        f"expected_duration_hrs * exp({clip_sql('prediction')}) AS predicted_hrs"
    )
    return predictions.selectExpr(*arrivals.columns, predicted_hrs_sql)


def predict_delay_risk(
    training: DataFrame, arrivals: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add `delay_probability` to the arrivals using logistic regression, or 0.5 if `training` is empty."""
    with cached(
        _with_arrival_features(training).selectExpr(
            "features", "double(is_delayed) AS label"
        )
    ) as examples:
        example_count = examples.count()
        if not example_count:
            return arrivals.withColumn("delay_probability", F.lit(0.5))
        # A visit with p = 0.5 contributes 1/4 to the second derivative of the loss.
        logistic = LogisticRegression(
            family="binomial", regParam=PRIOR_VISITS / example_count / 4
        )
        predictions = _fit(logistic, examples, tolerance).transform(
            _with_arrival_features(arrivals)
        )
    return predictions.select(
        *arrivals.columns, vector_to_array("probability")[1].alias("delay_probability")
    )


def _vector(values: Sequence[str]) -> Column:
    return array_to_vector(F.expr(f"array({', '.join(values)})"))


def _with_predictors(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Return each score with its `day` offset (0 for the last day) and `_PREDICTORS` from earlier days only."""

    def over_prior_days(
        aggregate: str, days: str = "UNBOUNDED", keys: str = "port_code"
    ) -> str:
        return f"{aggregate} OVER (PARTITION BY {keys} ORDER BY day RANGE BETWEEN {days} PRECEDING AND 1 PRECEDING)"

    same_hour_avg_sql = over_prior_days(
        "avg(actual_score)", keys="port_code, horizon_hours"
    )
    smoothing_window = "PARTITION BY port_code, day ORDER BY horizon_hours ROWS BETWEEN 2 PRECEDING AND 2 FOLLOWING"
    return (
        scores.withColumn(
            "age", clock.floor_hour(as_of) - clock.epoch_hour("score_hour")
        )
        .selectExpr(
            "port_code",
            "score_hour",
            "-(age div 24) AS day",
            "int(24 - age % 24) AS horizon_hours",
            "double(congestion_score) AS actual_score",
            f"{FILL_POINTS} * least(double(berth_utilisation_pct) / 100, 1) AS fill",
        )
        .selectExpr(
            "*",
            f"{over_prior_days('avg(actual_score - fill)')} AS usual_traffic",
            f"{same_hour_avg_sql} - {over_prior_days('avg(actual_score)')} AS rhythm",
            f"{over_prior_days('avg(fill)', days='7')} AS weeks_fill",
            f"{over_prior_days('avg(fill)', days='1')} AS days_fill",
            f"{over_prior_days('max_by(fill, score_hour)')} AS last_fill",
        )
        .selectExpr(
            "*",
            f"avg(rhythm) OVER ({smoothing_window}) AS smooth_rhythm",
            "(last_fill - weeks_fill) * exp(-horizon_hours / 12) AS fading_fill",
        )
    )


def backtest_last_day(scores: DataFrame, as_of: datetime) -> DataFrame:
    """Forecast each port's 24 hourly scores up to `as_of` from its history and return them with the actuals.

    Scores are bucketed into 24-hour periods ending with the hour of `as_of`. Berth utilisation carries
    over between days, while the rest of the score follows the port's daily seasonality. A single linear
    model, trained on all ports and all earlier days, learns how to weight the two components.
    """
    dataset = materialize(_with_predictors(scores, as_of))
    dataset = dataset.withColumn(
        "features", _vector([f"coalesce({name}, 0)" for name in _PREDICTORS])
    )
    examples = dataset.filter("day < 0 AND usual_traffic IS NOT NULL")
    last_day = dataset.filter("day = 0")
    if examples.selectExpr("min(actual_score) < max(actual_score)").first()[0]:
        regression = LinearRegression(
            labelCol="actual_score", weightCol="weight", solver="normal", regParam=0.01
        )
        weighted_examples = examples.withColumn(
            "weight", F.expr(f"pow(2, day / {HALF_LIFE_DAYS})")
        )
        predictions = regression.fit(weighted_examples).transform(last_day)
    else:
        predictions = last_day.withColumn(
            "prediction", F.expr("coalesce(usual_traffic + weeks_fill, 0)")
        )
    return (
        predictions.withColumn(
            "predicted_score", F.expr("greatest(least(prediction, 100), 0)")
        )
        .select(
            "port_code",
            "score_hour",
            "horizon_hours",
            "actual_score",
            "predicted_score",
        )
        .withColumn("predicted_level", score_to_level("predicted_score"))
    )


def cluster_ports_by_arrival_profile(
    events: DataFrame, ports: DataFrame, num_clusters: int = 4, min_arrivals: int = 20
) -> DataFrame:
    """Cluster ports with k-means on their share of arrivals in each local hour of the day.

    `distance` is the Euclidean distance from a port's profile to its cluster centroid. Ports with fewer
    than `min_arrivals` arrivals have too little data for a meaningful profile and are excluded.
    """
    share_columns = [f"share_{hour}" for hour in _HOURS_OF_DAY]
    profiles = materialize(
        events.filter("event_type = 'ARRIVAL'")
        .groupBy("port_code")
        .agg(
            F.expr("count(*) AS arrivals"),
            *(
                F.expr(f"count_if(event_hour = {hour}) / count(*) AS share_{hour}")
                for hour in _HOURS_OF_DAY
            ),
        )
        .filter(f"arrivals >= {min_arrivals}")
        .join(ports, "port_code", "left_semi")
    ).withColumn("features", _vector(share_columns))

    if profiles.isEmpty():
        clustered = profiles.withColumn("cluster", F.lit(0))
    else:
        # The default solver fails when there are fewer distinct profiles than clusters.
        model = KMeans(
            k=num_clusters,
            seed=0,
            maxIter=100,
            tol=1e-6,
            solver="row",
            predictionCol="cluster",
        ).fit(profiles)
        clustered = model.transform(profiles)
    centroids = clustered.groupBy("cluster").agg(
        *(F.expr(f"avg({name}) AS mean_{name}") for name in share_columns)
    )
    distance_sql = f"sqrt({' + '.join(f'pow({name} - mean_{name}, 2)' for name in share_columns)}) AS distance"
    # There is only one centroid per cluster, so broadcasting them is safe.
    return clustered.join(F.broadcast(centroids), "cluster").selectExpr(
        "port_code", "arrivals", "cluster", distance_sql
    )
