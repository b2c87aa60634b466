"""Data drift reports and models of baseline behavior."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_time import utc_literal
from tallyframe.monitoring.anomalies import detect_anomalous_periods
from tallyframe.monitoring.baselines import clipped_moments
from tallyframe.monitoring.change_points import split_at_change_points
from tallyframe.monitoring.classifier import detect_drift
from tallyframe.monitoring.clustering import cluster_segments, segment_shares
from tallyframe.monitoring.contrast import segment_contrasts
from tallyframe.monitoring.drift import category_drift, distribution_drift
from tallyframe.monitoring.forecast import forecast_volumes
from tallyframe.operators.event_times import drop_null_time
from tallyframe.operators.partials import (
    UPLOAD_COLUMNS,
    filter_daily_partials,
    filter_latest_attempts,
)
from tallyframe.operators.profiling import profile
from tallyframe.queries.reporting import MODEL_KEY, load, segment
from tallyframe.queries.sql_parts import period_sql, timed_cells_sql

# A Monday, so that the baseline is made of whole weeks.
BASELINE_END_DATE = date(2022, 9, 5)


def weekly_numeric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift in each model's numeric features against its baseline weeks."""
    requests = load(spark, folder, "model_inferences")
    columns = ["age", "amount", "income", "debt_ratio", "latency_ms", "score"]
    weekly_profiles = profile(
        requests, "event_time", "W", columns=columns, by=MODEL_KEY
    )
    drift = distribution_drift(weekly_profiles, BASELINE_END_DATE)
    return drift.select(
        *MODEL_KEY, "period", "column_name", "n_finite", "baseline_n", "ks_est"
    )


def weekly_category_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure weekly drift in each model's categorical features against its baseline weeks."""
    requests = load(spark, folder, "model_inferences")
    columns = ["market", "channel", "device"]
    return category_drift(
        requests, "event_time", "W", columns, BASELINE_END_DATE, by=MODEL_KEY
    )


WEEKLY_CATEGORY_DRIFT_SQL = f"""
WITH cells AS (
    SELECT org_id, dataset_id,
           CASE WHEN event_time >= '{BASELINE_END_DATE}'
                THEN {period_sql("event_time", "W")} END AS period,
           unnest(['market', 'channel', 'device']) AS column_name,
           unnest([market, channel, device]) AS value
    FROM model_inferences WHERE event_time IS NOT NULL
),
weeks AS (SELECT DISTINCT org_id, dataset_id, period FROM cells WHERE period IS NOT NULL),
counts AS (
    SELECT org_id, dataset_id, period, column_name, value,
           count(value) FILTER (WHERE in_week) AS a, count(value) FILTER (WHERE NOT in_week) AS b
    FROM (
        SELECT *, true AS in_week FROM cells WHERE period IS NOT NULL
        UNION ALL BY NAME
        SELECT *, false AS in_week
        FROM (SELECT * EXCLUDE (period) FROM cells WHERE period IS NULL)
        JOIN weeks USING (org_id, dataset_id)
    )
    GROUP BY ALL
)
SELECT org_id, dataset_id, period, column_name, sum(a)::BIGINT AS n_values,
       count(*) FILTER (WHERE a > 0 AND b = 0) AS new_values,
       sum(if(b = 0, a, 0))::BIGINT AS new_rows,
       sqrt(sum((sqrt(p) - sqrt(q)) ^ 2) / 2) AS hellinger
FROM (
    SELECT *, a / nullif(sum(a) OVER week, 0) AS p, b / nullif(sum(b) OVER week, 0) AS q
    FROM counts WINDOW week AS (PARTITION BY org_id, dataset_id, period, column_name)
)
GROUP BY ALL"""


def channel_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each channel's monthly null rates and means with those of all other channels."""
    requests = load(spark, folder, "model_inferences")
    columns = ["amount", "income", "debt_ratio", "score"]
    monthly_profiles = profile(
        requests, "event_time", "M", segments="channel", columns=columns
    )
    metrics = ("n", "null_rate", "rest_null_rate", "mean", "rest_mean", "effect_size")
    return segment_contrasts(monthly_profiles).select(
        "period", segment(0, "channel"), "column_name", *metrics
    )


_CHANNEL_CELLS_SQL = timed_cells_sql(
    "model_inferences",
    "event_time",
    "M",
    "amount income debt_ratio score",
    channel="channel",
)
CHANNEL_CONTRASTS_SQL = f"""
WITH cells AS {_CHANNEL_CELLS_SQL}
SELECT period, channel, column_name, n, nulls / n AS null_rate,
       sum(nulls) OVER rest / sum(n) OVER rest AS rest_null_rate, total / nullif(k, 0) AS mean,
       sum(total) OVER rest / nullif(sum(k) OVER rest, 0) AS rest_mean,
       (mean - rest_mean) / nullif(spread, 0) AS effect_size
FROM (
    SELECT period, channel, column_name, count(*) AS n, count(*) FILTER (WHERE is_null) AS nulls,
           count(x) AS k, sum(x) AS total
    FROM cells GROUP BY ALL
)
JOIN (SELECT period, column_name, stddev_samp(x) AS spread FROM cells GROUP BY ALL)
    USING (period, column_name)
WINDOW rest AS (PARTITION BY period, column_name
                ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)"""


def outlier_free_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each model's feature moments after up to ten iterations of three-sigma clipping."""
    columns = ["amount", "income", "balance", "latency_ms"]
    return clipped_moments(load(spark, folder, "model_inferences"), MODEL_KEY, columns)


def daily_mean_level_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Split each uploaded column's time series of daily means at its change points."""
    uploads = filter_latest_attempts(load(spark, folder, "partial_profiles")).drop(
        *UPLOAD_COLUMNS
    )
    return split_at_change_points(filter_daily_partials(uploads))


def next_week_volume_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each model's request volume for the seven days after its last observed day."""
    requests = load(spark, folder, "model_inferences")
    daily_profiles = profile(
        requests, "event_time", "D", columns=["event_time"], by=MODEL_KEY
    )
    return forecast_volumes(daily_profiles, MODEL_KEY)


NEXT_WEEK_VOLUMES_SQL = """
WITH centred AS (
    SELECT *, t - avg(t) OVER weekday AS dt, n - avg(n) OVER weekday AS dn
    FROM (
        SELECT org_id, dataset_id, event_time::DATE AS day, day - DATE '2022-01-01' AS t,
               count(*) AS n
        FROM model_inferences WHERE event_time IS NOT NULL GROUP BY org_id, dataset_id, day
    )
    WINDOW weekday AS (PARTITION BY org_id, dataset_id, isodow(day))
),
coming AS (
    SELECT org_id, dataset_id, max(day) + unnest([1, 2, 3, 4, 5, 6, 7]) AS day,
           count(*) AS training_days, coalesce(sum(dt * dn) / nullif(sum(dt * dt), 0), 0) AS slope
    FROM centred GROUP BY org_id, dataset_id
)
SELECT org_id, dataset_id, day::TIMESTAMP AS period, training_days, slope,
       if(fitted < 0, 0, fitted) AS expected_rows
FROM (
    SELECT c.*, avg(n + slope * (c.day - h.day)) AS fitted
    FROM coming AS c LEFT JOIN centred AS h
      ON h.org_id = c.org_id AND h.dataset_id = c.dataset_id AND isodow(h.day) = isodow(c.day)
    GROUP BY ALL
)"""


def unusual_model_days(spark: SparkSession, folder: str) -> DataFrame:
    """Score daily anomalies per model using the pre-October covariance of five feature means."""
    requests = load(spark, folder, "model_inferences")
    columns = ["age", "income", "debt_ratio", "latency_ms", "score"]
    daily_profiles = profile(requests, "event_time", "D", columns=columns, by=MODEL_KEY)
    return detect_anomalous_periods(
        daily_profiles, MODEL_KEY, columns, date(2022, 10, 1)
    )


def recent_snapshot_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each snapshot's probability of being recent, using only numeric and count features.

    Pass the result to ``drift_report`` to get the drift score.
    """
    snapshots = drop_null_time(load(spark, folder, "feature_snapshots"), "taken_at")
    features = [name for name in snapshots.columns if name.startswith(("num_", "cnt_"))]
    is_recent = F.col("taken_at") >= utc_literal("2022-10-10")
    is_holdout = F.col("snapshot_id") % 5 == 0
    scored = detect_drift(snapshots, features, is_recent, is_holdout)
    return scored.select(
        "snapshot_id",
        is_recent.alias("is_recent"),
        is_holdout.alias("is_holdout"),
        "probability",
    )


def author_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster authors into up to eight groups by their rates of comment, dead and unranked posts."""
    features = {
        "comment_share": F.col("kind") == "comment",
        "dead_share": F.col("dead"),
        "ranking_null_share": F.col("ranking").isNull(),
    }
    authors = segment_shares(load(spark, folder, "forum_posts"), "author", features)
    return cluster_segments(authors, list(features), clusters=8)
