"""Tests that iterative and ML-based named queries match single-node reference implementations."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd

from tallyframe.monitoring.classifier import detect_drift, drift_report, fit_drift_model
from tallyframe.queries import drift, partials
from tallyframe.queries.sql_parts import DAILY_PARTIALS_SQL
from tests.helpers import (
    assert_matches_sql,
    at,
    sigma_clip,
    approx,
    finite_values,
    collect_grouped_values,
    rows_by_key,
    records,
)


def test_clipped_baselines(spark, tables, db):
    keys = ["org_id", "dataset_id"]
    groups, _ = collect_grouped_values(
        db, "model_inferences", keys, "amount, income, balance, latency_ms"
    )
    rows = rows_by_key(
        drift.outlier_free_baselines(spark, tables), *keys, "column_name"
    )
    assert rows.keys() == groups.keys()
    for key, values in groups.items():
        inliers, iterations = sigma_clip(finite_values(values))
        row = rows[key]
        assert (row.n_finite, row.rounds, row.n_kept) == (
            len(finite_values(values)),
            iterations,
            len(inliers),
        )
        if len(inliers) > 1:
            expected = (
                inliers.min(),
                inliers.max(),
                inliers.mean(),
                inliers.std(ddof=1),
            )
            assert (row.min_value, row.max_value, row.mean, row.stddev) == approx(
                expected
            )


def split(days):
    """Split daily means by binary segmentation, evaluating every candidate change point."""

    def cost(segment):
        return np.var([mean for _, mean in segment]) * len(segment)

    candidates = [(cost(days[:i]) + cost(days[i:]), i) for i in range(7, len(days) - 6)]
    if (
        candidates
        and len({mean for _, mean in days}) > 1
        and min(candidates)[0] < 0.6 * cost(days)
    ):
        return split(days[: min(candidates)[1]]) + split(days[min(candidates)[1] :])
    return [days]


def test_mean_level_shifts(spark, tables, db):
    daily = db.sql(f"""
        SELECT {", ".join(partials.SERIES_KEY)}, period::DATE AS day,
               sum(n_finite * mean) / sum(n_finite)
        FROM {DAILY_PARTIALS_SQL} WHERE n_finite > 0 AND isfinite(mean) GROUP BY ALL ORDER BY day
    """)
    histories = defaultdict(list)
    for *series, day, mean in daily.fetchall():
        histories[tuple(series)].append((day, mean))
    expected = {
        (*series, segment[0][0]): (
            segment[-1][0],
            len(segment),
            approx(np.mean([mean for _, mean in segment])),
        )
        for series, days in histories.items()
        for segment in split(days)
    }
    rows = rows_by_key(
        drift.daily_mean_level_shifts(spark, tables), *partials.SERIES_KEY, "first_day"
    )
    assert len(expected) > len(histories)
    assert {
        key: (row.last_day, row.day_count, row.level) for key, row in rows.items()
    } == expected


def test_anomalous_days(spark, tables, db):
    features = ["age", "income", "debt_ratio", "latency_ms", "score"]
    means_sql = ", ".join(
        f"avg({c}::DOUBLE) FILTER (WHERE isfinite({c}::DOUBLE))" for c in features
    )
    daily = db.sql(f"""
        SELECT org_id, dataset_id, event_time::DATE::TIMESTAMP, {means_sql}
        FROM model_inferences WHERE event_time IS NOT NULL GROUP BY ALL
    """)
    models = defaultdict(dict)
    for org, dataset, day, *vector in daily.fetchall():
        if None not in vector:
            models[org, dataset][day] = np.array(vector)
    rows = rows_by_key(
        drift.unusual_model_days(spark, tables), "org_id", "dataset_id", "period"
    )
    assert len(rows) == sum(map(len, models.values()))
    for model, days in models.items():
        training = np.array(
            [vector for day, vector in days.items() if day < at("2022-10-01")]
        )
        for day, vector in days.items():
            row = rows[(*model, day)]
            assert row.is_training == (day < at("2022-10-01"))
            if len(training) < 10:
                assert (row.distance, row.is_unusual) == (None, False)
                continue
            z = (vector - training.mean(axis=0)) / training.std(axis=0, ddof=1)
            distance = np.sqrt(
                z @ np.linalg.inv(0.9 * np.corrcoef(training.T) + 0.1 * np.eye(5)) @ z
            )
            assert (row.distance, row.is_unusual) == (approx(distance), distance > 4.5)


def auc(scores: pd.Series, labels: pd.Series) -> float:
    ranks = scores.where(np.isfinite(scores), -np.inf).rank()
    positives = labels.sum()
    return (ranks[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_drift_classifier_auc_is_at_least_best_single_feature_auc(spark, data_root):
    data_dir = data_root / "sf0.1"
    snapshots = pd.read_parquet(data_dir / "feature_snapshots.parquet").dropna(
        subset="taken_at"
    )
    result = drift.recent_snapshot_probabilities(spark, str(data_dir))
    scored = pd.DataFrame(records(result))
    joined = snapshots.merge(scored, on="snapshot_id", validate="1:1")
    assert len(joined) == len(snapshots) == len(scored)
    assert joined.probability.between(0, 1).all()
    assert (joined.is_recent == (joined.taken_at >= "2022-10-10")).all()
    assert (joined.is_holdout == (joined.snapshot_id % 5 == 0)).all()
    holdout = joined[joined.is_holdout]
    features = holdout.filter(regex="^(num|cnt)_").astype(float)
    best_auc = max(
        auc(sign * features[name], holdout.is_recent)
        for name in features
        for sign in (1, -1)
    )
    assert auc(holdout.probability, holdout.is_recent) >= best_auc
    assert (
        abs(
            drift_report(result)["drift_score"]
            - auc(holdout.probability, holdout.is_recent)
        )
        < 1e-3
    )


def test_model_uses_all_drifted_features_and_report_is_persisted(spark, tmp_path):
    features = [f"x{i}" for i in range(24)]
    shifted = (
        f"randn({seed * 100}) + id % 2 * 0.6 AS {name}"
        for seed, name in enumerate(features)
    )
    df = spark.range(4000).selectExpr("id", *shifted)
    is_recent = df.id % 2 == 1
    is_holdout = df.id % 5 == 0
    model = fit_drift_model(df, features, is_recent)
    perturbations = (f"IF(id = {n}, 2D, -0.2D) AS x{n}" for n in range(24))
    probe_df = spark.range(-1, 24).selectExpr(*perturbations)
    baseline, *perturbed = (
        row[0] for row in probe_df.select(model.probability).collect()
    )
    assert min(perturbed) > baseline
    detect_drift(df, features, is_recent, is_holdout).write.parquet(
        f"{tmp_path}/scored"
    )
    report = drift_report(spark.read.parquet(f"{tmp_path}/scored"))
    assert (
        sorted(report["drifted_features"]) == sorted(features)
        and report["drift_score"] > 0.95
    )


def test_author_clusters_are_compact_and_converged(spark, tables, db):
    report = drift.author_clusters(spark, tables)
    shares_sql = """
        SELECT author, count(*) AS n, count(*) FILTER (WHERE kind = 'comment') / n AS comment_share,
               count(*) FILTER (WHERE dead) / n AS dead_share,
               (n - count(ranking)) / n AS ranking_null_share
        FROM forum_posts WHERE author IS NOT NULL GROUP BY author
    """
    assert_matches_sql(report.drop("cluster_id", "squared_distance"), db, shares_sql)
    authors = pd.DataFrame(records(report))
    points = authors.filter(like="_share")
    centroids = points.groupby(authors.cluster_id).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(authors)), centroids.index.get_indexer(authors.cluster_id)
    ]
    assert authors.cluster_id.between(0, 7).all()
    assert authors.squared_distance.to_numpy() == approx(assigned_distances)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.4 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_upload_encoding_round_trips(spark, tables, db):
    decoded = partials.decoded_uploads(spark, tables)
    key = "org_id, dataset_id, freq, period, segment_name, segment_value"
    expected_sql = f"""
        SELECT state_id, {key}, column_name, uploaded_at, n, null_count, mean, m2,
               len(metadata) AS metadata_entries,
               count(*) OVER (PARTITION BY batch_id, attempt, {key}) AS profile_rows
        FROM partial_profiles
    """
    assert_matches_sql(decoded.drop("payload_bytes"), db, expected_sql)
    assert decoded.where("payload_bytes <= 0").isEmpty()
