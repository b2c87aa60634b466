"""Multivariate drift detection with a classifier that separates recent rows from baseline rows.

If the classifier can separate held-out rows, the data has drifted. The model is a scorecard: each
feature is binned by quantile, with an extra bin for missing values; each bin is encoded as its log
odds ratio (weight of evidence, WoE); and a logistic regression is fitted on the drifted features.
Binning makes the model robust to outliers and sensitive to changes in spread and null rate as well
as location. Model size is features times bins, regardless of row count.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.functions import sketches
from tallyframe.functions.columns import (
    double_array_sql,
    is_finite,
    quoted,
    require_columns,
)

log = logging.getLogger(__name__)

_BINS = 16
# A feature has drifted if its chi-squared statistic is at least this many standard deviations
# above its expected value under the null hypothesis.
_MIN_SIGNIFICANCE = 3.0
_AUC_STEPS = 10_000


@dataclass(frozen=True)
class DriftModel:
    """A row's ``probability`` of being recent, and ``drifted`` features, most significant first."""

    probability: Column
    drifted: list[str]


def fit_drift_model(
    train_df: DataFrame, features: Sequence[str], is_recent: Column
) -> DriftModel:
    """Fit a model that predicts ``is_recent`` from numeric ``features``.

    Null, NaN and infinity are treated as missing values.
    """
    require_columns(train_df, features)
    feature_exprs = [f"double({quoted(name)})" for name in features]
    unpivoted_df = train_df.select(
        is_recent.cast("int").alias("label"),
        F.expr(f"array({', '.join(feature_exprs)}) AS numbers"),
    ).select("label", F.posexplode("numbers").alias("feature", "number"))
    edges = _compute_bin_edges(unpivoted_df, len(features))
    counts = _compute_bin_counts(unpivoted_df, edges)
    baseline_count, recent_count = counts[0].sum(axis=0)
    if not baseline_count or not recent_count:
        return DriftModel(
            F.lit(1.0 if recent_count else 0.0 if baseline_count else 0.5), []
        )

    significance = np.array([_significance(bin_counts) for bin_counts in counts])
    ranked_indices = np.argsort(-significance, kind="stable").tolist()
    drifted_indices = [
        i for i in ranked_indices if significance[i] >= _MIN_SIGNIFICANCE
    ]
    woe_cols = [
        F.expr(
            _bin_lookup_sql(
                feature_exprs[i],
                _to_sql_literals(edges[i]),
                _to_sql_literals(_log_odds(counts[i])),
            )
        )
        for i in drifted_indices or ranked_indices[:1]
    ]
    feature_vector = array_to_vector(F.array(*woe_cols))
    encoded_df = train_df.select(
        is_recent.cast("double").alias("label"), feature_vector.alias("features")
    )
    model = LogisticRegression(regParam=0.01, tol=1e-4, maxIter=30).fit(encoded_df)
    logit = sum(
        weight * woe for weight, woe in zip(model.coefficients.tolist(), woe_cols)
    )
    return DriftModel(
        1 / (1 + F.exp(-(logit + model.intercept))),
        [features[i] for i in drifted_indices],
    )


def area_under_curve(df: DataFrame, label: Column, probability: Column) -> float | None:
    """Return the area under the ROC curve, or ``None`` if either class is missing.

    Probabilities are bucketed into 10,000 steps to avoid a sort. Ties get half credit.
    """
    bucket = F.floor(probability * _AUC_STEPS).alias("step")
    counts = np.zeros((_AUC_STEPS + 1, 2))
    for row in df.groupBy(bucket, label.cast("int").alias("label")).count().collect():
        counts[row["step"], row["label"]] = row["count"]
    negatives, positives = counts.T
    pair_count = negatives.sum() * positives.sum()
    return (
        float(positives @ (negatives.cumsum() - negatives / 2) / pair_count)
        if pair_count
        else None
    )


def detect_drift(
    df: DataFrame, features: Sequence[str], is_recent: Column, is_holdout: Column
) -> DataFrame:
    """Add each row's ``probability`` of being recent. See ``drift_report`` for summary metrics."""
    model = fit_drift_model(df.filter(~is_holdout), features, is_recent)
    auc = area_under_curve(df.filter(is_holdout), is_recent, model.probability)
    log.info("drift score %s; drifted features: %s", auc, model.drifted)
    report = {"drift_score": auc, "drifted_features": model.drifted}
    return df.withColumn("probability", model.probability).withMetadata(
        "probability", report
    )


def drift_report(scored_df: DataFrame) -> dict:
    """Return ``drift_score`` and ``drifted_features`` from the output of ``detect_drift``.

    The score is the ROC AUC on the holdout set, which is excluded from training: 0.5 means no
    drift, and 1 means recent rows are perfectly separable. Both values are stored as metadata on
    the ``probability`` column, so they are preserved when it is selected or written to Parquet.
    """
    return scored_df.schema["probability"].metadata


def _compute_bin_edges(unpivoted_df: DataFrame, feature_count: int) -> np.ndarray:
    ranks = [i / _BINS for i in range(1, _BINS)]
    sketch = sketches.quantile_sketch("number")
    edges_df = (
        unpivoted_df.filter(is_finite(F.col("number")))
        .groupBy("feature")
        .agg(F.expr(sketches.quantiles(sketch, ranks)).alias("edges"))
    )
    edges = np.zeros((feature_count, len(ranks)))
    for row in edges_df.collect():
        edges[row.feature] = row.edges
    return edges


def _compute_bin_counts(unpivoted_df: DataFrame, edges: np.ndarray) -> np.ndarray:
    """Count training rows by feature, bin and label."""
    edge_exprs = [f"{double_array_sql(rank_edges)}[feature]" for rank_edges in edges.T]
    bin_index = F.expr(
        _bin_lookup_sql("number", edge_exprs, [str(i) for i in range(_BINS + 1)])
    )
    grouped = unpivoted_df.groupBy("feature", bin_index.alias("bin"), "label")
    counts = np.zeros((len(edges), _BINS + 1, 2))
    for row in grouped.count().collect():
        counts[row["feature"], row["bin"], row["label"]] = row["count"]
    return counts


def _bin_lookup_sql(
    value_sql: str, edges: Sequence[str], bin_values: Sequence[str]
) -> str:
    """Build SQL that maps a value to its entry in ``bin_values`` by binary search on ``edges``.

    The last entry is used for missing values.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return bin_values[low]
        mid = (low + high) // 2
        left_sql = build_search_sql(low, mid)
        right_sql = build_search_sql(mid + 1, high)
        return f"IF({value_sql} <= {edges[mid]}, {left_sql}, {right_sql})"

    return f"IF(abs({value_sql}) < double('inf'), {build_search_sql(0, len(edges))}, {bin_values[-1]})"


def _to_sql_literals(values: np.ndarray) -> list[str]:
    return [f"{value!r}D" for value in values.tolist()]


def _significance(bin_counts: np.ndarray) -> float:
    bin_counts = bin_counts[bin_counts.any(axis=1)]
    dof = len(bin_counts) - 1
    if not dof:
        return -np.inf
    expected = (
        np.outer(bin_counts.sum(axis=1), bin_counts.sum(axis=0)) / bin_counts.sum()
    )
    return (((bin_counts - expected) ** 2 / expected).sum() - dof) / np.sqrt(2 * dof)


def _log_odds(bin_counts: np.ndarray) -> np.ndarray:
    """Compute each bin's log odds ratio, smoothed with pseudocounts at the overall class rates."""
    priors = bin_counts.sum(axis=0) / bin_counts.sum()
    smoothed = (bin_counts + 4 * priors) / priors
    return np.log(smoothed[:, 1] / smoothed[:, 0])
