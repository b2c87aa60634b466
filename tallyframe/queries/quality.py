"""Data quality reports: gaps, schema changes, null rates, rule violations and missing rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_time import utc_literal
from tallyframe.monitoring.completeness import (
    completeness_by_offset,
    missing_days,
    reconcile,
)
from tallyframe.monitoring.null_rates import null_rate_changes
from tallyframe.monitoring.roles import classify_columns
from tallyframe.monitoring.rules import check_rules, get_monitored_columns
from tallyframe.monitoring.schema_changes import detect_schema_changes
from tallyframe.monitoring.suggestions import as_rules, suggest_limits
from tallyframe.operators.partials import get_accepted_partials, filter_daily_partials
from tallyframe.operators.profiling import profile
from tallyframe.queries.reporting import MODEL_KEY, load
from tallyframe.queries.sql_parts import (
    DAILY_PARTIALS_SQL,
    TABLE_COLUMNS,
    profile_sql,
    timed_cells_sql,
    union_sql,
)
from tallyframe.storage import materialize, new_checkpoint_path

_COPIED_INTEGERS = ("id", "parent", "ranking")
_COPIED_COLUMNS = (*_COPIED_INTEGERS, "author", "text", "deleted", "dead")
_COPY_START_DATE = "2022-07-01"


def _load_daily_uploads(spark: SparkSession, folder: str) -> DataFrame:
    return filter_daily_partials(
        get_accepted_partials(load(spark, folder, "partial_profiles"))
    )


def delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find date ranges with no uploads from a daily job and flag gaps that are still open."""
    return missing_days(
        _load_daily_uploads(spark, folder), [*MODEL_KEY, "segment_name"]
    )


DELIVERY_GAPS_SQL = f"""
WITH days AS (
    SELECT DISTINCT org_id, dataset_id, segment_name, period::DATE AS day FROM {DAILY_PARTIALS_SQL}
),
missing AS (
    SELECT org_id, dataset_id, segment_name,
           unnest(generate_series(min(day), (SELECT max(day) FROM days), INTERVAL 1 DAY))::DATE
               AS day
    FROM days GROUP BY org_id, dataset_id, segment_name
    EXCEPT SELECT * FROM days
)
SELECT org_id, dataset_id, segment_name, min(day) AS gap_start, max(day) AS gap_end,
       count(*)::INT AS missing_days, max(day) = (SELECT max(day) FROM days) AS still_open
FROM (
    SELECT *, day - (row_number() OVER feed)::INT AS run
    FROM missing WINDOW feed AS (PARTITION BY org_id, dataset_id, segment_name ORDER BY day)
)
GROUP BY org_id, dataset_id, segment_name, run"""


def dataset_schema_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Detect added columns, removed columns and type changes in each dataset's daily uploads."""
    return detect_schema_changes(_load_daily_uploads(spark, folder), MODEL_KEY)


DATASET_SCHEMA_CHANGES_SQL = f"""
WITH present AS (
    SELECT org_id, dataset_id, period, column_name,
           concat_ws(',', CASE WHEN max(n_fractional) > 0 THEN 'fractional' END,
                          CASE WHEN max(n_integral) > 0 THEN 'integral' END,
                          CASE WHEN max(n_string) > 0 THEN 'string' END) AS types,
           dense_rank() OVER (PARTITION BY org_id, dataset_id ORDER BY period) AS step
    FROM {DAILY_PARTIALS_SQL} GROUP BY org_id, dataset_id, period, column_name
)
SELECT org_id, dataset_id, period, column_name,
       CASE WHEN old_types IS NULL THEN 'added' WHEN new_types IS NULL THEN 'removed'
            WHEN old_types <> new_types AND '' NOT IN (old_types, new_types) THEN 'retyped'
       END AS change_kind,
       old_types, new_types
FROM (SELECT org_id, dataset_id, column_name, step, types AS new_types FROM present)
FULL JOIN (
    SELECT org_id, dataset_id, column_name, step + 1 AS step, types AS old_types FROM present
) USING (org_id, dataset_id, column_name, step)
JOIN (SELECT DISTINCT org_id, dataset_id, step, period FROM present)
    USING (org_id, dataset_id, step)
WHERE step > 1 AND change_kind IS NOT NULL"""


def null_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each uploaded column's daily null rate with its baseline from the prior 14 days."""
    return null_rate_changes(_load_daily_uploads(spark, folder), days=14, threshold=0.1)


NULL_RATE_ALERTS_SQL = f"""
SELECT *, coalesce(abs(null_rate - baseline_rate) > 0.1 + 1e-12, false) AS alert
FROM (
    SELECT * EXCLUDE (nulls), nulls / nullif(greatest(n, 0), 0) AS null_rate,
           sum(nulls) OVER earlier / nullif(greatest(sum(n) OVER earlier, 0), 0) AS baseline_rate
    FROM (
        SELECT org_id, dataset_id, segment_name, segment_value, column_name, period,
               sum(n)::BIGINT AS n, sum(null_count) AS nulls
        FROM {DAILY_PARTIALS_SQL} GROUP BY ALL
    )
    WINDOW earlier AS (PARTITION BY org_id, dataset_id, segment_name, segment_value, column_name
        ORDER BY period RANGE BETWEEN INTERVAL 14 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING)
)"""


def daily_rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each owner-defined rule against every daily profile of its model."""
    requests = load(spark, folder, "model_inferences")
    rules = load(spark, folder, "column_rules")
    columns = get_monitored_columns(requests, rules)
    daily_profiles = profile(requests, "event_time", "D", columns=columns, by=MODEL_KEY)
    return check_rules(daily_profiles, rules, columns).select(
        "rule_id", "period", "observed", "status"
    )


_MODEL_DAYS_SQL = profile_sql(
    "model_inferences",
    "event_time",
    "D",
    TABLE_COLUMNS["model_inferences"][0],
    org_id="org_id",
    dataset_id="dataset_id",
)
RULE_OBSERVATIONS_SQL = f"""(
    WITH daily AS ({_MODEL_DAYS_SQL})
    SELECT rule_id, period, n,
           n IS NOT NULL AND metric IN ('null_fraction', 'min', 'max', 'mean') AS is_known,
           CASE metric WHEN 'null_fraction' THEN null_count / n WHEN 'min' THEN min_value
                       WHEN 'max' THEN max_value WHEN 'mean' THEN mean END AS observed,
           CASE WHEN NOT isnan(low_bound) AND observed < low_bound THEN 'low'
                WHEN observed > high_bound THEN 'high' END AS breach
    FROM column_rules
    JOIN (SELECT DISTINCT org_id, dataset_id, period FROM daily) USING (org_id, dataset_id)
    LEFT JOIN daily USING (org_id, dataset_id, period, column_name)
)"""
DAILY_RULE_CHECKS_SQL = f"""
SELECT rule_id, period, observed,
       CASE WHEN NOT is_known THEN 'unknown' WHEN observed IS NULL THEN 'no_data'
            WHEN breach IS NOT NULL THEN 'fail' ELSE 'pass' END AS status
FROM {RULE_OBSERVATIONS_SQL}"""


_RULE_CANDIDATE_COLUMNS = "age amount income debt_ratio balance latency_ms score"


def suggested_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Suggest thresholds for metrics without a rule and return their backtest results.

    Thresholds are learned from data before October 2022 and evaluated on the remaining data.
    The suggestions are also written to the shared folder using the rules table schema.
    """
    requests = load(spark, folder, "model_inferences")
    rules = load(spark, folder, "column_rules")
    daily_profiles = profile(
        requests,
        "event_time",
        "D",
        columns=_RULE_CANDIDATE_COLUMNS.split(),
        by=MODEL_KEY,
    )
    output_path = new_checkpoint_path(spark, "suggestions")
    backtest_results = materialize(
        suggest_limits(daily_profiles, rules, date(2022, 10, 1)),
        f"{output_path}/trials",
    )
    as_rules(backtest_results, rules).write.parquet(f"{output_path}/column_rules")
    return backtest_results


_WATCHABLE_CELLS_SQL = timed_cells_sql(
    "model_inferences",
    "event_time",
    "D",
    _RULE_CANDIDATE_COLUMNS,
    org_id="org_id",
    dataset_id="dataset_id",
)
SUGGESTED_RULES_SQL = f"""
WITH days AS (
    SELECT org_id, dataset_id, column_name, period, period >= '2022-10-01' AS in_trial,
           unnest(['null_fraction', 'min', 'max', 'mean']) AS metric,
           unnest([avg(is_null::INT), min(x), max(x), avg(x)]) AS v
    FROM {_WATCHABLE_CELLS_SQL} GROUP BY org_id, dataset_id, column_name, period
),
bounds AS (
    SELECT * EXCLUDE (sorted), len(sorted) AS d, sorted[(d + 3) // 4] AS q1,
           sorted[(3 * d + 3) // 4] AS q3, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high,
           if(abs(low) <= 1e-9, 0, low) AS low_bound, if(abs(high) <= 1e-9, 0, high) AS high_bound
    FROM (
        SELECT org_id, dataset_id, column_name, metric, list(v ORDER BY v) AS sorted
        FROM days WHERE v IS NOT NULL AND NOT in_trial GROUP BY ALL HAVING count(*) >= 14
    ) ANTI JOIN column_rules USING (org_id, dataset_id, column_name, metric)
)
SELECT org_id, dataset_id, column_name, metric, d AS training_days, low_bound, high_bound,
       count(v) FILTER (WHERE in_trial) AS checked_days,
       count(*) FILTER (WHERE has_failed) AS failed_days,
       min(period::DATE) FILTER (WHERE has_failed) AS first_failed_day
FROM (
    SELECT *, in_trial AND (low_bound - v > 1e-9 * greatest(1, abs(low_bound))
                            OR v - high_bound > 1e-9 * greatest(1, abs(high_bound))) AS has_failed
    FROM bounds JOIN days USING (org_id, dataset_id, column_name, metric)
)
GROUP BY ALL"""


def comment_copy_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the loaded copy of the comments against its source by day and column."""

    def build_daily_profiles(df: DataFrame, date_column: str) -> DataFrame:
        filtered_df = df.filter(F.col(date_column) >= utc_literal(_COPY_START_DATE))
        daily_profiles = profile(filtered_df, date_column, "D", columns=_COPIED_COLUMNS)
        return daily_profiles.drop("freq", "segment_name", "segment_values")

    source_comments = load(spark, folder, "forum_posts").filter(
        F.col("kind") == "comment"
    )
    return reconcile(
        build_daily_profiles(source_comments, "posted_at"),
        build_daily_profiles(load(spark, folder, "forum_comments"), "time_ts"),
    )


def _reconciliation_side_sql(side: str, relation: str, date_column: str) -> str:
    return union_sql(
        *(
            f"""SELECT {date_column}::DATE::TIMESTAMP AS period, '{name}' AS column_name,
                       count(*) AS {side}_n, count(*) - count({name}) AS {side}_nulls,
                       min({name if name in _COPIED_INTEGERS else "NULL::BIGINT"}) AS {side}_min,
                       max({name if name in _COPIED_INTEGERS else "NULL::BIGINT"}) AS {side}_max
                FROM {relation} WHERE {date_column} >= '{_COPY_START_DATE}' GROUP BY ALL"""
            for name in _COPIED_COLUMNS
        )
    )


COMMENT_COPY_RECONCILIATION_SQL = f"""
SELECT * REPLACE (coalesce(source_n, 0) AS source_n, coalesce(copy_n, 0) AS copy_n,
                  coalesce(source_nulls, 0) AS source_nulls, coalesce(copy_nulls, 0) AS copy_nulls),
       [source_n, source_nulls, source_min, source_max]
           IS NOT DISTINCT FROM [copy_n, copy_nulls, copy_min, copy_max] AS agrees
FROM ({_reconciliation_side_sql("source", "(SELECT * FROM forum_posts WHERE kind = 'comment')", "posted_at")})
FULL JOIN ({_reconciliation_side_sql("copy", "forum_comments", "time_ts")}) USING (period, column_name)"""


def comment_arrival_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the fraction of each day's comments loaded within one to seven days."""
    return completeness_by_offset(
        load(spark, folder, "forum_comments"), "time_ts", "loaded_at"
    )


COMMENT_ARRIVAL_COMPLETENESS_SQL = """
SELECT period, -k AS day_offset, count(*) AS n,
       count(*) FILTER (WHERE loaded_at <= period + to_days(k)) AS seen_rows,
       seen_rows / n AS seen_share
FROM (
    SELECT time_ts::DATE::TIMESTAMP AS period, loaded_at, unnest([1, 2, 3, 4, 5, 6, 7]) AS k
    FROM forum_comments WHERE time_ts IS NOT NULL
)
GROUP BY period, k"""


def feature_column_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Classify feature columns by role to find segment candidates and uninformative columns."""
    features = load(spark, folder, "feature_snapshots").drop("taken_at")
    return classify_columns(features)
