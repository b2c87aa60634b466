"""Queries for each category of profile metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.functions.columns import get_columns_by_type_class
from tallyframe.functions.event_time import event_time
from tallyframe.functions.periods import time_bucket
from tallyframe.operators.histograms import compute_histograms
from tallyframe.operators.json_lines import profile_json_types
from tallyframe.operators.profiling import profile
from tallyframe.operators.selection import exact_quantiles
from tallyframe.operators.state import TYPE_COUNTS
from tallyframe.operators.summary import frequent_item_table, quantile_table, summarize
from tallyframe.operators.windows import cumulative_distinct
from tallyframe.queries.reporting import MODEL_KEY, full_report, load
from tallyframe.queries.sql_parts import TABLE_COLUMNS, timed_cells_sql, union_sql

# Request log columns grouped by type class, used by the SQL queries that verify the counts.
_REQUEST_CLASSES = {
    "integral": ("inference_id", "sent_ns", "account_id", "age", "retries"),
    "fractional": (
        "amount",
        "income",
        "debt_ratio",
        "balance",
        "clock_hz",
        "latency_ms",
        "score",
    ),
    "boolean": ("is_returning",),
    "string": ("org_id", "dataset_id", "client_time", "market", "channel", "device"),
    "object": ("event_time", "received_at", "signup_date", "embedding", "context"),
}


def _request_profiles(
    spark: SparkSession, folder: str, freq: str, **options
) -> DataFrame:
    return profile(
        load(spark, folder, "model_inferences"), "event_time", freq, **options
    )


def _post_value_profiles(spark: SparkSession, folder: str, freq: str) -> DataFrame:
    posts = load(spark, folder, "forum_posts")
    return profile(posts, "posted_at", freq, columns=posts.drop("posted_at").columns)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows, nulls, NaNs, infinities and true values for each request column per day."""
    count_columns = ("n", "null_count", "nan_count", "inf_count", "true_count")
    return _request_profiles(spark, folder, "D").select(
        "period", "column_name", *count_columns
    )


def _value_counts_sql(name: str) -> str:
    numeric_expr = (
        f"{name}::DOUBLE" if name in _REQUEST_CLASSES["fractional"] else "0e0"
    )
    boolean_expr = name if name in _REQUEST_CLASSES["boolean"] else "false"
    return f"""
SELECT event_time::DATE::TIMESTAMP AS period, '{name}' AS column_name, count(*) AS n,
       count(*) - count({name}) AS null_count, count(*) FILTER (WHERE isnan({numeric_expr})) AS nan_count,
       count(*) FILTER (WHERE isinf({numeric_expr})) AS inf_count,
       count(*) FILTER (WHERE {boolean_expr}) AS true_count
FROM model_inferences WHERE event_time IS NOT NULL GROUP BY ALL"""


VALUE_COUNTS_SQL = union_sql(
    *map(_value_counts_sql, " ".join(TABLE_COLUMNS["model_inferences"]).split())
)


def type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count each request column's values per month by declared type class."""
    profiles = _request_profiles(spark, folder, "M")
    return profiles.select("period", "column_name", "null_count", *TYPE_COUNTS)


_CLASS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE NOT is_null AND column_name IN {list(columns)}) AS n_{type_class}"
    for type_class, columns in _REQUEST_CLASSES.items()
)
TYPE_COUNTS_SQL = f"""
SELECT period, column_name, count(*) FILTER (WHERE is_null) AS null_count, {_CLASS_COUNTS_SQL}
FROM {timed_cells_sql("model_inferences", "event_time", "M")} GROUP BY ALL"""


def json_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the value types of each JSON key in the export lines per day."""
    return profile_json_types(
        load(spark, folder, "export_lines"), "raw_line", "landed_at"
    )


JSON_OBJECTS_SQL = """(
    SELECT *, CASE WHEN NOT json_valid(raw_line) THEN NULL
                   WHEN json_type(raw_line) = 'OBJECT'
                    AND len(json_keys(raw_line)) = len(list_distinct(json_keys(raw_line)))
                   THEN raw_line END AS doc
    FROM export_lines
)"""
JSON_ENTRIES_SQL = f"""(
    SELECT *, CASE json_type(doc, '$."' || column_name || '"')
                  WHEN 'NULL' THEN 'null' WHEN 'BIGINT' THEN 'integral'
                  WHEN 'UBIGINT' THEN 'integral' WHEN 'DOUBLE' THEN 'fractional'
                  WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
                  ELSE 'object' END AS type_class
    FROM (
        SELECT landed_at, doc, count(doc) OVER (PARTITION BY landed_at::DATE) AS day_lines,
               unnest(json_keys(doc)) AS column_name
        FROM {JSON_OBJECTS_SQL}
    )
)"""
_JSON_CLASS_COUNTS_SQL = ", ".join(
    f"count(*) FILTER (WHERE type_class = '{type_class}') AS n_{type_class}"
    for type_class in _REQUEST_CLASSES
)
JSON_TYPE_COUNTS_SQL = f"""
SELECT landed_at::DATE::TIMESTAMP AS period, column_name, max(day_lines) AS n,
       max(day_lines) - count(*) FILTER (WHERE type_class <> 'null') AS null_count,
       {_JSON_CLASS_COUNTS_SQL}
FROM {JSON_ENTRIES_SQL} GROUP BY ALL"""


def feature_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the weekly min, max, mean and stddev of finite feature values for each model."""
    columns = (
        "age retries amount income debt_ratio balance clock_hz latency_ms score".split()
    )
    profiles = _request_profiles(spark, folder, "W", columns=columns, by=MODEL_KEY)
    statistics = ("n_finite", "min_value", "max_value", "mean", "stddev")
    return summarize(profiles).select(*MODEL_KEY, "period", "column_name", *statistics)


_FEATURE_CELLS_SQL = timed_cells_sql(
    "model_inferences",
    "event_time",
    "W",
    "age retries amount income debt_ratio balance clock_hz latency_ms score",
    org_id="org_id",
    dataset_id="dataset_id",
)
FEATURE_MOMENTS_SQL = f"""
SELECT org_id, dataset_id, period, column_name, count(x) AS n_finite, min(x) AS min_value,
       max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev
FROM {_FEATURE_CELLS_SQL} GROUP BY ALL"""


def feature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute nine approximate quantiles for each numeric feature per month."""
    columns = [
        "age",
        "amount",
        "income",
        "debt_ratio",
        "balance",
        "latency_ms",
        "score",
    ]
    quantiles = quantile_table(_request_profiles(spark, folder, "M", columns=columns))
    return quantiles.select(
        "period", "column_name", "rank_percent", "n_finite", "quantile_est"
    )


def feature_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly histograms of four features, using the same bin edges for every month."""
    profiles = _request_profiles(
        spark, folder, "M", columns=["age", "debt_ratio", "balance", "score"]
    )
    bin_columns = ("bin_number", "low_edge", "high_edge", "n_finite", "count_est")
    return compute_histograms(profiles).select("period", "column_name", *bin_columns)


def integer_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each integer column's daily min and max, exact even beyond double precision."""
    requests = load(spark, folder, "model_inferences")
    profiles = profile(
        requests,
        "event_time",
        "D",
        columns=get_columns_by_type_class(requests, "integral"),
    )
    return summarize(profiles).select(
        "period", "column_name", "n_values", "int_min", "int_max"
    )


INTEGER_RANGES_SQL = union_sql(
    *(
        f"""SELECT event_time::DATE::TIMESTAMP AS period, '{name}' AS column_name,
                   count({name}) AS n_values, min({name})::BIGINT AS int_min,
                   max({name})::BIGINT AS int_max
            FROM model_inferences WHERE event_time IS NOT NULL GROUP BY ALL"""
        for name in _REQUEST_CLASSES["integral"]
    )
)


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate distinct count of each post column per month."""
    monthly_summary = summarize(_post_value_profiles(spark, folder, "M"))
    return monthly_summary.select("period", "column_name", "n_values", "distinct_est")


def distinct_counts_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Count distinct authors, URLs and parents: monthly, rolling three-month and cumulative."""
    posts = load(spark, folder, "forum_posts")
    windowed_counts = cumulative_distinct(
        profile(posts, "posted_at", "M", columns=["author", "url", "parent"])
    )
    count_columns = (
        "values_to_date",
        "distinct_month",
        "distinct_recent",
        "distinct_to_date",
    )
    report = windowed_counts.select("period", "column_name", *count_columns)
    return report.withColumnRenamed("distinct_recent", "distinct_three_months")


def frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most frequent values of each post column per year, with approximate counts."""
    frequent_items = frequent_item_table(_post_value_profiles(spark, folder, "Y"))
    return frequent_items.select(
        "period", "column_name", "item", "n_values", "count_est"
    )


def wide_table_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full monthly profiles of a feature table with over a hundred columns."""
    profiles = profile(load(spark, folder, "feature_snapshots"), "taken_at", "M")
    return full_report(profiles, "period", "column_name")


def exact_ledger_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact yearly quantiles of ledger transaction sizes and amounts for audits."""
    ledger = load(spark, folder, "ledger_transactions")
    year_bucket = time_bucket(event_time(ledger, "block_timestamp"), "Y")
    columns = ["size_bytes", "input_value", "output_value", "fee"]
    return exact_quantiles(ledger, {"period": year_bucket}, columns)


_LEDGER_CELLS_SQL = timed_cells_sql(
    "ledger_transactions",
    "block_timestamp",
    "Y",
    "size_bytes input_value output_value fee",
)
EXACT_LEDGER_QUANTILES_SQL = f"""
SELECT period, column_name, rank_percent, n_values,
       sorted[(rank_percent * n_values + 99) // 100] AS quantile_value
FROM (
    SELECT period, column_name, count(x) AS n_values, list(x ORDER BY x NULLS LAST) AS sorted,
           unnest([1, 5, 10, 25, 50, 75, 90, 95, 99]) AS rank_percent
    FROM {_LEDGER_CELLS_SQL} GROUP BY period, column_name
)"""
