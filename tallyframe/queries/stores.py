"""Queries that store profiles and then merge, extend, correct or replace them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.event_time import utc_literal
from tallyframe.operators.merging import merge, rollup
from tallyframe.operators.metadata import add_integration_metadata
from tallyframe.operators.profiling import profile
from tallyframe.plans.corrections import RUN_METADATA_KEY, CorrectedProfiles
from tallyframe.plans.incremental import IncrementalProfiles
from tallyframe.plans.many_tables import publish_tables
from tallyframe.queries.reporting import (
    MODEL_KEY,
    exact_report,
    full_report,
    load,
    segment,
)
from tallyframe.queries.sql_parts import profile_sql, union_sql
from tallyframe.sinks.profile_files import read_profile_files, write_profile_files
from tallyframe.sinks.profile_table import ProfileTable, addressed
from tallyframe.sources.warehouse import FolderWarehouse
from tallyframe.storage import new_checkpoint_path

YEARLY_TABLES = {
    "orders": "o_orderdate",
    "lineitem": "l_shipdate",
    "events": "ts",
    "forum_comments": "time_ts",
    "partial_profiles": "uploaded_at",
}


def merged_forum_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the shared columns of posts and comments separately by month, then merge them."""
    columns = ["id", "parent", "ranking", "author", "dead"]
    posts = profile(
        load(spark, folder, "forum_posts"), "posted_at", "M", columns=columns
    )
    comments = profile(
        load(spark, folder, "forum_comments"), "time_ts", "M", columns=columns
    )
    return exact_report(merge(posts, comments), "period", "column_name")


MERGED_FORUM_PROFILES_SQL = profile_sql(
    """(
        SELECT posted_at, id, parent, ranking, author, dead FROM forum_posts
        UNION ALL SELECT time_ts, id, parent, ranking, author, dead FROM forum_comments
    )""",
    "posted_at",
    "M",
    "id parent ranking",
    "author dead",
)


def weekly_event_rollups(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up daily profiles per event type into unsegmented weekly profiles."""
    daily = profile(load(spark, folder, "events"), "ts", "D", segments="event_type")
    weekly = rollup(daily, periods=("D", "W"), segments=("event_type", None))
    return exact_report(weekly, "period", "column_name")


WEEKS_FROM_SEGMENTED_DAYS_SQL = profile_sql("events", "ts", "W")


def quarters_from_stored_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build full quarterly post profiles using only the stored daily profiles per kind."""
    posts = load(spark, folder, "forum_posts")
    columns = ["author", "url", "score", "ranking", "dead"]
    table = ProfileTable(spark, new_checkpoint_path(spark, "daily-posts"))
    daily = profile(posts, "posted_at", "D", segments="kind", columns=columns)
    table.publish(addressed(daily, "org-0", "posts"), "history")
    quarterly = rollup(
        table.read().drop("metadata"), periods=("D", "Q"), segments=("kind", None)
    )
    return full_report(quarterly, "period", "column_name")


def history_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Build all-time ledger profiles using only monthly profiles stored one per file."""
    ledger = load(spark, folder, "ledger_transactions")
    path = new_checkpoint_path(spark, "ledger-files")
    columns = ["tx_hash", "size_bytes", "lock_time", "fee"]
    monthly = profile(
        ledger, "block_timestamp", "M", segments="is_coinbase", columns=columns
    )
    write_profile_files(addressed(monthly, "org-0", "ledger"), path)
    stored = read_profile_files(spark, path).drop("period", "metadata")
    history = merge(stored.withColumn("file_count", F.lit(1)), summed=["file_count"])
    is_coinbase = F.col("segment_values")[0].cast("boolean").alias("is_coinbase")
    return full_report(history, is_coinbase, "column_name", "file_count")


def weeks_from_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Build weekly comment profiles incrementally from four batches, retrying the second."""
    comments = load(spark, folder, "forum_comments")
    loaded_at = F.col("loaded_at")
    september, october, november = map(
        utc_literal, ["2022-09-01", "2022-10-01", "2022-11-01"]
    )
    batch_filters = {
        "summer": loaded_at < september,
        "september": (loaded_at >= september) & (loaded_at < october),
        "october": (loaded_at >= october) & (loaded_at < november),
        "november": loaded_at >= november,
    }
    store = IncrementalProfiles(
        spark, new_checkpoint_path(spark, "loads"), "time_ts", "W"
    )
    for batch_id in (*batch_filters, "september"):
        store.add(batch_id, comments.filter(batch_filters[batch_id]))
    return full_report(store.read(), "period", "column_name")


def daily_profiles_with_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store and compact daily request profiles, then add late-arriving rows."""
    requests = load(spark, folder, "model_inferences")
    is_early = F.col("received_at") < utc_literal("2022-10-15")
    store = IncrementalProfiles(
        spark,
        new_checkpoint_path(spark, "arrivals"),
        "event_time",
        columns=["score", "channel"],
    )
    store.add("early", requests.filter(is_early))
    store.settle()
    store.add("late", requests.filter(~is_early))
    return exact_report(store.read(), "period", "column_name")


DAYS_WITH_LATE_ROWS_SQL = profile_sql(
    "model_inferences", "event_time", "D", "score", "channel"
)


def order_profile_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return yearly order profile metadata: a custom owner entry and the integration entries."""
    orders = profile(
        load(spark, folder, "orders"), "o_orderdate", "Y", columns=["o_totalprice"]
    )
    with_metadata = add_integration_metadata(orders, {"owner": "sales"})
    return with_metadata.select(
        "period", "n", F.explode("metadata").alias("meta_key", "meta_value")
    )


STAMPED_ORDER_PROFILES_SQL = """
SELECT make_date(year(o_orderdate), 12, 31)::TIMESTAMP AS period, count(*) AS n,
       unnest(['owner', 'integration', 'integration_version']) AS meta_key,
       unnest(['sales', 'spark', '_dev_local']) AS meta_value
FROM orders WHERE o_orderdate IS NOT NULL GROUP BY period"""


def _order_status_profiles(spark: SparkSession, folder: str) -> DataFrame:
    orders = profile(
        load(spark, folder, "orders"), "o_orderdate", "Y", segments="o_orderstatus"
    )
    return addressed(orders, "org-0", "orders")


def order_profiles_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write yearly order profiles per status, one per file, and read them back."""
    path = new_checkpoint_path(spark, "order-files")
    write_profile_files(_order_status_profiles(spark, folder), path)
    return exact_report(
        read_profile_files(spark, path), "period", segment(0, "status"), "column_name"
    )


def order_profiles_from_table(spark: SparkSession, folder: str) -> DataFrame:
    """Publish yearly order profiles per status to a dataset and read them back."""
    table = ProfileTable(spark, new_checkpoint_path(spark, "order-profiles"))
    table.publish(_order_status_profiles(spark, folder), "history")
    published = table.read(org_id="org-0", dataset_id="orders")
    return exact_report(published, "period", segment(0, "status"), "column_name")


ORDER_STATUS_PROFILES_SQL = profile_sql(
    "orders", "o_orderdate", "Y", status="o_orderstatus"
)


def yearly_table_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Publish profiles of five tables with different schemas in one run, one dataset per table."""
    table = ProfileTable(spark, new_checkpoint_path(spark, "tables"))
    publish_tables(FolderWarehouse(spark, folder), YEARLY_TABLES, "Y", table, "org-0")
    table_name = F.col("dataset_id").alias("table_name")
    return exact_report(table.read(org_id="org-0"), table_name, "period", "column_name")


YEARLY_TABLE_PROFILES_SQL = union_sql(
    *(
        profile_sql(name, time_column, "Y", table_name=f"'{name}'")
        for name, time_column in YEARLY_TABLES.items()
    )
)


def republished_weekly_model_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly profiles for all models after a second run upserts only the recent weeks."""
    requests = load(spark, folder, "model_inferences")
    table = ProfileTable(spark, new_checkpoint_path(spark, "models"))

    def profile_weekly(df: DataFrame, run_id: str) -> DataFrame:
        profiles = profile(
            df, "event_time", "W", columns=["amount", "income", "score"], by=MODEL_KEY
        )
        return add_integration_metadata(profiles, {RUN_METADATA_KEY: run_id})

    table.publish(
        profile_weekly(
            requests.filter(F.col("received_at") < utc_literal("2022-10-12")), "1"
        ),
        "1",
    )
    table.publish(
        profile_weekly(requests, "2").filter(
            F.col("period") >= utc_literal("2022-10-16")
        ),
        "2",
    )
    run_number = F.col("metadata")[RUN_METADATA_KEY].cast("int").alias("run_number")
    return exact_report(table.read(), *MODEL_KEY, "period", "column_name", run_number)


def _weekly_model_profiles_sql(condition: str, run_id: str) -> str:
    return profile_sql(
        f"(SELECT * FROM model_inferences WHERE {condition})",
        "event_time",
        "W",
        "amount income score",
        org_id="org_id",
        dataset_id="dataset_id",
        run_number=run_id,
    )


_BOTH_RUNS_SQL = union_sql(
    _weekly_model_profiles_sql("received_at < '2022-10-12'", "1"),
    _weekly_model_profiles_sql("event_time >= '2022-10-10'", "2"),
)
REPUBLISHED_MODEL_WEEKS_SQL = f"""
SELECT * FROM ({_BOTH_RUNS_SQL})
QUALIFY run_number = max(run_number) OVER (PARTITION BY org_id, dataset_id, period)"""


def corrected_daily_comment_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily profiles of the latest comment versions after later loads correct some days."""
    comments = load(spark, folder, "forum_comments")
    is_new = F.col("loaded_at") >= utc_literal("2022-10-15")
    store = CorrectedProfiles(
        ProfileTable(spark, new_checkpoint_path(spark, "comment-days")),
        new_checkpoint_path(spark, "comment-versions"),
        "org-0",
        "comments",
        id_column="id",
        version_order=["loaded_at", "time_ts", "ranking", "dead"],
        date_column="time_ts",
        columns=["ranking", "dead"],
    )
    store.take_in(comments.filter(~is_new), "first")
    store.take_in(comments.filter(is_new), "second")
    is_ranking = F.col("column_name") == "ranking"
    return (
        store.table.read()
        .groupBy("period")
        .agg(
            F.max("n").alias("n"),
            F.sum("true_count").alias("dead_count"),
            F.max(F.when(is_ranking, F.col("null_count"))).alias("ranking_nulls"),
            F.max("int_max").alias("ranking_max"),
            F.max("mean").alias("ranking_mean"),
            F.bool_or(F.col("metadata")[RUN_METADATA_KEY] == "second").alias("touched"),
        )
    )


CORRECTED_COMMENT_DAYS_SQL = """
WITH ranked AS (
    SELECT *, loaded_at >= '2022-10-15' AS is_new, time_ts::DATE::TIMESTAMP AS period,
           row_number() OVER (PARTITION BY id ORDER BY loaded_at DESC, time_ts DESC NULLS LAST,
                              ranking DESC NULLS LAST, dead DESC NULLS LAST) AS age
    FROM forum_comments
),
touched AS (
    SELECT period FROM ranked
    QUALIFY bool_or(is_new) OVER (PARTITION BY id) AND age = min(age) OVER (PARTITION BY id, is_new)
)
SELECT period, count(*) AS n, count(*) FILTER (WHERE dead) AS dead_count,
       count(*) - count(ranking) AS ranking_nulls, max(ranking) AS ranking_max,
       avg(ranking) AS ranking_mean,
       coalesce(period IN (SELECT period FROM touched), false) AS touched
FROM ranked WHERE age = 1 AND period IS NOT NULL GROUP BY period"""
