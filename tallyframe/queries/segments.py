"""Segment keys and profiles for dirty, high-cardinality, multiple and derived segmentations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators.ancestry import with_ancestry
from tallyframe.operators.fanout import profile_segmentations
from tallyframe.operators.profiling import profile
from tallyframe.operators.segments import (
    fill_segments,
    segment_null_report,
    with_segment_key,
)
from tallyframe.queries.reporting import exact_report, full_report, load, segment
from tallyframe.queries.sql_parts import profile_sql, union_sql


def posts_with_filled_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Fill nulls in the posts' segment columns, as required for a composite segmentation."""
    posts = load(spark, folder, "forum_posts").select(
        "id", "posted_at", "kind", "dead", "deleted"
    )
    return fill_segments(posts, {"dead": False, "deleted": False})


POSTS_WITH_FILLED_SEGMENTS_SQL = """
SELECT id, posted_at, kind, coalesce(dead, false) AS dead, coalesce(deleted, false) AS deleted
FROM forum_posts"""


def segment_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Count requests per composite segment key of ``market`` and ``is_returning``."""
    keyed_requests = with_segment_key(
        load(spark, folder, "model_inferences"), "market, is_returning"
    )
    row_counts = (
        keyed_requests.groupBy("segment_name", "segment_values")
        .count()
        .withColumnRenamed("count", "n")
    )
    return row_counts.select(
        "segment_name", segment(0, "market"), segment(1, "is_returning"), "n"
    )


SEGMENT_SIZES_SQL = """
SELECT 'market,is_returning' AS segment_name, market, is_returning::VARCHAR AS is_returning,
       count(*) AS n
FROM model_inferences GROUP BY ALL"""


def segment_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Count the nulls and NaNs in the request log that would fail a job's segment validation."""
    return segment_null_report(
        load(spark, folder, "model_inferences"), "org_id, channel, income"
    )


SEGMENT_NULLS_SQL = """
SELECT unnest(['org_id', 'channel', 'income']) AS column_name, unnest([1, 2, 3]) AS ordinal,
       unnest([count(*) - count(org_id), count(*) - count(channel),
               count(*) FILTER (WHERE income IS NULL OR isnan(income))]) AS null_count
FROM model_inferences"""


def return_flag_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full yearly line item profiles segmented by return flag."""
    line_items = load(spark, folder, "lineitem")
    profiles = profile(line_items, "l_shipdate", "Y", segments="l_returnflag")
    return full_report(profiles, "period", segment(0, "return_flag"), "column_name")


def flag_and_status_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full yearly line item profiles segmented by return flag and line status."""
    line_items = load(spark, folder, "lineitem")
    profiles = profile(
        line_items, "l_shipdate", "Y", segments="l_returnflag, l_linestatus"
    )
    keys = (
        "period",
        segment(0, "return_flag"),
        segment(1, "line_status"),
        "column_name",
    )
    return full_report(profiles, *keys)


def market_channel_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly request profiles segmented by market and channel.

    Both columns contain dirty data; null, the empty string and 'null' are distinct values.
    """
    requests = load(spark, folder, "model_inferences")
    columns = ["amount", "income", "debt_ratio", "score"]
    profiles = profile(
        requests, "event_time", "M", segments=" market , channel", columns=columns
    )
    keys = (
        "period",
        segment(0, "market"),
        segment(1, "channel"),
        "column_name",
        "segment_name",
    )
    return exact_report(profiles, *keys)


MARKET_CHANNEL_PROFILES_SQL = profile_sql(
    "model_inferences",
    "event_time",
    "M",
    "amount income debt_ratio score",
    market="market",
    channel="channel",
    segment_name="'market,channel'",
)


def author_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute full yearly profiles by author, a high-cardinality column skewed by one hot key."""
    posts = load(spark, folder, "forum_posts")
    columns = ["score", "ranking", "kind", "url"]
    profiles = profile(posts, "posted_at", "Y", segments="author", columns=columns)
    return full_report(profiles, "period", segment(0, "author"), "column_name")


def line_item_segmentations(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly line item profiles, overall and for two segmentations, in one scan."""
    segmentations = [None, "l_returnflag", "l_returnflag,l_linestatus"]
    line_items = load(spark, folder, "lineitem")
    profiles = profile_segmentations(line_items, "l_shipdate", "Y", segmentations)
    segment_columns = (segment(0, "return_flag"), segment(1, "line_status"))
    return exact_report(
        profiles, "period", "segment_name", *segment_columns, "column_name"
    )


LINE_ITEM_SEGMENTATIONS_SQL = union_sql(
    *(
        profile_sql(
            "lineitem",
            "l_shipdate",
            "Y",
            segment_name=name,
            return_flag=flag,
            line_status=status,
        )
        for name, flag, status in [
            ("'__all__'", "NULL::VARCHAR", "NULL::VARCHAR"),
            ("'l_returnflag'", "l_returnflag", "NULL::VARCHAR"),
            ("'l_returnflag,l_linestatus'", "l_returnflag", "l_linestatus"),
        ]
    )
)


def thread_depth_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute yearly post profiles grouped by thread depth and the root post's kind."""
    posts = with_ancestry(load(spark, folder, "forum_posts"), "id", "parent", "kind")
    posts = posts.withColumnRenamed("root_label", "root_kind")
    group_keys = ["root_kind", "depth"]
    profiles = profile(
        posts, "posted_at", "Y", columns=["score", "ranking"], by=group_keys
    )
    return exact_report(profiles, "period", *group_keys, "column_name")


THREAD_DEPTH_PROFILES_SQL = """
WITH RECURSIVE nodes AS (
    SELECT id, min(parent) AS parent, min(kind) AS kind FROM forum_posts GROUP BY id
),
rooted AS (
    SELECT id, kind AS root_kind, 0 AS depth FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT nodes.id, root_kind, depth + 1 FROM rooted JOIN nodes ON nodes.parent = rooted.id
)
""" + profile_sql(
    "(SELECT * FROM forum_posts LEFT JOIN rooted USING (id))",
    "posted_at",
    "Y",
    "score ranking",
    root_kind="root_kind",
    depth="depth",
)
