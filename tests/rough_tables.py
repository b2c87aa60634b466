"""Generate dirty copies of the warehouse tables to test the named queries on edge-case data."""

from __future__ import annotations

from pathlib import Path

from tests.helpers import open_tables

# Non-null columns per table. The first is the key hashed to select which values to corrupt.
_NON_NULL_COLUMNS = {
    "forum_posts": "id kind",
    "forum_comments": "id loaded_at",
    "ledger_transactions": "tx_hash block_number block_timestamp",
    "model_inferences": "inference_id org_id dataset_id received_at",
    "feature_snapshots": "snapshot_id",
    "export_lines": "line_id file_name landed_at",
    "partial_profiles": (
        "state_id attempt batch_id column_name dataset_id freq n n_finite n_fractional n_integral"
        " n_string null_count org_id period segment_name uploaded_at"
    ),
    "job_requests": "request_id submitted_at",
    "calendar_days": "calendar_date calendar_name period",
    "column_rules": "rule_id column_name dataset_id metric org_id",
    "orders": "o_orderkey",
    "lineitem": "l_orderkey",
    "events": "event_id",
}
_TABLES_ALLOWING_DUPLICATES = (
    "forum_posts",
    "forum_comments",
    "ledger_transactions",
    "model_inferences",
    "events",
)

# Synthetic rows: a deep thread, cycles, a skewed parent key, pre-epoch timestamps, extreme values
# and names that are unsafe in file paths.
_EXTRA_ROWS = {
    "forum_posts": """
        SELECT -1 - i AS id, CASE WHEN i = 0 THEN NULL WHEN i = 140 THEN -150 ELSE -i END AS parent,
               'story' AS kind, TIMESTAMP '1969-12-25' + to_hours(5 * i) AS posted_at, i AS score,
               if(i = 7, 9e18::BIGINT, -i * 40000) AS unix_time
        FROM range(160) AS t(i)
        UNION ALL SELECT -500, -500, 'poll', TIMESTAMP '2022-03-13 02:30:00', 1, NULL
        UNION ALL SELECT -20, -3, 'job', NULL, 2, NULL""",
    "forum_comments": """
        SELECT -1 - i AS id, -5 AS parent, TIMESTAMP '2022-10-01' + to_hours(i) AS time_ts,
               time_ts AS loaded_at
        FROM range(900) AS t(i)
        UNION ALL SELECT -1000, NULL, TIMESTAMP '2021-01-01', TIMESTAMP '2022-08-01'
        UNION ALL SELECT -1000, NULL, NULL, TIMESTAMP '2022-11-01'""",
    "model_inferences": """
        SELECT -1 - i AS inference_id, ['', 'a/b=c%20', 'Ünï 🧭'][1 + i % 3] AS org_id,
               '..' AS dataset_id, TIMESTAMP '2022-08-29' + to_days(i * 3) AS event_time,
               event_time AS received_at, -9223372036854775807 - 1 + i * 999 AS sent_ns,
               0.1 AS income, 'web' AS channel
        FROM range(20) AS t(i)""",
    "events": """
        SELECT -1 - i AS event_id, TIMESTAMP '1969-12-28' + to_minutes(97 * i) AS ts, i AS value
        FROM range(90) AS t(i)""",
}


def write_dirty_tables(source: Path, target: Path) -> None:
    """Copy the tables from ``source`` to ``target``, corrupting about 5% of the values."""
    db = open_tables(source)
    for table, non_null_cols in _NON_NULL_COLUMNS.items():
        key = non_null_cols.split()[0]
        select_exprs = []
        for name, sql_type, *_ in db.sql(f"DESCRIBE {table}").fetchall():
            bad_values = (
                ["NULL", "'nan'", "'-inf'"]
                if sql_type in ("DOUBLE", "FLOAT")
                else ["NULL"]
            )
            cases = " ".join(
                f"WHEN {i} THEN {value}::{sql_type}"
                for i, value in enumerate(bad_values)
            )
            corrupt_expr = (
                f"CASE hash({key} || '{name}') % 41 {cases} ELSE {name} END AS {name}"
            )
            select_exprs.append(name if name in non_null_cols.split() else corrupt_expr)
        db.execute(
            f"CREATE OR REPLACE TABLE rough AS SELECT {', '.join(select_exprs)} FROM {table}"
        )
        if table in _EXTRA_ROWS:
            db.execute(f"INSERT INTO rough BY NAME ({_EXTRA_ROWS[table]})")
        if table in _TABLES_ALLOWING_DUPLICATES:
            db.execute(
                f"INSERT INTO rough SELECT * FROM rough WHERE hash({key}) % 17 = 0"
            )
        db.execute(f"COPY rough TO '{target}/{table}.parquet'")
