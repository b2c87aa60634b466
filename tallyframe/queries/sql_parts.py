"""Builders for the DuckDB reference SQL that the named queries are tested against."""

from __future__ import annotations

from collections.abc import Mapping

# Table name -> (numeric columns, other columns), each space-separated.
TABLE_COLUMNS = {
    "forum_posts": (
        "id score unix_time parent descendants ranking",
        "title url text author posted_at kind deleted dead",
    ),
    "forum_comments": (
        "id parent ranking",
        "author time_ts text deleted dead loaded_at",
    ),
    "ledger_transactions": (
        "block_number size_bytes tx_version lock_time input_value output_value fee",
        "tx_hash block_timestamp fake_time_2 is_coinbase memo inputs outputs",
    ),
    "model_inferences": (
        "inference_id sent_ns account_id age retries amount income debt_ratio balance clock_hz"
        " latency_ms score",
        "org_id dataset_id event_time received_at client_time market channel device signup_date"
        " is_returning embedding context",
    ),
    "partial_profiles": (
        "state_id batch_id attempt n null_count n_integral n_fractional n_string n_finite mean m2"
        " min_value max_value",
        "uploaded_at org_id dataset_id freq period segment_name segment_value column_name metadata",
    ),
    "orders": (
        "o_orderkey o_custkey o_totalprice",
        "o_orderstatus o_orderdate o_orderpriority",
    ),
    "lineitem": (
        "l_orderkey l_partkey l_suppkey l_linenumber l_quantity l_extendedprice l_discount l_tax",
        "l_returnflag l_linestatus l_shipdate",
    ),
    "events": ("event_id user_id value", "ts event_type props"),
}

# Frequency -> SQL expression for the label of the period containing timestamp {t}.
_PERIOD_LABEL_TEMPLATES = {
    "H": "date_trunc('hour', {t})",
    "D": "{t}::DATE",
    "B": "{t}::DATE - greatest(isodow({t}) - 5, 0)::INT",
    "W": "{t}::DATE + (7 - isodow({t}))::INT",
    "W-WED": "{t}::DATE + ((10 - isodow({t})) % 7)::INT",
    "M": "last_day({t})",
    "MS": "date_trunc('month', {t})",
    "Q": "last_day(date_trunc('quarter', {t}) + INTERVAL 2 MONTH)",
    "QS": "date_trunc('quarter', {t})",
    "Q-JAN": "last_day(date_trunc('quarter', {t} - INTERVAL 1 MONTH) + INTERVAL 3 MONTH)",
    "Y": "make_date(year({t}), 12, 31)",
    "YS": "date_trunc('year', {t})",
    "Y-JUN": "make_date(year({t} + INTERVAL 6 MONTH), 6, 30)",
    "15min": "time_bucket(INTERVAL 15 MINUTE, {t}, TIMESTAMP '1970-01-01')",
    "6H": "time_bucket(INTERVAL 6 HOUR, {t}, TIMESTAMP '1970-01-01')",
    "7H": "time_bucket(INTERVAL 7 HOUR, {t}, TIMESTAMP '1970-01-01')",
    "3D": "time_bucket(INTERVAL 72 HOUR, {t}, TIMESTAMP '1970-01-01')",
}

EXACT_STATISTICS_SQL = """count(*) AS n, count(*) FILTER (WHERE is_null) AS null_count,
    min(x) AS min_value, max(x) AS max_value, avg(x) AS mean, stddev_samp(x) AS stddev"""

LATEST_ATTEMPTS_SQL = """(
    SELECT * FROM partial_profiles QUALIFY attempt = max(attempt) OVER (PARTITION BY batch_id)
)"""
DAILY_PARTIALS_SQL = f"""(
    SELECT * REPLACE (period::DATE::TIMESTAMP AS period) FROM {LATEST_ATTEMPTS_SQL} WHERE freq = 'D'
)"""


def period_sql(time_expr: str, freq: str) -> str:
    """Build the expression for the label of the ``freq`` period containing ``time_expr``."""
    return f"({_PERIOD_LABEL_TEMPLATES[freq].format(t=time_expr)})::TIMESTAMP"


def cells_sql(
    source: str, keys: Mapping[str, str], numeric: str = "", other: str = ""
) -> str:
    """Build a subquery that unpivots to ``keys``, ``column_name``, ``is_null`` and finite ``x``."""
    key_list = "".join(f"{expr} AS {name}, " for name, expr in keys.items())
    values = {
        **{
            c: f"CASE WHEN isfinite(s.{c}::DOUBLE) THEN s.{c}::DOUBLE END"
            for c in numeric.split()
        },
        **dict.fromkeys(other.split(), "NULL::DOUBLE"),
    }
    return f"""(
    SELECT {key_list}unnest({list(values)}) AS column_name,
           unnest([{", ".join(f"s.{name} IS NULL" for name in values)}]) AS is_null,
           unnest([{", ".join(values.values())}]) AS x
    FROM {source} AS s
)"""


def timed_cells_sql(
    source: str,
    time_column: str,
    freq: str,
    numeric: str = "",
    other: str = "",
    **keys: str,
) -> str:
    """Build ``cells_sql`` keyed by ``period``, skipping null times. Defaults to all columns."""
    if not numeric and not other:
        numeric, other = TABLE_COLUMNS[source]
    filtered = f"(SELECT * FROM {source} WHERE {time_column} IS NOT NULL)"
    return cells_sql(
        filtered,
        {"period": period_sql(f"s.{time_column}", freq), **keys},
        numeric,
        other,
    )


def profile_sql(
    source: str,
    time_column: str,
    freq: str,
    /,
    numeric: str = "",
    other: str = "",
    **keys: str,
) -> str:
    """Build a query for exact statistics grouped by ``period``, ``keys`` and ``column_name``."""
    prefixed_keys = {f"key_{name}": expr for name, expr in keys.items()}
    key_list = "".join(f"key_{name} AS {name}, " for name in keys)
    cells = timed_cells_sql(source, time_column, freq, numeric, other, **prefixed_keys)
    return f"SELECT period, {key_list}column_name, {EXACT_STATISTICS_SQL} FROM {cells} GROUP BY ALL"


def pooled_sql(source: str, keys: str, extra_aggs: str = "") -> str:
    """Build a two-pass merge of partial profiles by ``keys``: the pooled mean, then ``m2``."""
    return f"""
SELECT {keys}, {extra_aggs + "," if extra_aggs else ""}
       sum(n)::BIGINT AS n, sum(null_count)::BIGINT AS null_count,
       sum(n_finite)::BIGINT AS n_finite,
       min(min_value) FILTER (WHERE w > 0) AS min_value,
       max(max_value) FILTER (WHERE w > 0) AS max_value,
       max(pooled) AS mean, sum(m2 + w * (mean - pooled) ^ 2) AS m2
FROM (
    SELECT *, sum(w * mean) OVER merged / sum(w) OVER merged AS pooled
    FROM (
        SELECT *, CASE WHEN n_finite > 0 AND isfinite(mean) AND isfinite(m2) AND isfinite(min_value)
                        AND isfinite(max_value) THEN n_finite::DOUBLE END AS w
        FROM {source}
    )
    WINDOW merged AS (PARTITION BY {keys})
)
GROUP BY {keys}"""


def union_sql(*statements: str) -> str:
    """Build a UNION ALL of ``statements``, matching columns by name."""
    return "\nUNION ALL BY NAME\n".join(f"({statement})" for statement in statements)
