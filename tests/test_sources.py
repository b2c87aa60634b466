"""Tests for table, SQL, single-day, exported file and JSON Lines sources."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.errors import ParseException
from pyspark.sql.types import StructType

from tallyframe import DaySource, FolderWarehouse, InvalidOption, Warehouse
from tallyframe.operators.json_lines import (
    discover_json_types,
    is_bad_line,
    profile_json_types,
)
from tallyframe.sources.files import export_files, read_files
from tallyframe.sources.json_records import validate_records
from tallyframe.sources.selectors import utc_today
from tests.helpers import (
    assert_same_rows,
    at,
    create_df,
    rows_by_key,
    records,
    values_by_key,
)

# Synthetic test data: lines that are not exactly one JSON object with unique keys.
BAD_LINES = [
    *(
        None,
        "",
        "  ",
        "null",
        "17",
        '"text"',
        "[1,2]",
        '[{"a":1}]',
        "export interrupted",
        '{"a":1',
    ),
    *(
        '{"a":1} x',
        '{"a":1}{"b":2}',
        '{"a":1},{"b":2}',
        '{"a":1}]',
        '{"a":1},2] x',
        '{"a":1,}',
    ),
    *(
        '{"a":1,"a":2}',
        '{"a":1,"\\u0061":2}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":"x\ty"}',
    ),
]


@pytest.mark.parametrize(
    ("today", "offset", "zone", "day"),
    [
        ("2022-11-02", -1, "UTC", "2022-11-01"),
        ("2022-11-02", -1, "America/Chicago", "2022-10-31"),
        ("2022-11-02", -1, "Asia/Tokyo", "2022-11-01"),
        ("2022-08-24", 0, "Atlantic/Azores", "2022-08-24"),
        ("2022-11-02", 0, "Atlantic/Azores", "2022-11-01"),
        ("2024-03-01", -1, "UTC", "2024-02-29"),
        ("2022-12-31", 1, "UTC", "2023-01-01"),
    ],
)
def test_target_day(today, offset, zone, day):
    source = DaySource("t", offset, zone, date.fromisoformat(today))
    assert (source.day.isoformat(), source.bounds) == (
        day,
        (at(day), at(day) + timedelta(days=1)),
    )


def test_today_defaults_to_the_utc_date():
    before = utc_today()
    source = DaySource("t", 0)
    after = utc_today()
    assert before <= source.day <= after


@pytest.mark.parametrize(
    ("zone", "today", "start", "end"),
    [
        ("America/Chicago", "2022-11-07", "2022-11-06 05:00", "2022-11-07 06:00"),
        ("America/Chicago", "2022-03-14", "2022-03-13 06:00", "2022-03-14 05:00"),
        ("America/Santiago", "2022-09-12", "2022-09-11 04:00", "2022-09-12 03:00"),
    ],
)
def test_local_day_bounds_handle_dst_transitions(zone, today, start, end):
    source = DaySource("t", -1, zone, date.fromisoformat(today), local_day=True)
    assert source.bounds == (at(start), at(end))


def test_folder_warehouse(spark, posts, tmp_path):
    posts.write.parquet(f"{tmp_path}/posts.parquet")
    warehouse = FolderWarehouse(spark, tmp_path)
    original_tables = spark.catalog.listTables()
    assert warehouse.table("lake:raw.posts").count() == 9
    query = """
        WITH p AS (SELECT *, '{x}' AS b FROM `lake.raw.posts`)
        SELECT b FROM p JOIN posts USING (id);
    """
    assert [row.b for row in warehouse.sql(query).collect()] == ["{x}"] * 9
    assert spark.catalog.listTables() == original_tables
    for name in ("nothing", "sub/posts"):
        with pytest.raises(InvalidOption, match="no table"):
            warehouse.table(name)


def test_folder_warehouse_resolves_qualified_names_case_insensitively(
    spark, posts, tmp_path
):
    posts.withColumnRenamed("title", "posts").write.parquet(f"{tmp_path}/Posts.parquet")
    query = """
        SELECT p.posts, 'from lake.raw.posts', LAKE.raw.posts.id -- it's from p.posts
        FROM lake.raw.POSTS, `lake`.`raw`.`posts` AS p JOIN raw.posts q ON p.id = q.id
        WHERE posts.id = p.id AND p.id IN (SELECT max(id) FROM POSTS)
    """
    rows = FolderWarehouse(spark, tmp_path).sql(query).collect()
    assert list(map(tuple, rows)) == [("z", "from lake.raw.posts", 9)]


def test_catalog_warehouse_runs_queries_and_rejects_commands(spark, posts):
    posts.createOrReplaceGlobalTempView("catalog_posts")
    warehouse = Warehouse(spark)
    assert warehouse.table("global_temp.catalog_posts").count() == 9
    assert warehouse.sql("SELECT * FROM global_temp.catalog_posts -- all").count() == 9
    assert (
        warehouse.sql("SELECT id AS `a.b` FROM `global_temp.catalog_posts`").count()
        == 9
    )
    for name in ("global_temp.absent", "absent:raw.posts"):
        with pytest.raises(InvalidOption, match="no table"):
            warehouse.table(name)
    with pytest.raises(ParseException):
        warehouse.sql("DROP VIEW global_temp.catalog_posts")
    with pytest.raises(InvalidOption, match="needs query text"):
        warehouse.sql(" ")


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_exports_are_lossless(spark, tmp_path, file_format):
    strings = [
        None,
        "",
        " ",
        " a ",
        "null",
        '"',
        '""',
        'a"b,c',
        "\\",
        '\\"',
        "a\\",
        "#x",
        "\ufeffa",
    ]
    strings += [
        "\n",
        "a\r\nb",
        "a\rb",
        "\r",
        '"\n"',
        "\t",
        "a\x00b",
        "🧭é",
        "x" * 70_000,
    ]
    timestamp = at("2022-03-13 02:30:00.000001")
    rows = [
        (text, n, timestamp if n % 2 else None, n % 3 == 0, text)
        for n, text in enumerate(strings)
    ]
    source_df = create_df(
        spark,
        [*rows, (None,) * 5],
        "a string, n bigint, t timestamp_ntz, b boolean, z string",
    )
    export_files(source_df, f"{tmp_path}/out", file_format)
    round_trip_df = read_files(spark, f"{tmp_path}/out", file_format, source_df.schema)
    assert_same_rows(records(round_trip_df), records(source_df))


def test_missing_folders_and_unknown_formats_raise(spark, tmp_path):
    with pytest.raises(InvalidOption, match="no files"):
        read_files(spark, f"{tmp_path}/absent", "csv", "a int")
    with pytest.raises(InvalidOption, match="format 'xls'"):
        read_files(spark, str(tmp_path), "xls", "a int")


def create_json_lines_df(spark, lines):
    return create_df(
        spark,
        [(line, at("2022-09-01")) for line in lines],
        "line string, t timestamp_ntz",
    )


def test_json_types_are_inferred_from_literal_syntax(spark):
    literals_by_type = {
        "integral": ["0", "-0", "9223372036854775808", "1" * 50],
        "fractional": ["1.0", "1e2", "1E-999", "1e999", "12345678901234567890.0"],
        "string": ['"9"', '""'],
        "boolean": ["false"],
        "object": ["[]", '{"a":[1]}'],
        "null": ["null"],
    }
    key = "k" + "7" * 25
    valid_lines = [
        f' {{"{type_class}": {literal}, "{key}": 1}} '
        for type_class, literals in literals_by_type.items()
        for literal in literals
    ]
    lines_df = create_json_lines_df(
        spark, [*valid_lines, "{}", '{"":1,"A":1,"\\u0061":1}', *BAD_LINES]
    ).repartition(2)
    assert values_by_key(
        discover_json_types(lines_df, "line", "t"), "n", "column_name", "type_class"
    ) == {
        **{
            (type_class, type_class): len(literals)
            for type_class, literals in literals_by_type.items()
        },
        **{(name, "integral"): 1 for name in ("", "A", "a")},
        (key, "integral"): len(valid_lines),
        (None, "bad"): len(BAD_LINES),
    }


def test_is_bad_line_flags_exactly_the_invalid_lines(spark):
    lines_df = create_json_lines_df(
        spark, ["{}", '\t\n{"a":[{}]} ', *BAD_LINES]
    ).repartition(2)
    assert {
        row.line for row in lines_df.filter(is_bad_line(lines_df.line)).collect()
    } == set(BAD_LINES)


def test_lines_exceeding_spark_parser_limits_are_validated_normally(spark):
    long_key = "k" * 60_000
    nested_json = '[{"a":' * 20_000 + '"]"' + "}]" * 20_000
    valid_lines = [f'{{"{long_key}":1,"id":7}}', f'{{"deep":{nested_json}}}']
    valid_lines.append(f'{{"s":"{"x" * 21_000_000}","id":null}}')
    valid_lines.append(f'{{"x":0.{"3" * 5000},"s":"\\u00e9"}}')
    # Synthetic test data: long malformed lines.
    bad_lines = [
        valid_lines[0][:-1],
        valid_lines[1] + " x",
        valid_lines[1].replace('"]"', "NaN"),
        f"[{valid_lines[0]}]",
    ]
    bad_lines += [
        f'{{"{long_key}":1,"{long_key}":2}}',
        valid_lines[0] * 2,
        valid_lines[0] + "}",
        "[" * 50_000,
    ]
    lines_df = create_json_lines_df(spark, [*valid_lines, *bad_lines])
    assert values_by_key(
        discover_json_types(lines_df, "line", "t"), "n", "column_name", "type_class"
    ) == {
        **dict.fromkeys(
            [(long_key, "integral"), ("id", "integral"), ("id", "null")], 1
        ),
        **{("deep", "object"): 1, ("x", "fractional"): 1, ("s", "string"): 2},
        (None, "bad"): len(bad_lines),
    }
    assert lines_df.filter(is_bad_line(lines_df.line)).count() == len(bad_lines)
    validated_df = validate_records(
        lines_df, "line", StructType.fromDDL("id bigint, x double, s string")
    )
    totals_df = validated_df.selectExpr(
        "count(record)", "sum(record.id)", "sum(record.x)", "max(record.s)"
    )
    assert tuple(totals_df.first()) == (4, 7, 1 / 3, "é")


def test_missing_and_null_json_keys_count_as_null(spark):
    lines_df = create_json_lines_df(
        spark, ['{"a":1,"b":null}', '{"a":"1"}', "{}", *BAD_LINES]
    )
    profiles_by_column = rows_by_key(
        profile_json_types(lines_df, "line", "t"), "column_name"
    )
    assert {
        name: (row.n, row.null_count, row.n_integral, row.n_string)
        for name, row in profiles_by_column.items()
    } == {
        "a": (3, 1, 1, 1),
        "b": (3, 3, 0, 0),
    }


def test_declared_json_fields_are_never_coerced(spark):
    schema = StructType.fromDDL(
        "id bigint, x double, ok boolean, s string, ts timestamp_ntz"
    )
    mistyped_literals = {
        "id": ['"9"', "9.0", "9e0", "true", "9223372036854775808"],
        "x": ['"1"', '"NaN"', "[1]"],
        "ok": ["1", '"true"'],
        "s": ["1", "{}", "false"],
        "ts": [
            "1662000000",
            '"2022-02-30 00:00:00"',
            '"2022-09-01T00:00:00"',
            '"2022-09-01"',
            '""',
        ],
    }
    expected_reasons = {
        f'{{"{field}":{literal}}}': f"wrong_type:{field}"
        for field, literals in mistyped_literals.items()
        for literal in literals
    }
    expected_reasons |= dict.fromkeys(BAD_LINES, "not_one_object")
    expected_records = {
        '{"id":-9223372036854775808,"x":1,"ok":true,"s":"","ts":"2022-03-13 02:30:00"}': (
            -(2**63),
            1.0,
            True,
            "",
            at("2022-03-13 02:30"),
        ),
        '{"x":0.1,"ID":"other","ts":null,"more":[1]}': (None, 0.1, None, None, None),
    }
    results = rows_by_key(
        validate_records(
            create_json_lines_df(
                spark, [*expected_reasons, *expected_records]
            ).repartition(2),
            "line",
            schema,
        ),
        "line",
    )
    assert {line: row.reason for line, row in results.items()} == {
        **expected_reasons,
        **dict.fromkeys(expected_records),
    }
    assert {
        line: tuple(row.record) for line, row in results.items() if row.record
    } == expected_records
