"""Tests for the correctness and memory overhead of span replacement."""

from __future__ import annotations

import random
import re
import subprocess
import sys
from pathlib import Path

from pyspark.sql import functions as F

from tallyframe.llm.arrays import replace_spans
from tests.helpers import create_df, values_by_key

SMALL_HEAP_JOB = """
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from tallyframe.llm.arrays import replace_spans

builder = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
spark = builder.config("spark.driver.memory", "600m").getOrCreate()
rows = spark.range(1).selectExpr("repeat('é wörds ', int(id) + 2000000) AS text")
spans = F.expr("array(named_struct('start', 15999994, 'end', 15999999))")
cut = rows.select(replace_spans(F.col("text"), spans, "*").alias("text"))
assert cut.selectExpr("length(text)", "right(text, 4)").first() == (15999996, "é * ")
"""


def reference_mask_spans(text, spans):
    covered = {pos for start, end in spans for pos in range(start, end)}
    return re.sub(
        r"\*+", "*", "".join("*" if pos in covered else c for pos, c in enumerate(text))
    )


def test_replaces_spans_at_arbitrary_offsets(spark):
    rng, rows = random.Random(3), []
    for row_id in range(400):
        size = rng.choice([1, 2, 255, 256, 257, 512, 513, 1500])
        text = "".join(rng.choices("ab é🧭\n\r\x00\u2028\u0301", k=size))
        offsets = {0, size, *rng.choices(range(size), k=4), *range(255, min(size, 258))}
        spans = [
            tuple(sorted(rng.sample(sorted(offsets), 2))) for _ in range(row_id % 4)
        ]
        rows.append((row_id, text, spans))
    schema = "id int, text string, spans array<struct<start: int, end: int>>"
    df = create_df(spark, [*rows, (-1, None, []), (-2, "", [])], schema)
    masked = df.withColumn("text", replace_spans(F.col("text"), F.col("spans"), "*"))
    expected = {
        row_id: reference_mask_spans(text, spans) for row_id, text, spans in rows
    }
    assert values_by_key(masked, "text", "id") == expected | {-1: None, -2: ""}


def test_handles_sixteen_million_characters_on_small_heap():
    job = subprocess.run(
        [sys.executable, "-c", SMALL_HEAP_JOB],
        cwd=Path(__file__).parents[2],
        capture_output=True,
        text=True,
        timeout=120,
    )
    assert "OutOfMemoryError" not in job.stderr
    assert job.returncode == 0, job.stderr[-2000:]
