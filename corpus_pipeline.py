"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All but the last preserve the input columns. Every stage treats null text as empty, never truncates
long text, leaves unrelated columns unchanged regardless of name, and maps empty input to empty
output.

Run it with ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.credentials import redact_credentials
from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.queries import fitted_toxicity_model, packing_plan
from tallyframe.llm.simhash import drop_near_duplicates
from tallyframe.llm.toxicity import drop_toxic
from tallyframe.queries.reporting import load
from tallyframe.storage import materialize, new_checkpoint_path


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or more, using a model fitted on ``labels``.

    Identical texts get the same result.
    """
    return drop_toxic(docs, fitted_toxicity_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group (nulls last)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` passage. Identical texts get the same result.

    The whole document is dropped because the text around a test question often leaks its answer.
    """
    wrapped_df = docs.select(F.struct("*").alias("row"), "text")
    hits_df = find_benchmark_passages(wrapped_df, load(spark, sf_dir, "benchmark"))
    return hits_df.filter("n_hit = 0").select("row.*")


def mask_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for rows whose text changed."""
    redacted_df = redact_credentials(docs.select(F.struct("*").alias("row"), "text"))
    updated_row = (
        F.col("row")
        .withField("text", F.col("text"))
        .withField("n_chars", F.length("text"))
    )
    row = F.when(F.col("text") != F.col("row.text"), updated_row).otherwise(
        F.col("row")
    )
    return redacted_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row, duplicates included, a position in a 4096-token sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", reject_toxic),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", reject_contaminated),
    ("secret_scans", mask_credentials),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clean ``documents`` and return the packing plan, checkpointing stages to shared storage."""
    return run_and_save_stages(spark, sf_dir, new_checkpoint_path(spark, "corpus"))


def run_and_save_stages(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run the pipeline, writing a Parquet table named after each stage to a new ``output_dir``."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder with documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result of each stage")
    options = parser.parse_args()
    run_and_save_stages(
        SparkSession.builder.getOrCreate(), options.tables, options.output
    )
