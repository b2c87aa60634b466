"""Predefined reports that run the corpus operators on a directory of tables, and their settings.

The directory contains ``documents``, ``labels``, ``benchmark`` and ``pages``. Tokenizer files are
read from the directory set in the ``TOKENIZER_DIR`` environment variable.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.capture_index import INDEX_ORDER, build_capture_index
from tallyframe.llm.credentials import find_credentials
from tallyframe.llm.decontamination import find_benchmark_passages
from tallyframe.llm.licenses import scan_licenses
from tallyframe.llm.packing import pack_pieces
from tallyframe.llm.pseudonyms import pseudonymize
from tallyframe.llm.simhash import near_duplicate_groups
from tallyframe.llm.token_counts import count_tokens, load_sentencepiece_vocabulary
from tallyframe.llm.tokenizing import split_into_pieces
from tallyframe.llm.toxicity import ToxicityModel, fit_toxicity
from tallyframe.llm.warc import read_warc, write_warc
from tallyframe.queries.reporting import load
from tallyframe.storage import new_checkpoint_path

log = logging.getLogger(__name__)

# Spark redacts settings with "secret" in their name from its logs.
PSEUDONYM_KEY_SETTING = "spark.tallyframe.pseudonyms.secret"
# For the sample tables only: anyone who knows the key can reverse the pseudonymization.
SAMPLE_KEY = "sample key, not for real data"

COUNTED_SECRETS = ("assign", "access", "hex")
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
FOLDS = 5


def _get_tokenizer_path(filename: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def _size(items: Column | str, name: str) -> Column:
    return F.size(items).cast("long").alias(name)


def _join_distinct_labels(labels: Column, name: str) -> Column:
    return F.array_join(F.sort_array(F.array_distinct(labels)), ",").alias(name)


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text with its PII count and spans."""
    key = spark.conf.get(PSEUDONYM_KEY_SETTING, SAMPLE_KEY)
    if key == SAMPLE_KEY:
        log.warning("anyone can undo these pseudonyms; set %s", PSEUDONYM_KEY_SETTING)
    pseudonymized = pseudonymize(load(spark, data_dir, "documents"), key.encode())
    return pseudonymized.select("doc_id", "text", "n_pii", "pii_spans")


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``COUNTED_SECRETS`` counts and digest, and all reported spans.

    A counted secret's span covers the full match, so an assignment's span starts at its keyword.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return find_credentials(load(spark, data_dir, "documents"), with_names=True).select(
        "doc_id",
        *(_size(filter_by_kind(kind), f"n_{kind}") for kind in COUNTED_SECRETS),
        F.sha2(format_spans(filter_by_kind(*COUNTED_SECRETS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("credentials")).alias("spans"),
        _size(
            F.filter("credentials", lambda finding: F.size(finding["partners"]) > 0),
            "n_linked",
        ),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    docs = load(spark, data_dir, "documents")
    benchmark = load(spark, data_dir, "benchmark")
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids", "n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


_PLAIN_WORDS_SQL = r"""
    regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')
"""

BENCHMARK_CONTAMINATION_SQL = f"""
    WITH docs AS MATERIALIZED (
        SELECT row_number() OVER () AS number, doc_id, {_PLAIN_WORDS_SQL} AS words FROM documents
    ), windows AS (
        SELECT item_id, least(len(words), 10) AS width, unnest(list_transform(
            range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
        FROM (SELECT coalesce(item_id::VARCHAR, '') AS item_id, {_PLAIN_WORDS_SQL} AS words
              FROM benchmark)
        WHERE len(words) > 0
    ), passages AS (
        SELECT number, unnest(range(1, len(words) - width + 2)) AS place, unnest(list_transform(
            range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i : i + width - 1], ' '))) AS phrase
        FROM docs, (SELECT DISTINCT width FROM windows)
    ), hits AS (
        SELECT number, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
               string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS item_ids
        FROM (SELECT number, item_id, unnest(range(place, place + width)) AS word
              FROM passages JOIN windows USING (phrase))
        GROUP BY number
    )
    SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
           coalesce(n_items, 0) AS n_items, sha256(coalesce(item_ids, '')) AS items_sha256,
           item_ids IS NOT NULL AS contaminated
    FROM docs LEFT JOIN hits USING (number)
"""


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives and read them back into a sorted capture index."""
    warc_dir = new_checkpoint_path(spark, "warc")
    write_warc(load(spark, data_dir, "pages"), warc_dir)
    index = build_capture_index(
        read_warc(spark, warc_dir, payloads=False), f"{warc_dir}/index"
    )
    columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )
    return index.select(*columns, *INDEX_ORDER)


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words and greedy subword tokens using a 32,000-token vocabulary."""
    vocabulary = load_sentencepiece_vocabulary(
        _get_tokenizer_path("piece_bpe_32k.model")
    )
    counts = count_tokens(load(spark, data_dir, "documents"), vocabulary)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(0)


def fitted_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit a model on ``docs`` and the labels table, holding out one of five folds for evaluation."""
    return fit_toxicity(
        docs, load(docs.sparkSession, data_dir, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = load(spark, data_dir, "documents")
    score = fitted_toxicity_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", _is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license name positions and fuzzy-matched notices."""
    name_labels = F.col("license_names.label")
    notice_labels = F.col("license_notices.label")
    spans = F.transform(
        "license_notices",
        lambda x: F.concat_ws(":", x["label"], x["start"], x["end"], x["edits"]),
    )
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        _size("license_names", "n_base"),
        F.array_min("license_names.word").alias("first_word"),
        F.array_max("license_names.word").alias("last_word"),
        _join_distinct_labels(name_labels, "base_labels"),
        _join_distinct_labels(F.concat(name_labels, notice_labels), "labels"),
        F.col("license_score").alias("score"),
        F.array_join(spans, ",").alias("spans"),
    )


def packing_plan(docs: DataFrame) -> DataFrame:
    """Assign the pieces of ``docs`` to 4096-token sequences, with a token ID checksum per piece."""
    tokenizer_path = _get_tokenizer_path("word_bpe_49k.json")
    pieces = split_into_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    metadata = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(metadata, SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(load(spark, data_dir, "documents"))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its connected component.

    Documents are linked when their fingerprints are within a Hamming distance of two.
    """
    return near_duplicate_groups(load(spark, data_dir, "documents")).select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
