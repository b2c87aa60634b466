"""Toxicity scoring with a factorization machine over hashed terms.

A linear model sums independent word weights. A factorization machine also learns pairwise term
interactions, such as an insult next to the name of a group, where each term is harmless alone.

A text's terms are its lowercased words and their stems, so inflected forms share features. Spark
counts terms in a bounded labelled sample and selects those associated with the label. Only their
counts are collected to the driver for fitting. Scoring is a single pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from tallyframe.functions.columns import column
from tallyframe.llm.arrays import let
from tallyframe.llm.batches import group_into_lists, map_texts
from tallyframe.llm.columns import text_of
from tallyframe.llm.factorization import FactorizationMachine, fit_factorization_machine
from tallyframe.llm.words import WordCache
from tallyframe.storage import ObservedCounts, materialize, temporary_folder

_WORD = re.compile(r"\w+")
_STEM_LENGTHS = (4, 5, 6, 7)
_SHINGLE_WORDS = 8
# Critical value of the G statistic at a significance level of 0.001.
_G_TEST_THRESHOLD = 10.83

_TERM_COUNT_TYPE = pa.struct({"term": pa.int32(), "count": pa.int32()})


def _hash_terms(chunk: str) -> list[int]:
    terms = []
    for word in _WORD.findall(chunk.lower()):
        terms.append(word)
        terms += [word[:length] + "-" for length in _STEM_LENGTHS if length < len(word)]
    return [xxh32_intdigest(term.encode()) >> 1 for term in terms]


def _extract_all_terms(stretches: list[str]) -> list[list[int]]:
    return [_hash_terms(chunk) for chunk in stretches]


def _extract_known_terms(
    term_to_index: dict[int, int], stretches: list[str]
) -> list[list[int]]:
    return [
        [term_to_index[term] for term in _hash_terms(chunk) if term in term_to_index]
        for chunk in stretches
    ]


def _count_terms(
    cache: WordCache, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return parallel arrays of text index, term and count for each distinct term in each text."""
    terms, offsets = cache.lookup(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(terms.offsets.to_numpy()[offsets])
    )
    pairs, counts = np.unique(
        text_indices << 32 | terms.flatten().to_numpy(), return_counts=True
    )
    return pairs >> 32, pairs.astype(np.int32), counts.astype(np.int32)


def _build_term_count_lists(cache: WordCache, texts: pa.Array) -> pa.Array:
    text_indices, *fields = _count_terms(cache, texts)
    return group_into_lists(
        pa.StructArray.from_arrays(fields, type=_TERM_COUNT_TYPE),
        text_indices,
        len(texts),
    )


def _saturate_counts(counts: np.ndarray) -> np.ndarray:
    """Map a count of 1 to 1 and higher counts towards 2, so length alone can't inflate a score."""
    return 2 * counts / (counts + 1)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted factorization ``machine`` and the hashed ``terms`` selected as its features."""

    terms: np.ndarray
    machine: FactorizationMachine

    def score(self, text_column: str = "text") -> Column:
        """Return the probability that the text is toxic.

        Null and empty texts score the same as any text with no known terms. Texts are never
        truncated and are scored independently, so identical texts get identical scores.
        """
        term_to_index = {term: index for index, term in enumerate(self.terms.tolist())}
        cache = WordCache(
            partial(_extract_known_terms, term_to_index), pa.list_(pa.int32())
        )
        return map_texts(
            partial(self._scores, cache), pa.float64(), text_of(text_column)
        )

    def _scores(self, cache: WordCache, texts: pa.Array) -> pa.Array:
        text_indices, feature_indices, counts = _count_terms(cache, texts)
        return pa.array(
            self.machine.probabilities(
                text_indices, feature_indices, _saturate_counts(counts), len(texts)
            )
        )


def _min_shingle_hash(text: Column) -> Column:
    """Return the MinHash of the text's word shingles, which near duplicates usually share."""
    return let(
        F.split(text, " "),
        lambda words: F.array_min(
            F.transform(
                F.sequence(
                    F.lit(1), F.greatest(F.size(words) - _SHINGLE_WORDS + 1, F.lit(1))
                ),
                lambda start: F.xxhash64(F.slice(words, start, _SHINGLE_WORDS)),
            )
        ),
    )


def _sample_balanced_labels(
    labels: DataFrame, max_rows: int
) -> tuple[DataFrame, float]:
    """Sample up to ``max_rows`` labels, as balanced as possible so the minority class is represented.

    Also returns the offset to add to log odds fitted on the sample to restore the class prior.
    """
    unique_labels = labels.dropna().groupBy("id").agg(F.max("toxic").alias("toxic"))
    num_toxic, num_clean = unique_labels.agg(
        F.count_if("toxic"), F.count_if(~F.col("toxic"))
    ).first()
    toxic_sample_size = min(num_toxic, max(max_rows // 2, max_rows - num_clean))
    clean_sample_size = min(num_clean, max_rows - toxic_sample_size)
    toxic_sample, clean_sample = (
        unique_labels.filter(condition)
        .orderBy(F.xxhash64("id"), "id")
        .limit(sample_size)
        for condition, sample_size in (
            ("toxic", toxic_sample_size),
            ("NOT toxic", clean_sample_size),
        )
    )
    has_both_classes = toxic_sample_size and clean_sample_size
    bias_offset = (
        math.log(num_toxic / toxic_sample_size * clean_sample_size / num_clean)
        if has_both_classes
        else 0.0
    )
    return toxic_sample.union(clean_sample), bias_offset


def _build_training_sample(texts: DataFrame, sampled_labels: DataFrame) -> DataFrame:
    """Join texts to ``sampled_labels`` and drop near duplicates, whose terms would look predictive."""
    labelled = texts.join(F.broadcast(sampled_labels), "id")
    keyed = labelled.withColumn("passage", _min_shingle_hash(F.col("text")))
    return keyed.groupBy("passage", "toxic").agg(F.min("text").alias("text"))


def _select_informative_terms(
    sample: DataFrame, num_rows: int, num_toxic: int, max_terms: int
) -> np.ndarray:
    """Return the terms whose presence depends most on the label (G-test), sorted by hash."""
    doc_terms = sample.select("toxic", F.explode("counts.term").alias("term"))
    stats = doc_terms.groupBy("term").agg(
        F.count("*").alias("n"), F.count_if("toxic").alias("toxic")
    )
    cells = []
    for n, toxic in (stats["n"], stats["toxic"]), (
        num_rows - stats["n"],
        num_toxic - stats["toxic"],
    ):
        cells += [(toxic, n * num_toxic), (n - toxic, n * (num_rows - num_toxic))]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.ln(observed * num_rows / margins)).otherwise(
            0
        )
        for observed, margins in cells
    )
    top_terms = (
        stats.filter(g_statistic >= _G_TEST_THRESHOLD)
        .orderBy(g_statistic.desc(), "term")
        .limit(max_terms)
    )
    return np.sort(top_terms.toArrow()["term"].to_numpy())


def _build_feature_matrix(
    sample: DataFrame, terms: np.ndarray, max_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect up to ``max_rows`` rows as a feature matrix with one column per term, plus labels."""
    terms_sql = ", ".join(map(str, [-1, *terms.tolist()]))
    filtered = sample.withColumn(
        "counts", F.expr(f"filter(counts, each -> each.term IN ({terms_sql}))")
    )
    table = filtered.orderBy("passage", "toxic").limit(max_rows).toArrow()
    counts = table["counts"].combine_chunks()
    text_indices = counts.value_parent_indices().to_numpy()
    entries = counts.flatten()
    features = np.zeros((len(table), len(terms)), np.float32)
    feature_indices = np.searchsorted(terms, entries.field("term"))
    features[text_indices, feature_indices] = _saturate_counts(
        entries.field("count").to_numpy()
    )
    return features, table["toxic"].to_numpy()


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    max_rows: int = 20_000,
    max_terms: int = 1024,
    rank: int = 8,
) -> ToxicityModel:
    """Fit a model on the texts of ``docs`` that ``labels`` marks as toxic (1) or not (0).

    At most ``max_rows`` labelled rows are sampled by id hash. The minority class gets up to half of
    them, and scores are corrected for this resampling. The model has at most ``max_terms`` terms
    with ``rank`` factors each. Scores depend only on the text.

    Labels with a null id or value are ignored, and conflicting labels resolve to toxic. Null text
    is treated as empty, and duplicate texts count once. If no term is informative, every text gets
    the smoothed fraction of toxic labels, or 0.25 if there are no labels.
    """
    texts = docs.select(
        column(id_column).alias("id"), text_of(text_column).alias("text")
    )
    boolean_labels = labels.select(
        column(id_column), column(label_column).cast("boolean")
    )
    count_terms = partial(
        _build_term_count_lists, WordCache(_extract_all_terms, pa.list_(pa.int32()))
    )
    sampled_labels, bias_offset = _sample_balanced_labels(
        boolean_labels.toDF("id", "toxic"), max_rows
    )
    term_counts = _build_training_sample(texts, sampled_labels).select(
        "passage",
        "toxic",
        map_texts(count_terms, pa.list_(_TERM_COUNT_TYPE), F.col("text")).alias(
            "counts"
        ),
    )
    metrics = ObservedCounts(rows=F.count("*"), toxic=F.count_if("toxic"))
    with temporary_folder(docs.sparkSession, "toxicity") as temp_dir:
        sample = materialize(metrics.watch(term_counts), f"{temp_dir}/sample")
        terms = _select_informative_terms(
            sample, metrics["rows"], metrics["toxic"], max_terms
        )
        machine = fit_factorization_machine(
            *_build_feature_matrix(sample, terms, max_rows), rank
        )
    return ToxicityModel(terms, replace(machine, bias=machine.bias + bias_offset))


def drop_toxic(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    threshold: float = 0.5,
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, whose toxicity score is below ``threshold``."""
    return docs.filter(model.score(text_column) < threshold)
