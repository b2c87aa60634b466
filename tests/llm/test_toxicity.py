"""Test that the factorization machine learns term weights and interactions from training labels."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from tallyframe.llm.factorization import FactorizationMachine
from tallyframe.llm.queries import toxicity_scores
from tallyframe.llm.toxicity import drop_toxic, fit_toxicity
from tests.helpers import approx, create_df, records, values_by_key
from tests.llm.odd_rows import documents, collect_and_check_passthrough, create_docs_df

LABELS_SCHEMA = "doc_id bigint, toxic int"


def test_factorized_score_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(6, 3)))
    features = rng.integers(0, 3, (9, 6)) * rng.integers(0, 2, (9, 1)) / 2
    v = model.factors
    pairwise = sum(
        v[i] @ v[j] * features[:, i] * features[:, j]
        for i, j in combinations(range(6), 2)
    )
    expected = 1 / (1 + np.exp(1 - features @ model.weights - pairwise))
    assert model.probabilities(
        *features.nonzero(), features[features > 0], 9
    ) == approx(expected)


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # Synthetic data: each fictional slur is toxic only when paired with one fictional group.
    slurs = ["zork", "blim", "quax"]
    groups = ["elves", "gnomes", "pixies"]
    rng, rows, labels = random.Random(7), [], []
    for doc_id in range(3000):
        words = rng.choices("abcdefghij", k=5)
        slur = rng.randrange(3)
        group = rng.randrange(3)
        is_neutral = doc_id % 3 == 0
        words += [] if is_neutral else [slurs[slur], groups[group]]
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
        labels.append((doc_id, int(not is_neutral and slur == group)))
    docs = create_docs_df(spark, rows)
    train_labels = create_df(spark, labels[:2000], LABELS_SCHEMA)

    def compute_holdout_accuracy(rank):
        scored = docs.withColumn(
            "score", fit_toxicity(docs, train_labels, rank=rank).score()
        )
        scores = values_by_key(scored, "score", "doc_id")
        return np.mean(
            [(scores[doc_id] >= 0.5) == label for doc_id, label in labels[2000:]]
        )

    assert compute_holdout_accuracy(8) > 0.99 and compute_holdout_accuracy(0) < 0.9


def test_rare_toxicity_scores_stay_calibrated_after_downsampling(spark):
    # Synthetic data: one insult is always toxic, and one slang word is toxic 10% of the time.
    docs = spark.range(20_000, numPartitions=2).selectExpr(
        "id AS doc_id",
        "concat(id, CASE WHEN id % 500 = 0 THEN ' zork' WHEN id % 50 = 1 THEN ' blim' ELSE '' END)"
        " AS text",
        "int(id % 500 < 2) AS toxic",
    )
    model = fit_toxicity(docs, docs, max_rows=1000)
    test_docs = create_docs_df(spark, list(enumerate(["zork", "blim", "plain"])))
    scores = values_by_key(
        test_docs.withColumn("score", model.score()), "score", "text"
    )
    assert (
        scores["zork"] > 0.5
        and 0.03 < scores["blim"] < 0.25
        and scores["plain"] < 0.004
    )


def test_edge_case_rows_and_labels_produce_valid_scores(spark):
    # Synthetic data: variants of a fictional insult that share a stem.
    texts = [
        f"note {n} " + ("kind words" if n % 4 else f"Zorkish{n}") for n in range(120)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(120)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (0, 1),
    ]
    long_text = "quiet filler " * 200_000 + "zorkishness"
    docs = documents(spark, [*texts, long_text], "toxic", "counts")
    model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA), max_rows=100)
    rows = collect_and_check_passthrough(docs.withColumn("score", model.score()), docs)
    scores = {row["text"]: row["score"] for row in rows}
    assert all(0 <= row["score"] == scores[row["text"]] <= 1 for row in rows)
    assert scores[None] == scores[""] == scores["one"] < 0.5 < scores[long_text]
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows) - 31


@pytest.mark.parametrize(("labels", "score"), [([], 0.25), ([(3, 0), (4, 0)], 0.125)])
def test_score_falls_back_to_prior_without_informative_terms(spark, labels, score):
    docs = documents(spark, [])
    model = fit_toxicity(docs, create_df(spark, labels, LABELS_SCHEMA))
    assert [row[0] for row in docs.select(model.score()).distinct().collect()] == [
        approx(score)
    ]
    assert drop_toxic(docs.limit(0), model).collect() == []


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_root):
    data_dir = data_root / "sf0.1"
    scored = pd.DataFrame(records(toxicity_scores(spark, str(data_dir))))
    folds = [zlib.crc32(str(doc_id).encode()) % 5 for doc_id in scored.doc_id]
    assert scored.held_out.tolist() == [fold == 0 for fold in folds]
    assert (scored.predicted == (scored.score >= 0.5)).all()
    holdout = scored[scored.held_out].merge(
        pd.read_parquet(data_dir / "labels.parquet"), on="doc_id"
    )
    assert holdout[holdout.toxic == 1].predicted.mean() > 0.85
    assert holdout[holdout.toxic == 0].predicted.mean() < 0.01


def test_holdout_labels_do_not_leak_into_scores(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.01"
    labels = pd.read_parquet(data_dir / "labels.parquet")
    is_holdout = [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    labels.loc[is_holdout, "toxic"] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    pd.read_parquet(data_dir / "documents.parquet").to_parquet(
        tmp_path / "documents.parquet"
    )
    scores = [toxicity_scores(spark, str(path)) for path in (data_dir, tmp_path)]
    assert values_by_key(scores[0], "score", "doc_id") == values_by_key(
        scores[1], "score", "doc_id"
    )
