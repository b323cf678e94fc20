"""Model inputs and model scores: hand-made rows, label checks and output laws."""

import pytest
from pyspark.sql import functions as F

from claimrisk.operators import sampling
from claimrisk.plans import comparison, exploration
from oracle import data_dir


@pytest.fixture(scope="module")
def made_up(spark):
    """Three providers, one with missing features, and labels with made-up faults."""
    columns = ", ".join(f"{c} double" for c in sampling.FEATURES)
    rows = [(p, *[None if p == "P2" and i > 3 else float(i + n) for i in range(9)]) for n, p in enumerate(["P1", "P2", "P3"])]
    labels = [("P1", "Yes"), ("P1", "Yes"), ("P2", "No"), ("P3", " No"), ("P3", None), ("P4", "Yes")]
    return spark.createDataFrame(rows, f"Provider string, {columns}"), spark.createDataFrame(labels, "Provider string, PotentialFraud string")


def test_matrices(spark, made_up):
    features, labels = made_up
    rows = sorted(tuple(r) for r in sampling.training_matrix(features, labels).collect())
    first = ("P1", *[float(i) for i in range(9)], 1)
    assert rows == [first, first, ("P2", 1.0, 2.0, 3.0, 4.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0)]
    roster = spark.createDataFrame([("P2",), ("P9",), ("P9",)], "Provider string")
    scored = sorted(tuple(r) for r in sampling.scoring_matrix(roster, features).collect())
    assert scored == [rows[2][:-1], ("P9", *[0.0] * 9)]


def test_strict_training_fails_on_a_padded_label(made_up):
    _, labels = made_up
    assert sampling.check_labels(labels) == 2
    with pytest.raises(ValueError, match="2 label rows"):
        sampling.check_labels(labels, strict=True)


def test_dropped_and_imputed_columns(made_up):
    features, _ = made_up
    assert "total_claims" not in sampling.drop_features(features, ["total_claims"]).columns
    with pytest.raises(ValueError, match="nope"):
        sampling.drop_features(features, ["nope"])
    assert sampling.drop_features(features, ["nope"], strict=False).columns == features.columns
    assert sampling.impute_zero(features, sampling.FEATURES).where("avg_patient_age = 0").count() == 1


def test_approximate_medians_are_middle_values(spark, small_dir):
    """Each is a value of its class with at most half of the values below and half above it."""
    table = exploration.labelled_features(spark, small_dir).where("PotentialFraud is not null").collect()
    medians = exploration.approx_medians_by_class_job(spark, small_dir).collect()
    assert len(medians) == 2
    for row in medians:
        members = [r for r in table if r.PotentialFraud == (row.fraud_label == "Fraudulent")]
        for name in row.asDict().keys() - {"fraud_label"}:
            values = [r[name] for r in members if r[name] is not None]
            assert row[name] in values
            assert sum(v < row[name] for v in values) <= len(values) / 2 >= sum(v > row[name] for v in values)


def test_holdout_results_agree_with_their_scores(spark):
    """The comparison, the best model and its confusion follow from the validation scores."""
    train, valid = comparison._parts(spark, data_dir("sf0.01"))
    held = comparison.holdout(train, valid)
    n = valid.count()
    assert {r.model: r["count"] for r in held.scores.groupBy("model").count().collect()} == dict.fromkeys(comparison.MODEL_ORDER, n)
    table = {r.model: r for r in held.comparison.collect()}
    for name, row in table.items():
        pairs = held.scores.where(F.col("model") == name).select("label", "probability").collect()
        ones, zeros = ([r.probability for r in pairs if r.label == y] for y in (1, 0))
        wins = sum((a > b) + 0.5 * (a == b) for a in ones for b in zeros)
        assert row.roc_auc == pytest.approx(wins / (len(ones) * len(zeros)), abs=6e-5)
    best = held.best.first()
    assert best.roc_auc == max(r.roc_auc for r in table.values()) >= 0.8
    assert best.model == next(m for m in comparison.MODEL_ORDER if table[m].roc_auc == best.roc_auc)
    assert held.best_confusion.agg(F.sum("count")).first()[0] == n
    top = held.best_top_features.orderBy("rank").collect()
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)
