"""Model fits: the logistic optimum, tree importances, probabilities, leakage."""

import threading

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.operators import features as feature_ops
from claimrisk.operators import models, sampling
from claimrisk.plans import comparison
from claimrisk.sources.tables import load_feed


@pytest.fixture(scope="module")
def items(spark, small_dir):
    feed = load_feed(spark, small_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return sampling.items(sampling.training_matrix(table, feed.labels)).cache()


def _newton(x, y, iters=100):
    """Minimize 0.5|w|^2 + sum log(1 + exp(-s(w.x + b))) with an unpenalized intercept."""
    n, d = x.shape
    xb = np.hstack([x, np.ones((n, 1))])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[d, d] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xb @ theta))
        grad = xb.T @ (p - y) + reg @ theta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + reg
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_logistic_matches_the_c1_objective(items):
    scaled = sampling.standard_scale(items).cache()
    model = models.fit_logistic(scaled)
    rows = scaled.collect()
    x = np.array([[r[c] for c in sampling.FEATURES] for r in rows])
    y = np.array([r.label for r in rows], dtype=float)
    theta = _newton(x, y)
    assert np.allclose(model.coefficients.toArray(), theta[:-1], atol=1e-3)
    assert model.intercept == pytest.approx(theta[-1], abs=1e-3)


def test_forest_importances_and_probabilities(items, spark):
    model = models.fit_forest(sampling.balanced_weights(items), trees=20, weight_col="weight")
    imp = models.feature_importances(model).collect()
    assert len(imp) == 9 and all(r.importance >= 0 for r in imp)
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    pred = models.predict(model, items).collect()
    assert all(0.0 <= r.probability <= 1.0 for r in pred)
    assert all(r.default_class == int(r.probability > 0.5) for r in pred)
    top = models.top_features(models.feature_importances(model)).collect()
    assert [r["rank"] for r in top] == list(range(1, 10))
    assert [r.importance for r in top] == sorted((r.importance for r in top), reverse=True)


def test_validation_rows_do_not_leak_into_preparation(items):
    """Changing validation rows' features leaves the split, scaler and oversampled rows unchanged."""
    split = sampling.stratified_split(items)
    held = split.where("split = 'validation'").select("Provider", "label").withColumn("_held", F.lit(True))
    altered = (
        items.join(held, ["Provider", "label"], "left")
        .withColumn(
            "total_claims",
            F.when(F.col("_held"), F.col("total_claims") + F.lit(1e6)).otherwise(F.col("total_claims")),
        )
        .drop("_held")
    )

    def prepared(df):
        part = sampling.stratified_split(df).where("split = 'train'").drop("split")
        return comparison._prepared(part, 42)

    a, b = prepared(items), prepared(altered)
    for name in ("logistic_regression", "random_forest"):
        assert a[name][0].exceptAll(b[name][0]).count() == 0
    assert a["logistic_regression"][1] == b["logistic_regression"][1]


def test_cross_validation_scores_and_means(spark, monkeypatch):
    """Every item is scored once, by models that did not see it, and the report holds plain fold means."""
    rng = np.random.default_rng(3)
    labels = [int(i % 4 == 0) for i in range(120)]
    rows = [(f"PRV{i:04d}", *map(float, rng.normal(y, 1.0, len(sampling.FEATURES))), y) for i, y in enumerate(labels)]
    schema = "Provider string, " + ", ".join(f"{c} double" for c in sampling.FEATURES) + ", label int"
    train = spark.createDataFrame(rows, schema)
    # Two of the three models keep the test short; boosted trees share the forest's rows.
    monkeypatch.setattr(comparison, "MODEL_ORDER", ("logistic_regression", "random_forest"))
    seen = []
    fit = comparison.fit_model
    monkeypatch.setattr(comparison, "fit_model", lambda name, part, **kw: seen.append((name, {r[0] for r in part.select("Provider").collect()})) or fit(name, part, **kw))
    scores = comparison.cross_validation_scores(train, k=3)
    found = scores.collect()
    assert sorted((r.model, r.Provider) for r in found) == sorted((m, r[0]) for m in comparison.MODEL_ORDER for r in rows)
    parts = {(r.model, r.fold): {x.Provider for x in found if (x.model, x.fold) == (r.model, r.fold)} for r in found}
    everyone = {r[0] for r in rows}
    assert sorted((m, sorted(everyone - held)) for (m, _), held in parts.items()) == sorted((m, sorted(p - {None})) for m, p in seen)

    monkeypatch.setattr(comparison, "cross_validation_scores", lambda *_: scores)
    for r in comparison.cross_validate(train, k=3).collect():
        auc, f1 = [], []
        for fold in range(3):
            part = [(x.probability, x.label) for x in found if (x.model, x.fold) == (r.model, fold)]
            good, bad = [p for p, y in part if y], [p for p, y in part if not y]
            auc.append(sum((g > b) + 0.5 * (g == b) for g in good for b in bad) / len(good) / len(bad))
            hits, alarms = sum(p > 0.5 for p in good), sum(p > 0.5 for p, _ in part)
            f1.append(2 * hits / (alarms + len(good)))
        assert r.roc_auc == pytest.approx(np.mean(auc), abs=6e-5)
        assert r.f1 == pytest.approx(np.mean(f1), abs=6e-5)
        assert r.roc_auc > 0.9


def test_chains_of_short_jobs_run_side_by_side_after_the_forests(spark, monkeypatch):
    """No fold's boosted trees wait for another fold's, and no forest competes with them."""
    rows = [(f"PRV{i:04d}", i % 2, 0.5) for i in range(20)]
    train = spark.createDataFrame(rows, "Provider string, label int, probability double")
    together, order = threading.Barrier(10, timeout=60), []

    def fit(name, part, **_):
        order.append(name)
        if name != "random_forest":
            together.wait()

    monkeypatch.setattr(comparison.sampling, "wide_neighbours", lambda *_: None)
    monkeypatch.setattr(comparison, "prepare_rows", lambda name, part, *_, **__: (part, None))
    monkeypatch.setattr(comparison, "fit_model", fit)
    monkeypatch.setattr(comparison, "score_rows", lambda name, model, held, scaler: held.withColumn("model", F.lit(name)))
    assert comparison.cross_validation_scores(train).count() == 3 * len(rows)
    assert order[:5] == ["random_forest"] * 5


def test_boosting_rows_lie_in_few_even_partitions(spark):
    many = models.in_large_parts(spark.range(0, 120_000, 1, 40))
    assert many.count() == 120_000 and many.rdd.getNumPartitions() == 3
    assert models.in_large_parts(spark.range(0, 100, 1, 4)).rdd.getNumPartitions() == 4
