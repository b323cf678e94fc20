"""Laws of the split, folds, weights and SMOTE, on generated and real items."""

import math

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimrisk.operators import features as feature_ops
from claimrisk.operators import sampling
from claimrisk.sources.tables import load_feed


@pytest.fixture(scope="module")
def items(spark, small_dir):
    feed = load_feed(spark, small_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return sampling.items(sampling.training_matrix(table, feed.labels)).cache()


def _make(spark, labels):
    rows = [(f"PRV{i:05d}", *[float((i * 7 + j) % 11) for j in range(9)], y) for i, y in enumerate(labels)]
    schema = "Provider string, " + ", ".join(f"{c} double" for c in sampling.FEATURES) + ", label int"
    return spark.createDataFrame(rows, schema)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(0, 1), min_size=6, max_size=60).filter(lambda ys: 0 < sum(ys) < len(ys)))
def test_split_and_fold_laws(spark, labels):
    df = _make(spark, labels)
    split = {r.Provider: r.split for r in sampling.stratified_split(df).collect()}
    assert len(split) == len(labels)
    counts = {0: labels.count(0), 1: labels.count(1)}
    quotas = sampling.validation_quotas(counts)
    assert sum(quotas.values()) == math.ceil(0.2 * len(labels))
    for c in (0, 1):
        got = sum(1 for i, y in enumerate(labels) if y == c and split[f"PRV{i:05d}"] == "validation")
        assert got == quotas[c]
    folds = sampling.stratified_folds(df).groupBy("label", "fold").count().collect()
    per_class = {}
    for r in folds:
        per_class.setdefault(r.label, {})[r.fold] = r["count"]
    for c, sizes in per_class.items():
        full = [sizes.get(f, 0) for f in range(5)]
        assert max(full) - min(full) <= 1 and sum(full) == counts[c]
    totals = [sum(per_class[c].get(f, 0) for c in per_class) for f in range(5)]
    assert max(totals) - min(totals) <= 1


def test_split_repeats_and_ignores_partitioning(items):
    a = sampling.stratified_split(items).select("Provider", "label", "split")
    b = sampling.stratified_split(items.repartition(5)).select("Provider", "label", "split")
    assert a.exceptAll(b).count() == 0
    c = sampling.stratified_split(items, seed=7).select("Provider", "label", "split")
    assert c.exceptAll(a).count() > 0


def test_weights(items):
    w = sampling.balanced_weights(items).groupBy("label").agg(F.sum("weight").alias("w")).collect()
    n = items.count()
    assert all(abs(r.w - n / 2) < 1e-9 for r in w)
    row = sampling.positive_class_weight(items).first()
    assert row.weight == pytest.approx(row.negatives / row.positives)


def test_scaler_uses_population_std(items):
    scaled = sampling.standard_scale(items)
    stats = scaled.agg(*[F.avg(c).alias(c) for c in sampling.FEATURES]).first()
    assert all(abs(stats[c]) < 1e-9 for c in sampling.FEATURES)
    sd = scaled.agg(F.stddev_pop("total_claims")).first()[0]
    assert sd == pytest.approx(1.0)


def _brute(points, k=5):
    out = {}
    for p, v in points:
        d = sorted((float(np.linalg.norm(np.array(v) - np.array(w))), q, w) for q, w in points if q != p)
        out[p] = [w for _, _, w in d[:k]]
    return out


def test_exact_neighbours_match_brute_force_with_copies(spark):
    # Made-up points: a group of eight identical vectors, a pair, and singles.
    rows = [(f"P{i:03d}", [1.0, 2.0]) for i in range(8)] + [("Q1", [5.0, 5.0]), ("Q2", [5.0, 5.0])]
    rows += [(f"S{i}", [float(i), float(i * i % 7)]) for i in range(10)]
    df = spark.createDataFrame([(p, v[0], v[1], 1) for p, v in rows], "Provider string, a double, b double, label int")
    pts = sampling.minority_points(df, ["a", "b"], 1)
    got = {}
    for r in sampling.nearest_neighbours(pts, 2).collect():
        got.setdefault(r.Provider, {})[r.slot] = list(r.nvec)
    expected = _brute(rows)
    for p, nbrs in expected.items():
        assert [got[p][s] for s in range(5)] == nbrs, p


def _points(spark, vectors):
    columns = [f"f{i}" for i in range(len(vectors[0]))]
    rows = [(f"P{i:04d}", *map(float, v), 1) for i, v in enumerate(vectors)]
    df = spark.createDataFrame(rows, f"Provider string, {', '.join(c + ' double' for c in columns)}, label int")
    return [(r[0], list(r[1:-1])) for r in rows], sampling.minority_points(df, columns, 1)


@pytest.mark.parametrize("shape", ["clusters", "one line", "grid with ties", "few"])
def test_exact_neighbours_match_brute_force(spark, shape):
    rng = np.random.default_rng(4)
    vectors = {
        "clusters": np.concatenate([rng.normal(c, s, (90, 3)) for c, s in ((0, 1), (5, 0.01), (1e6, 1000))] + [[[1e9, 0, 0]]]),
        "one line": np.c_[np.ones(300), rng.permutation(300) ** 2, np.zeros(300)],
        "grid with ties": rng.integers(0, 6, (300, 3)),
        "few": rng.normal(0, 1, (6, 3)),
    }[shape]
    rows, points = _points(spark, vectors)
    got = {}
    for r in sampling.nearest_neighbours(points, 3).collect():
        got.setdefault(r.Provider, {})[r.slot] = list(r.nvec)
    expected = _brute(rows)
    assert {p: [got[p][s] for s in range(5)] for p in got} == expected


def test_one_neighbour_search_serves_all_folds(spark, monkeypatch):
    """Filtered lists give the neighbours that a search of each part finds, copies and ties included."""
    rng = np.random.default_rng(8)
    vectors = np.concatenate([rng.normal(0, 1, (150, 2)), rng.integers(0, 4, (60, 2)), np.full((30, 2), 9.0), [[50.0, 50.0]] * 4])
    rows = [(f"P{i:04d}", float(a), float(b), 1, i % 5) for i, (a, b) in enumerate(vectors)]
    rows += [(f"N{i:04d}", 0.0, float(i), 0, i % 5) for i in range(300)]
    df = spark.createDataFrame(rows, "Provider string, a double, b double, label int, fold int")
    known = sampling.wide_neighbours(df, ["a", "b"])
    searched = []
    search = sampling.cell_pairs
    monkeypatch.setattr(sampling, "cell_pairs", lambda queries, *rest: searched.append(queries.count()) or search(queries, *rest))
    for part, most in ((df.where("fold != 0"), 10), (df.where("fold != 3"), 10), (df.where("fold = 1"), 50)):
        searched.clear()
        left = [(r.Provider, [r.a, r.b]) for r in part.where("label = 1").collect()]
        got = {}
        for r in sampling.nearest_neighbours(sampling.minority_points(part, ["a", "b"], 1), 2, known=known).collect():
            got.setdefault(r.Provider, {})[r.slot] = list(r.nvec)
        assert {p: [near[s] for s in range(5)] for p, near in got.items()} == _brute(left)
        assert sum(searched) <= most


def test_oversampling_with_known_neighbours_is_the_same(items):
    part = sampling.stratified_folds(items, k=3)
    known = sampling.wide_neighbours(part)
    part = part.where("fold != 1").drop("fold")
    a, b = sampling.smote(part, known=known), sampling.smote(part)
    assert a.where("synthetic").count() > 0
    assert a.exceptAll(b).count() == b.exceptAll(a).count() == 0


def test_smote_laws(items):
    out = sampling.smote(items).cache()
    counts = {(r.label, r.synthetic): r["count"] for r in out.groupBy("label", "synthetic").count().collect()}
    real = {c: counts.get((c, False), 0) for c in (0, 1)}
    minority = min(real, key=real.get)
    assert real[minority] + counts.get((minority, True), 0) == max(real.values())
    assert out.where("NOT synthetic").drop("synthetic").exceptAll(items.select(*out.columns[:-1])).count() == 0
    synth = out.where("synthetic").collect()
    assert all(r.Provider is None for r in synth)
    pts = np.array([[r[c] for c in sampling.FEATURES] for r in items.where(F.col("label") == minority).collect()])
    near = {tuple(p): sorted(pts.tolist(), key=lambda q: np.linalg.norm(p - q))[1:6] for p in pts}
    for r in synth:
        v = np.array([r[c] for c in sampling.FEATURES])
        # On the way from a point to one of its five nearest.
        assert any(abs(np.linalg.norm(v - x) + np.linalg.norm(v - y) - np.linalg.norm(np.subtract(x, y))) < 1e-5 for x, ys in near.items() for y in ys)


def test_smote_needs_six_minority_rows(spark):
    with pytest.raises(ValueError):
        sampling.smote(_make(spark, [1] * 5 + [0] * 20))


def test_scoring_matrix_rejects_missing_columns(spark):
    roster = spark.createDataFrame([("P1",)], "Provider string")
    features = spark.createDataFrame([("P1", 1.0)], "Provider string, total_claims double")
    with pytest.raises(ValueError):
        sampling.scoring_matrix(roster, features)
