"""Forests grown on many rows: sums only for large nodes, whole branches below them."""

import numpy as np
import pytest

from claimrisk.operators import explain, forest, models


def test_large_forest_sums_only_large_nodes_and_grows_full_trees(spark, monkeypatch):
    rng = np.random.default_rng(5)
    a, b, c = rng.normal(size=3000).round(3), rng.integers(0, 9, 3000), rng.normal(size=3000)
    label = ((a > 0.3) ^ (b > 5)).astype(int)
    rows = [(f"P{i}", float(a[i]), float(b[i]), float(c[i]), int(label[i]), float(1 + label[i])) for i in range(3000)]
    items = spark.createDataFrame(rows, "Provider string, a double, b double, c double, label int, w double").repartition(3)
    names = ["a", "b", "c"]
    monkeypatch.setattr(models, "MLLIB_FOREST_ROWS", 1000)
    monkeypatch.setattr(forest, "ROWS_TOGETHER", 500)
    asked, sums = [], forest._node_sums
    monkeypatch.setattr(forest, "_node_sums", lambda *args: asked.append(sums(*args)) or asked[-1])
    model = models.fit_forest(items, names, trees=10, weight_col="w")

    sizes = np.concatenate([s[:, 2, 0].sum(axis=1) for s in asked])
    assert len(sizes) > 20 and sizes.min() > 500
    path = str(forest.fresh_path(spark, "saved"))
    model.save(path)
    nodes = {(r.treeID, r.id): r for r in spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()}
    assert {t for t, _ in nodes} == set(range(10))
    for (tree, _), node in nodes.items():
        if node.leftChild >= 0:
            left, right = nodes[tree, node.leftChild], nodes[tree, node.rightChild]
            assert left.rawCount + right.rawCount == node.rawCount
            assert np.add(left.impurityStats, right.impurityStats) == pytest.approx(node.impurityStats)
        else:
            assert min(node.impurityStats) == 0 or node.rawCount < 50
    assert all(2700 < nodes[t, 0].rawCount < 3300 for t in range(10))
    found = {r.Provider: r for r in models.predict(model, items, names).collect()}
    assert np.mean([found[r[0]].default_class == r[4] for r in rows]) > 0.99
    reasons = explain.score_reasons(model, items.limit(5), names).select("Provider", "Probability").distinct().collect()
    assert [r.Probability for r in reasons] == pytest.approx([found[r.Provider].probability for r in reasons])
