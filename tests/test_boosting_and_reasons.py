"""Second-order boosting against a plain version, and forest reasons that add up to the probability."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimrisk.operators import boosting, explain, models

FEATURES = ["a", "b"]


def made_up_items(spark, n=400, seed=1):
    """Made-up providers whose label depends on both features; ``a`` has more than 256 distinct values."""
    rng = np.random.default_rng(seed)
    a, b = np.round(rng.normal(size=n), 4), rng.integers(0, 6, n).astype(float)
    label = (a + b / 3 + rng.normal(scale=0.5, size=n) > 1.2).astype(int)
    rows = [(f"P{i}", float(a[i]), float(b[i]), int(label[i])) for i in range(n)]
    return rows, spark.createDataFrame(rows, "Provider string, a double, b double, label int").repartition(3)


def plain_boosting(x, label, weight, trees):
    """[(tree, node, feature, threshold, gain, cover, value)] by trying all thresholds at every node."""
    cuts = []
    for f in range(x.shape[1]):
        v = np.unique(x[:, f])
        d = len(v)
        places = range(1, d) if d <= 256 else sorted({k * d // 256 for k in range(1, 256)})
        cuts.append([(v[i - 1] + v[i]) / 2 for i in places])
    margin, out = np.zeros(len(x)), []
    for t in range(trees):
        p = 1 / (1 + np.exp(-margin))
        g, h = weight * (p - label), weight * p * (1 - p)

        def grow(node, rows):
            total_g, total_h = g[rows].sum(), h[rows].sum()
            best = None
            for f in range(x.shape[1]) if node < 32 else ():
                for c in cuts[f]:
                    left = rows[x[rows, f] < c]
                    left_g, left_h = g[left].sum(), h[left].sum()
                    if left_h < 1 or total_h - left_h < 1:
                        continue
                    gain = left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1) - total_g**2 / (total_h + 1)
                    if gain > 1e-6 and (best is None or gain > best[0] * (1 + 1e-9)):
                        best = (gain, f, c)
            if best is None:
                value = -0.05 * total_g / (total_h + 1)
                margin[rows] += value
                out.append((t, node, None, None, None, total_h, value))
                return
            gain, f, c = best
            out.append((t, node, FEATURES[f], c, gain, total_h, None))
            grow(2 * node, rows[x[rows, f] < c])
            grow(2 * node + 1, rows[x[rows, f] >= c])

        grow(1, np.arange(len(x)))
    return sorted(out, key=lambda r: r[:2]), 1 / (1 + np.exp(-margin))


def test_same_trees_as_the_plain_version(spark):
    rows, items = made_up_items(spark)
    x, label = np.array([r[1:3] for r in rows]), np.array([r[3] for r in rows])
    weight = np.where(label == 1, 2.5, 1.0)
    want, probability = plain_boosting(x, label, weight, 12)
    model = boosting.fit_second_order(items, FEATURES, 2.5, trees=12)
    got = sorted((tuple(r) for r in model.collect()), key=lambda r: r[:2])
    assert [r[:3] for r in got] == [r[:3] for r in want] and len(want) > 60
    for mine, other in zip(got, want, strict=True):
        assert [v for v in mine[3:] if v is not None] == pytest.approx([v for v in other[3:] if v is not None], rel=1e-9)
    scored = {r.Provider: r.probability for r in boosting.predict_second_order(model, items, FEATURES).collect()}
    assert [scored[r[0]] for r in rows] == pytest.approx(probability.tolist(), rel=1e-9)


def test_one_class_is_an_error(spark):
    _, items = made_up_items(spark, 50)
    with pytest.raises(ValueError, match="both labels"):
        boosting.fit_second_order(items.where("label = 1"), FEATURES, 1.0)


def test_reasons_add_up_to_the_models_probability(spark):
    _, items = made_up_items(spark)
    forest = models.fit_forest(items.withColumn("w", F.col("label") + 1.0), FEATURES, trees=8, weight_col="w")
    reasons = explain.score_reasons(forest, items, FEATURES).toPandas()
    model = {r.Provider: r.probability for r in models.predict(forest, items, FEATURES).collect()}
    assert len(reasons) == 800 and reasons.base.nunique() == 1
    for provider, own in reasons.groupby("Provider"):
        assert own.base.iloc[0] + own.contribution.sum() == pytest.approx(model[provider], abs=1e-9)
        ranked = own.sort_values("rank")
        assert ranked["rank"].tolist() == [1, 2] and ranked.contribution.is_monotonic_decreasing


def test_ranges_count_the_thresholds_that_are_not_above_a_value(spark):
    items = spark.createDataFrame([(0, 0.5), (0, 1.5), (1, 2.0), (1, 9.0)], "label int, x double")
    rows = boosting._in_ranges(items, ["x"], [np.array([1.5, 3.0])], ["x0"], 4.0)
    assert sorted((r.x0, r.label, r.weight, r.margin) for r in rows.collect()) == [(0, 0.0, 1.0, 0.0), (1, 0.0, 1.0, 0.0), (1, 1.0, 4.0, 0.0), (2, 1.0, 4.0, 0.0)]
