"""Boosted trees with second-order steps (gradient and curvature of the log loss).

Every level of a tree is one pass over the items: tasks add up gradients and
curvatures per node, feature and value range, and Spark merges the sums. The
items stay packed with the executors between passes. The driver sees only these
sums (at most 16 nodes x features x 256 ranges) and picks the splits. A saved
model is a plain table with one row per tree node.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .stats import ranked_values

RANGES = 256
LEVELS = 5
NODES = 2 ** (LEVELS + 1)
STEP = 0.05
LEAST_GAIN = 1e-6
TIE = 1e-9
# Margins are stored after so many trees; tasks add those of later trees as they read.
TREES_PER_PASS = 10
MODEL_SCHEMA = "tree int, node int, feature string, threshold double, gain double, cover double, value double"


@dataclass
class Tree:
    """Arrays by node number: split feature (-1: leaf), its last range or threshold to the left, and leaf value."""

    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    @classmethod
    def empty(cls) -> Tree:
        return cls(np.full(NODES, -1), np.zeros(NODES), np.zeros(NODES))


def cut_points(items: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Thresholds per feature: midpoints between neighbouring distinct values, at most 255, evenly spread."""
    pairs = F.array(*[F.struct(F.lit(i).alias("feature"), F.col(c).cast("double").alias("x")) for i, c in enumerate(features)])
    values = items.select(F.explode(pairs).alias("p")).select("p.*").distinct()
    ranked = ranked_values(values, ["feature"], "x").select("feature", "value", F.col("first").alias("rank"), "n")
    edge = F.explode(F.array(F.struct((F.col("rank") + 1).alias("i"), F.col("value").alias("low"), F.lit(None).cast("double").alias("high")), F.struct(F.col("rank").alias("i"), F.lit(None).cast("double").alias("low"), F.col("value").alias("high"))))
    edges = ranked.select("feature", "n", edge.alias("e")).select("feature", "n", "e.*")
    step = F.floor((RANGES * F.col("i") + F.col("n") - 1) / F.col("n"))
    spread = (step < RANGES) & (F.floor(step * F.col("n") / RANGES) == F.col("i"))
    inside = (F.col("i") >= 1) & (F.col("i") < F.col("n"))
    chosen = edges.where(inside & ((F.col("n") <= RANGES) | spread)).groupBy("feature", "i").agg(F.max("low").alias("low"), F.max("high").alias("high"))
    points: list[list[float]] = [[] for _ in features]
    for row in chosen.select("feature", ((F.col("low") + F.col("high")) / 2).alias("x")).collect():
        points[row.feature].append(row.x)
    return [np.array(sorted(p)) for p in points]


def _walker() -> Callable[[Tree, np.ndarray], np.ndarray]:
    """A function that leads rows down a tree; built here so that tasks receive its code."""

    def walk(feature: np.ndarray, cut: np.ndarray, rows: np.ndarray) -> np.ndarray:
        node, at = np.ones(len(rows), np.int64), np.arange(len(rows))
        for _ in range(5):
            split = feature[node]
            right = rows[at, np.maximum(split, 0)] >= cut[node]
            node = np.where(split >= 0, 2 * node + right, node)
        return node

    return walk


def _in_ranges(items: DataFrame, features: Sequence[str], cuts: list[np.ndarray], names: list[str], positive_weight: float) -> DataFrame:
    """The items as passes read them: each feature's range (how many thresholds are not above it), label, weight and margin."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [pa.array(np.searchsorted(c, x.to_numpy(), side="right").astype(np.int32)) for c, x in zip(cuts, batch.columns[3:], strict=True)]
            yield pa.RecordBatch.from_arrays([*ranges, *batch.columns[:3]], [*names, "label", "weight", "margin"])

    weight = F.when(F.col("label") == 1, F.lit(float(positive_weight))).otherwise(F.lit(1.0))
    plain = items.select(F.col("label").cast("double"), weight.alias("weight"), F.lit(0.0).alias("margin"), *[F.col(f).cast("double") for f in features])
    schema = ", ".join([*[f"{n} int" for n in names], "label double, weight double, margin double"])
    return materialize(plain.mapInArrow(place, schema), "boosting_rows")


def _with_margins(rows: DataFrame, trees: list[Tree], names: list[str]) -> DataFrame:
    """``rows`` (names, label, weight, margin) with the values of ``trees`` added to the margin."""
    walk, plain = _walker(), [(t.feature, t.cut, t.value) for t in trees]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
            margin = batch.column("margin").to_numpy() + sum(value[walk(feature, cut, x)] for feature, cut, value in plain)
            yield batch.set_column(batch.schema.get_field_index("margin"), "margin", pa.array(margin))

    return rows.mapInArrow(add, rows.schema)


def _blocks(rows: DataFrame, names: list[str]) -> RDD:
    """``rows`` as packed blocks of many rows, which stay with the executors from one pass to the next."""
    kind = _kind(len(names))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = np.empty(batch.num_rows, kind)
            packed["x"] = np.stack([batch.column(c).to_numpy() for c in names], axis=1)
            for c in ("label", "weight", "margin"):
                packed[c] = batch.column(c).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([packed.tobytes()], pa.binary())], ["packed"])

    return rows.mapInArrow(pack, "packed binary").rdd.map(lambda row: bytes(row.packed)).persist(StorageLevel.MEMORY_AND_DISK)


def _kind(count: int) -> np.dtype:
    """A packed row with ``count`` features."""
    return np.dtype([("x", "u1", (count,)), ("label", "f8"), ("weight", "f8"), ("margin", "f8")])


def _sums(blocks: RDD, recent: list[Tree], tree: Tree, level: int, count: int) -> np.ndarray:
    """Gradient and curvature sums [2, node of the level, feature, range]."""
    walk, plain, first, kind = _walker(), [(t.feature, t.cut, t.value) for t in recent], 2**level, _kind(count)
    now, ranges, size = (tree.feature, tree.cut), RANGES, 2**level * count * RANGES

    def add(total: np.ndarray | float, packed: bytes) -> np.ndarray:
        own = np.frombuffer(packed, kind)
        x = own["x"].astype(np.int64)
        margin = own["margin"] + sum(value[walk(feature, cut, x)] for feature, cut, value in plain)
        weight, p = own["weight"], 1 / (1 + np.exp(-margin))
        node = walk(*now, x) - first
        # Rows in leaves of higher levels are done.
        open_rows = node >= 0
        slot = ((node[:, None] * count + np.arange(count)) * ranges + x)[open_rows].ravel()
        parts = weight * (p - own["label"]), weight * p * (1 - p)
        return total + np.stack([np.bincount(slot, np.repeat(part[open_rows], count), size) for part in parts])

    # Partial sums meet in a few tasks first, so the driver adds up few of them however many partitions there are.
    return blocks.treeAggregate(0.0, add, operator.add).reshape(2, first, count, RANGES)


def best_split(g: np.ndarray, h: np.ndarray, cuts: list[np.ndarray]) -> tuple[float, int, int] | None:
    """(gain, feature, cut) of a node from its sums [feature, range]; of equal gains the first feature, then the lowest cut."""
    all_g, all_h = g[0].sum(), h[0].sum()
    left_g, left_h = np.cumsum(g, axis=1)[:, :-1], np.cumsum(h, axis=1)[:, :-1]
    right_g, right_h = all_g - left_g, all_h - left_h
    gain = left_g**2 / (left_h + 1) + right_g**2 / (right_h + 1) - all_g**2 / (all_h + 1)
    allowed = (left_h >= 1) & (right_h >= 1) & (np.arange(RANGES - 1) < np.array([len(c) for c in cuts])[:, None])
    gain = np.where(allowed, gain, -np.inf)
    best = gain.max()
    if not best > LEAST_GAIN:
        return None
    feature, cut = np.unravel_index(np.argmax(gain >= best * (1 - TIE)), gain.shape)
    return float(gain[feature, cut]), int(feature), int(cut)


def fit_second_order(items: DataFrame, features: Sequence[str], positive_weight: float, trees: int = 100) -> DataFrame:
    """Boosted trees on ``items`` (features and a 0/1 ``label``), one row per node.

    Columns: tree, node (1 is the root, 2n and 2n+1 are the children of n),
    feature and threshold (values below it go to 2n), gain, cover (curvature in
    the node) and value (what a leaf adds to the log odds). Missing features
    must have been filled in. Both labels must occur.
    """
    labels = {r[0] for r in items.select("label").distinct().collect()}
    if labels != {0, 1}:
        raise ValueError(f"training needs items of both labels, found {sorted(labels)}")
    cuts, names = cut_points(items, features), [f"x{i}" for i in range(len(features))]

    rows, recent, out = _in_ranges(items, features, cuts, names, positive_weight), [], []
    blocks = _blocks(rows, names)
    for number in range(trees):
        if len(recent) == TREES_PER_PASS:
            blocks.unpersist()
            rows, recent = materialize(_with_margins(rows, recent, names), "boosting_rows"), []
            blocks = _blocks(rows, names)
        tree, open_nodes = Tree.empty(), {1}
        sums_of: dict[int, tuple[float, float]] = {}
        for level in range(LEVELS):
            sums = _sums(blocks, recent, tree, level, len(names))
            split = set()
            for node in sorted(open_nodes):
                g, h = sums[:, node - 2**level]
                sums_of[node] = float(g[0].sum()), float(h[0].sum())
                found = best_split(g, h, cuts)
                if found:
                    gain, feature, cut = found
                    tree.feature[node], tree.cut[node] = feature, cut + 1
                    left = float(g[feature, : cut + 1].sum()), float(h[feature, : cut + 1].sum())
                    sums_of[2 * node] = left
                    sums_of[2 * node + 1] = sums_of[node][0] - left[0], sums_of[node][1] - left[1]
                    out.append((number, node, features[feature], float(cuts[feature][cut]), gain, sums_of[node][1], None))
                    split |= {2 * node, 2 * node + 1}
            open_nodes = split
            if not split:
                break
        for node, (g, h) in sums_of.items():
            if tree.feature[node] < 0:
                tree.value[node] = -STEP * g / (h + 1)
                out.append((number, node, None, None, None, h, float(tree.value[node])))
        recent.append(tree)
    blocks.unpersist()
    return items.sparkSession.createDataFrame(out, MODEL_SCHEMA)


def predict_second_order(model: DataFrame, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """Provider and the ``probability`` that a saved model (a table as ``fit_second_order`` returns) gives it."""
    trees: dict[int, Tree] = {}
    for r in model.collect():
        tree = trees.setdefault(r.tree, Tree.empty())
        if r.feature is None:
            tree.value[r.node] = r.value
        else:
            tree.feature[r.node], tree.cut[r.node] = list(features).index(r.feature), r.threshold
    names = [f"x{i}" for i in range(len(features))]
    placed = rows.select("Provider", *[F.col(f).cast("double").alias(n) for f, n in zip(features, names, strict=True)], F.lit(0.0).alias("margin"))
    return _with_margins(placed, list(trees.values()), names).select("Provider", (1 / (1 + F.exp(-F.col("margin")))).alias("probability"))
