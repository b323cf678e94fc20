"""Growing the trees of a random forest on many rows.

MLlib adds up all features' value ranges for every node that it splits, also for
the many deep nodes that hold a few rows each, so the cost of full-grown trees
rises faster than the rows. Here only nodes with more than ``ROWS_TOGETHER`` rows
are split that way. Below them, a node's rows come together in one task, which
grows the rest of that branch. The result is an MLlib model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path, materialize

RANGES = 256
ROWS_TOGETHER = 100_000
# Nodes whose sums one pass over the rows collects.
NODES_PER_PASS = 1_000
NODE_SCHEMA = "tree int, top int, id int, zeros double, ones double, count long, gain double, left int, right int, feature int, cut int"


def _tools(seed: int):
    """Functions for the driver and the tasks; built here so that tasks receive their code."""
    # Chances of at most 0, 1, 2, ... occurrences of a row in a sample with replacement.
    chances = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 17)]))

    def drawn(ids: np.ndarray, tree: int) -> np.ndarray:
        """How often each row occurs in a tree's sample."""
        z = ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64((seed * 1_000_003 + tree) % 2**63)
        for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 0x9E3779B97F4A7C15)):
            z = (z ^ (z >> np.uint64(shift))) * np.uint64(factor)
        return np.searchsorted(chances, (z >> np.uint64(11)) * 2.0**-53, side="right")

    def walk(tree: np.ndarray, x: np.ndarray) -> np.ndarray:
        """The last node that each row reaches; ``tree`` has the columns left, right, feature and cut."""
        node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
        while len(moving := moving[tree[node[moving], 0] >= 0]):
            left, right, feature, cut = tree[node[moving]].T
            node[moving] = np.where(x[moving, feature] <= cut, left, right)
        return node

    def choose(sums: np.ndarray) -> tuple[float, int, int] | None:
        """(gain, feature, cut) with the purest children, from weights [class, feature, range]."""
        classes = sums[:, 0].sum(axis=1)
        total = classes.sum()
        left = sums.cumsum(axis=2)[:, :, :-1]
        right = classes[:, None, None] - left
        on_left, on_right = left[0] + left[1], right[0] + right[1]
        least = total * 1e-9
        filled = (on_left > least) & (on_right > least)
        pure = (left[0] ** 2 + left[1] ** 2) / np.maximum(on_left, least) + (right[0] ** 2 + right[1] ** 2) / np.maximum(on_right, least)
        gain = np.where(filled, (pure - (classes**2).sum() / total) / total, 0.0)
        best = gain.max()
        if best <= 1e-12:
            return None
        # Gains that differ only by rounding are ties.
        feature, cut = divmod(int(np.argmax(gain >= best * (1 - 1e-9))), gain.shape[1])
        return float(gain[feature, cut]), feature, cut

    def read(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Ranges [row, feature], labels, weights and row numbers."""
        x = np.stack([c.to_numpy() for c in batch.columns[3:]], axis=1)
        return x, batch.column("label").to_numpy(), batch.column("weight").to_numpy(), batch.column("id").to_numpy()

    return drawn, walk, choose, read



def _in_ranges(train: DataFrame, names: list[str], cuts: list[np.ndarray], weight: str | None) -> DataFrame:
    """The rows as tasks read them: number, label, weight and each feature's range."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges = [pa.array(np.searchsorted(c, x.to_numpy()).astype(np.int16)) for c, x in zip(cuts, batch.columns[3:], strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *ranges], ["id", "label", "weight", *[f"x{i}" for i in range(len(cuts))]])

    weighed = F.col(weight).cast("double") if weight else F.lit(1.0)
    plain = train.select(
        F.monotonically_increasing_id().alias("id"), F.col("label").cast("int"), weighed.alias("weight"), *[F.col(c).cast("double") for c in names]
    )
    schema = "id long, label int, weight double, " + ", ".join(f"x{i} short" for i in range(len(names)))
    return materialize(plain.mapInArrow(place, schema), "forest-rows")


def _node_sums(rows: DataFrame, trees: list[np.ndarray], asked: list[tuple[int, int]], tried: np.ndarray, seed: int) -> np.ndarray:
    """Sums [node, kind, tried feature, range] of the ``asked`` (tree, node); kinds: weight of zeros, of ones, and rows."""
    drawn, walk, _, read = _tools(seed)
    most, ranges = tried.shape[1], RANGES
    by_tree = {}
    for at, (tree, node) in enumerate(asked):
        by_tree.setdefault(tree, (trees[tree], []))[1].append((node, at))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(tried), 3 * most * ranges))
        for batch in batches:
            x, label, weight, ids = read(batch)
            for tree, (arrays, nodes) in by_tree.items():
                times, reached = drawn(ids, tree), walk(arrays, x)
                for node, at in nodes:
                    some = np.flatnonzero((reached == node) & (times > 0))
                    place = np.arange(most) * ranges + x[some][:, tried[at]]
                    kinds = np.concatenate([place + label[some, None] * most * ranges, place + 2 * most * ranges])
                    parts = np.concatenate([weight[some] * times[some], times[some]])
                    total[at] += np.bincount(kinds.ravel(), np.repeat(parts, most), total.shape[1])
        total = total.ravel()
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["slot", "total"])

    found = rows.mapInArrow(add, "slot long, total double").groupBy("slot").agg(F.sum("total").alias("total")).toPandas()
    sums = np.zeros(len(asked) * 3 * most * ranges)
    sums[found.slot.to_numpy()] = found.total.to_numpy()
    return sums.reshape(len(asked), 3, most, ranges)


def _grow_tops(rows: DataFrame, count: int, features: int, trees: int, tries: int, depth: int, seed: int) -> tuple[list[list[list]], list[set[int]]]:
    """Nodes of each tree, split while they have many rows, and those to be grown further with their rows.

    A node is a list: weight of zeros, weight of ones, rows, gain, left, right, feature, cut.
    """
    _, _, choose, _ = _tools(seed)
    rng = np.random.default_rng(seed)
    tops = [[[0.0, 0.0, count, -1.0, -1, -1, -1, -1]] for _ in range(trees)]
    below: list[set[int]] = [set() for _ in range(trees)]
    todo = [(tree, 0, 0) for tree in range(trees)]
    while todo:
        later = []
        for tree, node, level in todo:
            if tops[tree][node][2] <= ROWS_TOGETHER:
                below[tree].add(node)
            else:
                later.append((tree, node, level))
        todo = []
        for start in range(0, len(later), NODES_PER_PASS):
            part = later[start : start + NODES_PER_PASS]
            tried = np.array([rng.permutation(features)[:tries] for _ in part])
            arrays = [np.array([n[4:] for n in top], np.int64) for top in tops]
            for (tree, node, level), chances, sums in zip(part, tried, _node_sums(rows, arrays, [p[:2] for p in part], tried, seed), strict=True):
                here = tops[tree][node]
                here[:3] = *sums[:2, 0].sum(axis=1).tolist(), int(sums[2, 0].sum())
                found = choose(sums[:2]) if level < depth and min(here[:2]) > 0 else None
                if found:
                    gain, which, cut = found
                    split = sums[:, which, : cut + 1].sum(axis=1), sums[:, which, cut + 1 :].sum(axis=1)
                    here[3:] = gain, len(tops[tree]), len(tops[tree]) + 1, int(chances[which]), cut
                    for zeros, ones, n in split:
                        if min(zeros, ones) > 0:
                            todo.append((tree, len(tops[tree]), level + 1))
                        tops[tree].append([float(zeros), float(ones), int(n), -1.0, -1, -1, -1, -1])
    return tops, below


def _grow_below(rows: DataFrame, tops: list[list[list]], below: list[set[int]], features: int, tries: int, depth: int, seed: int) -> DataFrame:
    """The branches under the nodes ``below``, each grown in one task; ``id`` numbers a branch's nodes, 0 being the node itself."""
    drawn, walk, choose, read = _tools(seed)
    ranges, kind = RANGES, np.dtype([("x", "u1", features), ("label", "u1"), ("times", "u1"), ("weight", "f8")])
    trees = {t: (np.array([n[4:] for n in top], np.int64), sorted(below[t])) for t, top in enumerate(tops) if below[t]}
    levels = {}
    for tree, top in enumerate(tops):
        levels[tree, 0] = 0
        for node, (*_, left, right, _, _) in enumerate(top):
            if left >= 0:
                levels[tree, left] = levels[tree, right] = levels[tree, node] + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, label, weight, ids = read(batch)
            out = []
            for tree, (arrays, nodes) in trees.items():
                times, reached = drawn(ids, tree), walk(arrays, x)
                for node in nodes:
                    some = np.flatnonzero((reached == node) & (times > 0))
                    packed = np.empty(len(some), kind)
                    packed["x"], packed["label"], packed["times"], packed["weight"] = x[some], label[some], times[some], weight[some]
                    out.append((tree, node, packed.tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.int32(), pa.binary()))], ["tree", "top", "packed"])

    def grow(frame: pd.DataFrame) -> pd.DataFrame:
        tree, top = int(frame.tree.iloc[0]), int(frame.top.iloc[0])
        own = np.frombuffer(b"".join(frame.packed), kind)
        x, label, times = own["x"].astype(np.int64), own["label"].astype(np.int64), own["times"]
        weight, rng, step = own["weight"] * times, np.random.default_rng([seed, tree, top]), np.arange(tries) * ranges
        nodes, todo = [], [(np.arange(len(own)), levels[tree, top], None, 0)]
        while todo:
            at, level, parent, side = todo.pop()
            if parent:
                parent[side] = len(nodes)
            zeros, ones = np.bincount(label[at], weight[at], 2).tolist()
            node = [zeros, ones, int(times[at].sum()), -1.0, -1, -1, -1, -1]
            nodes.append(node)
            if level < depth and min(zeros, ones) > 0:
                tried = rng.permutation(features)[:tries]
                place = x[at[:, None], tried] + step + label[at, None] * tries * ranges
                found = choose(np.bincount(place.ravel(), np.repeat(weight[at], tries), 2 * tries * ranges).reshape(2, tries, ranges))
                if found:
                    gain, which, cut = found
                    node[3], node[6], node[7] = gain, int(tried[which]), cut
                    left = x[at, tried[which]] <= cut
                    todo += [(at[~left], level + 1, node, 5), (at[left], level + 1, node, 4)]
        grown = pd.DataFrame(nodes, columns=["zeros", "ones", "count", "gain", "left", "right", "feature", "cut"])
        return grown.assign(tree=tree, top=top, id=np.arange(len(nodes)))[[c.split()[0] for c in schema.split(", ")]]

    schema = NODE_SCHEMA
    return materialize(rows.mapInArrow(deal, "tree int, top int, packed binary").groupBy("tree", "top").applyInPandas(grow, schema), "forest-branches")


def fit_large_forest(train: DataFrame, names: Sequence[str], settings: RandomForestClassifier, count: int, weight: str | None = None) -> RandomForestClassificationModel:
    """A forest with the trees, depth and seed of ``settings``, fitted on ``count`` rows with a 0/1 ``label``.

    Like MLlib's, every tree has its own sample with replacement, and every node
    tries the square root of the number of features, each cut into at most 256 ranges.
    """
    spark, names, seed = train.sparkSession, list(names), settings.getSeed()
    edges = train.approxQuantile(names, [i / RANGES for i in range(1, RANGES)], 0.1 / RANGES)
    cuts = [np.unique(np.array(e, float)) for e in edges]
    rows = _in_ranges(train, names, cuts, weight)
    tries, depth = int(np.ceil(np.sqrt(len(names)))), settings.getMaxDepth()
    tops, below = _grow_tops(rows, count, len(names), settings.getNumTrees(), tries, depth, seed)
    branches = _grow_below(rows, tops, below, len(names), tries, depth, seed)

    # A branch's first node takes the place of the node it grew from; the others follow behind all before them.
    following, starts = [len(top) for top in tops], []
    for r in branches.groupBy("tree", "top").count().orderBy("tree", "top").collect():
        starts.append((r["tree"], r["top"], following[r["tree"]]))
        following[r["tree"]] += r["count"] - 1
    moved = branches.join(F.broadcast(spark.createDataFrame(starts, "tree int, top int, start int")), ["tree", "top"])
    later = {c: F.when(F.col(c) > 0, F.col("start") + F.col(c) - 1).otherwise(F.col(c)) for c in ("left", "right")}
    moved = moved.withColumns({"id": F.when(F.col("id") == 0, F.col("top")).otherwise(F.col("start") + F.col("id") - 1), **later}).drop("start")
    kept = [(t, n, n, *node) for t, top in enumerate(tops) for n, node in enumerate(top) if n not in below[t]]
    nodes = moved.unionByName(spark.createDataFrame(kept, NODE_SCHEMA)) if kept else moved
    return _as_model(nodes, cuts, settings, weight)


def _as_model(nodes: DataFrame, cuts: list[np.ndarray], settings: RandomForestClassifier, weight: str | None) -> RandomForestClassificationModel:
    """An MLlib model with these trees, through its saved form; a forest of two rows lends the rest of that form."""
    spark, width = nodes.sparkSession, len(cuts)
    two = spark.createDataFrame([(Vectors.dense([float(y)] * width), y, 1.0) for y in (0, 1)], ["features", "label", weight or "weight"])
    form, path = fresh_path(spark, "forest-form"), fresh_path(spark, "forest")
    settings.fit(two).save(form)
    spark.read.text(f"{form}/metadata").coalesce(1).write.text(f"{path}/metadata")
    spark.read.parquet(f"{form}/treesMetadata").write.parquet(f"{path}/treesMetadata")
    total, inner = F.col("zeros") + F.col("ones"), F.col("left") >= 0
    thresholds = F.array(*[F.array(*[F.lit(float(c)) for c in points]).cast("array<double>") for points in cuts])
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.when(inner, F.array(thresholds[F.col("feature")][F.col("cut")])).otherwise(F.array().cast("array<double>")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        "id",
        (F.col("ones") > F.col("zeros")).cast("double").alias("prediction"),
        (1 - (F.col("zeros") ** 2 + F.col("ones") ** 2) / total**2).alias("impurity"),
        F.array("zeros", "ones").alias("impurityStats"),
        F.col("count").alias("rawCount"),
        "gain",
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        split.alias("split"),
    )
    nodes.select(F.col("tree").alias("treeID"), node.alias("nodeData")).write.parquet(f"{path}/data")
    return RandomForestClassificationModel.load(path)
