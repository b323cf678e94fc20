"""Why a forest gives a provider its probability, feature by feature."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path


def forest_nodes(model, spark) -> list[dict[str, np.ndarray]]:
    """The trees of a fitted forest as arrays by node: feature (-1: leaf), threshold, children, share of positives.

    Read from the model's own saved form, which lists all nodes with their
    weighted class counts.
    """
    path = fresh_path(spark, "forest")
    model.save(path)
    data = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
    nodes = data.select(
        "treeID", "id", "leftChild", "rightChild", F.col("split.featureIndex").alias("feature"),
        F.get("split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"), (F.col("impurityStats")[1] / (F.col("impurityStats")[0] + F.col("impurityStats")[1])).alias("share"),
    ).toPandas().sort_values(["treeID", "id"])
    trees = []
    for _, tree in nodes.groupby("treeID"):
        leaf = tree.leftChild.to_numpy() < 0
        trees.append(
            {
                "feature": np.where(leaf, -1, tree.feature.to_numpy()),
                "threshold": np.where(leaf, 0.0, tree.threshold.to_numpy(float)),
                "left": tree.leftChild.to_numpy(),
                "right": tree.rightChild.to_numpy(),
                "share": tree.share.to_numpy(float),
            }
        )
    return trees


def score_reasons(model, rows: DataFrame, features: Sequence[str]) -> DataFrame:
    """How much each feature raised or lowered each row's probability.

    At every split that a row passes, the share of positive training rows moves
    from the node's to that of the branch taken; the move belongs to the split's
    feature. A contribution is the sum of a feature's moves, averaged over the
    trees. With ``base``, the mean share at the roots, a row's contributions add
    up to its probability. Returns one row per Provider and feature; ``rank``
    orders a provider's features by falling contribution, equal ones in the
    order of ``features``.
    """
    spark, names = rows.sparkSession, list(features)
    trees = forest_nodes(model, spark)
    sent, base = spark.sparkContext.broadcast(trees), float(np.mean([t["share"][0] for t in trees]))

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, count = batch[names].to_numpy(float), len(names)
            given = np.zeros(x.shape)
            for tree in sent.value:
                node, moving = np.zeros(len(x), np.int64), np.arange(len(x))
                while len(moving := moving[tree["feature"][node[moving]] >= 0]):
                    here = node[moving]
                    feature = tree["feature"][here]
                    below = np.where(x[moving, feature] <= tree["threshold"][here], tree["left"][here], tree["right"][here])
                    given[moving, feature] += tree["share"][below] - tree["share"][here]
                    node[moving] = below
            given /= len(sent.value)
            # Sums that differ only by rounding are ties.
            rank = np.argsort(np.argsort(-np.round(given, 12), axis=1, kind="stable"), axis=1) + 1
            yield pd.DataFrame(
                {
                    "Provider": np.repeat(batch.Provider.to_numpy(), count),
                    "feature": names * len(x),
                    "value": x.ravel(),
                    "contribution": given.ravel(),
                    "rank": rank.ravel().astype("int32"),
                    "base": base,
                    "Probability": np.repeat(base + given.sum(axis=1), count).clip(0, 1),
                }
            )

    schema = "Provider string, feature string, value double, contribution double, rank int, base double, Probability double"
    return rows.select("Provider", *names).mapInPandas(explain, schema)
