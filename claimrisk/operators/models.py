"""The three classifiers, their predictions and importances, on MLlib.

* Logistic regression minimizing 0.5 |w|^2 + C * sum(log-loss): MLlib's
  objective is the mean log-loss plus regParam / 2 * |w|^2, so regParam is
  1 / (C * n) on pre-scaled features (no internal standardization).
* Random forest: 100 trees, sqrt(features) tried per split, optionally
  class-balanced through a weight column. Trees grow to MLlib's depth limit.
* Gradient-boosted trees: 100 rounds, step 0.05, depth 5, log loss,
  optional positive-class weight.

Fits run as distributed MLlib jobs; only model parameters reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import schemas
from .forest import fit_large_forest

FEATURES = schemas.MODEL_FEATURES
MODEL_ORDER = ["logistic_regression", "random_forest", "boosted_trees"]
# MLlib's own fit gets slow where full-grown trees have many deep nodes; with more rows, branches grow in tasks.
MLLIB_FOREST_ROWS = 10_000
# A boosting pass over so many rows takes a task less time than Spark takes to start more tasks.
BOOSTING_ROWS_PER_TASK = 50_000


def assemble(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Adds the ``features`` vector column."""
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error").transform(df)


def fit_logistic(train: DataFrame, features: Sequence[str] = FEATURES, c: float = 1.0, max_iter: int = 1000):
    n = train.count()
    lr = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        maxIter=max_iter,
        regParam=1.0 / (c * n),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        tol=1e-10,
    )
    return lr.fit(assemble(train, features))


def fit_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    trees: int = 100,
    weight_col: str | None = None,
    seed: int = 42,
    max_depth: int = 30,
    max_bins: int = 256,
):
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol="label",
        numTrees=trees,
        featureSubsetStrategy="sqrt",
        maxDepth=max_depth,
        maxBins=max_bins,
        minInstancesPerNode=1,
        impurity="gini",
        bootstrap=True,
        seed=seed,
    )
    if weight_col:
        rf.setWeightCol(weight_col)
    count = train.count()
    if count > MLLIB_FOREST_ROWS:
        return fit_large_forest(train, features, rf, count, weight_col)
    return rf.fit(assemble(train, features))


def in_large_parts(rows: DataFrame) -> DataFrame:
    """``rows`` in even partitions of about ``BOOSTING_ROWS_PER_TASK``; a table of fewer rows is left as it lies."""
    parts = math.ceil(rows.count() / BOOSTING_ROWS_PER_TASK)
    return rows.repartition(parts) if parts > 1 else rows


def fit_boosted(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    rounds: int = 100,
    step: float = 0.05,
    depth: int = 5,
    weight_col: str | None = None,
    seed: int = 42,
    max_bins: int = 256,
):
    gbt = GBTClassifier(
        featuresCol="features",
        labelCol="label",
        maxIter=rounds,
        stepSize=step,
        maxDepth=depth,
        lossType="logistic",
        maxBins=max_bins,
        seed=seed,
    )
    if weight_col:
        gbt.setWeightCol(weight_col)
    return gbt.fit(assemble(in_large_parts(train), features))


def predict(model, df: DataFrame, features: Sequence[str] = FEATURES, keep: Sequence[str] = ()) -> DataFrame:
    """Key columns plus ``probability`` (positive class) and ``default_class`` (> 0.5)."""
    scored = model.transform(assemble(df, features))
    p = vector_to_array(F.col("probability"))[1]
    keys = [c for c in ("Provider", "label", *keep) if c in df.columns]
    return scored.select(*keys, p.alias("probability"), (p > F.lit(0.5)).cast("int").alias("default_class"))


def feature_importances(model, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, importance) of a tree ensemble, in training order."""
    spark = _active()
    values = model.featureImportances.toArray().tolist()
    return spark.createDataFrame(list(zip(features, [float(v) for v in values])), "feature string, importance double")


def coefficients(model, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, coefficient, abs_coefficient) of a linear model, then the intercept."""
    spark = _active()
    rows = [(f, float(w), abs(float(w))) for f, w in zip(features, model.coefficients.toArray().tolist())]
    rows.append(("intercept", float(model.intercept), abs(float(model.intercept))))
    return spark.createDataFrame(rows, "feature string, coefficient double, abs_coefficient double")


def top_features(importances: DataFrame, value: str = "importance", k: int = 10, features: Sequence[str] = FEATURES) -> DataFrame:
    """The k largest importances with rank from 1; ties keep training order.

    The input has one row per model feature, so the ordering window is small.
    """
    spark = importances.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    ranked = importances.join(order, "feature").withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col(value).desc(), F.col("position")))
    )
    return ranked.where(F.col("rank") <= k).select(
        F.col("rank").cast("int"), "feature", F.col(value).cast("double").alias("importance")
    )


def _active():
    from pyspark.sql import SparkSession

    # Fits run in worker threads, which have no active session of their own.
    return SparkSession.builder.getOrCreate()
