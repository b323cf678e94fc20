"""Model comparison: five-fold cross-validation and a holdout check of
logistic regression, random forest and boosted trees, with oversampling
inside each training part only.

Per fold, the four training folds are oversampled once for both tree models
(raw features) and once for logistic regression (features z-scored with a
scaler fitted on those folds). The tree models' neighbours are searched once for
all folds. The held-out fold is never scaled with its
own statistics, oversampled or fitted on. Steps that do not need each other run
concurrently. Forests keep every core busy with long tasks, while boosted trees and
logistic regression are long chains of short jobs that would wait for them, so the
folds' forests are grown first and then all those chains run side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import columns as C
from ..operators import metrics, models, sampling
from ..session import materialize
from .training import split_items

MODEL_ORDER = models.MODEL_ORDER
FEATURES = models.FEATURES


def prepare_rows(
    name: str, train: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42, known: DataFrame | None = None
) -> tuple[DataFrame, dict | None]:
    """Oversampled training rows for a model, and the scaler if it is logistic regression.

    ``known`` may hold neighbours found among more rows. They hold for unscaled
    features, so logistic regression makes no use of them.
    """
    if name == "logistic_regression":
        scaler = sampling.fit_scaler(train, features)
        return materialize(sampling.smote(sampling.apply_scaler(train, scaler), features, seed)), scaler
    ratio = sampling.positive_class_weight(train).first()["weight"] or 1.0
    return materialize(sampling.with_positive_weight(sampling.smote(train, features, seed, known=known), ratio)), None


def _prepared(
    train: DataFrame, seed: int, features: Sequence[str] = FEATURES, known: DataFrame | None = None
) -> dict[str, tuple[DataFrame, dict | None]]:
    """Training rows and scaler per model; both tree models share theirs."""
    trees, linear = _run([(prepare_rows, name, train, features, seed, known) for name in ("random_forest", "logistic_regression")])
    return {"logistic_regression": linear, "random_forest": trees, "boosted_trees": trees}


def fit_model(name: str, rows: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42):
    """Fit one of ``MODEL_ORDER`` on prepared rows."""
    if name == "logistic_regression":
        return models.fit_logistic(rows, features)
    if name == "random_forest":
        return models.fit_forest(rows, features, seed=seed)
    return models.fit_boosted(rows, features, weight_col="weight", seed=seed)


def score_rows(name: str, model, held_out: DataFrame, scaler: dict | None, features: Sequence[str] = FEATURES) -> DataFrame:
    """Probabilities of a model for rows it was not fitted on, scaled as its training rows were."""
    rows = sampling.apply_scaler(held_out, scaler) if scaler else held_out
    return models.predict(model, rows, features).withColumn("model", F.lit(name))


def _run(jobs: list[tuple]) -> list:
    """Results of all ``jobs`` (a function and its arguments each), which run at the same time."""
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        return list(pool.map(lambda job: job[0](*job[1:]), jobs))


def cross_validation_scores(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Held-out probabilities of every model in every fold (model, fold, Provider, label, probability)."""
    folded = materialize(sampling.stratified_folds(train, k=k, seed=seed))
    known = sampling.wide_neighbours(folded, FEATURES, seed)

    parts = [(folded.where(F.col("fold") != f).drop("fold"), folded.where(F.col("fold") == f).drop("fold")) for f in range(k)]

    def score(f: int, name: str, rows: DataFrame, scaler: dict | None) -> DataFrame:
        model = fit_model(name, rows, seed=seed)
        return materialize(score_rows(name, model, parts[f][1], scaler).withColumn("fold", F.lit(f)))

    def trees(f: int) -> tuple[tuple, DataFrame]:
        prepared = prepare_rows("random_forest", parts[f][0], seed=seed, known=known)
        return prepared, score(f, "random_forest", *prepared)

    def linear(f: int) -> tuple:
        return prepare_rows("logistic_regression", parts[f][0], seed=seed)

    first = _run([(step, f) for step in (trees, linear) for f in range(k)])
    outs = [scores for _, scores in first[:k]]
    rows_of = {"boosted_trees": [prepared for prepared, _ in first[:k]], "logistic_regression": first[k:]}
    outs += _run([(score, f, name, *rows_of[name][f]) for name in MODEL_ORDER if name in rows_of for f in range(k)])
    result = outs[0]
    for o in outs[1:]:
        result = result.unionByName(o)
    return result


def fold_metrics(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """ROC-AUC, average precision and F1 (> 0.5) of every model on every held-out fold."""
    scores = cross_validation_scores(train, k, seed)
    groups = ["model", "fold"]
    auc = metrics.roc_auc(scores, "probability", groups=groups).select(*groups, "roc_auc")
    ap = metrics.average_precision(scores, "probability", groups=groups)
    f1 = metrics.decision_counts(scores, "default_class", groups=groups).select(*groups, "f1")
    return auc.join(ap, groups).join(f1, groups)


def cross_validate(train: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Unweighted fold means of ROC-AUC, average precision and F1 (> 0.5), rounded to 4 places."""
    per_fold = fold_metrics(train, k, seed)
    means = per_fold.groupBy("model").agg(
        *[F.avg(c).alias(c) for c in ("roc_auc", "average_precision", "f1")]
    )
    return means.select(
        "model", *[C.round_half_even(F.col(c), 4).alias(c) for c in ("roc_auc", "average_precision", "f1")]
    )


@dataclass
class Holdout:
    """Holdout comparison and what is reported about its best model."""

    comparison: DataFrame  # model, roc_auc, average_precision, f1
    scores: DataFrame  # model, Provider, label, probability, default_class
    best: DataFrame  # model, roc_auc
    best_roc: DataFrame  # point, threshold, fpr, tpr
    best_confusion: DataFrame  # actual, predicted, count
    best_top_features: DataFrame  # rank, feature, importance


def best_model(comparison: DataFrame) -> DataFrame:
    """The model with the highest ROC-AUC; the earliest in model order wins ties."""
    spark = comparison.sparkSession
    order = spark.createDataFrame([(m, i) for i, m in enumerate(MODEL_ORDER)], "model string, position int")
    ranked = comparison.join(order, "model").orderBy(F.col("roc_auc").desc_nulls_last(), F.col("position"))
    return ranked.limit(1).select("model", "roc_auc")


def holdout(train: DataFrame, valid: DataFrame, seed: int = 42, features: Sequence[str] = FEATURES) -> Holdout:
    """Fit the three models on the oversampled training part; evaluate on the untouched part."""
    prepared = _prepared(train, seed, features)

    def one(name: str):
        rows, scaler = prepared[name]
        model = fit_model(name, rows, features, seed)
        return model, materialize(score_rows(name, model, valid, scaler, features))

    fitted = dict(zip(MODEL_ORDER, _run([(one, name) for name in MODEL_ORDER])))
    scores = fitted[MODEL_ORDER[0]][1]
    for name in MODEL_ORDER[1:]:
        scores = scores.unionByName(fitted[name][1])
    comparison = materialize(metrics.rounded_metrics(scores, "probability", groups=["model"]))
    best = best_model(comparison)
    name = best.first()["model"]
    chosen = scores.where(F.col("model") == name)
    model = fitted[name][0]
    if name == "logistic_regression":
        importance = models.coefficients(model, features).where(F.col("feature") != "intercept")
        top = models.top_features(importance, value="abs_coefficient", features=features)
    else:
        top = models.top_features(models.feature_importances(model, features), features=features)
    return Holdout(
        comparison=comparison,
        scores=scores,
        best=best,
        best_roc=metrics.roc_curve(chosen, "probability"),
        best_confusion=metrics.confusion_counts(chosen, "default_class"),
        best_top_features=top,
    )


def _parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    split = split_items(spark, data_dir)
    return (
        split.where(F.col("split") == "train").drop("split"),
        split.where(F.col("split") == "validation").drop("split"),
    )


def cross_validate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, _ = _parts(spark, data_dir)
    return cross_validate(train)


def holdout_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = _parts(spark, data_dir)
    return holdout(train, valid).comparison


def best_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = _parts(spark, data_dir)
    return holdout(train, valid).best


def holdout_roc_curves_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of each of the three models on the validation part."""
    train, valid = _parts(spark, data_dir)
    return metrics.roc_curve(holdout(train, valid).scores, "probability", groups=["model"])


def best_model_top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten importances of the best holdout model (absolute coefficients for the linear model)."""
    train, valid = _parts(spark, data_dir)
    return holdout(train, valid).best_top_features


def cross_validation_fold_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-fold metrics behind the cross-validated means, unrounded."""
    train, _ = _parts(spark, data_dir)
    return fold_metrics(train)


def best_model_confusion_job(spark: SparkSession, data_dir: str) -> DataFrame:
    train, valid = _parts(spark, data_dir)
    return holdout(train, valid).best_confusion


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated and holdout metrics side by side, with the chosen model flagged."""
    train, valid = _parts(spark, data_dir)
    cv = cross_validate(train)
    held = holdout(train, valid)
    best = held.best.select("model", F.lit(True).alias("best"))
    renamed_cv = cv.select("model", *[F.col(c).alias(f"cv_{c}") for c in ("roc_auc", "average_precision", "f1")])
    renamed_ho = held.comparison.select(
        "model", *[F.col(c).alias(f"holdout_{c}") for c in ("roc_auc", "average_precision", "f1")]
    )
    return (
        renamed_cv.join(renamed_ho, "model")
        .join(best, "model", "left")
        .select("*")
        .withColumn("best", F.coalesce(F.col("best"), F.lit(False)))
    )
