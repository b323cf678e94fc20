"""Training jobs: model matrices, sampling steps and single-model fits.

Each job derives the training items (distinct rows of the training matrix)
from the feed and checkpoints them once, since sampling and fitting read
them several times.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feature_ops
from ..operators import boosting, metrics, models, reports, sampling
from ..session import fresh_path, materialize
from ..sources.tables import load_feed, read_table

FEATURES = sampling.FEATURES
log = logging.getLogger(__name__)


def training_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled providers with the nine model features (NULL as 0) and the label."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return sampling.training_matrix(table, feed.labels)


def scoring_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every roster provider with the model features in training order (NULL as 0)."""
    feed = load_feed(spark, data_dir)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    return sampling.scoring_matrix(feed.roster, table)


def training_items(spark: SparkSession, data_dir: str, strict_labels: bool = False) -> DataFrame:
    """Distinct training rows, stored; invalid labels are left out, or fail with ``strict_labels``."""
    sampling.check_labels(read_table(spark, data_dir, "provider_labels"), strict_labels)
    return materialize(sampling.items(training_matrix_job(spark, data_dir)))


def items_and_roster(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Training items and scoring matrix of one feed, both from the same stored provider features."""
    feed = load_feed(spark, data_dir)
    sampling.check_labels(feed.labels)
    table = materialize(feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries))
    return materialize(sampling.items(sampling.training_matrix(table, feed.labels))), sampling.scoring_matrix(feed.roster, table)


def split_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training items with their stratified 80/20 split, checkpointed."""
    return materialize(sampling.stratified_split(training_items(spark, data_dir)))


def stratified_split_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_items(spark, data_dir).select("Provider", "label", "split")


def stratified_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.stratified_folds(training_items(spark, data_dir)).select("Provider", "label", "fold")


def standard_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = sampling.standard_scale(training_items(spark, data_dir))
    return scaled.select("Provider", "label", *FEATURES)


def smote_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.smote(training_items(spark, data_dir))


def approx_smote_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """SMOTE whose neighbours come from bounded projection windows (approximate search)."""
    return sampling.smote(training_items(spark, data_dir), exact=False)


def balanced_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.balanced_weights(training_items(spark, data_dir)).select("Provider", "label", "weight")


def positive_class_weight_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sampling.positive_class_weight(training_items(spark, data_dir))


def logistic_coefficients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the L2 (C = 1) logistic regression on z-scored items."""
    scaled = materialize(sampling.standard_scale(training_items(spark, data_dir)))
    return models.coefficients(models.fit_logistic(scaled))


def top_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features ranked by absolute logistic coefficient (intercept excluded)."""
    coef = logistic_coefficients_job(spark, data_dir).where(F.col("feature") != "intercept")
    return models.top_features(coef, value="abs_coefficient")


def balanced_forest(train: DataFrame, features: Sequence[str] = FEATURES, seed: int = 42, trees: int = 100):
    """The class-balanced forest used for scoring."""
    weighted = materialize(sampling.balanced_weights(train))
    return models.fit_forest(weighted, features, trees=trees, weight_col="weight", seed=seed)


def forest_feature_importance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.feature_importances(balanced_forest(training_items(spark, data_dir)))


def predict_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest probabilities for every roster provider, before any threshold."""
    model = balanced_forest(training_items(spark, data_dir))
    return models.predict(model, scoring_matrix_job(spark, data_dir)).select("Provider", "probability", "default_class")


def boosted_on_oversampled(train: DataFrame, seed: int = 42):
    """Boosted trees on SMOTE rows, positives weighted by the pre-SMOTE class ratio."""
    ratio = sampling.positive_class_weight(train).first()["weight"] or 1.0
    grown = sampling.with_positive_weight(sampling.smote(train, seed=seed), ratio)
    return models.fit_boosted(materialize(grown), weight_col="weight", seed=seed)


def boosted_trees_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    split = split_items(spark, data_dir)
    model = boosted_on_oversampled(split.where(F.col("split") == "train").drop("split"))
    valid = split.where(F.col("split") == "validation").drop("split")
    return models.predict(model, valid).select("Provider", "label", "probability")


def validation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation probabilities of the balanced forest fit on the 80% part."""
    split = split_items(spark, data_dir)
    model = balanced_forest(split.where(F.col("split") == "train").drop("split"))
    valid = split.where(F.col("split") == "validation").drop("split")
    return models.predict(model, valid)


def threshold_tuning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Threshold with the best validation F1 (class 1 at probability >= threshold)."""
    return metrics.best_threshold(validation_scores(spark, data_dir), score="probability")


def validation_roc_curve_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the forest's validation scores, with the trapezoid ROC-AUC on every row."""
    scores = materialize(validation_scores(spark, data_dir))
    curve = materialize(metrics.roc_curve(scores, score="probability"))
    auc = metrics.trapezoid_auc(curve).withColumn("_k", F.lit(0))
    return curve.withColumn("_k", F.lit(0)).join(F.broadcast(auc), "_k").select("point", "fpr", "tpr", "roc_auc")


def boosted_tree_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit second-order boosted trees on all labelled providers, save them, and score the roster from the saved model.

    Returns the saved model, one row per tree node.
    """
    items, roster = items_and_roster(spark, data_dir)
    ratio = sampling.positive_class_weight(items).first()["weight"] or 1.0
    path = fresh_path(spark, "boosted_trees")
    boosting.fit_second_order(items, FEATURES, ratio).write.parquet(path)
    saved = spark.read.parquet(path)
    scores = reports.score_table(boosting.predict_second_order(saved, roster, FEATURES))
    summary = reports.prediction_summary(materialize(scores, "scores")).first()
    log.info("boosted trees scored %d providers and flagged %d", summary["scored"], summary["flagged"])
    return saved
