"""Full retraining: choose features and model on current data, save the model, score from it."""

from __future__ import annotations

import json
import logging

from pyspark.ml.classification import (
    GBTClassificationModel,
    LogisticRegressionModel,
    RandomForestClassificationModel,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feature_ops
from ..operators import metrics, profile, reports, sampling
from ..session import fresh_path, materialize
from ..sources.tables import UNSEEN, ClaimsFeed, load_feed
from .comparison import fit_model, holdout, prepare_rows, score_rows
from .scoring import hand_over

log = logging.getLogger(__name__)

_LOADERS = {
    "logistic_regression": LogisticRegressionModel,
    "random_forest": RandomForestClassificationModel,
    "boosted_trees": GBTClassificationModel,
}


def retrain(feed: ClaimsFeed, path: str) -> None:
    """Select features, compare the three models on a held-out fifth, refit the best and save it.

    ``path`` gets the model and a settings file with its name, features,
    threshold and scaler. The threshold is the one with the best validation F1.
    """
    labelled = materialize(
        feature_ops.labelled_provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries, feed.labels)
    )
    matrix = profile.select_features(labelled).matrix.where(F.col(profile.LABEL).isNotNull())
    items = materialize(sampling.items(matrix.withColumnRenamed(profile.LABEL, "label")))
    features = [c for c in items.columns if c not in ("Provider", "label")]
    split = materialize(sampling.stratified_split(items))
    train, valid = (split.where(F.col("split") == part).drop("split") for part in ("train", "validation"))
    held = holdout(train, valid, features=features)
    for row in held.comparison.collect():
        log.info("%s: ROC-AUC %s, average precision %s, F1 %s", row["model"], row["roc_auc"], row["average_precision"], row["f1"])
    name = held.best.first()["model"]
    threshold = metrics.best_threshold(held.scores.where(F.col("model") == name), "probability").first()["threshold"]
    rows, scaler = prepare_rows(name, items, features)
    fit_model(name, rows, features).save(f"{path}/model")
    settings = {"model": name, "features": features, "threshold": threshold, "scaler": scaler}
    spark = items.sparkSession
    spark.createDataFrame([(json.dumps(settings),)], "value string").write.text(f"{path}/settings")


def score_with_saved(spark: SparkSession, path: str, feed: ClaimsFeed, out_path: str | None = None) -> DataFrame:
    """Score the feed's roster with a model saved by ``retrain`` and write the score file."""
    saved = json.loads(spark.read.text(f"{path}/settings").first()["value"])
    name, features = saved["model"], saved["features"]
    model = _LOADERS[name].load(f"{path}/model")
    table = feature_ops.with_inpatient_ratio(
        feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries, variant="exploration")
    )
    scored = score_rows(name, model, sampling.scoring_matrix(feed.roster, table, features), saved["scaler"], features)
    written = hand_over(reports.score_table(scored, threshold=saved["threshold"]), out_path or fresh_path(spark, "scores"))
    return written.select(
        "Provider",
        F.array(*[F.lit(f) for f in features]).alias("features"),
        F.lit(name).alias("model"),
        F.lit(saved["threshold"]).alias("threshold"),
        "Probability",
        "Predicted_Class",
    )


def retrain_and_score_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain on the labelled feed, then score the roster from its own feed with the saved model."""
    path = fresh_path(spark, "model")
    retrain(load_feed(spark, data_dir), path)
    return score_with_saved(spark, path, load_feed(spark, data_dir, UNSEEN))
