"""Scoring the roster: threshold search, final forest, score file, dashboard bundle."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import features as feature_ops
from ..operators import explain, metrics, models, reports, sampling
from ..session import fresh_path, materialize
from ..sources.tables import UNSEEN, ClaimsFeed, load_feed
from .exports import read_score_file, write_score_file
from .training import balanced_forest

log = logging.getLogger(__name__)


@dataclass
class ScoringInputs:
    names: list[str]  # model features, in training order
    features: DataFrame  # provider features of the feed that is scored, stored
    items: DataFrame  # distinct training rows, stored
    split: DataFrame  # items with their 80/20 split, stored
    roster: DataFrame  # scoring matrix (every roster provider, NULL features as 0)


def _stored_features(feed: ClaimsFeed) -> DataFrame:
    return materialize(feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries))


def scoring_inputs(
    training: ClaimsFeed,
    scored: ClaimsFeed | None = None,
    dropped: Sequence[str] = schemas.COLLINEAR_DROP_LIST,
    strict_labels: bool = False,
) -> ScoringInputs:
    """Training rows from one feed and roster features from another (by default the same).

    ``dropped`` lists the feature columns that the models do not use. Invalid
    labels are left out, or fail with ``strict_labels``.
    """
    sampling.check_labels(training.labels, strict_labels)
    known = _stored_features(training)
    table = known if scored is None else _stored_features(scored)
    kept = sampling.drop_features(known, dropped, strict=True)
    names = [c for c in kept.columns if c != "Provider"]
    items = materialize(sampling.items(sampling.training_matrix(kept, training.labels, names)))
    split = materialize(sampling.stratified_split(items))
    roster = sampling.scoring_matrix((scored or training).roster, table, names)
    return ScoringInputs(names, table, items, split, roster)


def _fit_both(inputs: ScoringInputs):
    """The 80% forest (for validation scores) and the final forest, fitted concurrently."""
    train = inputs.split.where(F.col("split") == "train").drop("split")
    with ThreadPoolExecutor(max_workers=2) as pool:
        partial = pool.submit(balanced_forest, train, inputs.names)
        final = pool.submit(balanced_forest, inputs.items, inputs.names)
        return partial.result(), final.result()


def _validation(model, inputs: ScoringInputs) -> DataFrame:
    valid = inputs.split.where(F.col("split") == "validation").drop("split")
    return materialize(models.predict(model, valid, inputs.names))


def hand_over(scores: DataFrame, path: str) -> DataFrame:
    """Write the score file, report how many providers are flagged, and return the file's rows."""
    write_score_file(scores, path)
    written = read_score_file(scores.sparkSession, path)
    summary = reports.prediction_summary(written).first()
    log.info("scored %d providers, flagged %d (%.2f%%)", summary["scored"], summary["flagged"], summary["pct_flagged"] or 0.0)
    return written


def score_roster(inputs: ScoringInputs, out_path: str | None = None) -> DataFrame:
    """Tune the threshold on validation F1, score the roster with the final forest,
    write the score file ordered by Provider and return it as written."""
    partial, final = _fit_both(inputs)
    val = _validation(partial, inputs)
    best = metrics.best_threshold(val, score="probability").first()
    auc = metrics.roc_auc(val, "probability").first()["roc_auc"]
    log.info("threshold %.2f (validation F1 %.4f, ROC-AUC %s)", best["threshold"], best["f1"], auc)
    scores = reports.score_table(models.predict(final, inputs.roster, inputs.names), threshold=best["threshold"])
    return hand_over(scores, out_path or fresh_path(scores.sparkSession, "scores"))


def score_unseen(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Score the roster from the claims feed that the labels belong to."""
    return score_roster(scoring_inputs(load_feed(spark, data_dir)), out_path)


def score_unseen_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_unseen(spark, data_dir)


def score_unseen_feed(training: ClaimsFeed, unseen: ClaimsFeed, out_path: str | None = None) -> DataFrame:
    """Score the roster from its own claims feed, with a model trained on another.

    Returns each roster provider with its features there (NULL without claims)
    and its score.
    """
    inputs = scoring_inputs(training, unseen)
    scores = score_roster(inputs, out_path)
    return scores.join(inputs.features, "Provider", "left").select(
        "Provider", *inputs.names, "Probability", "Predicted_Class"
    )


def unseen_feed_scoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_unseen_feed(load_feed(spark, data_dir), load_feed(spark, data_dir, UNSEEN))


def score_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feature adds to every roster provider's probability, by the forest that scores the roster's own feed."""
    inputs = scoring_inputs(load_feed(spark, data_dir), load_feed(spark, data_dir, UNSEEN))
    return explain.score_reasons(balanced_forest(inputs.items, inputs.names), inputs.roster, inputs.names)


@dataclass
class RiskReport:
    table: DataFrame  # roster rows with kept features, scores, risk text and band
    importances: DataFrame  # final forest's feature importances
    validation_scores: DataFrame  # 80% forest's validation probabilities, for the ROC page


def risk_report(spark: SparkSession, data_dir: str, threshold: float = reports.TUNED_THRESHOLD) -> RiskReport:
    """Dashboard bundle with the class fixed at ``threshold`` (no search)."""
    inputs = scoring_inputs(load_feed(spark, data_dir))
    partial, final = _fit_both(inputs)
    scores = reports.score_table(models.predict(final, inputs.roster), threshold=threshold)
    kept = inputs.features.select("Provider", *sampling.FEATURES)
    table = materialize(
        scores.join(kept, "Provider", "left").select(
            "Provider", *sampling.FEATURES, "Probability", "Predicted_Class", *reports.risk_columns()
        )
    )
    return RiskReport(table, models.feature_importances(final), _validation(partial, inputs))


def risk_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk_report(spark, data_dir).table
