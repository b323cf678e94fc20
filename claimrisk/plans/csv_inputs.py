"""Model inputs straight from delivered CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import features as feature_ops
from ..operators import sampling
from ..sources.csv_files import import_csv_feed
from ..sources.tables import UNSEEN, load_feed
from .training import training_matrix_job


def model_inputs_from_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows and roster rows (``data_set`` 'train' or 'unseen') from a folder of CSV files.

    The roster's features come from the ``unseen_`` files alone and are 0
    without claims there; its label is NULL. Rows without a provider are left out.
    """
    data_dir = import_csv_feed(spark, folder)
    train = training_matrix_job(spark, data_dir)
    feed = load_feed(spark, data_dir, UNSEEN)
    table = feature_ops.provider_features(feed.inpatient, feed.outpatient, feed.beneficiaries)
    unseen = sampling.scoring_matrix(feed.roster.where(F.col("Provider").isNotNull()), table)
    both = train.withColumn("data_set", F.lit("train")).unionByName(
        unseen.withColumn("data_set", F.lit("unseen")).withColumn("label", F.lit(None).cast("int"))
    )
    return both.select("data_set", "Provider", *sampling.FEATURES, "label")
