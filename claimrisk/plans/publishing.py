"""Publishing the scored provider table and answering lookups from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models, reports
from ..session import fresh_path
from ..sources.tables import ClaimsFeed
from .scoring import scoring_inputs
from .training import balanced_forest

SHOWN = [
    "total_claims",
    "total_reimbursement",
    "mean_reimbursement",
    "inpatient_ratio",
    "unique_patients",
    "unique_attending_physicians",
    "attending_is_operating_count",
    "avg_patient_age",
    "avg_chronic_conditions",
]
PUBLISHED = "scored_providers"
# Small row groups, so that a lookup by ID reads little.
ROW_GROUP_BYTES = 8 << 20


def scored_providers(training: ClaimsFeed, unseen: ClaimsFeed) -> DataFrame:
    """Each roster provider with its features in its own feed (NULL without claims there) and its score."""
    inputs = scoring_inputs(training, unseen)
    forest = balanced_forest(inputs.items, inputs.names)
    scores = reports.score_table(models.predict(forest, inputs.roster, inputs.names))
    return scores.join(inputs.features.select("Provider", *SHOWN), "Provider", "left").select("Provider", *SHOWN, "Probability", "Predicted_Class")


def publish(table: DataFrame, name: str = PUBLISHED) -> None:
    """Make ``table`` what lookups see under ``name``, in place of anything published before.

    The rows are written to a folder of their own, sorted by provider and with
    bloom filters, and then a view is pointed at it. Readers see either the old
    table or the new one. The catalog keeps the view; with a shared catalog,
    other sessions see it too.
    """
    spark = table.sparkSession
    path = fresh_path(spark, name)
    ordered = table.repartitionByRange("Provider").sortWithinPartitions("Provider")
    writer = ordered.write.option("parquet.bloom.filter.enabled#Provider", "true").option("parquet.block.size", ROW_GROUP_BYTES)
    writer.parquet(path)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path}`")


def lookup(spark: SparkSession, provider: str, name: str = PUBLISHED) -> DataFrame:
    """The published row of one provider, if any; reads only row groups that may hold the ID."""
    return reports.provider_lookup(spark.table(name), provider)


def answer(requests: DataFrame, name: str = PUBLISHED) -> DataFrame:
    """One row per requested Provider: whether it is published, and its row if so. IDs compare exactly."""
    table = requests.sparkSession.table(name).withColumn("found", F.lit(True))
    return requests.join(table, "Provider", "left").select(
        "Provider", F.coalesce("found", F.lit(False)).alias("found"), *SHOWN, "Probability", "Predicted_Class"
    )
