"""Feed hygiene jobs: current claims, merges, defect reports and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality, versions
from ..sources.tables import load_feed, read_table, write_table
from ..sources.batches import BatchTable


def claims_latest_version_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current-claims table (latest version per claim) and return it."""
    feed = load_feed(spark, data_dir)
    return write_table(versions.claims_latest_version(feed.inpatient, feed.outpatient), "claims_current")


def current_claims_table(spark: SparkSession, path: str) -> BatchTable:
    """A stored current-claims table, in buckets by claim."""
    return BatchTable(spark, path, versions.KEY)


def merge_claim_batch(table: BatchTable, batch: DataFrame, batch_id: int) -> DataFrame:
    """Upsert a batch of claim rows into a stored current-claims table; the latest received wins.

    Only the buckets with claims that the batch changes are replaced. Merging a
    batch again, under its own id or a new one, gives the same table and writes
    nothing. Returns the table in the batch's columns.
    """
    if not table.has(batch_id):
        touched = table.changed_buckets(versions.changed_claims(table.current(batch.schema), batch))
        if touched:
            part = batch.where(table.bucket().isin(touched))
            merged = versions.upsert_claims(table.current(batch.schema, touched), part, table.bucket())
            table.append(merged, batch_id, placed=True)
    return table.current(batch.schema)


def claim_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Defect counts per claim table and rule."""
    feed = load_feed(spark, data_dir)
    return quality.claim_quality_report(
        feed.inpatient, feed.outpatient, feed.beneficiaries, feed.labels, feed.roster
    )


def claims_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean claim rows unchanged to one table and failing rows to another.

    Returns the quarantined rows with their reasons; none for a clean feed.
    """
    feed = load_feed(spark, data_dir)
    clean, held = quality.split_quarantine(feed.inpatient, feed.outpatient)
    write_table(clean, "claims_clean")
    return write_table(held, "claims_quarantined")


def beneficiary_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient IDs delivered more than once."""
    return quality.beneficiary_duplicates(read_table(spark, data_dir, "beneficiaries"))


def label_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Providers whose labels need attention before training."""
    feed = load_feed(spark, data_dir)
    return quality.label_quality_report(feed.inpatient, feed.outpatient, feed.labels, feed.roster)


def roster_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claim coverage of each roster provider."""
    feed = load_feed(spark, data_dir)
    return quality.roster_coverage(feed.inpatient, feed.outpatient, feed.roster)


def late_claim_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving claim records per claim-end month."""
    feed = load_feed(spark, data_dir)
    return quality.late_claim_counts(feed.inpatient, feed.outpatient)


def distinct_providers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provider IDs found in the claims, for the lookup menu."""
    feed = load_feed(spark, data_dir)
    return quality.claim_providers(feed.inpatient, feed.outpatient)
