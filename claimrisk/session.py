"""Spark session and shared storage helpers.

Jobs that persist results (feature tables, merged claim tables, score files,
stream state) write under the shared folder the cluster names in
``spark.checkpoint.dir``. Each write goes to a fresh, uniquely named folder,
so a job never overwrites or deletes data it did not create in the same run.
"""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "claimrisk"


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "claimrisk",
    extra: dict | None = None,
) -> SparkSession:
    """Session for local runs and tests: AQE on, UTC clock, UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "16g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local session without one gets a fresh folder of its own; a
    cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not root:
        current = sc.getCheckpointDir()
        if current:
            # The context appends a random child folder; its parent is the root.
            root = os.path.dirname(current.rstrip("/"))
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs that persist tables "
                "need a shared folder visible to every executor"
            )
        root = tempfile.mkdtemp(prefix="claimrisk-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the storage root for one table write."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return os.path.join(
        storage_root(spark), PACKAGE_FOLDER, name, f"{stamp}-{uuid.uuid4().hex[:12]}"
    )


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Cut lineage by writing ``df`` to a fresh parquet folder in shared storage.

    Unlike an RDD checkpoint of an uncached plan, the plan runs once; the
    reopened table is what later steps and retries after a lost executor read.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
