"""Spark session settings for the school jobs, and the shared folder jobs write to."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (runtime broadcast of small sides, skew-join splitting,
# partition coalescing), UTC session time so timestamp_ntz columns never shift, and no web UI.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Sides the planner measures below 32 MB (dimensions: classes, prices, school years, people projections at
    # small sizes) are broadcast instead of shuffled; larger ones keep sort-merge joins with skew splitting.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Scan splits and post-shuffle partitions of about 256 MB: large enough to keep task counts sane at 100 TB,
    # small enough to sort and aggregate in executor memory without heavy spilling.
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
    "spark.ui.enabled": "false",
    # Checkpoints taken for numbering are removed once the DataFrames that use them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


# Shuffle width on a cluster when none is given: wide enough for the largest shuffles at full scale (logins,
# scores); adaptive execution coalesces it down to the advisory partition size for smaller stages.
CLUSTER_SHUFFLE_PARTITIONS = 8192


def build_session(master: str | None = None, app_name: str = "aulaspark", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with ``DEFAULTS``; ``master`` and the shuffle width are for local runs and tests.

    Without ``master`` (a cluster submit) and without a width, shuffles start ``CLUSTER_SHUFFLE_PARTITIONS`` wide.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULTS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    elif not master:
        conf["spark.sql.shuffle.partitions"] = str(CLUSTER_SHUFFLE_PARTITIONS)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``; jobs keep snapshots and progress there.

    When the session names none, a ``_checkpoints`` folder under the SQL warehouse (the cluster's shared table
    storage) is used and registered, so ``DataFrame.checkpoint`` works too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "aulaspark", job, uuid.uuid4().hex)
