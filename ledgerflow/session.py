"""Session settings the ledger jobs rely on, and where they keep their tables.

Every job calls :func:`configure` first, so a session created elsewhere gets
the same semantics: UTC wall clock, ANSI casts, JSON objects whose repeated
keys resolve to the last value, and adaptive execution for skewed shuffles.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNTIME_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.timestampType": "TIMESTAMP_NTZ",
    # Landing files are many and small: one task looks up more than one of them.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "200",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs depend on to an existing session."""
    for key, value in RUNTIME_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    The context's checkpoint directory or ``spark.checkpoint.dir``; a session
    without either keeps them in its warehouse folder.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    return (path or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/ledgerflow/{purpose}-{uuid.uuid4().hex[:12]}"
