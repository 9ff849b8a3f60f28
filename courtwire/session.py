"""Spark session settings the jobs are designed around.

A cluster deployment passes its own session; these settings are what the
jobs expect from it: AQE on (coalescing small shuffle partitions and
splitting skewed join partitions, since one company can be named in a large
share of party rows), UTC session time, and a checkpoint folder on shared
storage for cutting lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "courtwire") -> SparkSession:
    """A local session for tests and single-machine runs (UI off)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", os.environ.get("COURTWIRE_DRIVER_MEMORY", "8g"))
    )
    for k, v in RECOMMENDED.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str | None:
    """The cluster's shared checkpoint folder, set from ``fallback`` only when unset."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current
    if fallback:
        spark.sparkContext.setCheckpointDir(fallback)
        return fallback
    return None
