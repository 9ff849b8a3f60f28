"""Intermediate tables in the folder that driver and executors share.

Writing a step as Parquet and reading it back cuts the lineage: a lost
executor only makes its tasks read the files again, and a step with several
readers runs once. The folder is the session's checkpoint folder; only a local
session without one gets a temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from courtwire.session import checkpoint_dir


def shared_folder(spark: SparkSession, label: str) -> str:
    """A new folder name under the session's shared checkpoint folder."""
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = checkpoint_dir(spark, tempfile.mkdtemp(prefix="courtwire-"))
    return f"{root.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the table read back."""
    spark = df.sparkSession
    path = shared_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
