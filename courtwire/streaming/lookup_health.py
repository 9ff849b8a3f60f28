"""Watch over the lookup services: calls and failures per product and hour, as their log arrives.

Calls that were logged twice count once, however far apart the copies arrive,
and a late call counts in its own hour. Batches add counts to the hours they
touch; a batch that is replayed replaces its own.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwire.sources import tables as tb
from courtwire.sources.keyed import KeyedTable
from courtwire.sources.staging import stage

MOST_FAILURES = 0.10


def count_calls(spark: SparkSession, batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Add the new calls of one batch to their hours."""
    seen = KeyedTable(spark, os.path.join(out_dir, "calls"), "reply_id", "reply_id long")
    new = stage(batch.dropDuplicates(["reply_id"]).join(seen.near(batch, but=batch_id), "reply_id", "left_anti"), "calls")
    _hours(spark, out_dir).put(new.groupBy("product", F.date_trunc("hour", "fetched_at").cast("timestamp_ntz").alias("hour")).agg(
        F.count("*").alias("calls"), F.count("error").alias("failed")), batch_id)
    seen.put(new, batch_id)


def _hours(spark: SparkSession, out_dir: str) -> KeyedTable:
    return KeyedTable(spark, os.path.join(out_dir, "hours"), "hour", "product string, hour timestamp_ntz, calls long, failed long")


def lookup_health(spark: SparkSession, out_dir: str, most_failures: float = MOST_FAILURES) -> DataFrame:
    """The hours counted so far, with an alarm where too large a share failed."""
    added = _hours(spark, out_dir).everything().groupBy("product", "hour").agg(
        F.sum("calls").alias("calls"), F.sum("failed").alias("failed"))
    return added.withColumn("alarm", F.col("failed") / F.col("calls") > most_failures)


def watch_lookups(spark: SparkSession, log: str, out_dir: str, checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Count every log file under ``log`` that hasn't been read yet, then return the hours.

    ``log`` can be a folder, a file or a pattern of such.
    """
    calls = (spark.readStream.schema(tb.SCHEMAS["product_replies"]).option("maxFilesPerTrigger", files_per_batch).parquet(log))
    query = (calls.writeStream.foreachBatch(lambda batch, batch_id: count_calls(spark, batch, batch_id, out_dir))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return lookup_health(spark, out_dir)
