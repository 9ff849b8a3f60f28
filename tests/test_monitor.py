"""Run monitoring: numbering, percentiles, SLOs, health, retry gate and outbox."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from courtwire.operators.numbering import number_within

RECORD_SCHEMA = ("run_date date, trace_id string, notice_id string, case_no string, notice_type string, "
                 "status string, error_category string, duration_secs double, source string")


def records(spark, rows):
    return spark.createDataFrame(rows, RECORD_SCHEMA)


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_number_within_matches_a_window(spark, partitions):
    rnd = random.Random(7)
    groups = ["a", "b", "c", None]
    rows = [(rnd.choice(groups), f"k{rnd.randrange(10_000):05d}", i) for i in range(600)]
    df = spark.createDataFrame(rows, "g string, k string, i int")
    got = number_within(df, ["g"], ["k", "i"], slices=partitions)
    want = df.withColumn("seq", F.row_number().over(Window.partitionBy("g").orderBy("k", "i")).cast("int"))
    assert sorted(map(tuple, got.select("g", "k", "i", "seq").collect()), key=str) == \
        sorted(map(tuple, want.select("g", "k", "i", "seq").collect()), key=str)


def test_numbers_of_a_large_run_are_complete(spark):
    n = 150_000
    df = spark.range(n).select(F.lit("r").alias("g"), F.sha2(F.col("id").cast("string"), 256).alias("k"), "id")
    got = number_within(df.repartition(7), ["g"], ["k", "id"], slices=9)
    assert got.agg(F.countDistinct("seq"), F.min("seq"), F.max("seq")).first()[:] == (n, 1, n)


def ledger(spark, rows):
    """Made-up ledger rows: run day, notice, status, category; the rest is the same for all."""
    return spark.createDataFrame(rows, "day string, notice_id string, status string, error_category string").selectExpr(
        "concat(day, 'T10:00:00Z') started_at", "concat(day, 'T11:00:00Z') finished_at", "notice_id",
        "concat('t-', notice_id) trace_id", "concat('c-', notice_id) case_no", "'BLOQUEIO' notice_type", "status",
        "error_category", "'4 | 2' code", "'file:/letters/1' letter_url", "'5.00' duration_secs", "'deterministic' rule_source")
