"""Documents, balances, lookups, ranks and kept replies against plain versions. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
import tempfile
import time
from decimal import Decimal

import pytest

from courtwire.operators import claims, documents, lookups
from courtwire.sources import tables as tb
from courtwire.streaming.lookup_health import lookup_health, watch_lookups

CASE = "12345678920268260100"


def written(digits: str) -> str:
    return f"{digits[:7]}-{digits[7:9]}.{digits[9:13]}.{digits[13]}.{digits[14:16]}.{digits[16:]}"


def test_tries_with_other_digits_are_dealt_into_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(documents, "COMPARED_AT_ONCE", 400)
    cases = [f"{k:07d}20268260100{k % 97:02d}" for k in range(0, 4000, 100)]
    known = spark.createDataFrame([(c,) for c in cases], "known string")
    wrong = spark.createDataFrame([(c[:-1] + str((int(c[-1]) + 1) % 10),) for c in cases], "_digits string")
    near = documents.known_near(wrong, known)
    want = {(w._digits, c) for w in wrong.collect() for c in cases if sum(a != b for a, b in zip(w._digits, c)) == 1}
    rows = near.select("_digits", "known").collect()
    assert {(r._digits, r.known) for r in rows} == want and len(rows) == len(want)
    assert near.rdd.getNumPartitions() >= 180 * len(cases) // 400


def test_no_money_is_promised_twice(spark):
    day, money = dt.datetime(2026, 3, 1, 9), Decimal("10.00")
    rows = [("n1", "c", day, "4", Decimal("4.00"), money), ("n1", "c", day, "4", Decimal("3.00"), money),
            ("n2", "c", day, "5", Decimal("-5.00"), money), ("n0", "c", day + dt.timedelta(days=1), "4", Decimal("5.50"), money),
            ("n3", "c", day + dt.timedelta(days=2), "6", Decimal("1.00"), money), ("n4", "c", day + dt.timedelta(days=3), "4", None, money),
            ("n5", "d", day, "4", None, money), ("n6", "d", day, "3", None, money), ("n7", None, day, "4", None, money), ("n8", "e", day, "4", None, None)]
    decided = spark.createDataFrame(rows, "notice_id string, customer_id string, received_at timestamp_ntz, code string, "
                                          "requested_amount decimal(18,2), combined_balance decimal(18,2)")
    got = [tuple(r) for r in claims.plan_freezes(claims.balance_claims(decided)).orderBy("customer_id", "claim_no").collect()]
    d = Decimal
    assert got == [("c", "n1", 1, d(4), d(4), d(6)), ("c", "n2", 2, d(0), d(0), d(6)), ("c", "n0", 3, d("5.5"), d("5.5"), d("0.5")),
                   ("c", "n3", 4, None, d("0.5"), d(0)), ("c", "n4", 5, None, d(0), d(0)), ("d", "n5", 1, None, d(10), d(0))]


def test_lookups_are_explained_by_the_latest_order_before_them(spark):
    draw, start = random.Random(8), dt.datetime(2026, 1, 1)
    orders = [(draw.choice("ab"), f"n{k}", start + dt.timedelta(hours=6 * draw.randrange(400))) for k in range(40)]
    calls = [(k, draw.choice("abc"), "credit", start + dt.timedelta(hours=6 * draw.randrange(400))) for k in range(300)]
    want = set()
    for reply, customer, product, at in calls:
        before = [(o[2], [-ord(x) for x in o[1]], o[1]) for o in orders if o[0] == customer and o[2] <= at]
        last = min((o for o in before if o[0] == max(before)[0]), key=lambda o: o[2]) if before else None
        days = (at.date() - last[0].date()).days if last else None
        if days is None or days > 3:
            want.add((reply, customer, product, at, last and last[2], days))
    replies = spark.createDataFrame(calls + calls[:9], "reply_id long, customer_id string, product string, fetched_at timestamp_ntz")
    named = spark.createDataFrame(orders, "customer_id string, notice_id string, ordered_at timestamp_ntz")
    found = [tuple(r) for r in lookups.unexplained_lookups(replies, named).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_lookup_health_counts_copies_once_and_survives_restarts(spark):
    root = tempfile.mkdtemp(prefix="health-")
    log, out, mark = (os.path.join(root, x) for x in ("log", "out", "mark"))
    schema = tb.SCHEMAS["product_replies"]
    hour = dt.datetime(2026, 1, 1, 10)

    def arrive(*calls):
        rows = [(k, "c", "credit", hour + dt.timedelta(minutes=minute), 200, None, error) for k, minute, error in calls]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(log)
        return {r.hour.hour: (r.calls, r.failed, r.alarm) for r in watch_lookups(spark, log, out, mark, files_per_batch=1).collect()}

    assert arrive((1, 0, None), (1, 0, None), (2, 5, "down"), (3, 70, None)) == {10: (2, 1, True), 11: (1, 0, False)}
    # A copy that arrives later counts nothing; a late call counts in its own hour.
    assert arrive((2, 5, "down"), *[(k, 59, None) for k in range(10, 18)]) == {10: (10, 1, False), 11: (1, 0, False)}
    assert watch_lookups(spark, log, out, mark).count() == lookup_health(spark, out).count() == 2


def test_a_catalog_database_works_like_a_folder(spark, tiny):
    where = tempfile.mkdtemp(prefix="catalog-")
    spark.sql(f"create database if not exists intake_copy location '{where}'")
    try:
        tb.read_table(spark, tiny, "notices").write.mode("overwrite").saveAsTable("intake_copy.notices")
        tb.read_table(spark, tiny, "notices").drop("type").write.mode("overwrite").saveAsTable("intake_copy.submissions")
        assert tb.read_table(spark, "intake_copy", "notices").count() == tb.read_table(spark, tiny, "notices").count()
        with pytest.raises(tb.SchemaMismatch):
            tb.read_table(spark, "intake_copy", "submissions")
    finally:
        spark.sql("drop database intake_copy cascade")
