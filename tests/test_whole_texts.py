"""Long texts, broken model calls and odd JSON pass through whole."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from courtwire.functions import payloads as pl
from courtwire.operators import enrich as en
from courtwire.operators.shadow import parse_reply


@pytest.mark.parametrize("text, valid", [
    ('{"a": 1}', True), (' [1, 2] ', True), ('"x"', True), ("7", True),
    ('{"a": 1} obs', False), ("2026 bloqueio de conta", False), ('["a"] extra', False), ("1, 2", False),
    ("", False), ("{not json", False), (None, False),
])
def test_only_one_whole_json_value_is_valid(spark, text, valid):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(pl.parse(F.col("t")).isNotNull()).first()[0] is valid


def test_reply_with_text_after_the_object_is_an_error(spark):
    df = spark.createDataFrame([('{"macro": "4"} obs',), ('{"macro": "4"}',)], "r string")
    assert [tuple(r) for r in df.select(*parse_reply(F.col("r"))[:2]).collect()] == [("0", True), ("4", False)]


def test_one_customer_with_most_replies_keeps_the_latest(spark):
    replies = spark.range(3000).selectExpr(
        "id reply_id", "if(id % 2 = 0, 'hot', concat('c', id % 50)) customer_id", "'pockets' product",
        "timestamp_seconds(id) fetched_at", "200 http_status", "concat('[{\"name\": \"', id, '\"}]') payload",
        "cast(null as string) error")
    wanted = spark.createDataFrame([("hot", "OK"), ("c1", "OK"), ("c3", "ERROR")], "customer_id string, customer_status string")
    got = {r.customer_id: r.pocket_names for r in en.customer_products(replies, wanted).collect()}
    assert got == {"hot": ["2998"], "c1": ["2951"]}
