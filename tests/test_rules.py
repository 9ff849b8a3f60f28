"""The decision table: every response code, the guard, unknown types, intents and balances."""

from __future__ import annotations

import decimal

import pytest

from courtwire.operators import rules as ru

SCHEMA = """notice_type string, requests string, routing_status string, customer_status string,
credit_lookup string, assets_lookup string, balance_lookup string, account_status string,
credit_status string, card_count int, available decimal(18,2), asset_total decimal(18,2),
pocket_total decimal(18,2), frozen_total decimal(18,2), has_active_freeze boolean, restricted boolean"""

BASE = dict(
    notice_type="BLOQUEIO", requests='["bloqueio de valores"]', routing_status="OK", customer_status="OK",
    credit_lookup="OK", assets_lookup="OK", balance_lookup="OK", account_status="active",
    credit_status="active", card_count=0, available=decimal.Decimal("500.00"),
    asset_total=decimal.Decimal("0"), pocket_total=decimal.Decimal("0"), frozen_total=decimal.Decimal("0"),
    has_active_freeze=False, restricted=False,
)
FIELDS = list(BASE)


def decide(spark, **changes):
    row = dict(BASE, **changes)
    df = spark.createDataFrame([tuple(row[f] for f in FIELDS)], SCHEMA)
    return ru.decide(df).first()


D = decimal.Decimal


@pytest.mark.parametrize("changes, code", [
    # Unblock notices.
    (dict(notice_type="DESBLOQUEIO", requests='["desbloqueio da conta"]', frozen_total=D("50")), "1B"),
    (dict(notice_type="DESBLOQUEIO", requests='["desbloqueio da conta e valores"]', frozen_total=D("50")), "1"),
    (dict(notice_type="DESBLOQUEIO", requests='["desbloqueio da conta"]'), "1"),
    # Transfer notices.
    (dict(notice_type="TRANSFERÊNCIA", customer_status="NOT_CUSTOMER"), "T2"),
    (dict(notice_type="TRANSFERÊNCIA", customer_status="NOT_FOUND"), "T2"),
    (dict(notice_type="TRANSFERÊNCIA", available=D("9.99")), "T1"),
    (dict(notice_type="TRANSFERÊNCIA", available=D("10.00")), "T3"),
    # Block notices, in rule order.
    (dict(requests='["bloqueio do cartão"]', card_count=1), "8"),
    (dict(requests='["bloqueio do cartao"]'), "9"),
    (dict(requests='["bloqueio da conta"]'), "6"),
    (dict(account_status="not_found", credit_status="N/A", card_count=2), "7"),
    (dict(account_status=None, credit_status=""), "2"),
    (dict(available=D("3.50")), "3"),
    (dict(available=D("10.00")), "4"),
    (dict(has_active_freeze=True), "5"),
    (dict(), "4"),
    # The greater of asset total and available plus pockets decides negligibility.
    (dict(available=D("2"), pocket_total=D("9")), "4"),
    (dict(available=D("0"), asset_total=D("12")), "4"),
])
def test_codes(spark, changes, code):
    r = decide(spark, **changes)
    assert (r["code"], r["confidence"], r["error"]) == (code, "HIGH", False)


@pytest.mark.parametrize("failed", ["routing_status", "customer_status", "credit_lookup"])
def test_failed_lookup_guards_the_decision(spark, failed):
    r = decide(spark, **{failed: "ERROR"})
    assert (r["code"], r["confidence"], r["error"], r["guard"]) == ("0", "LOW", True, True)
    assert r["guard_reason"]


@pytest.mark.parametrize("notice_type", ["official_letter_type__information", None])
def test_unknown_type_has_no_code(spark, notice_type):
    r = decide(spark, notice_type=notice_type)
    assert (r["code"], r["confidence"], r["error"]) == ("0", "LOW", True)


def test_restriction_only_for_code_1(spark):
    assert decide(spark, notice_type="DESBLOQUEIO", requests="desbloqueio", restricted=True)["restriction"]
    assert not decide(spark, restricted=True)["restriction"]


@pytest.mark.parametrize("requests, items", [
    ('["a", "", "b"]', ["a", "b"]),
    ('"dados bancários"', ["dados bancários"]),
    ("bloqueio; valores", ["bloqueio; valores"]),
    ("[]", []),
    ("null", []),
    ("   ", []),
    (None, []),
    ('[0, 1, false, true, null, "x"]', ["1", "True", "x"]),
])
def test_request_items(spark, requests, items):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(requests,)], "r string")
    assert df.select(ru.request_items(F.col("r"))).first()[0] == items


def test_intents_need_one_item_with_every_part(spark):
    r = decide(spark, requests='["dados", "bancarios"]')
    assert not r["wants_bank_details"]
    r = decide(spark, requests='["envio de dados bancários"]')
    assert r["wants_bank_details"]
    r = decide(spark, requests='["desbloqueio"]')
    assert r["block_account"] is False and r["unblock_account"] is False
    r = decide(spark, requests='["desbloqueio da conta"]')
    assert r["block_account"] and r["unblock_account"]
