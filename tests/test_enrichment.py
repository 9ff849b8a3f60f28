"""Values of the lookup chain, of commercial restrictions and of the model's contexts."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal as D

import pytest

from courtwire.operators import enrich as en
from courtwire.operators.rules import decide
from courtwire.sources import tables as tb

DAY = dt.date(2026, 3, 31)
AT = dt.datetime(2026, 3, 31, 8)
PERSON, COMPANY, STRANGER, BROKEN = "11122233344", "11222333000144", "55566677788", "99988877766"


def rows(spark, name, *values):
    return spark.createDataFrame(list(values), tb.SCHEMAS[name])


def credit(status, *cards):
    return json.dumps({"account": {"status": status, "cards": list(cards), "balances": {"open": "12.50"}}})


@pytest.fixture(scope="module")
def lookups(spark):
    """Made-up people: a customer with all products, a company without an account, a stranger, a failed lookup."""
    late = {"card_id": "k1", "status": "LATE_BLOCKED", "card_number": "5555000011112222"}
    gone = {"card_id": "k2", "status": "cancelled", "card_number": "5555000011113333"}
    asset = {"asset_id": "a1", "kind": "liquid_deposit", "available_amount": "70.25", "categories": ["seizable"]}
    freeze = {"freeze_id": "f1", "status": "cancelled", "amount": "5.00"}
    return {
        "directory": rows(spark, "directory", (PERSON, "CPF", "s1", None, AT), (COMPANY, "CNPJ", "s2", None, AT),
                          (STRANGER, "CPF", "s1", None, AT), (BROKEN, "CPF", None, "timeout", AT)),
        "registry": rows(spark, "registry", ("s1", "CPF", PERSON, "c1", None), ("s2", "CNPJ", COMPANY, "c2", None)),
        "accounts": rows(spark, "accounts", ("c1", "acc1", "active", "0001", "1234", "5", None),
                         ("c1", None, None, None, None, None, "timeout")),
        "balances": rows(spark, "balances", ("acc1", DAY, D("10.00"), D("1.00"), D("11.00"), None, AT),
                         ("acc1", DAY, D("20.00"), D("2.00"), D("22.00"), None, AT + dt.timedelta(hours=1)),
                         ("acc1", DAY - dt.timedelta(days=1), D("99.00"), D("0.00"), D("99.00"), None, AT)),
        "product_replies": rows(
            spark, "product_replies",
            (1, "c1", "credit", AT, 200, credit("delinquent"), None),
            (2, "c1", "credit", AT + dt.timedelta(hours=1), 200, credit("active", late, gone), None),
            (3, "c1", "assets", AT, 200, json.dumps({"assets": [asset]}), None),
            (4, "c1", "freezes", AT, 200, json.dumps({"freezes": [freeze]}), None),
            (5, "c2", "credit", AT, 404, None, None),
            (6, "c2", "assets", AT, 500, None, "down")),
    }


@pytest.fixture(scope="module")
def people(spark):
    parties = rows(spark, "parties", *[(p, None, h, D("50.00"), known, None) for p, h, known in [
        ("p1", "h1", None), ("p2", "h2", None), ("p3", "h3", "c1"), ("p4", "h4", None), ("p5", None, None), ("p6", "h1", None)]])
    vault = rows(spark, "tax_id_vault", ("h1", "111.222.333-44"), ("h2", "11.222.333/0001-44"), ("h3", STRANGER), ("h4", BROKEN))
    return parties, vault


def test_every_party_gets_its_own_lookups(people, lookups):
    found = {r.party_id: r for r in en.enrich_parties(*people, lookups, DAY).collect()}
    assert len(found) == 6
    statuses = ["routing_status", "customer_status", "account_lookup", "balance_lookup", "credit_lookup",
                "assets_lookup", "freezes_lookup", "pockets_lookup"]
    assert {p: [r[c] for c in statuses] for p, r in found.items()} == {
        "p1": ["OK", "OK", "OK", "OK", "OK", "OK", "OK", "NOT_RUN"],
        "p2": ["OK", "OK", "ABSENT", "NOT_RUN", "ABSENT", "ERROR", "NOT_RUN", "NOT_RUN"],
        "p3": ["OK", "NOT_CUSTOMER", *["NOT_RUN"] * 6],
        "p4": ["ERROR", "ERROR", *["NOT_RUN"] * 6],
        "p5": ["NO_TAX_ID", "NO_TAX_ID", *["NOT_RUN"] * 6],
        "p6": ["OK", "OK", "OK", "OK", "OK", "OK", "OK", "NOT_RUN"],
    }
    one = found["p1"]
    # The latest balance of the day, the latest credit reply, and the account row without an error.
    assert (one.customer_id, one.account_number, one.available, one.total) == ("c1", "1234-5", D("20.00"), D("22.00"))
    assert (one.credit_status, one.card_last4, one.asset_total, one.pocket_total) == ("active", ["2222", "3333"], D("70.25"), D("70.25"))
    assert (one.has_active_freeze, one.restricted) == (True, True)
    assert found["p2"].customer_id == "c2" and not found["p2"].restricted


def test_known_customers_skip_the_registry(people, lookups):
    found = {r.party_id: r for r in en.enrich_parties(*people, lookups, DAY, trust_known_id=True).collect()}
    assert (found["p3"].customer_status, found["p3"].customer_id, found["p3"].available) == ("OK", "c1", D("20.00"))
    # Cancelled cards and freezes don't count here.
    assert (found["p3"].card_last4, found["p3"].freeze_count, found["p3"].has_active_freeze) == (["2222"], 0, False)
    assert len(found) == 6 and found["p5"].customer_id is None


def test_nobody_is_looked_up_without_credentials(people, lookups):
    found = {r.party_id: r.customer_status for r in en.enrich_parties(*people, lookups, DAY, credentials_ok=False).collect()}
    assert found == {**dict.fromkeys(["p1", "p2", "p3", "p4", "p6"], "NO_CREDENTIALS"), "p5": "NO_TAX_ID"}


@pytest.mark.parametrize("account, reply, restricted", [
    ("active", credit("active"), False),
    ("DELINQUENT_30", None, True),
    (None, credit("Delinquent"), True),
    ("active", credit("active", {"status": "late_blocked"}), True),
    ("active", credit("active", {"status": "active", "flags": ["x", "was_LATE_BLOCKED"]}), True),
    ("active", credit("active", {"status": None, "flags": []}), False),
])
def test_commercial_restriction(spark, account, reply, restricted):
    accounts = rows(spark, "accounts", *([("c", "a", account, None, None, None, None)] if account else []))
    replies = rows(spark, "product_replies", *([(1, "c", "credit", AT, 200, reply, None)] if reply else []))
    found = en.commercial_restriction(accounts, en.customer_products(replies)).collect()
    assert [tuple(r) for r in found] == [("c", restricted)]
