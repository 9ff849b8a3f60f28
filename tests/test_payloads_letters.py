"""Product payload parsing, and notice status, error category and letter layouts."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest
from pyspark.sql import functions as F

from courtwire.functions import payloads as pl
from courtwire.operators import enrich as en
from courtwire.operators import letters as lt

REPLY_SCHEMA = ("reply_id bigint, customer_id string, product string, fetched_at timestamp_ntz, "
                "http_status int, payload string, error string")
T0 = dt.datetime(2026, 3, 1, 10, 0, 0)
T1 = dt.datetime(2026, 3, 2, 10, 0, 0)


def replies(spark, rows):
    return spark.createDataFrame(rows, REPLY_SCHEMA)


def test_products_take_the_latest_reply_and_tolerate_bad_payloads(spark):
    # Made-up payloads for the test, covering wrapped, bare, malformed and junk amounts.
    rows = [
        (1, "c1", "assets", T0, 200, '[{"kind": "liquid_deposit", "available_amount": 999}]', None),
        (2, "c1", "assets", T1, 200,
         '{"assets": [{"kind": "liquid_deposit", "available_amount": "12.50"},'
         ' {"kind": "fund", "available_amount": 7.25, "categories": ["seizable"]},'
         ' {"kind": "fund", "available_amount": "1.234,56"}, {"kind": "fund", "available_amount": null}]}',
         None),
        (3, "c1", "freezes", T1, 200,
         '[{"status": "frozen", "amount": 100, "frozen_amount": null},'
         ' {"status": "frozen", "amount": "40.00"}, {"status": "dismissed", "amount": 5}]', None),
        (4, "c1", "credit", T1, 200,
         '{"account": {"status": "active", "cards": [{"card_number": "5555444433331234", "status": "ok"},'
         ' {"status": "late_blocked"}], "balances": {"current_balance": "10"}}}', None),
        (5, "c1", "pockets", T1, 200, '{"pockets": [{"name": "b"}, {"name": "A"}, {}]}', None),
        (6, "c2", "assets", T1, 200, "{not json", None),
        (7, "c2", "freezes", T1, 503, None, "service unavailable"),
        (8, "c2", "credit", T1, 404, None, None),
        (9, "c2", "pockets", T1, 200, "null", None),
    ]
    got = {r["customer_id"]: r for r in en.customer_products(replies(spark, rows)).collect()}
    c1, c2 = got["c1"], got["c2"]
    assert (c1["assets_lookup"], c1["asset_count"], c1["seizable_count"]) == ("OK", 4, 1)
    assert c1["pocket_total"] == decimal.Decimal("12.50")
    assert c1["asset_total"] == decimal.Decimal("19.75")
    assert c1["has_active_freeze"] is True
    # A present null frozen_amount counts 0; an absent one falls back to amount.
    assert c1["frozen_total"] == decimal.Decimal("40.00")
    assert (c1["credit_lookup"], c1["credit_status"], c1["card_count"]) == ("OK", "active", 2)
    assert c1["card_last4"] == ["1234", ""]
    assert c1["pocket_names"] == ["A", "N/A", "b"]
    assert (c2["assets_lookup"], c2["asset_count"], c2["asset_total"]) == ("OK", 0, decimal.Decimal("0.00"))
    assert (c2["freezes_lookup"], c2["freeze_count"]) == ("ERROR", 0)
    assert (c2["credit_lookup"], c2["credit_status"]) == ("ABSENT", "unknown")
    assert (c2["pockets_lookup"], c2["pocket_count"]) == ("OK", 0)


def test_parse_enrichment_shapes(spark):
    # Made-up payloads for the test.
    rows = [
        (1, "c", "freezes", T0, 200, '{"freezes": [{"amount": "1.5"}, {"amount": "N/A"}]}', None),
        (2, "c", "freezes", T0, 200, '[{"amount": 2}]', None),
        (3, "c", "assets", T0, 200, "{not json", None),
        (4, "c", "credit", T0, 200, '{"status": "x", "balances": {"a": "3.10", "b": 1}}', None),
        (5, "c", "pockets", T0, 200, "", None),
    ]
    got = {r["reply_id"]: (r["shape"], r["element_count"], r["amount_sum"])
           for r in en.parse_enrichment(replies(spark, rows)).collect()}
    assert got[1] == ("wrapped", 2, decimal.Decimal("1.50"))
    assert got[2] == ("bare", 1, decimal.Decimal("2.00"))
    assert got[3] == ("empty", 0, decimal.Decimal("0.00"))
    assert got[4] == ("bare", 0, decimal.Decimal("4.10"))
    assert got[5] == ("empty", 0, decimal.Decimal("0.00"))


PARTY = ("struct<party_seq:int, name:string, tax_id:string, code:string, code_name:string, text:string, "
         "error:boolean, notes:string, parse_error:boolean, non_customer:boolean, routing_status:string, "
         "customer_status:string, credit_lookup:string>")


def party(seq, code, non_customer=False, error=False, routing="OK", notes="", name=None, text=None):
    return (seq, name or f"Pessoa {seq}", f"{seq:011d}", code, f"Macro {code}",
            text or f"Texto da parte {seq}.", error, notes, False, non_customer, routing, "OK", "OK")


def groups(spark, cases):
    return spark.createDataFrame([(nid, ps) for nid, ps in cases], f"notice_id string, parties array<{PARTY}>")


def test_status_and_category(spark):
    df = groups(spark, [
        ("ok", [party(0, "4"), party(1, "4")]),
        ("err", [party(0, "4"), party(1, "0", error=True)]),
        ("certs_last", [party(0, "0", error=True), party(1, "2", routing="NO_CREDENTIALS")]),
        ("lookup", [party(0, "0", error=True, routing="ERROR")]),
        ("rate", [party(0, "0", error=True, notes="HTTP 429 Too Many Requests")]),
    ])
    status = lt.notice_status(F.col("parties"))
    out = df.select("notice_id", status.alias("s"), lt.categorize_errors(status, F.col("parties")).alias("c"))
    got = {r["notice_id"]: (r["s"], r["c"]) for r in out.collect()}
    assert got == {
        "ok": ("success", "NONE"),
        "err": ("error", "LLM_TRANSIENT"),
        "certs_last": ("certs_missing", "CERTS_MISSING"),
        "lookup": ("error", "ENRICHMENT_API"),
        "rate": ("error", "LLM_RATE_LIMIT"),
    }


@pytest.mark.parametrize("parties, layout, lead", [
    ([party(0, "4")], "single", 0),
    ([party(0, "4"), party(1, "4")], "same_code", 0),
    ([party(0, "T2", non_customer=True), party(1, "T3"), party(2, "T3")], "mixed_customers", 1),
    ([party(0, "4"), party(1, "3")], "different_codes", 0),
])
def test_letter_layouts(spark, parties, layout, lead):
    df = lt.party_paragraphs(spark.createDataFrame(
        [("n",) + p for p in parties],
        "notice_id string, " + PARTY[len("struct<"):-1].replace(":", " ")))
    letters = lt.compose_letters(lt.group_notices(df.withColumn("case_no", F.lit("1")).withColumn(
        "notice_type", F.lit("BLOQUEIO")).withColumn("notice_no", F.lit("7")).withColumn(
        "court", F.lit("Vara")).withColumn("organ", F.lit(""))), "2026-03-31").first()
    assert letters["layout"] == layout
    assert letters["lead_name"] == f"Pessoa {lead}"
    body = letters["body"]
    if layout == "mixed_customers":
        assert "texto da parte 0" not in body and "Pessoa 0" in body
        assert body.startswith("texto da parte 1.")
    else:
        assert body.startswith("texto da parte 0.")
        assert body.count("\n\n") == len(parties) - 1


@pytest.mark.parametrize("text, whole", [
    ('{"macro": "4"}', True), (' [1, 2] ', True), ('"a"', True), ("5", True), ('{"macro":"4"}]', False), ('"bloqueio de conta"]', False),
    ("5] foo", False), ("1, 2", False), ('"a', False), ("{} {}", False), ("", False), (None, False)])
def test_only_text_that_is_one_json_value_is_read(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(pl.parse(F.col("t")).isNotNull().alias("v")).first()
    assert row.v == whole


def test_each_label_in_a_letter_has_its_own_span(spark):
    def party(name, non_customer):
        return (name, name and f"{name} - CPF", f"texto de {name}", non_customer)

    rows = [("plain", lt.DIFFERENT, [party("Ana", False), party("Ana", False), party("Rui", False), party("Rui", False)]),
            ("mixed", lt.MIXED, [party("Eva", True), party("Ana", False), party("Rui", False), party("Eva", True)]),
            ("single", lt.SINGLE, [party("Ana", False)]), ("no name", lt.SAME_CODE, [party("Ana", False), party(None, False)])]
    df = spark.createDataFrame(rows, "notice string, layout string, parties array<struct<name:string,label:string,cleaned:string,non_customer:boolean>>")
    pieces = df.withColumn("p", lt.body_pieces(F.col("parties"), F.col("layout"))).select(
        "notice", F.expr("array_join(transform(p, x -> x.text), '')").alias("body"), lt.bold_spans(F.col("p")).alias("body_spans"))
    got = {r.notice: r for r in lt.merge_templates(pieces, "Ana - CPF: {{body}}.").collect()}
    bold = {k: [r.document[s.start: s.start + s.length] for s in r.bold_spans] for k, r in got.items()}
    assert bold == {"plain": ["Ana - CPF", "Rui - CPF", "Rui - CPF"], "mixed": ["Rui - CPF", "Eva - CPF", "Eva - CPF"],
                    "single": [], "no name": []}
    assert len({s.start for s in got["plain"].bold_spans}) == 3
