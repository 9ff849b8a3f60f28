"""Notice level: group party decisions per notice and compose one letter each.

Parties are collected per notice as an array of structs sorted by their
position, so the lead party, the last problem party and the first failing
party are all array lookups. The array is bounded by the notice's own
``party_ids`` list, never by data volume.
"""

from __future__ import annotations

import datetime as dt
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.functions import text as tx
from courtwire.operators.enrich import ERROR, NO_CREDENTIALS
from courtwire.operators.intake import as_date, header_fields

SUCCESS, FAILED, CERTS_MISSING = "success", "error", "certs_missing"
SINGLE, SAME_CODE, MIXED, DIFFERENT = "single", "same_code", "mixed_customers", "different_codes"

PARTY_FIELDS = [
    "party_seq", "party_id", "name", "tax_id", "requested_amount", "is_customer", "code", "code_name",
    "text", "confidence", "error", "reason", "source", "notes", "raw_response", "parse_error",
    "non_customer", "routing_status", "customer_status", "credit_lookup", "rule_code", "rule_code_name",
    "rule_text", "rule_source", "rule_confidence", "rule_reason", "code_match", "similarity",
    "shard", "customer_id", "account_lookup", "account_status", "available", "pocket_names",
    "credit_status", "asset_total", "freeze_count", "branch", "account_number", "label", "cleaned",
]
HEADER_FIELDS = ["extraction_id", "case_no", "notice_no", "court", "organ", "notice_type", "received_at",
                 "requests", "items"]


def group_notices(rows: DataFrame, party_fields: list[str] | None = None) -> DataFrame:
    """One row per notice: ``parties`` sorted by position plus header fields of the first party row."""
    wanted = [f for f in (party_fields or PARTY_FIELDS) if f in rows.columns]
    header = [f for f in HEADER_FIELDS if f in rows.columns]
    grouped = rows.groupBy("notice_id").agg(
        F.array_sort(F.collect_list(F.struct(*wanted, F.struct(*header).alias("_h")))).alias("_p")
    )
    first = F.get(F.col("_p"), 0)["_h"]
    return grouped.select(
        "notice_id",
        *[first[h].alias(h) for h in header],
        F.transform("_p", lambda p: p.dropFields("_h")).alias("parties"),
    )


def notice_status(parties: Column) -> Column:
    """'success' unless the last party with a problem had a decision error or missing credentials."""
    problems = F.filter(
        F.transform(
            parties,
            lambda p: F.when(p["error"], F.lit(FAILED)).when(p["routing_status"] == NO_CREDENTIALS, F.lit(CERTS_MISSING)),
        ),
        lambda x: x.isNotNull(),
    )
    return F.coalesce(F.try_element_at(problems, F.lit(-1)), F.lit(SUCCESS))


def categorize_errors(status: Column, parties: Column) -> Column:
    """One failure category per notice, first matching rule wins."""
    lookup_failed = F.exists(
        parties,
        lambda p: F.coalesce(
            p["routing_status"].isin(ERROR, NO_CREDENTIALS)
            | p["customer_status"].isin(ERROR, NO_CREDENTIALS)
            | p["credit_lookup"].isin(ERROR, NO_CREDENTIALS),
            F.lit(False),
        ),
    )
    first_failed = F.try_element_at(F.filter(parties, lambda p: F.coalesce(p["error"], F.lit(False))), F.lit(1))
    notes = F.lower(F.coalesce(first_failed["notes"], F.lit("")))
    rate_limited = notes.contains("ratelimit") | notes.contains("rate limit") | notes.contains("429")
    return (
        F.when(status == SUCCESS, F.lit("NONE"))
        .when(status == CERTS_MISSING, F.lit("CERTS_MISSING"))
        .when(lookup_failed, F.lit("ENRICHMENT_API"))
        .when(first_failed.isNotNull() & F.coalesce(first_failed["parse_error"], F.lit(False)), F.lit("LLM_PARSE"))
        .when(first_failed.isNotNull() & rate_limited, F.lit("LLM_RATE_LIMIT"))
        .when(first_failed.isNotNull(), F.lit("LLM_TRANSIENT"))
        .otherwise(F.lit("UNKNOWN"))
    )


class Wording(NamedTuple):
    """How a letter introduces its further parties, before and after their label."""

    party: tuple[str, str] = ("Quanto a ", ", informamos que ")
    non_customers: tuple[str, str] = ("Quanto a ", ", não localizamos relacionamento com esta instituição.")


def party_label(p: Column, accents: bool = True) -> Column:
    """'<name> - <kind> n.º <formatted id>' for a party struct; a missing name or id reads 'S/N'."""
    name = tx.fill_missing(p["name"])
    given = tx.fill_missing(p["tax_id"])
    digits = F.when(given != tx.MISSING, tx.tax_id_digits(given)).otherwise(given)
    return F.concat(tx.restore_accents(name) if accents else name, F.lit(" - "), tx.id_kind(digits), F.lit(" n.º "),
                    tx.format_tax_id(digits))


def _layout(parties: Column) -> Column:
    codes = F.transform(parties, lambda p: p["code"])
    n = F.size(parties)
    same = F.size(F.array_distinct(codes)) == 1
    has_cust = F.exists(parties, lambda p: ~F.coalesce(p["non_customer"], F.lit(False)))
    has_non = F.exists(parties, lambda p: F.coalesce(p["non_customer"], F.lit(False)))
    return (
        F.when(n == 1, F.lit(SINGLE))
        .when(same, F.lit(SAME_CODE))
        .when(has_cust & has_non, F.lit(MIXED))
        .otherwise(F.lit(DIFFERENT))
    )


def with_layout(groups: DataFrame) -> DataFrame:
    """Add ``layout`` and the ``lead`` party struct."""
    first_customer = F.try_element_at(
        F.filter("parties", lambda p: ~F.coalesce(p["non_customer"], F.lit(False))), F.lit(1)
    )
    return groups.withColumn("layout", _layout(F.col("parties"))).withColumn(
        "lead", F.when(F.col("layout") == MIXED, first_customer).otherwise(F.get(F.col("parties"), 0))
    )


def letter_fields(groups: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Header values of each letter: date, numbers, court, organ, lead party, id kind, id, name."""
    g = with_layout(groups)
    g = g.withColumn("notice_no", tx.fill_missing(F.col("notice_no"))).withColumn(
        "case_no", tx.fill_missing(F.col("case_no"))
    )
    g = header_fields(g)
    digits = tx.tax_id_digits(F.col("lead.tax_id"))
    day = F.lit(as_date(as_of).isoformat()).cast("date")
    return g.select(
        "*",
        tx.long_date(day).alias("letter_date"),
        F.col("lead.name").alias("lead_name"),
        tx.id_kind(digits).alias("id_kind"),
        tx.format_tax_id(digits).alias("formatted_id"),
        F.concat(F.lit("CR-"), F.col("case_no"), F.lit("-"), F.col("notice_type")).alias("letter_name"),
    )


def party_paragraphs(rows: DataFrame) -> DataFrame:
    """Add each party row's letter ``label`` and ``cleaned`` response text.

    Computed once per party row, before grouping, so composing a letter only
    joins ready strings instead of repeating the text clean-up inside every
    array lambda.
    """
    return rows.withColumn("label", party_label(F.struct("name", "tax_id"))).withColumn(
        "cleaned", tx.clean_response(F.col("text"), F.col("code_name"))
    )


def body_pieces(parties: Column, layout: Column, wording: Wording = Wording()) -> Column:
    """The letter body of a notice as pieces of ``text``, some of them ``bold``.

    single: the text alone. same_code / different_codes: the first text, then
    one introduced paragraph per other party. mixed_customers: customers as
    above, led by the first customer, then one paragraph naming every
    non-customer. Labels of parties are bold.
    """
    def piece(text: Column | str, bold: bool = False) -> Column:
        text = F.lit(text) if isinstance(text, str) else text
        return F.struct(F.coalesce(text, F.lit("")).alias("text"), F.lit(bold).alias("bold"))

    def led(by: Column) -> Column:
        others = F.filter(F.slice(by, F.lit(2), F.greatest(F.size(by) - 1, F.lit(0))),
                          lambda p: p["label"].isNotNull() & p["cleaned"].isNotNull())
        return F.concat(F.array(piece(F.get(by, 0)["cleaned"])), F.flatten(F.transform(others, lambda p: F.array(
            piece("\n\n" + wording.party[0]), piece(p["label"], True), piece(F.concat(F.lit(wording.party[1]), p["cleaned"]))))))

    customers = F.filter(parties, lambda p: ~F.coalesce(p["non_customer"], F.lit(False)))
    others = F.filter(parties, lambda p: F.coalesce(p["non_customer"], F.lit(False)))
    named = F.flatten(F.transform(others, lambda p, k: F.array(
        piece(F.when(k == 0, F.lit("\n\n" + wording.non_customers[0])).otherwise(F.lit(" e "))), piece(p["label"], True))))
    return (
        F.when(layout == SINGLE, F.array(piece(F.get(parties, 0)["cleaned"])))
        .when(layout == MIXED, F.concat(led(customers), named, F.array(piece(wording.non_customers[1]))))
        .otherwise(led(parties))
    )


def bold_spans(pieces: Column) -> Column:
    """Where each bold piece starts in the body (from 0), summed up from the pieces before it."""
    def add(found: Column, piece: Column) -> Column:
        span = F.struct(piece["text"].alias("text"), found["at"].alias("start"), F.length(piece["text"]).alias("length"))
        return F.struct((found["at"] + F.length(piece["text"])).alias("at"),
                        F.when(piece["bold"], F.array_append(found["spans"], span)).otherwise(found["spans"]).alias("spans"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<text:string,start:int,length:int>>").alias("spans"))
    return F.aggregate(pieces, start, add, lambda found: found["spans"])


def compose_letters(groups: DataFrame, as_of: str | dt.date, wording: Wording = Wording()) -> DataFrame:
    """Letter fields plus ``body``, its ``body_spans`` and the ``bold`` labels (one per party)."""
    f = letter_fields(groups, as_of).withColumn("_pieces", body_pieces(F.col("parties"), F.col("layout"), wording))
    return f.withColumns({
        "body": F.array_join(F.transform("_pieces", lambda p: p["text"]), ""),
        "body_spans": bold_spans(F.col("_pieces")),
        "bold": F.transform("parties", lambda p: p["label"]),
    }).drop("_pieces")


# Letter template: placeholders in double braces, filled by merge_templates.
LETTER_TEMPLATE = (
    "{{letter_date}}\n\n"
    "Ofício n.º {{notice_no}}\n"
    "Processo n.º {{case_no}}\n"
    "{{court}}\n"
    "{{organ}}\n\n"
    "Ref.: {{lead_name}} - {{id_kind}} n.º {{formatted_id}}\n\n"
    "Excelentíssimo(a) Senhor(a),\n\n"
    "Em atenção ao ofício em referência, informamos que {{body}}\n\n"
    "Atenciosamente."
)

MERGE_FIELDS = ["letter_date", "notice_no", "case_no", "court", "organ", "lead_name", "id_kind",
                "formatted_id", "body"]


def merge_templates(letters: DataFrame, template: str = LETTER_TEMPLATE) -> DataFrame:
    """Mail merge: substitute the header values into the template and mark bold spans.

    The template is split on its placeholders once, on the driver; each row is
    then a single ``concat`` of literals and columns. Each party label in the
    body has a span of its own; the lead party, named in the reference line
    only, has none.
    """
    parts = re.split(r"\{\{(\w+)\}\}", template)
    pieces = [F.lit(part) if i % 2 == 0 else F.coalesce(F.col(part).cast("string"), F.lit("")) for i, part in enumerate(parts)]
    spans = []
    for i, part in enumerate(parts):
        if i % 2 and part == "body":
            before = sum((F.length(p) for p in pieces[:i]), F.lit(0))
            spans.append(F.transform("body_spans", lambda s: s.withField("start", s["start"] + before)))
    none = F.array().cast("array<struct<text:string,start:int,length:int>>")
    return letters.withColumns({"document": F.concat(*pieces), "bold_spans": F.concat(none, *spans)})
