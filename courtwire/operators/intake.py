"""Intake: from raw submissions, extractions and notices to pending party rows.

The plan is one relational pipeline. Filters on extraction status, notice
type and receipt time sit below the joins so Parquet scans prune them, the
triage window keeps one row per (notice, party), and names and tax ids are
attached last, after the window has shrunk the row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtwire.functions import text as tx

CONFIRMED = "official_letter_extraction_status__confirmed"
TYPE_BLOCK = "official_letter_type__block"
TYPE_UNBLOCK = "official_letter_type__dismiss"
TYPE_TRANSFER = "official_letter_type__transfer"
ANSWERABLE_TYPES = [TYPE_BLOCK, TYPE_UNBLOCK, TYPE_TRANSFER]

# Letter labels of the three answerable notice types.
BLOCK, UNBLOCK, TRANSFER = "BLOQUEIO", "DESBLOQUEIO", "TRANSFERÊNCIA"
TYPE_LABELS = {TYPE_BLOCK: BLOCK, TYPE_UNBLOCK: UNBLOCK, TYPE_TRANSFER: TRANSFER}


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def midnight(value: str | dt.date, minus_days: int = 0) -> Column:
    """Timestamp literal (without zone) of midnight of a date minus some days."""
    day = as_date(value) - dt.timedelta(days=minus_days)
    return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")


def label_notice_type(raw_type: Column) -> Column:
    """Three raw notice types to their letter labels; anything else passes through."""
    out = raw_type
    for raw, label in reversed(list(TYPE_LABELS.items())):
        out = F.when(raw_type == raw, F.lit(label)).otherwise(out)
    return out


def explode_parties(notices: DataFrame) -> DataFrame:
    """One row per position of ``party_ids`` with its 0-based position and the array size.

    A null or empty array yields no row; a repeated id yields one row per position.
    """
    return notices.select(
        "notice_id",
        "submission_id",
        "type",
        F.posexplode("party_ids").alias("party_seq", "party_id"),
        F.size("party_ids").alias("party_count"),
    ).withColumn("party_seq", F.col("party_seq").cast("int"))


def join_intake(extractions: DataFrame, submissions: DataFrame, notices: DataFrame) -> DataFrame:
    """Extractions x submissions x exploded notice parties, inner joins on ``submission_id``.

    All three sides are keyed on ``submission_id``, so one hash partitioning of
    each side serves both joins.
    """
    subs = submissions.select("submission_id")
    exploded = explode_parties(notices)
    return extractions.join(subs, "submission_id", "inner").join(exploded, "submission_id", "inner")


def eligible_notices(df: DataFrame, types: list[str] | None = None,
                     confirmed: str = CONFIRMED) -> DataFrame:
    """Confirmed extractions of the answerable notice types with a case number."""
    return df.where(
        (F.col("status") == confirmed)
        & F.col("type").isin(*(types or ANSWERABLE_TYPES))
        & F.col("case_no").isNotNull()
    )


def lookback_filter(df: DataFrame, as_of: str | dt.date, days: int = 3) -> DataFrame:
    """Rows received at or after midnight of ``as_of - days``; no upper bound."""
    return df.where(F.col("received_at") >= midnight(as_of, days))


def target_cases(df: DataFrame, targets: DataFrame | list[str]) -> DataFrame:
    """Rows whose case number equals one of the targets (exact text).

    A list becomes an ``IN`` predicate pushed to the scan; a DataFrame of
    ``case_no`` values becomes a left-semi join, which never duplicates rows.
    """
    if isinstance(targets, DataFrame):
        wanted = targets.select("case_no").where(F.col("case_no").isNotNull())
        return df.join(wanted, "case_no", "left_semi")
    return df.where(F.col("case_no").isin(*targets))


def notice_age(received_at: Column, as_of: str | dt.date) -> Column:
    """Whole 24-hour periods from receipt to midnight of ``as_of``, truncated toward zero."""
    return F.timestamp_diff("DAY", received_at, midnight(as_of)).cast("bigint")


def latest_triage(df: DataFrame, keys: list[str], tie_breakers: list[str] | None = None) -> DataFrame:
    """Keep the most recently triaged row per key: greatest ``triaged_at``, nulls last.

    Ties fall to the smaller ``extraction_id`` and then the given tie-breakers,
    so the choice never depends on partitioning. Catalyst plans this as a
    per-partition group limit followed by one shuffle on the keys.
    """
    order = [F.col("triaged_at").desc_nulls_last(), F.col("extraction_id").asc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in (tie_breakers or [])]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def attach_parties(df: DataFrame, parties: DataFrame) -> DataFrame:
    """Requested amount, known customer id and customer flag; unmatched rows survive."""
    cols = parties.select("party_id", "requested_amount", "customer_id", "is_customer", "name_hash", "tax_id_hash")
    return df.join(cols, "party_id", "left")


def detokenize(parties: DataFrame, name_vault: DataFrame, tax_id_vault: DataFrame) -> DataFrame:
    """Replace name and tax-id hashes with clear values; a miss or null hash gives null."""
    names = name_vault.select(F.col("hash").alias("name_hash"), "name")
    taxes = tax_id_vault.select(F.col("hash").alias("tax_id_hash"), "tax_id")
    return parties.join(names, "name_hash", "left").join(taxes, "tax_id_hash", "left")


def intake_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Joined intake with extraction and notice columns (before any filter)."""
    return join_intake(tables["extractions"], tables["submissions"], tables["notices"])


def pending_party_rows(tables: dict[str, DataFrame], as_of: str | dt.date, days: int | None = 3,
                       targets: DataFrame | list[str] | None = None) -> DataFrame:
    """The intake query without its final sort: one row per pending (notice, party).

    ``targets`` replaces the look-back filter when given; ``days=None`` drops
    the look-back (every eligible row counts). The result carries
    every intake column later steps need; Catalyst prunes whatever a caller
    does not select.
    """
    rows = eligible_notices(intake_rows(tables))
    if targets is not None:
        rows = target_cases(rows, targets)
    elif days is not None:
        rows = lookback_filter(rows, as_of, days)
    rows = latest_triage(rows, ["notice_id", "party_id"], ["party_seq"])
    people = detokenize(
        tables["parties"].select("party_id", "name_hash", "tax_id_hash", "requested_amount",
                                 "customer_id", "is_customer"),
        tables["name_vault"], tables["tax_id_vault"],
    ).select("party_id", "name", "tax_id", "requested_amount",
             F.col("customer_id").alias("known_customer_id"), "is_customer")
    rows = rows.join(people, "party_id", "left").withColumnRenamed("notes", "extraction_notes")
    return rows.withColumn("notice_type", label_notice_type(F.col("type")))


PENDING_COLUMNS = [
    "notice_id", "party_id", "party_seq", "party_count", "extraction_id", "received_at",
    "notice_type", "case_no", "court", "organ", "name", "tax_id", "requested_amount",
    "is_customer", "requests", "triaged_at",
]


def pending_cases(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 3,
                  targets: DataFrame | list[str] | None = None, limit: int = 0) -> DataFrame:
    """The intake query: pending party rows ordered by receipt (newest first), case and position.

    ``limit`` keeps that many first rows; 0 keeps all.
    """
    ordered = pending_party_rows(tables, as_of, days, targets).select(*PENDING_COLUMNS).orderBy(
        F.col("received_at").desc_nulls_last(), F.col("case_no").asc_nulls_first(),
        F.col("party_seq"), F.col("notice_id"), F.col("party_id"),
    )
    return ordered.limit(limit) if limit else ordered


def dedupe_parties(rows: DataFrame) -> DataFrame:
    """Within a notice keep the first row (smallest position) per raw (name, tax id).

    Two nulls compare equal, as window partition keys do.
    """
    w = Window.partitionBy("notice_id", "name", "tax_id").orderBy("party_seq", "party_id")
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def missing_targets(targets: DataFrame, pending: DataFrame) -> DataFrame:
    """Distinct requested case numbers with no pending row (exact text)."""
    wanted = targets.select("case_no").where(F.col("case_no").isNotNull()).distinct()
    return wanted.join(pending.select("case_no"), "case_no", "left_anti")


def group_notices(rows: DataFrame, party_fields: list[str] | None = None) -> DataFrame:
    """One row per notice with its parties in position order.

    ``parties`` is an array of structs sorted by ``party_seq``; the header
    fields come from its first element. A notice's parties are bounded by its
    own ``party_ids`` array, so the collected list is small by construction.
    """
    fields = party_fields or [c for c in rows.columns if c != "notice_id"]
    fields = ["party_seq"] + [c for c in fields if c != "party_seq"]
    grouped = rows.groupBy("notice_id").agg(
        F.array_sort(F.collect_list(F.struct(*fields))).alias("parties")
    )
    return grouped


def skip_completed(rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Drop notices that have any ledger row with status 'success'."""
    done = ledger.where(F.col("status") == "success").select("notice_id").distinct()
    return rows.join(done, "notice_id", "left_anti")


def completed_notices(ledger: DataFrame) -> DataFrame:
    """Distinct notice ids with a successful ledger row."""
    return ledger.where(F.col("status") == "success").select("notice_id").distinct()


def first_party_cases(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 12) -> DataFrame:
    """Legacy flat view: first party only, no dedupe, null case numbers kept."""
    rows = intake_rows(tables).where(
        (F.col("party_seq") == 0)
        & (F.col("status") == CONFIRMED)
        & F.col("type").isin(*ANSWERABLE_TYPES)
    )
    rows = lookback_filter(rows, as_of, days)
    people = detokenize(tables["parties"], tables["name_vault"], tables["tax_id_vault"]).select(
        "party_id", "name", "tax_id", "requested_amount",
        F.col("customer_id").alias("known_customer_id"), "is_customer",
    )
    return rows.join(people, "party_id", "left").select(
        "extraction_id", "notice_id", "case_no",
        label_notice_type(F.col("type")).alias("notice_type"),
        "party_id", "name", "tax_id",
        F.coalesce(F.col("is_customer"), F.lit(False)).alias("is_customer"),
        F.coalesce(F.col("is_repeat"), F.lit(False)).alias("is_repeat"),
        "known_customer_id", "requested_amount", "received_at", "court", "organ",
        "notice_no", "requests", "triaged_at",
    )


def backlog_summary(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 12) -> DataFrame:
    """Backlog of pending block and unblock cases: one row per type, largest first."""
    rows = eligible_notices(intake_rows(tables), types=[TYPE_BLOCK, TYPE_UNBLOCK])
    rows = lookback_filter(rows, as_of, days).where(F.col("party_seq") == 0)
    rows = rows.join(tables["parties"].select("party_id", "is_customer"), "party_id", "left")
    latest = latest_triage(rows, ["case_no"], ["notice_id"])
    return (
        latest.groupBy(label_notice_type(F.col("type")).alias("notice_type"))
        .agg(
            F.count(F.lit(1)).alias("cases"),
            F.count_if(F.col("is_customer")).alias("customers"),
            F.count_if(~F.coalesce(F.col("is_customer"), F.lit(False))).alias("non_customers"),
            F.count_if(F.coalesce(F.col("is_repeat"), F.lit(False))).alias("repeats"),
            F.round(F.avg(notice_age(F.col("received_at"), as_of)), 1).cast("double").alias("mean_age_days"),
        )
        .orderBy(F.col("cases").desc(), "notice_type")
    )


def header_fields(df: DataFrame) -> DataFrame:
    """Letter header values: placeholders for missing values, court and organ de-duplicated."""
    court, organ = tx.dedupe_headers(F.col("court"), tx.fill_missing(F.col("organ")))
    return df.withColumn("court", court).withColumn("organ", organ)
