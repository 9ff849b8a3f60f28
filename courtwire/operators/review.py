"""Lists for people to act on: late or outdated answers, uncertain decisions, double claims.

Each list is one aggregate per notice or customer over tables the daily run
already uses, so hot customers collapse on the map side before they move.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.functions import text as tx
from courtwire.operators import enrich as en
from courtwire.operators import intake as it
from courtwire.operators.ranks import nearest_ranks
from courtwire.operators.rules import HIGH
from courtwire.sources.staging import stage

#: Codes whose letter reports the customer's whole balance as blocked.
WHOLE_BALANCE_CODES = ["4", "5", "6"]
UTC_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00)?$"


def utc_time(text: Column) -> Column:
    """ISO text in UTC as a time without zone; null for any other text."""
    plain = F.regexp_replace(text, r"(Z|\+00:00)$", "")
    return F.when(text.rlike(UTC_TIME), plain.try_cast("timestamp_ntz"))


def deadline_watch(tables: dict[str, DataFrame], ledger: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    """Pending notices without a successful answer, the most urgent first.

    The deadline is the earlier of the notice's own and the one an analyst
    confirmed. Failed attempts are counted from the ledger.
    """
    rows = it.lookback_filter(it.eligible_notices(it.intake_rows(tables)), as_of, days)
    rows = it.skip_completed(it.latest_triage(rows, ["notice_id"], ["party_seq"]), ledger)
    tries = ledger.groupBy("notice_id").agg(F.count(F.lit(1)).alias("attempts"))
    found = rows.join(tables["notices"].select("notice_id", "deadline"), "notice_id").join(tries, "notice_id", "left")
    deadline = F.least("deadline", "final_deadline")
    today = F.lit(it.as_date(as_of).isoformat()).cast("date")
    return found.select(
        "notice_id", "case_no", it.label_notice_type(F.col("type")).alias("notice_type"), deadline.alias("deadline"),
        F.date_diff(deadline, today).alias("days_left"), F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
    ).orderBy(F.col("days_left").asc_nulls_last(), "notice_id")


def missed_notices(tables: dict[str, DataFrame], ledger: DataFrame, as_of: str | dt.date, days: int) -> DataFrame:
    """Unanswered notices that no daily run could see, because they arrived after its look-back.

    ``late_days`` is how far the best of the notice's rows missed the look-back.
    """
    arrived = F.col("ingested_at") < it.midnight(as_of, -1)
    rows = it.eligible_notices(it.intake_rows(tables)).where(arrived)
    late = F.date_diff(F.to_date("ingested_at"), F.to_date("received_at")) - days
    best = rows.groupBy("notice_id").agg(F.min(late).alias("late_days")).where("late_days > 0")
    shown = it.latest_triage(rows.join(best, "notice_id"), ["notice_id"], ["party_seq"])
    return it.skip_completed(shown, ledger).select("notice_id", "case_no", "received_at", "late_days")


def superseded_answers(tables: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Answered notices that an analyst triaged again after the last successful answer."""
    answered = ledger.where(F.col("status") == "success").groupBy("notice_id").agg(
        F.max(utc_time(F.col("finished_at"))).alias("answered_at"))
    latest = it.latest_triage(it.eligible_notices(it.intake_rows(tables)), ["notice_id"], ["party_seq"])
    return latest.join(answered, "notice_id").where(F.col("triaged_at") > F.col("answered_at")).select(
        "notice_id", "extraction_id", "case_no", "answered_at", "triaged_at")


def lookup_gaps() -> Column:
    """Lookups that left a decided party row without data the rules read as absent or zero."""
    failed = [F.when(F.col(f"{name}_lookup") == en.ERROR, F.lit(name))
              for name in ["account", "balance", "assets", "freezes"]]
    return F.array_compact(F.array(
        F.when(F.col("routing_status") == en.NO_TAX_ID, F.lit("tax_id")),
        F.when(F.col("routing_status") == en.NOT_FOUND, F.lit("routing")),
        *failed,
    ))


def incomplete_decisions(decided: DataFrame, parties: DataFrame) -> DataFrame:
    """Decisions that count as certain although a lookup behind them failed."""
    sure = decided.where(F.col("confidence") == HIGH).withColumn("gaps", lookup_gaps()).where(F.size("gaps") > 0)
    known = parties.select("party_id")
    return sure.join(known, "party_id", "left_semi").select("notice_id", "party_id", "code", "gaps")


def double_blocked_balances(decided: DataFrame) -> DataFrame:
    """Customers whose whole balance several notices report as blocked at once.

    The notice received first has the first claim on the balance.
    """
    claims = decided.where(F.col("code").isin(WHOLE_BALANCE_CODES) & F.col("customer_id").isNotNull()
                           & (F.col("combined_balance") > 0))
    once = claims.groupBy("customer_id", "notice_id").agg(
        F.min("received_at").alias("received_at"), F.max("combined_balance").alias("balance"))
    found = once.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("notices"), F.max("balance").alias("balance"),
        F.min(F.struct("received_at", "notice_id"))["notice_id"].alias("first_notice_id")).where("notices > 1")
    return found.select("customer_id", "notices", "balance",
                        (F.col("notices").cast("decimal(10,0)") * F.col("balance")).cast("decimal(28,2)").alias("claimed"),
                        "first_notice_id")


def court_response_times(tables: dict[str, DataFrame], ledger: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Per court, its orders, how many were answered or are late, and the hours that answers took.

    Spellings of a court that differ in case, accents or spaces are one court.
    An order is late if its answer, or today if there is none, is past its deadline.
    """
    rows = it.latest_triage(it.eligible_notices(it.intake_rows(tables)), ["notice_id"], ["party_seq"])
    answers = ledger.where(F.col("status") == "success").groupBy("notice_id").agg(
        F.min(utc_time(F.col("finished_at"))).alias("answered_at"))
    orders = tables["notices"].select("notice_id", "deadline", "submission_id").join(
        tables["submissions"].select("submission_id", "submitted_at"), "submission_id").drop("submission_id")
    today = F.lit(it.as_date(as_of).isoformat()).cast("date")
    found = stage(rows.select("notice_id", "court", "final_deadline").join(orders, "notice_id").join(answers, "notice_id", "left").select(
        tx.same_name(F.col("court")).alias("court"), "answered_at",
        (F.least("deadline", "final_deadline") < F.coalesce(F.to_date("answered_at"), today)).alias("late"),
        (F.timestamp_diff("MICROSECOND", F.col("submitted_at"), F.col("answered_at")) / 3.6e9).alias("hours")), "courts")
    counts = found.groupBy("court").agg(F.count("*").alias("notices"), F.count("answered_at").alias("answered"), F.count_if("late").alias("late"))
    return counts.join(nearest_ranks(found, "court", "hours", [50, 90]), "court", "left").withColumnsRenamed(
        {"p50": "p50_hours", "p90": "p90_hours"})
