"""Whole jobs: answer a run of pending notices, dry-run it, retry its failures.

A run is planned lazily end to end, then materialised once: the notice-level
result (parties, decisions and letter text) is written to the run's work
folder and read back. Letters, ledger rows, the run summary and the outbox
all derive from that copy, so the decision plan runs once however many sinks
there are, and a lost executor only re-reads files instead of recomputing
the lineage.
"""

from __future__ import annotations

import datetime as dt
import os
import time
import zlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtwire.functions import text as tx
from courtwire.operators import documents as dc
from courtwire.operators import enrich as en
from courtwire.operators import inference as inf
from courtwire.operators import intake as it
from courtwire.operators import letters as lt
from courtwire.operators import monitor as mo
from courtwire.operators import rules as ru
from courtwire.operators import shadow as sh
from courtwire.operators.ledger import ledger_rows
from courtwire.operators.render import render_responses
from courtwire.plans.decisions import decision_rows
from courtwire.sources import sinks
from courtwire.sources import tables as tb
from courtwire.sources.keyed import KeyedTable
from courtwire.sources.staging import stage

RESULT_COLUMNS = ["notice_id", "case_no", "notice_type", "party_count", "codes", "status", "error_category",
                  "letter_name", "sendable"]


#: The part of an index of tried notices that holds a ledger from before it.
LEDGER_PART = -1


def tried_notices(spark: SparkSession, folder: str) -> KeyedTable:
    """Index of the status of every notice that was tried, so that a run needn't read the ledger's history."""
    return KeyedTable(spark, folder, "notice_id", "notice_id string, status string")


def index_ledger(ledger: DataFrame, folder: str) -> None:
    """Start an index with the notices that a ledger answered; doing so again replaces them."""
    done = it.completed_notices(ledger).withColumn("status", F.lit(lt.SUCCESS))
    tried_notices(ledger.sparkSession, folder).put(done, LEDGER_PART)


def decide_notices(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 3, run_id: str = "r1",
                   mode: str = "deterministic", predict: inf.Predict | None = None,
                   targets: DataFrame | list[str] | None = None, ledger: DataFrame | None = None,
                   bank: str = "999", credentials_ok: bool = True,
                   pending: DataFrame | None = None, calls: DataFrame | None = None,
                   prompt: str | None = None, replies: str | None = None) -> DataFrame:
    """The lazy notice-level plan of one run: one row per notice with its decided parties.

    ``ledger`` (when given) removes notices already answered with success.
    ``pending`` replaces the intake query with given pending party rows, and
    ``calls`` the model with a log of its earlier calls. ``prompt`` and the
    folder ``replies`` go to the model step (``inference.route_decisions``).
    """
    if pending is None:
        pending = it.pending_party_rows(tables, as_of, days, targets)
    if ledger is not None:
        pending = it.skip_completed(pending, ledger)
    deduped = it.dedupe_parties(pending)
    # Written before the letters are composed: one stage for both would exceed the size of generated code.
    decided = stage(decision_rows(tables, as_of, days, targets, credentials_ok=credentials_ok, pending=deduped), "decisions")
    routed = inf.route_decisions(render_responses(decided, bank=bank), mode, predict, calls=calls,
                                 prompt=prompt, store=replies)
    groups = lt.group_notices(lt.party_paragraphs(routed))
    status = lt.notice_status(F.col("parties"))
    notices = groups.withColumn("_raw_case_no", F.col("case_no")).withColumn("status", status).withColumn(
        "error_category", lt.categorize_errors(F.col("status"), F.col("parties"))
    )
    letters = lt.compose_letters(notices, as_of)
    letters = lt.merge_templates(letters)
    return letters.select(
        "*",
        F.transform("parties", lambda p: p["code"]).alias("codes"),
        F.size("parties").alias("party_count"),
        F.concat(F.lit("CR-"), F.trim(F.col("_raw_case_no")), F.lit("-"), F.col("notice_type")).alias("_name"),
        (~F.exists("parties", lambda p: p["code"] == "0")).alias("sendable"),
        tx.trace_label(F.lit(run_id), F.col("notice_id")).alias("trace_id"),
        F.regexp_replace(F.trim(F.col("_raw_case_no")), "[^0-9A-Za-z.-]", "_").alias("case_folder"),
    ).drop("letter_name", "_raw_case_no").withColumnRenamed("_name", "letter_name")


def utc_text(at: Column) -> Column:
    """A timestamp as ISO text in UTC."""
    return F.date_format(F.to_utc_timestamp(at, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")


def store_letters(done: DataFrame, folder: str, run_id: str, started: dt.datetime, by_case: bool = True) -> DataFrame:
    """Write the letters of decided notices and add ``letter_url``, start, end and duration.

    A notice lasts from the start of the run until its letter is stored. A
    success whose letter isn't found afterwards becomes an error of category
    ``DOC_GENERATION``. ``by_case`` is that of ``sinks.write_letters``.
    """
    sinks.write_letters(done.where(F.length("body") > 0).select(
        "case_folder", "notice_id", "letter_name", "document", "bold_spans", "sendable"), folder, run_id, by_case)
    stored = stage(sinks.stored_letters(done.sparkSession, folder, run_id, by_case), "stored-letters")
    begin = F.lit(started.timestamp()).cast("timestamp")
    end = F.coalesce("stored_at", F.lit(time.time()).cast("timestamp"))
    lost = (F.col("status") == lt.SUCCESS) & F.col("letter_url").isNull()
    return done.join(stored, "notice_id", "left").withColumns({
        "status": F.when(lost, F.lit(lt.FAILED)).otherwise(F.col("status")),
        "error_category": F.when(lost, F.lit("DOC_GENERATION")).otherwise(F.col("error_category")),
        "started_at": utc_text(begin),
        "finished_at": utc_text(end),
        "duration_secs": F.greatest(end.cast("double") - begin.cast("double"), F.lit(0.0)),
    })


def answer_notices(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, as_of: str | dt.date,
                   days: int = 3, run_id: str = "r1", mode: str = "deterministic",
                   predict: inf.Predict | None = None, targets: DataFrame | list[str] | None = None,
                   ledger: DataFrame | None = None, dry_run: bool = False, bank: str = "999",
                   calls: DataFrame | None = None, answered: str | None = None, prompt: str | None = None,
                   replies: str | None = None, by_case: bool = True) -> DataFrame:
    """Answer every pending notice of one run and write its outputs under ``out_dir``.

    Writes: ``letters`` (one JSON letter per notice, a folder per case, or
    all in a few large files if not ``by_case``, for runs of very many notices),
    ``ledger`` (one row per notice attempt, partitioned by run), ``summaries``
    (one document per run day, replaced by a later run that day) and
    ``outbox``. A dry run skips the completed-notice check and writes nothing;
    a run with nothing pending writes nothing either. Returns one row per
    answered notice.

    ``answered`` is a folder with an index of tried notices (``index_ledger``)
    that takes the place of ``ledger``: the run reads only the parts of it
    that its notices fall into, and adds its own outcomes.
    """
    started = dt.datetime.now(dt.timezone.utc)
    pending, index, part = None, None, zlib.crc32(run_id.encode())
    if answered and not dry_run:
        index = tried_notices(spark, answered)
        pending = stage(it.pending_party_rows(tables, as_of, days, targets), "pending")
        ledger = index.near(pending, but=part)
    plan = decide_notices(tables, as_of, days, run_id, mode, predict, targets, None if dry_run else ledger, bank,
                          pending=pending, calls=calls, prompt=prompt, replies=replies)
    if dry_run:
        return plan.select(*RESULT_COLUMNS)

    work = os.path.join(out_dir, "work", f"run_id={run_id}")
    plan.write.mode("overwrite").parquet(work)
    decided = spark.read.parquet(work)
    if decided.isEmpty():
        return decided.select(*RESULT_COLUMNS)

    done = store_letters(decided, os.path.join(out_dir, "letters"), run_id, started, by_case)
    sinks.append_ledger(ledger_rows(done), os.path.join(out_dir, "ledger"), run_id)
    if index:
        index.put(done, part)

    own = spark.read.parquet(os.path.join(out_dir, "ledger", f"run_id={run_id}"))
    sinks.write_run_summary(mo.run_summary(own, run_id=run_id, mode=mode), os.path.join(out_dir, "summaries"),
                            mo.summary_cases(mo.run_records(own)))
    outbox = os.path.join(out_dir, "outbox")
    first = not sinks.announced_by_other_run(spark, outbox, run_id, started.date().isoformat())
    sinks.write_outbox(mo.notification_outbox(own, announce=first), outbox, run_id)
    return done.select(*RESULT_COLUMNS)


def dispatch_letters(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str, run_id: str) -> DataFrame:
    """Bundle the finished letters of a run into one reply per court mailbox.

    Writes ``replies`` under ``out_dir``: a folder per mailbox with one JSON
    line for each of its letters. Returns per ``mailbox`` the names of its
    ``letters``, how many are ``held`` back (failed, not to be sent, or
    without an address) and the earliest deadline, ``due``.
    """
    status = sinks.read_own_ledger(spark, os.path.join(out_dir, "ledger"), tb.SCHEMAS["ledger"]).where(
        F.col("run_id") == run_id).select("notice_id", "status")
    letters = spark.read.parquet(os.path.join(out_dir, "work", f"run_id={run_id}")).select(
        "notice_id", "extraction_id", "letter_name", "document", "sendable")
    address = F.regexp_replace(F.lower(F.coalesce("reply_email", F.lit(""))), r"(?U)^\s+|\s+$", "")
    sources = tables["extractions"].dropDuplicates(["extraction_id"]).select("extraction_id", address.alias("mailbox"), "final_deadline")
    found = letters.join(status, "notice_id").join(sources, "extraction_id").join(
        tables["notices"].select("notice_id", "deadline"), "notice_id")
    ready = (F.col("status") == lt.SUCCESS) & F.col("sendable") & (F.col("mailbox") != "")
    found = stage(found.select("mailbox", "notice_id", "letter_name", "document", ready.alias("ready"),
                               F.least("deadline", "final_deadline").alias("deadline")), "dispatch")
    sinks.write_replies(found.where("ready").drop("ready"), os.path.join(out_dir, "replies"), run_id)
    names = F.array_sort(F.collect_list(F.when(F.col("ready"), F.struct("notice_id", "letter_name"))))
    return found.groupBy("mailbox").agg(
        F.transform(names, lambda x: x["letter_name"]).alias("letters"), F.count_if(~F.col("ready")).alias("held"),
        F.min(F.when(F.col("ready"), F.col("deadline"))).alias("due"))


def file_documents(files: DataFrame, cases: DataFrame, folder: str) -> DataFrame:
    """Match every scanned document to its case and write the cases without one to ``folder``."""
    matched = stage(dc.match_documents(files, cases), "documents")
    dc.cases_without_document(matched, cases).write.mode("overwrite").parquet(folder)
    return matched


def retry_failed(spark: SparkSession, tables: dict[str, DataFrame], ledger: DataFrame, out_dir: str,
                 as_of: str | dt.date, run_id: str, summaries: DataFrame | None = None, **kwargs) -> DataFrame:
    """Gate the latest run and rerun its retryable failures as targeted cases.

    ``summaries`` are the stored run summaries; without them they are made
    from the ledger. Returns the queue (run date, case number, decision);
    when the gate skips or aborts the queue is empty and nothing is rerun.
    """
    queue = mo.latest_run_queue(mo.run_records(ledger), mo.run_summary(ledger) if summaries is None else summaries)
    if not queue.isEmpty():
        # Targets match the stored text, which can have spaces around the number.
        stored = tables["extractions"].select("case_no").distinct()
        targets = stored.join(queue.select(F.col("case_no").alias("wanted")), F.trim("case_no") == F.col("wanted"), "left_semi")
        answer_notices(spark, tables, out_dir, as_of, run_id=run_id, targets=targets, ledger=ledger, **kwargs)
    return queue


def agreement_report(ledger: DataFrame, folder: str) -> DataFrame:
    """Compare the model with the rules over the ledger and write the report's parts under ``folder``.

    Parts: ``totals`` (with the ledger columns that are missing),
    ``distribution``, ``confusion`` and ``divergences``, each a small JSON
    table. Returns the totals.
    """
    parties = stage(sh.explode_ledger(tb.ledger_as_text(ledger)), "ledger-parties")
    totals = stage(sh.agreement_rate(parties, round_pct=2), "agreement")
    missing = F.array(*map(F.lit, sh.missing_report_columns(ledger, tb.LEDGER_REPORT_COLUMNS))).cast("array<string>")
    parts = {
        "totals": totals.withColumn("missing_columns", missing),
        "distribution": sh.decision_distribution(parties),
        "confusion": sh.confusion_matrix(parties),
        "divergences": sh.top_divergences(parties),
    }
    for name, part in parts.items():
        part.write.mode("overwrite").json(os.path.join(folder, name))
    return totals


def legacy_case_run(tables: dict[str, DataFrame], as_of: str | dt.date, predict: inf.Predict,
                    days: int = 12, attempts: int = 3, bank: str = "999") -> DataFrame:
    """The deprecated per-case run: first party only, intake customer id trusted, model decides.

    One row per (extraction, notice) of the legacy flat view. The party is
    enriched with the customer id known at intake (cancelled cards and
    freezes ignored), the rules only supply the model's suggested code, and
    the model's reply is authoritative. A failed or unparsable reply makes
    that case an error row. The letter name is the notice number, or the
    first 8 characters of the notice id when the number is missing.
    """
    cases = it.first_party_cases(tables, as_of, days)
    wanted = cases.select("party_id").where(F.col("party_id").isNotNull())
    parties = tables["parties"].join(wanted, "party_id", "left_semi")
    enriched = en.enrich_parties(parties, tables["tax_id_vault"], tables, as_of, trust_known_id=True)
    rows = cases.drop("known_customer_id").join(enriched.drop("tax_id"), "party_id", "left")
    decided = render_responses(ru.decide(rows), bank=bank)
    routed = inf.route_decisions(decided, "llm", predict, attempts)
    number = tx.fill_missing(F.trim(F.col("notice_no")))
    return routed.select(
        "extraction_id", "notice_id", "case_no", "notice_type", "party_id",
        tx.mask_identifier(F.col("tax_id")).alias("masked_tax_id"),
        "code", "code_name", "source",
        F.when(F.col("error"), F.lit(lt.FAILED)).otherwise(F.lit(lt.SUCCESS)).alias("status"),
        F.when(number != tx.MISSING, number).otherwise(F.substring("notice_id", 1, 8)).alias("letter_name"),
        tx.long_date(F.lit(it.as_date(as_of).isoformat()).cast("date"), zero_pad_day=True).alias("letter_date"),
    )
