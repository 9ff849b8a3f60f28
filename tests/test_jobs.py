"""Whole runs: outputs written once per run, reruns idempotent, dry runs write nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from courtwire.plans import jobs
from courtwire.sources import tables as tb

AS_OF = "2026-03-31"


def _tables(spark, base):
    return tb.read_tables(spark, base, tb.INTAKE_TABLES + tb.LOOKUP_TABLES + ["ledger"])


def _files(folder):
    return sorted(os.path.relpath(os.path.join(d, f), folder) for d, _, fs in os.walk(folder) for f in fs)


def test_batch_writes_every_output_and_a_rerun_replaces_its_own_rows(spark, small):
    t = _tables(spark, small)
    out = tempfile.mkdtemp(prefix="batch-")
    first = jobs.answer_notices(spark, t, out, AS_OF, days=3, run_id="r1", ledger=t["ledger"])
    n = first.count()
    assert n > 0
    for sink in ["letters", "ledger", "summaries", "outbox"]:
        assert os.path.isdir(os.path.join(out, sink)), sink
    ledger = spark.read.parquet(os.path.join(out, "ledger"))
    assert ledger.count() == n
    assert ledger.select("notice_id").distinct().count() == n
    letters = spark.read.json(os.path.join(out, "letters"))
    assert letters.count() == n
    row = ledger.where(F.col("status") == "success").first()
    assert spark.read.json(row["letter_url"]).first()["notice_id"] == row["notice_id"]

    # The same run again replaces its partitions: still one ledger row per notice.
    jobs.answer_notices(spark, t, out, AS_OF, days=3, run_id="r1", ledger=t["ledger"]).count()
    assert spark.read.parquet(os.path.join(out, "ledger")).count() == n

    # A second run that reads this run's ledger skips the notices it answered with success.
    own = spark.read.parquet(os.path.join(out, "ledger")).select("notice_id", "status")
    both = own.unionByName(t["ledger"].select("notice_id", "status"))
    second = jobs.answer_notices(spark, t, out, AS_OF, days=3, run_id="r2", ledger=both)
    done = own.where(F.col("status") == "success").select("notice_id")
    assert second.join(done, "notice_id").count() == 0
    # Only the day's first run announces itself.
    starts = spark.read.parquet(os.path.join(out, "outbox")).where(F.col("kind") == "start").select("run_id", "run_date")
    assert starts.groupBy("run_date").count().where(F.col("count") > 1).count() == 0


def test_nothing_pending_gives_empty_results(spark, small):
    t = _tables(spark, small)
    empty = jobs.answer_notices(spark, t, "", "2030-01-01", days=3, dry_run=True)
    assert empty.count() == 0
    assert set(jobs.RESULT_COLUMNS) == set(empty.columns)


def test_success_without_a_stored_letter_is_a_failure(spark):
    rows = spark.createDataFrame(
        [("a", "text", "success", "NONE"), ("b", "", "success", "NONE"), ("c", None, "certs_missing", "CERTS_MISSING")],
        "notice_id string, body string, status string, error_category string").selectExpr(
        "*", "'case' case_folder", "'CR' letter_name", "body document", "array('x') bold_spans", "true sendable")
    done = jobs.store_letters(rows, tempfile.mkdtemp(prefix="letters-"), "r1", dt.datetime.now(dt.timezone.utc))
    got = {r.notice_id: (r.status, r.error_category, r.letter_url is not None) for r in done.collect()}
    assert got == {"a": ("success", "NONE", True), "b": ("error", "DOC_GENERATION", False),
                   "c": ("certs_missing", "CERTS_MISSING", False)}


def test_letters_of_a_large_run_share_files(spark):
    """Made-up letters: each is stored once, under an address of its own, and none needs a file of its own."""
    rows = spark.range(300).selectExpr(
        "concat('n', id) notice_id", "'text' body", "'success' status", "'NONE' error_category", "concat('case', id) case_folder",
        "'CR' letter_name", "concat('letter ', id) document", "array('x') bold_spans", "true sendable")
    folder = tempfile.mkdtemp(prefix="letters-")
    for _ in range(2):  # a run that is repeated replaces its letters
        done = jobs.store_letters(rows, folder, "r1", dt.datetime.now(dt.timezone.utc), by_case=False).collect()
    assert {r.letter_url.rpartition("#")[2] for r in done} == {r.notice_id for r in done} == {f"n{k}" for k in range(300)}
    assert {r.status for r in done} == {"success"}
    assert len({r.letter_url.rpartition("#")[0] for r in done}) <= 16
    letters = spark.read.json(folder).select("notice_id", "document", "case_folder").collect()
    assert sorted(letters) == sorted((f"n{k}", f"letter {k}", f"case{k}") for k in range(300))


def test_agreement_report_writes_every_part(spark, small):
    ledger = tb.read_table(spark, small, "ledger")
    out = tempfile.mkdtemp(prefix="report-")
    totals = jobs.agreement_report(ledger.drop("rule_confidence"), out).first()
    assert totals["total"] == totals["comparable"] + totals["skipped"] > 0
    assert spark.read.json(f"{out}/totals").first()["missing_columns"] == ["rule_confidence"]
    wrong = spark.read.json(f"{out}/confusion").agg(F.sum("count")).first()[0]
    assert wrong == totals["comparable"] - totals["matches"]
    assert spark.read.json(f"{out}/divergences").count() == 10
    assert set(r.dimension for r in spark.read.json(f"{out}/distribution").collect()) == {"confidence", "source"}
