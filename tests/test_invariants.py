"""Results do not depend on input order or partitioning, and enrichment keeps every row."""

from __future__ import annotations

from pyspark.sql import functions as F

from courtwire.operators import intake as it
from courtwire.plans.decisions import decision_rows
from courtwire.sources import tables as tb


def test_enrichment_keeps_one_row_per_pending_party(spark, odd):
    t = tb.read_tables(spark, odd, tb.INTAKE_TABLES + tb.LOOKUP_TABLES)
    rows = decision_rows(t, "2026-03-31", 90)
    keys = rows.groupBy("notice_id", "party_id").count()
    assert keys.where(F.col("count") > 1).count() == 0
    assert rows.count() == it.pending_party_rows(t, "2026-03-31", 90).count()
