"""The decision plan: pending party rows, enriched and decided by the rules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from courtwire.operators import enrich as en
from courtwire.operators import intake as it
from courtwire.operators import rules as ru


def enriched_pending(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 3,
                     targets: DataFrame | list[str] | None = None, credentials_ok: bool = True,
                     pending: DataFrame | None = None) -> DataFrame:
    """Pending (notice, party) rows with their enrichment.

    Lookup work scales with the run, not with the whole party history.
    """
    if pending is None:
        pending = it.pending_party_rows(tables, as_of, days, targets)
    return en.enrich_by_tax_id(pending, tables, as_of, credentials_ok)


def decision_rows(tables: dict[str, DataFrame], as_of: str | dt.date, days: int = 3,
                  targets: DataFrame | list[str] | None = None, threshold: float = ru.NEGLIGIBLE_BELOW,
                  credentials_ok: bool = True, pending: DataFrame | None = None) -> DataFrame:
    """Every pending party with its enrichment, flags and rule decision."""
    return ru.decide(enriched_pending(tables, as_of, days, targets, credentials_ok, pending), threshold)
