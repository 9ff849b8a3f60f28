"""Model-versus-rule comparison over the audit ledger.

The flat ledger stores per-party values joined by ' | '. ``explode_ledger``
splits them back into party rows with ``posexplode`` over a generated index,
so rows of different list lengths line up and pad. Text similarity is
``difflib``'s gestalt ratio, which has no SQL equivalent; it runs in an
Arrow-batched pandas UDF, only over the distinct pairs whose texts differ
(equal texts score 1 natively), and the scores join back on the pair.
"""

from __future__ import annotations

import difflib

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from courtwire.functions import payloads as pl

SEP = " | "
TARGET_PCT = 98.0
DIVERGENCE_BELOW = 0.95
PREVIEW = 200


def with_row_numbers(ledger: DataFrame) -> DataFrame:
    """Add ``row_no``: the 0-based position of each row in file order.

    Files are ordered by path and rows by their index inside the file (the
    Parquet ``_metadata.row_index``). Offsets come from per-file counts, a
    table with one row per file, so no task ever sees the whole ledger.
    """
    meta = ledger.select("*", F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_idx"))
    counts = meta.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_file",
        (F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, ["_off"])
    return meta.join(F.broadcast(offsets), "_file").withColumn(
        "row_no", (F.col("_off") + F.col("_idx")).cast("bigint")
    ).drop("_file", "_idx", "_off")


def split_cell(c: Column) -> Column:
    """Items of a ' | '-joined cell, trimmed; none for a null or empty cell."""
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(c, " \\| "), lambda x: F.trim(x))
    )


PAD = {"rule_source": "skipped", "rule_confidence": "N/A"}
SPLIT_COLUMNS = ["code", "rule_code", "rule_source", "rule_confidence", "text", "rule_text", "name"]


def explode_ledger(ledger: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per party of each ledger row; rows per ledger row = the longer code list."""
    numbered = with_row_numbers(ledger) if "row_no" not in ledger.columns else ledger
    keep = ["row_no", "notice_id", "started_at"] + (extra or [])
    arrays = numbered.select(*keep, *[split_cell(F.col(c)).alias(f"_{c}") for c in SPLIT_COLUMNS])
    n = F.greatest(F.size("_code"), F.size("_rule_code"))
    exploded = arrays.select(
        "*", F.posexplode(F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>")))
        .alias("party_no", "_i")
    )
    out = exploded.select(
        *keep, F.col("party_no").cast("int").alias("party_no"),
        *[
            F.coalesce(F.try_element_at(F.col(f"_{c}"), F.col("_i") + 1), F.lit(PAD.get(c, ""))).alias(c)
            for c in SPLIT_COLUMNS
        ],
    )
    return out


def comparable(rows: DataFrame) -> Column:
    """Rule decision recorded: source not skipped, empty or N/A, and a rule code present."""
    return ~F.col("rule_source").isin("skipped", "", "N/A") & (F.col("rule_code") != "")


def gestalt_ratio(a: str, b: str, autojunk: bool = True) -> float:
    """difflib's ratio of ``a`` against ``b``."""
    return difflib.SequenceMatcher(None, a, b, autojunk=autojunk).ratio()


@pandas_udf(DoubleType())
def _ratio_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    return pd.Series([gestalt_ratio(x or "", y or "") for x, y in zip(a, b)], dtype="float64")


def similarity(rows: DataFrame, first: str = "text", second: str = "rule_text", out: str = "similarity_value") -> DataFrame:
    """Add the gestalt similarity of two text columns as a double.

    Equal texts (including both empty) score 1 and one empty text 0 without
    Python; only distinct unequal pairs go through the UDF.
    """
    a, b = F.coalesce(F.col(first), F.lit("")), F.coalesce(F.col(second), F.lit(""))
    keyed = rows.withColumn("_a", a).withColumn("_b", b)
    need = (F.col("_a") != F.col("_b")) & (F.col("_a") != "") & (F.col("_b") != "")
    pairs = keyed.where(need).select("_a", "_b").distinct()
    scored = pairs.withColumn("_s", _ratio_udf(F.col("_a"), F.col("_b")))
    # Only rows that need a score take part in the join; equal or one-sided
    # pairs (most rows when model and rules agree) never shuffle on their text.
    j = keyed.where(need).join(scored, ["_a", "_b"], "left").unionByName(
        keyed.where(~need).withColumn("_s", F.lit(None).cast("double")))
    value = F.when(F.col("_a") == F.col("_b"), F.lit(1.0)).when((F.col("_a") == "") | (F.col("_b") == ""), F.lit(0.0)).otherwise(
        F.col("_s")
    )
    return j.withColumn(out, value).drop("_a", "_b", "_s")


def score_agreement(parties: DataFrame) -> DataFrame:
    """Per party row: 'True'/'False' code match and 3-decimal similarity; 'N/A' when rules were skipped."""
    s = similarity(parties)
    skipped = F.col("rule_source") == "skipped"
    return s.withColumn(
        "code_match",
        F.when(skipped, F.lit("N/A")).when(F.col("code") == F.col("rule_code"), F.lit("True")).otherwise(F.lit("False")),
    ).withColumn(
        "similarity",
        F.when(skipped, F.lit("N/A")).otherwise(F.format_string("%.3f", F.col("similarity_value"))),
    )


def agreement_rate(parties: DataFrame, by: list[str] | None = None, target: float = TARGET_PCT,
                   round_pct: int | None = None) -> DataFrame:
    """Totals, comparable rows, matches, match percentage against the target and LOW count."""
    comp = comparable(parties)
    total = F.count(F.lit(1))
    comparable_n = F.count_if(comp)
    matches = F.count_if(comp & (F.col("code") == F.col("rule_code")))
    pct = F.coalesce(F.try_divide(matches * 100.0, comparable_n).cast("double"), F.lit(0.0))
    if round_pct is not None:
        pct = F.round(pct, round_pct)
    grouped = parties.groupBy(*(by or [])).agg(
        total.alias("total"),
        comparable_n.alias("comparable"),
        (total - comparable_n).alias("skipped"),
        matches.alias("matches"),
        pct.alias("match_pct"),
        F.count_if(comp & (F.col("rule_confidence") == "LOW")).alias("low_count"),
    )
    return grouped.withColumn("passed", F.col("match_pct") >= target)


def decision_distribution(parties: DataFrame) -> DataFrame:
    """Count and share of comparable rows by rule confidence and by rule source."""
    comp = parties.where(comparable(parties))
    both = comp.select(F.lit("confidence").alias("dimension"), F.col("rule_confidence").alias("value")).unionByName(
        comp.select(F.lit("source").alias("dimension"), F.col("rule_source").alias("value"))
    )
    counts = both.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count"))
    # Every comparable row has exactly one value per dimension, so the total
    # comparable count is the sum of one dimension's counts. The window runs
    # over the grouped result, one row per distinct value, never over party rows.
    denom = F.sum("count").over(Window.partitionBy("dimension"))
    return counts.select(
        "dimension", "value", "count", (F.col("count") / denom).cast("double").alias("share")
    ).orderBy("dimension", F.col("count").desc(), "value")


def confusion_matrix(parties: DataFrame) -> DataFrame:
    """Count of comparable rows per differing (model code, rule code) pair."""
    comp = parties.where(comparable(parties) & (F.col("code") != F.col("rule_code")))
    return comp.groupBy("code", "rule_code").agg(F.count(F.lit(1)).alias("count")).orderBy(
        F.col("count").desc(), "code", "rule_code"
    )


def top_divergences(parties: DataFrame, n: int = 10, below: float = DIVERGENCE_BELOW) -> DataFrame:
    """The n least similar comparable rows with rule text, with 200-character previews."""
    cand = parties.where(comparable(parties) & (F.col("rule_text") != ""))
    scored = similarity(cand).where(F.col("similarity_value") < below)
    return scored.select(
        "row_no", "party_no", "notice_id", "code", "rule_code",
        F.col("similarity_value").alias("similarity"),
        F.substring("text", 1, PREVIEW).alias("text_preview"),
        F.substring("rule_text", 1, PREVIEW).alias("rule_preview"),
    ).orderBy("similarity", "row_no", "party_no").limit(n)


def missing_report_columns(ledger: DataFrame, expected: list[str]) -> list[str]:
    """Expected columns the ledger lacks (schema only, no data read)."""
    return [c for c in expected if c not in ledger.columns]


def parse_model_replies(ledger: DataFrame) -> DataFrame:
    """Raw model replies split per party: strip a code fence, parse, read the code."""
    numbered = with_row_numbers(ledger) if "row_no" not in ledger.columns else ledger
    items = numbered.select(
        "row_no", F.posexplode(F.when(F.col("raw_response").isNull() | (F.col("raw_response") == ""),
                                      F.array().cast("array<string>"))
                               .otherwise(F.split("raw_response", " \\| "))).alias("item_no", "raw")
    )
    return items.select(
        "row_no", F.col("item_no").cast("int").alias("item_no"), *parse_reply(F.col("raw"))
    )


def strip_fence(raw: Column) -> Column:
    s = F.regexp_replace(raw, "(?U)^\\s+|\\s+$", "")
    s = F.regexp_replace(s, "^```(?:json)?[ \\t]*\\r?\\n?", "")
    return F.regexp_replace(s, "\\r?\\n?```$", "")


def parse_reply(raw: Column) -> list[Column]:
    """``code`` (the 'macro' value, '0' when missing) and ``parse_error`` of one raw reply."""
    v = pl.parse(strip_fence(raw))
    is_obj = F.try_variant_get(v, "$", "map<string,variant>").isNotNull()
    macro = F.try_variant_get(v, "$.macro", "string")
    return [
        F.when(is_obj, F.coalesce(macro, F.lit("0"))).otherwise(F.lit("0")).alias("code"),
        (~is_obj).alias("parse_error"),
        F.when(is_obj, F.coalesce(F.try_variant_get(v, "$.macro_name", "string"), F.lit("unknown")))
        .otherwise(F.lit("unknown")).alias("code_name"),
        F.when(is_obj, F.coalesce(F.try_variant_get(v, "$.text", "string"), F.lit(""))).otherwise(F.lit(""))
        .alias("text"),
        F.when(is_obj, F.coalesce(F.try_variant_get(v, "$.notes", "string"), F.lit(""))).otherwise(F.lit(""))
        .alias("notes"),
    ]
