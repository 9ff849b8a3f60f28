"""Rule decisions: which standard response each party of a notice receives.

The rules are one ordered list per notice type, compiled into a single
``CASE WHEN`` so the whole decision is one projection inside generated code.
Every flag is coalesced to a definite boolean first, so three-valued logic
never lets a null fall through to the wrong rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.functions import payloads as pl
from courtwire.operators.enrich import ERROR, NOT_CUSTOMER, NOT_FOUND, OK
from courtwire.operators.intake import BLOCK, TRANSFER, UNBLOCK

HIGH, LOW = "HIGH", "LOW"
NO_CODE = "0"
NEGLIGIBLE_BELOW = 10

# Flag name -> groups of substrings; one request item must contain, for every
# group, at least one of the group's substrings (after lower-casing).
INTENTS = {
    "wants_bank_details": [["dados"], ["bancario", "bancário"]],
    "unblock_account": [["desbloqueio"], ["conta"]],
    "unblock_funds": [["desbloqueio"], ["valor"]],
    "block_card": [["cartão", "cartao"]],
    "block_funds": [["valores"]],
    "block_account": [["conta"], ["bloqueio"]],
}


def request_items(requests: Column) -> Column:
    """Raw request text as ``array<string>``.

    A JSON array gives its truthy elements as text; a JSON string one item
    unless empty; another truthy JSON value its text; text that is not JSON
    one item with the whole text; null or blank text an empty list.
    """
    v = pl.parse(requests)
    blank = requests.isNull() | (F.regexp_replace(requests, "(?U)\\s", "") == "")

    def kind(e: Column) -> Column:
        return F.schema_of_variant(e)

    def keep(e: Column) -> Column:
        k = kind(e)
        s = pl.get(e, "$", "string")
        is_num = k.startswith("DECIMAL") | k.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")
        empty_nested = (k.startswith("ARRAY") | k.startswith("OBJECT")) & F.to_json(e).isin("[]", "{}")
        falsy = (
            (k == "VOID")
            | ((k == "STRING") & (s == ""))
            | ((k == "BOOLEAN") & (s == "false"))
            | (is_num & (pl.get(e, "$", "double") == 0))
            | empty_nested
        )
        return e.isNotNull() & ~F.coalesce(falsy, F.lit(False))

    def as_text(e: Column) -> Column:
        k = kind(e)
        return (
            F.when(k == "STRING", pl.get(e, "$", "string"))
            .when(k == "BOOLEAN", F.lit("True"))
            .otherwise(F.to_json(e))
        )

    arr = pl.get(v, "$", "array<variant>")
    from_array = F.transform(F.filter(arr, keep), as_text)
    scalar = F.when(keep(v), F.array(as_text(v))).otherwise(F.array().cast("array<string>"))
    return (
        F.when(blank, F.array().cast("array<string>"))
        .when(v.isNull(), F.array(requests))
        .when(arr.isNotNull(), from_array)
        .otherwise(scalar)
    )


def intent_flag(items: Column, groups: list[list[str]]) -> Column:
    def item_matches(x: Column) -> Column:
        low = F.lower(x)
        cond = F.lit(True)
        for group in groups:
            any_of = F.lit(False)
            for s in group:
                any_of = any_of | low.contains(s)
            cond = cond & any_of
        return F.coalesce(cond, F.lit(False))

    return F.coalesce(F.exists(items, item_matches), F.lit(False))


def request_intents(df: DataFrame, items_col: str = "items") -> DataFrame:
    """Add the six intent flags from the request items."""
    for name, groups in INTENTS.items():
        df = df.withColumn(name, intent_flag(F.col(items_col), groups))
    return df


def combined_balance(threshold: float = NEGLIGIBLE_BELOW) -> tuple[Column, Column]:
    """(combined_balance, negligible) from enrichment columns.

    ``greatest(asset_total, available + pocket_total)``, each missing or
    non-OK value as 0; negligible when strictly below the threshold.
    """
    zero = F.lit(0).cast("decimal(18,2)")
    assets_ok = F.col("assets_lookup") == OK
    asset_total = F.when(assets_ok, F.coalesce(F.col("asset_total"), zero)).otherwise(zero)
    pocket_total = F.when(assets_ok, F.coalesce(F.col("pocket_total"), zero)).otherwise(zero)
    available = F.when(F.col("balance_lookup") == OK, F.coalesce(F.col("available"), zero)).otherwise(zero)
    combined = F.greatest(asset_total, available + pocket_total).cast("decimal(18,2)")
    return combined, combined < F.lit(threshold)


def _present(status: Column) -> Column:
    return F.coalesce(~status.isin("", "N/A", "not_found"), F.lit(False))


def product_flags() -> dict[str, Column]:
    """has_account, has_credit, has_cards and non_customer; never null."""
    return {
        "has_account": _present(F.col("account_status")),
        "has_credit": _present(F.col("credit_status")),
        "has_cards": F.coalesce(F.col("card_count"), F.lit(0)) > 0,
        "non_customer": F.coalesce(F.col("customer_status").isin(NOT_CUSTOMER, NOT_FOUND), F.lit(False)),
    }


def enrichment_guard() -> tuple[Column, Column]:
    """(guard, reason): routing, customer or credit lookup failed."""
    failed = [
        F.when(F.col("routing_status") == ERROR, F.lit("routing")),
        F.when(F.col("customer_status") == ERROR, F.lit("customer")),
        F.when(F.col("credit_lookup") == ERROR, F.lit("credit")),
    ]
    guard = F.coalesce(
        (F.col("routing_status") == ERROR) | (F.col("customer_status") == ERROR) | (F.col("credit_lookup") == ERROR),
        F.lit(False),
    )
    return guard, F.substring(F.concat_ws(", ", *failed), 1, 80)


# Ordered rules: (notice type, condition, code, reason). First match wins.
def rule_list() -> list[tuple[str, Column, str, str]]:
    c = F.col
    return [
        (UNBLOCK, c("unblock_account") & ~c("unblock_funds") & (c("frozen_total") > 0), "1B",
         "desbloqueio de conta; valores constritos permanecem"),
        (UNBLOCK, F.lit(True), "1", "desbloqueio realizado"),
        (TRANSFER, c("non_customer"), "T2", "transferência; não cliente"),
        (TRANSFER, c("negligible"), "T1", "transferência; saldo ínfimo"),
        (TRANSFER, F.lit(True), "T3", "transferência; posição de produtos"),
        (BLOCK, c("block_card") & ~c("block_funds") & c("has_cards"), "8", "bloqueio de cartão existente"),
        (BLOCK, c("block_card") & ~c("block_funds"), "9", "bloqueio de cartão; sem cartão"),
        (BLOCK, c("block_account") & ~c("block_funds") & ~c("block_card"), "6", "bloqueio integral da conta"),
        (BLOCK, ~c("has_account") & ~c("has_credit") & c("has_cards"), "7", "sem conta ativa; cartão existente"),
        (BLOCK, ~c("has_account") & ~c("has_credit"), "2", "sem conta ativa"),
        (BLOCK, c("negligible"), "3", "saldo ínfimo"),
        (BLOCK, c("has_active_freeze"), "5", "bloqueio com constrição anterior"),
        (BLOCK, F.lit(True), "4", "bloqueio do saldo disponível"),
    ]


def decide(df: DataFrame, threshold: float = NEGLIGIBLE_BELOW) -> DataFrame:
    """Rule decision per party row of enriched pending rows.

    Adds intents, product flags, balances, guard, ``code``, ``confidence``,
    ``error``, ``reason`` and ``restriction`` (commercial restriction, set for
    code 1 only).
    """
    zero = F.lit(0).cast("decimal(18,2)")
    out = df.withColumn("items", request_items(F.col("requests")))
    out = request_intents(out)
    combined, negligible = combined_balance(threshold)
    out = out.withColumn("combined_balance", combined).withColumn("negligible", negligible)
    for name, expr in product_flags().items():
        out = out.withColumn(name, expr)
    out = out.withColumn(
        "frozen_total",
        F.when(F.col("customer_status") == OK, F.coalesce(F.col("frozen_total"), zero)).otherwise(zero),
    ).withColumn("has_active_freeze", F.coalesce(F.col("has_active_freeze"), F.lit(False)))
    guard, guard_reason = enrichment_guard()
    out = out.withColumn("guard", guard).withColumn("guard_reason", guard_reason)

    code = F.when(F.col("guard"), F.lit(NO_CODE))
    reason = F.when(F.col("guard"), F.concat(F.lit("enriquecimento falhou: "), F.col("guard_reason")))
    for notice_type, cond, rule_code, why in rule_list():
        hit = (F.col("notice_type") == notice_type) & F.coalesce(cond, F.lit(False))
        code = code.when(hit, F.lit(rule_code))
        reason = reason.when(hit, F.lit(f"regra {rule_code}: {why}"))
    code = code.otherwise(F.lit(NO_CODE))
    reason = reason.otherwise(F.lit("tipo de ofício sem regra"))
    out = out.withColumn("code", code).withColumn("reason", reason)
    chosen = F.col("code") != NO_CODE
    return (
        out.withColumn("confidence", F.when(chosen, F.lit(HIGH)).otherwise(F.lit(LOW)))
        .withColumn("error", ~chosen)
        .withColumn("restriction", (F.col("code") == "1") & F.coalesce(F.col("restricted"), F.lit(False)))
        .withColumn("source", F.lit("deterministic"))
        .withColumn("notes", F.lit(""))
        .withColumn("parse_error", F.lit(False))
    )
