"""Enrichment: route each party to its customer record and attach product snapshots.

Each lookup the bank's services would answer per party becomes an equi-join
against a snapshot table, reduced first to one row per join key so that no
party row is ever duplicated. A failed step nulls the next join key, so the
chain stops for that row without any branching: later joins simply do not
match and their status reads ``NOT_RUN``.

Skew: one company can be named in a large share of party rows, so its key is
hot in every party-side join. The product snapshot is pre-aggregated per
customer with map-side partial aggregation before it moves, and the joins
rely on AQE's skew-join splitting (enabled by ``courtwire.session``) for the
party side; no join emits pairs within a key, because every right side holds
one row per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.functions import payloads as pl
from courtwire.functions import text as tx
from courtwire.operators.intake import as_date

OK, ERROR, NOT_RUN, ABSENT = "OK", "ERROR", "NOT_RUN", "ABSENT"
NO_TAX_ID, NOT_FOUND, NOT_CUSTOMER, NO_CREDENTIALS = "NO_TAX_ID", "NOT_FOUND", "NOT_CUSTOMER", "NO_CREDENTIALS"

PRODUCTS = ["credit", "assets", "freezes", "pockets"]
POCKET_KIND = "liquid_deposit"
SEIZABLE = "seizable"
DEFAULT_BANK = "999"


def one_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Reduce a snapshot to one row per key.

    Rows without an error win, then the greatest values, so the choice is
    deterministic. The aggregation hashes on the join keys, so the join that
    follows reuses its partitioning.
    """
    best = F.max(F.struct(F.col("error").isNull().alias("_clean"), *[F.col(v) for v in values], "error"))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, *[F.col(f"_b.{v}").alias(v) for v in values], F.col("_b.error").alias("error"),
        F.lit(True).alias("_hit"),
    )


def lookup_status(r: Column) -> Column:
    """Status of a product lookup from its reply in force."""
    return (
        F.when(r.isNull(), F.lit(NOT_RUN))
        .when(r["error"].isNotNull(), F.lit(ERROR))
        .when(r["http_status"] == 404, F.lit(ABSENT))
        .otherwise(F.lit(OK))
    )


def replies_in_force(replies: DataFrame) -> DataFrame:
    """One row per customer with the reply in force of each product (or null).

    The reply in force is the latest ``fetched_at``, then the greatest
    ``reply_id``. ``max`` over a struct ordered that way is a partial
    aggregate, so a customer with a huge reply log is reduced on the map
    side before the shuffle and replayed log lines collapse for free.
    """
    r = F.struct("fetched_at", "reply_id", "http_status", "payload", "error")
    return replies.groupBy("customer_id").agg(
        *[F.max(F.when(F.col("product") == p, r)).alias(p) for p in PRODUCTS]
    )


def _credit(r: Column) -> list[Column]:
    status = lookup_status(r)
    ok = status == OK
    acct = pl.body(pl.parse(r["payload"]), pl.WRAPPER_KEYS["credit"])
    cards = F.when(ok, pl.elements(pl.get(acct, "$.cards", "variant"))).otherwise(
        F.array().cast("array<variant>")
    )
    card_structs = F.transform(
        cards,
        lambda c: F.struct(
            pl.text(c, "card_id").alias("card_id"),
            pl.text(c, "status").alias("status"),
            pl.text(c, "status_detail").alias("status_detail"),
            F.coalesce(F.right(pl.text(c, "card_number"), F.lit(4)), F.lit("")).alias("last4"),
            F.coalesce(pl.get(c, "$.flags", "array<string>"), F.array().cast("array<string>")).alias("flags"),
        ),
    )
    credit_status = F.when(r.isNull(), F.lit(None).cast("string")).when(
        ok, F.coalesce(pl.text(acct, "status"), F.lit("unknown"))
    ).otherwise(F.lit("unknown"))
    balances = F.when(ok, pl.get(acct, "$.balances", "map<string,string>"))
    return [
        status.alias("credit_lookup"),
        credit_status.alias("credit_status"),
        card_structs.alias("cards"),
        balances.alias("credit_balances"),
    ]


def _assets(r: Column) -> list[Column]:
    status = lookup_status(r)
    ok = status == OK
    items = F.when(ok, pl.elements(pl.body(pl.parse(r["payload"]), pl.WRAPPER_KEYS["assets"]))).otherwise(
        F.array().cast("array<variant>")
    )
    assets = F.transform(
        items,
        lambda e: F.struct(
            pl.text(e, "asset_id").alias("asset_id"),
            pl.text(e, "kind").alias("kind"),
            pl.text(e, "institution").alias("institution"),
            pl.amount(e, "available_amount").alias("amount"),
            F.coalesce(
                F.array_contains(pl.get(e, "$.categories", "array<string>"), F.lit(SEIZABLE)), F.lit(False)
            ).alias("seizable"),
        ),
    )
    return [status.alias("assets_lookup"), assets.alias("assets")]


def _freezes(r: Column) -> list[Column]:
    status = lookup_status(r)
    ok = status == OK
    items = F.when(ok, pl.elements(pl.body(pl.parse(r["payload"]), pl.WRAPPER_KEYS["freezes"]))).otherwise(
        F.array().cast("array<variant>")
    )
    freezes = F.transform(
        items,
        lambda e: F.struct(
            pl.text(e, "freeze_id").alias("freeze_id"),
            pl.text(e, "status").alias("status"),
            pl.amount(e, "amount").alias("amount"),
            pl.amount(e, "frozen_amount").alias("frozen_amount"),
            pl.get(e, "$.frozen_amount", "variant").isNotNull().alias("has_frozen_amount"),
        ),
    )
    return [status.alias("freezes_lookup"), freezes.alias("freezes")]


def _pockets(r: Column) -> list[Column]:
    status = lookup_status(r)
    ok = status == OK
    items = F.when(ok, pl.elements(pl.body(pl.parse(r["payload"]), pl.WRAPPER_KEYS["pockets"]))).otherwise(
        F.array().cast("array<variant>")
    )
    names = F.array_sort(F.transform(items, lambda e: F.coalesce(pl.text(e, "name"), F.lit("N/A"))))
    return [status.alias("pockets_lookup"), names.alias("pocket_names")]


def active_freeze() -> Column:
    """Whether any judicial hold of ``freezes`` is in force."""
    return F.exists("freezes", lambda f: f["status"].isNotNull() & (f["status"] != "dismissed"))


def customer_products(replies: DataFrame, resolved: DataFrame | None = None) -> DataFrame:
    """Typed product snapshot per customer: credit, assets, freezes and pockets.

    Lists are empty and sums zero when a lookup is not ``OK``. With
    ``resolved`` only the customers found there are typed. The log is reduced
    to one row per customer before that join, so the many replies of one
    customer never travel to one task.
    """
    inforce = replies_in_force(replies)
    if resolved is not None:
        wanted = resolved.where(F.col("customer_status") == OK).select("customer_id").distinct()
        inforce = inforce.join(wanted, "customer_id", "left_semi")
    typed = inforce.select(
        "customer_id",
        *_credit(F.col("credit")),
        *_assets(F.col("assets")),
        *_freezes(F.col("freezes")),
        *_pockets(F.col("pockets")),
    )
    return typed.select(
        "*",
        F.size("cards").alias("card_count"),
        F.transform("cards", lambda c: c["last4"]).alias("card_last4"),
        F.size("assets").alias("asset_count"),
        F.size(F.filter("assets", lambda a: a["seizable"])).alias("seizable_count"),
        pl.total(F.transform(F.filter("assets", lambda a: a["kind"] == POCKET_KIND), lambda a: a["amount"])).alias(
            "pocket_total"
        ),
        pl.total(F.transform("assets", lambda a: a["amount"])).alias("asset_total"),
        F.size("freezes").alias("freeze_count"),
        active_freeze().alias("has_active_freeze"),
        pl.total(
            F.transform(
                F.filter("freezes", lambda f: f["status"] == "frozen"),
                lambda f: F.when(f["has_frozen_amount"], f["frozen_amount"]).otherwise(f["amount"]),
            )
        ).alias("frozen_total"),
        F.size("pocket_names").alias("pocket_count"),
    )


def card_restricted(cards: Column) -> Column:
    """Any card whose lower-cased status or a flag contains 'late_blocked'."""
    return F.coalesce(
        F.exists(
            cards,
            lambda c: F.coalesce(F.lower(c["status"]).contains("late_blocked"), F.lit(False))
            | F.coalesce(F.exists(c["flags"], lambda x: F.lower(x).contains("late_blocked")), F.lit(False)),
        ),
        F.lit(False),
    )


def restriction(account_status: Column, credit_status: Column, cards: Column) -> Column:
    """Commercial restriction: a delinquent account or credit, or a late-blocked card."""
    return (
        F.coalesce(F.lower(account_status).contains("delinquent"), F.lit(False))
        | F.coalesce(F.lower(credit_status).contains("delinquent"), F.lit(False))
        | card_restricted(cards)
    )


def commercial_restriction(accounts: DataFrame, products: DataFrame) -> DataFrame:
    """Per customer known to accounts or with a credit reply: restricted or not."""
    acc = one_per_key(accounts, ["customer_id"], ["status"]).select(
        "customer_id", F.col("status").alias("account_status")
    )
    cred = products.where(F.col("credit_lookup") != NOT_RUN).select("customer_id", "credit_status", "cards")
    both = acc.join(cred, "customer_id", "full_outer")
    return both.select(
        "customer_id",
        restriction(F.col("account_status"), F.col("credit_status"), F.col("cards")).alias("restricted"),
    )


def bank_account_number(number: Column, digit: Column, error: Column | None = None) -> Column:
    """'number-digit'; number alone without a digit; 'N/A' without a number or on error."""
    out = F.when(number.isNull(), F.lit("N/A")).when(digit.isNull(), number).otherwise(
        F.concat(number, F.lit("-"), digit)
    )
    return out if error is None else F.when(error.isNotNull(), F.lit("N/A")).otherwise(out)


def attach_bank_details(accounts: DataFrame, bank: str = DEFAULT_BANK) -> DataFrame:
    """Bank, branch and account number per account row with an account id."""
    return accounts.where(F.col("account_id").isNotNull()).select(
        "customer_id", "account_id", F.lit(bank).alias("bank"), "branch",
        bank_account_number(F.col("number"), F.col("digit"), F.col("error")).alias("account_number"),
    )


def party_people(parties: DataFrame, tax_id_vault: DataFrame) -> DataFrame:
    """Parties with their clear tax id (left join on the hash)."""
    taxes = tax_id_vault.select(F.col("hash").alias("tax_id_hash"), "tax_id")
    return parties.select("party_id", "tax_id_hash").join(taxes, "tax_id_hash", "left").drop("tax_id_hash")


def route_parties(people: DataFrame, directory: DataFrame, credentials_ok: bool = True) -> DataFrame:
    """Shard of each party's tax id, or why there is none.

    ``credentials_ok=False`` models a run without lookup credentials: every
    party with a tax id gets ``NO_CREDENTIALS`` and the chain stops.
    """
    base = people.withColumn("digits", tx.tax_id_digits(F.col("tax_id"))).withColumn(
        "entity_kind", tx.id_kind(F.col("digits"))
    )
    dir1 = one_per_key(
        directory.withColumnRenamed("tax_id", "digits"), ["entity_kind", "digits"], ["shard"]
    ).select("entity_kind", "digits", F.col("shard").alias("_d_shard"), F.col("error").alias("_d_error"),
             F.col("_hit").alias("_d_hit"))
    j = base.join(dir1, ["entity_kind", "digits"], "left")
    no_id = F.col("digits").isNull() | (F.col("digits") == "")
    status = (
        F.when(no_id, F.lit(NO_TAX_ID))
        .when(F.lit(not credentials_ok), F.lit(NO_CREDENTIALS))
        .when(F.col("_d_hit").isNull(), F.lit(NOT_FOUND))
        .when(F.col("_d_error").isNotNull(), F.lit(ERROR))
        .when(F.col("_d_shard").isNull(), F.lit(NOT_FOUND))
        .otherwise(F.lit(OK))
    )
    return j.withColumn("routing_status", status).withColumn(
        "shard", F.when(F.col("routing_status") == OK, F.col("_d_shard"))
    ).drop("_d_shard", "_d_error", "_d_hit")


def resolve_customers(routed: DataFrame, registry: DataFrame) -> DataFrame:
    """Customer id of each routed party in its shard's registry; the intake id is ignored."""
    reg = one_per_key(
        registry.withColumnRenamed("tax_id", "digits"), ["shard", "entity_kind", "digits"], ["customer_id"]
    ).select("shard", "entity_kind", "digits", F.col("customer_id").alias("_r_cid"),
             F.col("error").alias("_r_error"), F.col("_hit").alias("_r_hit"))
    j = routed.join(reg, ["shard", "entity_kind", "digits"], "left")
    status = (
        F.when(F.col("routing_status") != OK, F.col("routing_status"))
        .when(F.col("_r_hit").isNull(), F.lit(NOT_CUSTOMER))
        .when(F.col("_r_error").isNotNull(), F.lit(ERROR))
        .when(F.col("_r_cid").isNull(), F.lit(NOT_FOUND))
        .otherwise(F.lit(OK))
    )
    return j.withColumn("customer_status", status).withColumn(
        "customer_id", F.when(F.col("customer_status") == OK, F.col("_r_cid"))
    ).drop("_r_cid", "_r_error", "_r_hit")


def attach_account(resolved: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payment account id, status and bank details of each resolved customer."""
    acc = one_per_key(
        accounts, ["customer_id"], ["account_id", "status", "branch", "number", "digit"]
    ).select("customer_id", F.col("account_id").alias("_a_id"), F.col("status").alias("_a_status"),
             F.col("branch").alias("_a_branch"), F.col("number").alias("_a_number"),
             F.col("digit").alias("_a_digit"), F.col("error").alias("_a_error"), F.col("_hit").alias("_a_hit"))
    j = resolved.join(acc, "customer_id", "left")
    status = (
        F.when(F.col("customer_status") != OK, F.lit(NOT_RUN))
        .when(F.col("_a_hit").isNull(), F.lit(ABSENT))
        .when(F.col("_a_error").isNotNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    ok = F.col("account_lookup") == OK
    return (
        j.withColumn("account_lookup", status)
        .withColumn("account_id", F.when(ok, F.col("_a_id")))
        .withColumn("account_status", F.when(ok, F.col("_a_status")))
        .withColumn("raw_account_status", F.col("_a_status"))
        .withColumn("branch", F.when(ok, F.col("_a_branch")))
        .withColumn("account_number", F.when(ok & F.col("_a_id").isNotNull(),
                                             bank_account_number(F.col("_a_number"), F.col("_a_digit"))))
        .drop("_a_id", "_a_status", "_a_branch", "_a_number", "_a_digit", "_a_error", "_a_hit")
    )


def latest_balances(balances: DataFrame, as_of: str | dt.date) -> DataFrame:
    """One balance row per account on ``as_of``: the latest load wins."""
    day = F.lit(as_date(as_of).isoformat()).cast("date")
    b = balances.where(F.col("balance_date") == day)
    best = F.max(F.struct("loaded_at", F.col("error").isNull().alias("_clean"), "available", "blocked", "total", "error"))
    return b.groupBy("account_id").agg(best.alias("_b")).select(
        "account_id", "_b.available", "_b.blocked", "_b.total", "_b.error"
    )


def attach_balance(accounted: DataFrame, balances: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Available, blocked and total balance of each party's account on the run date."""
    bal = latest_balances(balances, as_of).select(
        "account_id", F.col("available").alias("_b_av"), F.col("blocked").alias("_b_bl"),
        F.col("total").alias("_b_tot"), F.col("error").alias("_b_err"), F.lit(True).alias("_b_hit"),
    )
    j = accounted.join(bal, "account_id", "left")
    status = (
        F.when(F.col("account_id").isNull(), F.lit(NOT_RUN))
        .when(F.col("_b_hit").isNull(), F.lit(ABSENT))
        .when(F.col("_b_err").isNotNull(), F.lit(ERROR))
        .otherwise(F.lit(OK))
    )
    ok = F.col("balance_lookup") == OK
    return (
        j.withColumn("balance_lookup", status)
        .withColumn("available", F.when(ok, F.col("_b_av")))
        .withColumn("blocked", F.when(ok, F.col("_b_bl")))
        .withColumn("total", F.when(ok, F.col("_b_tot")))
        .drop("_b_av", "_b_bl", "_b_tot", "_b_err", "_b_hit")
    )


PRODUCT_COLUMNS = [
    "credit_lookup", "credit_status", "cards", "credit_balances", "card_count", "card_last4",
    "assets_lookup", "assets", "asset_count", "seizable_count", "pocket_total", "asset_total",
    "freezes_lookup", "freezes", "freeze_count", "has_active_freeze", "frozen_total",
    "pockets_lookup", "pocket_names", "pocket_count",
]


def attach_products(df: DataFrame, products: DataFrame) -> DataFrame:
    """Join the per-customer product snapshot; parties without one read NOT_RUN."""
    j = df.join(products.select("customer_id", *PRODUCT_COLUMNS), "customer_id", "left")
    for p in ["credit", "assets", "freezes", "pockets"]:
        j = j.withColumn(f"{p}_lookup", F.coalesce(F.col(f"{p}_lookup"), F.lit(NOT_RUN)))
    return j


def trust_known_customers(resolved: DataFrame, known: DataFrame) -> DataFrame:
    """Legacy variant: a customer id already known at intake wins over the registry.

    ``known`` holds ``party_id`` and ``known_customer_id``; where the latter is
    set, the party counts as a resolved customer whatever routing found.
    """
    j = resolved.join(known.select("party_id", "known_customer_id"), "party_id", "left")
    has_known = F.col("known_customer_id").isNotNull()
    return j.withColumn("customer_status", F.when(has_known, F.lit(OK)).otherwise(F.col("customer_status"))) \
        .withColumn("customer_id", F.coalesce(F.col("known_customer_id"), F.col("customer_id"))) \
        .drop("known_customer_id")


def drop_cancelled(products: DataFrame) -> DataFrame:
    """Legacy variant: ignore cancelled cards and freezes in the product snapshot."""
    cards = F.filter("cards", lambda c: F.coalesce(F.lower(c["status"]) != "cancelled", F.lit(True)))
    freezes = F.filter("freezes", lambda f: F.coalesce(F.lower(f["status"]) != "cancelled", F.lit(True)))
    return products.withColumn("cards", cards).withColumn("freezes", freezes) \
        .withColumn("card_count", F.size("cards")) \
        .withColumn("card_last4", F.transform("cards", lambda c: c["last4"])) \
        .withColumn("freeze_count", F.size("freezes")) \
        .withColumn("has_active_freeze", active_freeze())


def enrich_parties(parties: DataFrame, tax_id_vault: DataFrame, lookups: dict[str, DataFrame],
                   as_of: str | dt.date, credentials_ok: bool = True,
                   products: DataFrame | None = None, trust_known_id: bool = False) -> DataFrame:
    """Chain routing, customer, account, balance and product lookups for each party.

    One output row per input party. ``trust_known_id`` is the legacy
    behaviour: the intake customer id is used as is and cancelled cards and
    freezes are ignored.
    """
    people = party_people(parties, tax_id_vault)
    if trust_known_id:
        people = people.join(parties.select("party_id", "customer_id"), "party_id", "left")
        return enrich_people(people, lookups, as_of, credentials_ok, products, trust_known_id)
    return enrich_by_tax_id(people, lookups, as_of, credentials_ok, products)


def enrich_by_tax_id(rows: DataFrame, lookups: dict[str, DataFrame], as_of: str | dt.date,
                     credentials_ok: bool = True, products: DataFrame | None = None) -> DataFrame:
    """The lookup chain, run once per distinct ``tax_id`` and joined back to ``rows``.

    Lookups depend on the tax id alone. A company named in a large share of
    the rows, and the rows without a tax id, collapse to one row each before
    any shuffle; only the join back meets them again.
    """
    found = enrich_people(rows.select("tax_id").distinct(), lookups, as_of, credentials_ok, products)
    found = found.withColumnRenamed("tax_id", "_tax_key")
    return rows.join(found, rows["tax_id"].eqNullSafe(found["_tax_key"]), "left").drop("_tax_key")


def enrich_people(people: DataFrame, lookups: dict[str, DataFrame], as_of: str | dt.date,
                  credentials_ok: bool = True, products: DataFrame | None = None,
                  trust_known_id: bool = False) -> DataFrame:
    """The lookup chain over rows that already carry a clear ``tax_id``.

    Any row grain works (a party, or a notice's party row); each row gets its
    own lookups and no row is added or dropped. With ``trust_known_id`` the
    rows also carry the intake ``customer_id``.
    """
    if trust_known_id:
        known = people.select("party_id", F.col("customer_id").alias("known_customer_id")).dropDuplicates(
            ["party_id"])
        people = people.drop("customer_id")
    routed = route_parties(people, lookups["directory"], credentials_ok)
    resolved = resolve_customers(routed, lookups["registry"])
    if trust_known_id:
        resolved = trust_known_customers(resolved, known)
    if products is None:
        products = customer_products(lookups["product_replies"], resolved)
        if trust_known_id:
            products = drop_cancelled(products)
    accounted = attach_account(resolved, lookups["accounts"])
    with_products = attach_products(accounted, products)
    enriched = attach_balance(with_products, lookups["balances"], as_of)
    return enriched.withColumn(
        "restricted",
        restriction(F.col("raw_account_status"), F.col("credit_status"), F.col("cards")),
    )


ENRICH_COLUMNS = [
    "party_id", "customer_id", "routing_status", "customer_status", "account_lookup",
    "balance_lookup", "credit_lookup", "assets_lookup", "freezes_lookup", "pockets_lookup",
    "available", "asset_total",
]


def enrichment_view(enriched: DataFrame) -> DataFrame:
    """Per-party lookup statuses with the two balances, null when not ``OK``."""
    return enriched.select(
        "party_id", "customer_id", "routing_status", "customer_status", "account_lookup",
        "balance_lookup", "credit_lookup", "assets_lookup", "freezes_lookup", "pockets_lookup",
        "available",
        F.when(F.col("assets_lookup") == OK, F.col("asset_total")).alias("asset_total"),
    )


def parse_enrichment(replies: DataFrame) -> DataFrame:
    """Type every reply payload: its shape, element count and amount sum."""
    one = replies.groupBy("reply_id").agg(F.max(F.struct("product", "payload")).alias("_r")).select(
        "reply_id", F.col("_r.product").alias("product"), F.col("_r.payload").alias("payload")
    )
    v = pl.parse(F.col("payload"))
    product = F.col("product")
    # The wrapper key depends on the product, so resolve each shape and body per product.
    def per_product(fn):
        return (
            F.when(product == "credit", fn("account"))
            .when(product == "assets", fn("assets"))
            .when(product == "freezes", fn("freezes"))
            .otherwise(fn("pockets"))
        )

    shape = per_product(lambda k: pl.shape(v, k))
    bodies = per_product(lambda k: pl.body(v, k))
    credit_cards = pl.elements(pl.get(bodies, "$.cards", "variant"))
    items = pl.elements(bodies)
    count = F.when(product == "credit", F.size(credit_cards)).otherwise(F.size(items))
    credit_sum = pl.total(
        F.transform(
            F.map_values(F.coalesce(pl.get(bodies, "$.balances", "map<string,variant>"),
                                    F.create_map().cast("map<string,variant>"))),
            lambda x: pl.get(x, "$", "decimal(18,2)"),
        )
    )
    assets_sum = pl.total(F.transform(items, lambda e: pl.amount(e, "available_amount")))
    freezes_sum = pl.total(F.transform(items, lambda e: pl.amount(e, "amount")))
    amount_sum = (
        F.when(product == "credit", credit_sum)
        .when(product == "assets", assets_sum)
        .when(product == "freezes", freezes_sum)
        .otherwise(F.lit(0).cast("decimal(18,2)"))
    )
    return one.select(
        "reply_id", "product", shape.alias("shape"), count.cast("int").alias("element_count"),
        amount_sum.alias("amount_sum"),
    )
