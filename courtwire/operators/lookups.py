"""Audit of customer lookups: was there a court order behind each one?"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtwire.operators import enrich as en
from courtwire.sources.staging import stage

#: A daily run picks an order up within so many days.
EXPLAINED_DAYS = 3


def naming_orders(tables: dict[str, DataFrame]) -> DataFrame:
    """``customer_id``, ``notice_id`` and ``ordered_at`` for every customer that an order names.

    A party stands for the customer known at intake and for the one that the
    registry gives.
    """
    parties = tables["parties"]
    routed = en.route_parties(en.party_people(parties, tables["tax_id_vault"]), tables["directory"])
    resolved = en.resolve_customers(routed, tables["registry"]).select("party_id", "customer_id")
    known = parties.select("party_id", "customer_id").union(resolved).where("customer_id is not null").distinct()
    orders = tables["notices"].join(tables["submissions"].select("submission_id", "submitted_at"), "submission_id")
    named = orders.select("notice_id", F.col("submitted_at").alias("ordered_at"), F.explode("party_ids").alias("party_id"))
    return named.join(known, "party_id").select("customer_id", "notice_id", "ordered_at").distinct()


def unexplained_lookups(replies: DataFrame, orders: DataFrame, days: int = EXPLAINED_DAYS) -> DataFrame:
    """Lookups whose customer no order of the last ``days`` days names, with the latest order before them.

    The latest order is looked for on the day of the lookup and then among
    the last orders of earlier days, so that a customer with very many
    lookups is spread over many tasks.
    """
    # The least of these is the latest order; of orders at one time the one with the smaller id.
    order = F.struct((-F.unix_micros(F.col("ordered_at").cast("timestamp"))).alias("ago"), "notice_id", "ordered_at")
    calls = replies.dropDuplicates(["reply_id"]).select(
        "customer_id", F.col("fetched_at").alias("at"), F.struct("reply_id", "product").alias("call"))
    events = calls.unionByName(orders.select("customer_id", F.col("ordered_at").alias("at"), order.alias("order")), allowMissingColumns=True)
    events = stage(events.withColumn("day", F.to_date("at")), "events")
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = events.groupBy("customer_id", "day").agg(F.min("order").alias("last")).select(
        "customer_id", "day", F.min("last").over(earlier).alias("carried"))
    # Rows of the same time count as seen, whichever comes first.
    seen = events.withColumn("same_day", F.min("order").over(Window.partitionBy("customer_id", "day").orderBy("at")))
    found = seen.where("call is not null").join(carried, ["customer_id", "day"]).withColumn("order", F.coalesce("same_day", "carried"))
    since = F.date_diff("day", F.to_date("order.ordered_at"))
    return found.where(since.isNull() | (since > days)).select(
        "call.reply_id", "customer_id", "call.product", F.col("at").alias("fetched_at"), "order.notice_id", since.alias("days_since"))
