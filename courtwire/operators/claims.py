"""Share each customer's balance among the pending block orders that claim it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtwire.operators.review import WHOLE_BALANCE_CODES
from courtwire.sources.staging import stage

WHOLE_ACCOUNT = "6"
MONEY = "decimal(18,2)"


def balance_claims(decided: DataFrame) -> DataFrame:
    """One row per customer and notice that blocks money: when it was received and how much it asks for.

    ``requested`` is null, the whole balance, if any party row of the
    customer names no amount or blocks the whole account.
    """
    rows = decided.where(F.col("code").isin(WHOLE_BALANCE_CODES) & F.col("customer_id").isNotNull() & (F.col("combined_balance") > 0))
    whole = F.max(F.col("requested_amount").isNull() | (F.col("code") == WHOLE_ACCOUNT))
    asked = F.greatest(F.max("requested_amount"), F.lit(0).cast(MONEY))
    return rows.groupBy("customer_id", "notice_id").agg(
        F.min("received_at").alias("received_at"), F.max("combined_balance").cast(MONEY).alias("balance"),
        F.when(~whole, asked).cast(MONEY).alias("requested"))


def plan_freezes(claims: DataFrame) -> DataFrame:
    """How much of the balance each claim gets: first come, first served, nothing twice.

    Sums run within a customer's day and over the sums of earlier days, so a
    customer with very many claims is spread over many tasks.
    """
    asked = F.coalesce("requested", "balance").cast("decimal(38,2)")
    claims = stage(claims.select("*", F.to_date("received_at").alias("day"), asked.alias("asked")), "claims")
    days = claims.groupBy("customer_id", "day").agg(F.sum("asked").alias("sum"), F.count("*").alias("n"))
    earlier = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("customer_id", "day", F.coalesce(F.sum("sum").over(earlier), F.lit(0)).alias("asked_before"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("claims_before"))
    turn = Window.partitionBy("customer_id", "day").orderBy("received_at", "notice_id")
    served = claims.join(days, ["customer_id", "day"]).withColumn(
        "claim_no", (F.col("claims_before") + F.row_number().over(turn)).cast("int")).withColumn(
        "through", F.col("asked_before") + F.sum("asked").over(turn.rowsBetween(Window.unboundedPreceding, 0)))

    def left(after: Column) -> Column:
        return F.greatest(F.col("balance") - after, F.lit(0)).cast(MONEY)

    rest = left(F.col("through"))
    return served.select("customer_id", "notice_id", "claim_no", "requested",
                         (left(F.col("through") - F.col("asked")) - rest).cast(MONEY).alias("frozen"), rest.alias("remaining"))
