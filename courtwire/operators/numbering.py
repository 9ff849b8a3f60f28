"""Position of each row within its group, in a total order, without one task per group.

A window partitioned by a coarse key (one run) would send the whole group to
one task. Instead boundaries taken from a small sample cut the order into
slices. The boundaries are literals, so a row's slice follows from the row
alone and every use of the rows agrees on it. Each slice is numbered on its
own, and a table with one row per group and slice gives its starting offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SAMPLE = 2000


def boundaries(df: DataFrame, key: str, slices: int) -> list:
    """Up to ``slices - 1`` values of ``key`` that cut its order into parts of about equal size."""
    one_in = 1 + df.count() // SAMPLE
    drawn = df.where(F.col(key).isNotNull() & (F.pmod(F.xxhash64(key), F.lit(one_in)) == 0)).select(key).distinct()
    values = [r[0] for r in drawn.orderBy(key).collect()]
    return sorted({values[k * len(values) // slices] for k in range(1, slices)}) if values else []


def number_within(df: DataFrame, group: list[str], order: list[str], out: str = "seq",
                  slices: int | None = None, out_type: str = "int") -> DataFrame:
    """Add ``out``: the 1-based position of each row in ``order`` within its ``group``.

    Groups that can have more than two billion rows need ``out_type`` "long".
    """
    cuts = boundaries(df, order[0], slices or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    place = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(order[0]))) if cuts else F.lit(0)
    sliced = df.withColumn("_slice", place)
    numbered = sliced.withColumn("_local", F.row_number().over(Window.partitionBy(*group, "_slice").orderBy(*order)))
    keys = {g: f"_of_{g}" for g in group}
    sizes = sliced.groupBy(*[F.col(g).alias(k) for g, k in keys.items()], F.col("_slice").alias("_cut")).agg(
        F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*keys.values()).orderBy("_cut").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    same = [F.col("_slice") == F.col("_cut"), *[F.col(g).eqNullSafe(F.col(k)) for g, k in keys.items()]]
    return numbered.join(offsets, same).withColumn(out, (F.col("_offset") + F.col("_local")).cast(out_type)).drop(
        "_slice", "_local", "_offset", "_cut", *keys.values())
