"""Mix sources to target weights by entropy balancing.

Every document gets a rate, the number of times the mix takes it on average.
Among all rates that meet the token target of each source, those with the
least relative entropy to taking every document once are an exponential tilt:
exp(lambda * size), at most ``MOST_COPIES``. Newton's method solves the convex
dual for the lambda of each source. Documents are counted once by source and
size class; gradient and curvature are sums over these classes, of which a
source has a few hundred at most.

Rates are then rounded into whole copies: everyone gets the whole part, and
documents get one more in the order of a hash less the rest of their rate, up
to the threshold at which the source meets its target. What the length of the
next document leaves open goes to shorter ones in the same way, a few times
over, and to one longer document if that comes closer than none. Thresholds
are found in two levels of histograms, so that no source is gathered or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtwire.sources.staging import stage

MOST_COPIES = 3
WEIGHTS = (1, 2, 3)
NEWTON_STEPS = 60
#: Size classes for each doubling of the size, and a lambda beyond any solution.
CLASSES = 32
FARTHEST = 1000.0
CELLS = 1024
#: Each pass over a source takes documents of at most this multiple of the tokens still missing.
PASSES = (float("inf"), 0.25, 0.25, 1.0)
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``target`` tokens for every row of ``sources(source, source_size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and
    share all tokens by weight. No source gets more than ``most`` times its
    size: what is over goes to the others by weight until none is above. In
    order of size over weight the capped sources come first, so one pass
    finds them. There is one row for each source, not for each document.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(named) - 1, F.lit(len(weights)))
    table = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    scarce = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = scarce.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = scarce.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))
    heavy = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    # Tokens for each unit of weight if just the sources before this one are capped: right for the first that isn't.
    level = table.withColumn("level", left / heavy)
    fits = F.col("level") * F.col("weight") <= most * F.col("source_size")
    level = level.withColumn("level", F.first(F.when(fits, F.col("level")), ignorenulls=True).over(everything))
    return level.select("source", "source_size", F.least(
        F.lit(float(most)) * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))


def tilt(classes: Column, target: Column, most: int = MOST_COPIES, steps: int = NEWTON_STEPS) -> Column:
    """The lambda at which ``classes`` meet ``target``: sum(held * min(most, exp(lambda * size))) = target.

    ``classes`` is an array of structs: ``held``, the tokens of all documents
    of a size, and ``size``. Steps that would leave the range in which the
    solution is known to lie go to its middle instead.
    """
    def sums(at: Column) -> Column:
        def add(found: Column, c: Column) -> Column:
            taken = c["held"] * F.exp(at * c["size"])
            capped = taken >= most * c["held"]
            return F.struct((found["sum"] + F.when(capped, most * c["held"]).otherwise(taken)).alias("sum"),
                            (found["slope"] + F.when(capped, 0.0).otherwise(taken * c["size"])).alias("slope"))
        return F.aggregate(classes, F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("slope")), add)

    def newton(state: Column, _: Column) -> Column:
        def move(found: Column) -> Column:
            over = found["sum"] > target
            low, high = F.when(over, state["low"]).otherwise(state["at"]), F.when(over, state["at"]).otherwise(state["high"])
            next_ = state["at"] - F.try_divide(found["sum"] - target, found["slope"])
            inside = F.coalesce((next_ > low) & (next_ < high), F.lit(False))
            return F.struct(low.alias("low"), high.alias("high"), F.when(inside, next_).otherwise((low + high) / 2).alias("at"))
        # A list of one, so that the sums are worked out once.
        return F.get(F.transform(F.array(sums(state["at"])), move), 0)

    start = F.struct(F.lit(-FARTHEST).alias("low"), F.lit(FARTHEST).alias("high"), F.lit(0.0).alias("at"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, newton, lambda state: state["at"])


def _drawn(seed: int) -> list[Column]:
    """Source (a struct, so that null joins null), size and draw of a document."""
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", F.crc32("text")), F.lit(CELLS * CELLS))
    return [F.struct("source").alias("of"), words().alias("size"), draw.alias("draw")]


def source_rates(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """One row for each source of ``sized(of, size, draw)``: its totals, ``lambda`` and ``extra``.

    A document gets one copy more than the whole part of its rate if some
    entry ``limit, longest`` of ``extra`` is above its place and not below its
    size, and another one if such an entry is marked ``again``.
    """
    sources = source_targets(sized.groupBy("of.source").agg(F.sum("size").alias("source_size")), weights, most)
    classes = sized.where("size > 0").groupBy("of", F.floor(F.log2("size") * CLASSES).alias("class")).agg(
        F.sum("size").cast("double").alias("held"), F.avg("size").alias("size"))
    classes = classes.groupBy("of").agg(F.array_sort(F.collect_list(F.struct("size", "held"))).alias("classes"))
    # A source that takes all it can needs no tilt.
    open_ = F.col("target") < most * F.col("source_size")
    rates = stage(sources.withColumn("of", F.struct("source")).join(classes, "of", "left").select(
        "of", "source_size", "target", F.when(open_, tilt(F.col("classes"), F.col("target"), most)).alias("lambda")), "rates")

    sized = stage(_with_rate(sized.join(rates, "of"), most).select("of", "size", "draw", "whole"), "rated")
    taken = sized.groupBy("of").agg(F.sum(F.col("whole") * F.col("size")).alias("whole_sum"))
    rates = rates.join(taken, "of").withColumn("missing", F.greatest(F.lit(0.0), F.col("target") - F.col("whole_sum"))).drop("whole_sum")
    rates = stage(rates, "missing")
    sized = sized.where(F.col("whole") < most)

    gaps = rates.select("of", "missing", F.array().cast("array<struct<limit:long,longest:double,again:boolean>>").alias("extra"))

    def still_open(most_missing: float, again: bool = False) -> DataFrame:
        fits = (F.col("size") > 0) & (F.col("size") <= most_missing * F.col("missing"))
        room = F.col("whole") + _more(False) < most if again else _more(False) == 0
        return sized.join(gaps.where("missing > 0"), "of").where(fits & room)

    def with_limit(found: DataFrame, most_missing: float, again: bool = False) -> DataFrame:
        entry = F.struct("limit", (most_missing * F.col("missing")).alias("longest"), F.lit(again).alias("again"))
        return stage(gaps.join(found, "of", "left").select(
            "of", F.coalesce("rest", "missing").alias("missing"),
            F.when(F.col("limit").isNull(), F.col("extra")).otherwise(F.array_append("extra", entry)).alias("extra")), "filled")

    for share in PASSES:
        found = _fill(still_open(share).select("of", "draw", "size"), gaps.select("of", "missing"))
        gaps = with_limit(found.withColumnRenamed("missing", "rest"), share)
    # Where only long documents are left, short ones are taken once more.
    found = _fill(still_open(1.0, again=True).select("of", "draw", "size"), gaps.select("of", "missing"))
    gaps = with_limit(found.withColumnRenamed("missing", "rest"), 1.0, again=True)
    # All that are left are too long. The next one is taken where it exceeds the target by less than is missing.
    gaps = with_limit(still_open(2).groupBy("of").agg((F.min("draw") + 1).alias("limit"), F.lit(0.0).alias("rest")), 2)
    return stage(rates.drop("missing").join(gaps.select("of", "extra"), "of", "left"), "limits")


def _with_rate(rows: DataFrame, most: int) -> DataFrame:
    """Add ``rate`` and its ``whole`` part, and turn ``draw`` into the document's place in the order of rounding."""
    rate = F.least(F.lit(float(most)), F.coalesce(F.exp(F.col("lambda") * F.col("size")), F.lit(float(most))))
    # Rounded, so that a whole rate doesn't end just below the whole number.
    rows = rows.withColumn("rate", F.round(rate, 9)).withColumn("whole", F.floor("rate"))
    last = CELLS * CELLS
    return rows.withColumn("draw", F.floor((F.col("draw") + last * (1 - F.col("rate") + F.col("whole"))) / 2).cast("long"))


def _more(again: bool) -> Column:
    """1 if a document's place is below some limit of its source in the first passes, or in the one that takes it ``again``."""
    below = F.exists("extra", lambda x: (F.col("draw") < x["limit"]) & (F.col("size") <= x["longest"]) & (x["again"] == F.lit(again)))
    return F.coalesce(below, F.lit(False)).cast("int")


def _copies(most: int) -> Column:
    """Copies of a document beside the rates of its source."""
    return F.when(F.col("size") == 0, 1).otherwise(
        F.least(F.lit(most), F.col("whole") + _more(False) + _more(True))).cast("long")


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES, seed: int = 17) -> DataFrame:
    """How many times the mix takes each document.

    Returns ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target`` (of the source), ``rate``, ``copies`` (0 to ``most``) and
    ``taken`` (``size`` times ``copies``). Null sources are a source of their
    own. Documents without words have no effect on the totals and are taken
    once. Repeated rows share one draw, so they are taken alike; reruns agree.
    """
    sized = stage(docs.select("doc_id", *_drawn(seed)), "sizes")
    rates = source_rates(sized.drop("doc_id"), weights, most)
    mixed = _with_rate(sized.join(rates, "of"), most).withColumn("copies", _copies(most))
    return mixed.select("doc_id", "of.source", "size", "source_size", F.coalesce("target", F.lit(0.0)).alias("target"), "rate",
                        "copies", (F.col("size") * F.col("copies")).alias("taken"))


def repeat_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
                     seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: each row as many times as it has copies, none for 0.

    Copies follow from the row itself and its source, so texts aren't joined
    by id: rows that share an id, or have none, are taken each for itself.
    """
    rates = source_rates(stage(docs.select(*_drawn(seed)), "sizes"), weights, most)
    rows = docs.select(F.struct("*").alias("doc"), *_drawn(seed)).join(rates, "of")
    rows = _with_rate(rows, most).withColumn("copies", _copies(most))
    return rows.where("copies > 0").select(
        "doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("copy")).select("doc.*")


def _fill(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The most of ``rows`` in order of their draw that ``missing`` tokens of each source have room for.

    Returns ``of``, ``limit`` (rows with a lower draw fit) and ``missing``, what then remains.
    """
    wanted = wanted.where("missing > 0")
    coarse = rows.select("of", F.floor(F.col("draw") / CELLS).alias("cell"), "draw", "size")
    stops = _whole_cells(coarse.groupBy("of", "cell").agg(F.sum("size").alias("held")), wanted)
    inner = coarse.join(stops.withColumnRenamed("stop", "cell"), ["of", "cell"]).groupBy(
        "of", F.col("draw").alias("cell")).agg(F.sum("size").alias("held"))
    fine = _whole_cells(inner, stops.select("of", "missing")).select(
        "of", F.col("stop").alias("limit"), F.col("missing").alias("rest"))
    return stops.join(fine, "of", "left").select(
        "of", F.coalesce("limit", (F.coalesce("stop", F.lit(CELLS)) + F.when(F.col("stop").isNull(), 0).otherwise(1)) * CELLS)
        .alias("limit"), F.coalesce("rest", "missing").alias("missing"))


def _whole_cells(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """``stop``, the first cell of each source that isn't wholly within ``missing`` (null: all are), and what remains."""
    running = cells.join(wanted, "of").withColumn("sum", F.sum("held").over(Window.partitionBy("of").orderBy("cell")))
    fits = F.col("sum") <= F.col("missing")
    return running.groupBy("of").agg(
        F.min(F.when(~fits, F.col("cell"))).alias("stop"),
        (F.first("missing") - F.coalesce(F.max(F.when(fits, F.col("sum"))), F.lit(0))).alias("missing"))
