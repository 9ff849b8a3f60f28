"""Match scanned court documents to cases by the case number in their names.

A number with one mistyped digit still finds its case if exactly one known
number differs from it in one digit. Only numbers that aren't known
themselves are tried with other digits, and each try is an equality join.
The tries are dealt into parts of bounded size, so that a task's memory
doesn't grow with the number of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtwire.sources.staging import stage

#: Digits in each group of a case number, and what can stand between two groups.
GROUPS = (7, 2, 4, 1, 2, 4)
BETWEEN = "[-._ ]?"
CASE_IN_NAME = "(?<![0-9])" + BETWEEN.join(f"[0-9]{{{n}}}" for n in GROUPS) + "(?![0-9])"
#: Known numbers and tries that one task compares.
COMPARED_AT_ONCE = 200_000
EXACT, CORRECTED, AMBIGUOUS, UNKNOWN, NO_NUMBER = "exact", "corrected", "ambiguous", "unknown", "no_number"


def case_digits(text: Column) -> Column:
    """The 20 digits of a case number, whatever stands around them; null if there are more or fewer."""
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) == sum(GROUPS), digits)


def number_in_name(name: Column) -> Column:
    """The digits of the first case number in a file name, or null."""
    return case_digits(F.regexp_extract(name, CASE_IN_NAME, 0))


def written_number(digits: Column) -> Column:
    """20 digits in the usual form NNNNNNN-DD.YYYY.J.TR.OOOO."""
    return F.regexp_replace(digits, "^" + "".join(f"(.{{{n}}})" for n in GROUPS) + "$", "$1-$2.$3.$4.$5.$6")


def one_digit_off(digits: Column) -> Column:
    """All numbers that differ from this one in exactly one digit."""
    other = F.sequence(F.lit(1), F.lit(9))
    return F.flatten(F.transform(F.sequence(F.lit(1), F.length(digits)), lambda at: F.transform(other, lambda by: F.concat(
        F.substr(digits, F.lit(1), at - 1), ((F.substr(digits, at, F.lit(1)).cast("int") + by) % 10).cast("string"),
        F.substr(digits, at + 1)))))


def known_near(wrong: DataFrame, known: DataFrame) -> DataFrame:
    """Each of the numbers ``_digits`` with every ``known`` number that differs from it in exactly one digit."""
    tries = wrong.select("_digits", F.explode(one_digit_off(F.col("_digits"))).alias("known"))
    parts = 1 + (known.count() + 9 * sum(GROUPS) * wrong.count()) // COMPARED_AT_ONCE
    # Tries look small to the planner, which would send all of them to every task.
    return tries.repartition(parts, "known").hint("merge").join(known.repartition(parts, "known"), "known")


def match_documents(files: DataFrame, cases: DataFrame) -> DataFrame:
    """``files`` with ``match`` and ``case_digits``, the number of the known case that each file belongs to.

    ``files`` needs ``name``, ``cases`` needs ``case_no``; repeated cases and
    their punctuation change nothing. Every file keeps its one row.
    """
    known = cases.select(case_digits(F.col("case_no")).alias("known")).where("known is not null").distinct()
    known = stage(known, "known-numbers")
    named = files.withColumn("_digits", number_in_name(F.col("name")))
    numbers = named.select("_digits").where("_digits is not null").distinct()
    wrong = stage(numbers.join(known, numbers["_digits"] == known["known"], "left_anti"), "unknown-numbers")
    near = known_near(wrong, known)
    fits = near.groupBy("_digits").agg(F.count("*").alias("n"), F.min("known").alias("known"))
    found = numbers.join(known, numbers["_digits"] == known["known"]).select("_digits", F.lit(0).cast("long").alias("n"), "known").union(
        fits.select("_digits", "n", "known"))
    match = (F.when(F.col("_digits").isNull(), F.lit(NO_NUMBER)).when(F.col("n") == 0, F.lit(EXACT))
             .when(F.col("n") == 1, F.lit(CORRECTED)).when(F.col("n") > 1, F.lit(AMBIGUOUS)).otherwise(F.lit(UNKNOWN)))
    return named.join(found, "_digits", "left").withColumns(
        {"match": match, "case_digits": F.when(F.col("n") <= 1, F.col("known"))}).drop("_digits", "n", "known")


def cases_without_document(matched: DataFrame, cases: DataFrame) -> DataFrame:
    """``case_no`` of every known case that no file belongs to, in the usual form."""
    known = cases.select(case_digits(F.col("case_no")).alias("case_digits")).where("case_digits is not null").distinct()
    return known.join(matched.select("case_digits"), "case_digits", "left_anti").select(
        written_number(F.col("case_digits")).alias("case_no"))
