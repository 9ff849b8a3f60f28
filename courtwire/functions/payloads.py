"""Typed access to product-reply JSON payloads.

Payloads are parsed once into Spark's VARIANT type with ``try_parse_json``
(malformed text becomes null instead of failing the task) and read with
``try_variant_get``, which returns null when a path is absent or a value does
not cast. That gives, natively and without Python:

* wrapped (``{"assets": [...]}``) and bare (``[...]``) payloads alike;
* amounts that are JSON numbers or numeric strings, exact as decimals;
* junk amounts (``"N/A"``, ``"1.234,56"``) as null, which callers count as 0;
* the difference between an absent key (SQL null) and a present JSON null
  (a variant null), needed for the frozen-amount fallback.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wrapper key of each product's payload.
WRAPPER_KEYS = {"credit": "account", "assets": "assets", "freezes": "freezes", "pockets": "pockets"}

SUM_TYPE = "decimal(38,2)"


def parse(payload: Column) -> Column:
    """Payload text as VARIANT; null for null, blank or malformed text.

    The parser ignores what follows the first value, so the text is read as
    the first of two list elements. The second one, a hash of the text, is
    only reached if the first ends where the text does.
    """
    end = F.xxhash64(payload).cast("string")
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), end, F.lit('"]'))), "$", "array<variant>")
    whole = (F.size(listed) == 2) & F.try_variant_get(F.get(listed, F.lit(1)), "$", "string").eqNullSafe(end)
    return F.when(whole, F.get(listed, F.lit(0)))


def get(v: Column, path: str, type_: str) -> Column:
    """``try_variant_get``: null when the path is absent or the value does not cast."""
    return F.try_variant_get(v, path, type_)


def is_object(v: Column) -> Column:
    return get(v, "$", "map<string,variant>").isNotNull()


def is_array(v: Column) -> Column:
    return get(v, "$", "array<variant>").isNotNull()


def has_key(v: Column, key: str) -> Column:
    return F.coalesce(F.map_contains_key(get(v, "$", "map<string,variant>"), F.lit(key)), F.lit(False))


def body(v: Column, key: str) -> Column:
    """The wrapper key's value when the payload is an object holding it, else the payload."""
    return F.when(has_key(v, key), get(v, f"$.{key}", "variant")).otherwise(v)


def shape(v: Column, key: str) -> Column:
    """'wrapped', 'bare' (another object or a list) or 'empty'."""
    return (
        F.when(has_key(v, key), F.lit("wrapped"))
        .when(is_object(v) | is_array(v), F.lit("bare"))
        .otherwise(F.lit("empty"))
    )


def elements(v: Column) -> Column:
    """The value as ``array<variant>``; an empty array when it is not a list."""
    return F.coalesce(get(v, "$", "array<variant>"), F.array().cast("array<variant>"))


def amount(e: Column, field: str) -> Column:
    """A field of an element as decimal(18,2); null when absent, null or not a number."""
    return get(e, f"$.{field}", "decimal(18,2)")


def text(e: Column, field: str) -> Column:
    return get(e, f"$.{field}", "string")


def total(amounts: Column) -> Column:
    """Exact sum of an array of decimals, nulls counting 0."""
    return F.aggregate(
        amounts,
        F.lit(0).cast(SUM_TYPE),
        lambda acc, x: (acc + F.coalesce(x, F.lit(0).cast(SUM_TYPE))).cast(SUM_TYPE),
    ).cast("decimal(18,2)")
