"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Action types whose `reference` holds an item id (as text).
ITEM_ACTIONS = [
    "clickout item",
    "interaction item rating",
    "interaction item info",
    "interaction item image",
    "interaction item deals",
    "search for item",
]
CLICKOUT = "clickout item"

# Property names that grade an item, lowest to highest.
RATING_NAMES = [
    "Satisfactory Rating",
    "Good Rating",
    "Very Good Rating",
    "Excellent Rating",
]
STAR_NAMES = ["1 Star", "2 Star", "3 Star", "4 Star", "5 Star"]


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_digits(c: str | Column) -> Column:
    """True when the text is a non-empty run of ASCII digits."""
    return col(c).rlike("^[0-9]+$")


def as_item_id(c: str | Column) -> Column:
    """Text to a long item id when it is all digits, else null (also on overflow)."""
    return F.when(is_digits(c), col(c).try_cast("long"))


def item_reference(action: str | Column = "action_type", reference: str | Column = "reference") -> Column:
    """Item id of an event: its reference as a long, only for item actions."""
    return F.when(col(action).isin(ITEM_ACTIONS), as_item_id(reference))


def is_clickout(action: str | Column = "action_type") -> Column:
    return col(action) == F.lit(CLICKOUT)


def is_target(action: str | Column = "action_type", reference: str | Column = "reference") -> Column:
    """A click-out whose clicked item is hidden."""
    return is_clickout(action) & col(reference).isNull()


def split_list(c: str | Column, sep: str = "|") -> Column:
    """Delimited text to an array of strings; null stays null."""
    pattern = "\\" + sep if sep in "|.^$*+?()[]{}\\" else sep
    return F.split(col(c), pattern)


def long_list(c: str | Column, sep: str = "|") -> Column:
    """Delimited ids to array<long>; entries that are not numbers become null."""
    return F.transform(split_list(c, sep), lambda x: as_item_id(x))


def int_list(c: str | Column, sep: str = "|") -> Column:
    """Delimited integers to array<int>."""
    return F.transform(split_list(c, sep), lambda x: x.try_cast("int"))


def property_list(c: str | Column) -> Column:
    """Catalog properties: split on '|', trim, drop empty names; null gives []."""
    parts = F.transform(split_list(c), lambda x: F.trim(x))
    return F.coalesce(F.filter(parts, lambda x: x != F.lit("")), F.array().cast("array<string>"))


def property_set(c: str | Column) -> Column:
    """Distinct trimmed property names."""
    return F.array_distinct(property_list(c))


def max_stars(props: Column) -> Column:
    """Highest n of the 'n Star' names in a property array, 0 if none."""
    return F.greatest(
        F.lit(0),
        *[F.when(F.array_contains(props, name), F.lit(i + 1)).otherwise(F.lit(0)) for i, name in enumerate(STAR_NAMES)],
    )


def summed_stars(props: Column) -> Column:
    """Sum of n over every 'n Star' name listed."""
    total = F.lit(0)
    for i, name in enumerate(STAR_NAMES):
        total = total + F.when(F.array_contains(props, name), F.lit(i + 1)).otherwise(F.lit(0))
    return total


def rating_grade(props: Column) -> Column:
    """0 to 4: the best of Satisfactory, Good, Very Good, Excellent Rating."""
    expr = F.lit(0)
    for i, name in enumerate(RATING_NAMES):
        expr = F.when(F.array_contains(props, name), F.lit(i + 1)).otherwise(expr)
    return expr


def utc_date(ts: str | Column) -> Column:
    """Calendar date of UNIX seconds in UTC, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(col(ts) / 86400).cast("int"))


def utc_hour(ts: str | Column) -> Column:
    return (F.pmod(col(ts), F.lit(86400)) / 3600).cast("int")


def sorted_join(entries: Column, sort_key, value, sep: str = " ") -> Column:
    """Join `value` of array entries in ascending `sort_key` order.

    `sort_key` maps an entry to a struct; structs compare field by field, so a
    trailing position field breaks every tie the same way on every run.
    """
    keyed = F.transform(entries, lambda e: F.struct(sort_key(e).alias("k"), e.alias("e")))
    ordered = F.array_sort(keyed)
    return F.array_join(F.transform(ordered, lambda x: value(x["e"]).cast("string")), sep)


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result(value)`` with ``value`` worked out once for each row, also where functions of array elements use it."""
    return F.get(F.transform(F.array(value), result), 0)
