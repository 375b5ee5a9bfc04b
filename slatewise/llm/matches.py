"""Regular expression matches with their offsets, from built-in functions only."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_matches(df: DataFrame, text: str, patterns: dict[str, str], wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> DataFrame:
    """Add, per name in ``patterns``, an array of the leftmost non-overlapping matches: struct(start, end, value).

    Offsets count code points, the end is exclusive. The texts between the matches give the starts, so a text is read
    twice, and the second time only if it has a match. A pattern must not match the empty string. Matches whose value is not
    ``wanted`` are left out.
    """
    df = df.withColumns({name: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)) for name, pattern in patterns.items()})
    return df.withColumns({name: _placed(F.col(text), F.col(name), pattern, wanted) for name, pattern in patterns.items()})


def _placed(text: Column, values: Column, pattern: str, wanted: Callable[[Column], Column]) -> Column:
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["before"])
        end = begin + F.length(pair["value"])
        found = F.struct(begin.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(wanted(pair["value"]), F.concat(state["out"], F.array(found))).otherwise(state["out"]).alias("out"))

    before = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
    pairs = F.zip_with(before, values, lambda b, v: F.struct(b.alias("before"), v.alias("value")))
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.size(values) > 0, F.aggregate(pairs, start, add, lambda state: state["out"])).otherwise(none)


def labelled(kinds: list[str], by_start: bool) -> Column:
    """The matches in the columns ``kinds`` as one sorted array of "kind:start:end" parts, joined by commas."""

    def keyed(number: int, kind: str) -> Column:
        return F.transform(
            kind,
            lambda m: F.struct(
                (m["start"] if by_start else F.lit(number)).alias("first"),
                (F.lit(number) if by_start else m["start"]).alias("second"),
                F.concat_ws(":", F.lit(kind), m["start"], m["end"]).alias("label"),
            ),
        )

    every = reduce(lambda a, b: F.concat(a, b), [keyed(i, k) for i, k in enumerate(kinds)])
    return F.array_join(F.transform(F.array_sort(every), lambda x: x["label"]), ",")
