"""Secret scan: known formats, and strings whose characters are too random for words.

Only DataFrame functions run. A candidate string is read with a sliding window; counts per character are kept up to date
as characters enter and leave, and give the window's Shannon entropy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise.llm.matches import with_matches

KINDS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+""",
    "access": "AKIA[A-Z0-9]{16,}",
    "hex": "[0-9a-f]{24,}",
}
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
WINDOW = 20
# Least entropy in bits of the most random window, by the characters that a string is made of.
LEAST_BITS = {"^[0-9A-Fa-f]+$": 3.0, "^(?=.*[0-9])(?=.*[A-Za-z]).+$": 3.6}
# Strings that look random but are no secrets: placeholders, runs of the alphabet, ids of the form 8-4-4-4-12.
ALLOWED = [
    r"(?i)example|placeholder|changeme|xxxx",
    r"(?i)abcdefgh|0123456789",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
]


def window_entropy(value: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy in bits over all windows of ``window`` characters of a string that is at least so long."""
    chars = F.split(value, "")
    alphabet = F.array_distinct(chars)
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))

    def change(state: Column, char: Column, by: int) -> Column:
        place = F.array_position(alphabet, char).cast("int")
        old = F.element_at(state["counts"], place)
        counts = F.transform(state["counts"], lambda n, i: F.when(i + 1 == place, n + by).otherwise(n))
        return F.struct(counts.alias("counts"), (state["sum"] + weight(old + by) - weight(old)).alias("sum"), state["least"].alias("least"))

    def step(state: Column, at: Column) -> Column:
        after = change(state, F.element_at(chars, at), 1)
        moved = F.when(at > window, change(after, F.element_at(chars, F.greatest(at - window, F.lit(1))), -1)).otherwise(after)
        least = F.when(at >= window, F.least(moved["sum"], state["least"])).otherwise(state["least"])
        return F.struct(moved["counts"].alias("counts"), moved["sum"].alias("sum"), least.alias("least"))

    start = F.struct(
        F.transform(alphabet, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(math.inf).alias("least")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value)), start, step, lambda state: F.lit(math.log2(window)) - state["least"] / window
    )


def is_random(value: Column) -> Column:
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | value.rlike(pattern)
    bits = F.lit(None).cast("double")
    for pattern, least in reversed(LEAST_BITS.items()):
        bits = F.when(value.rlike(pattern), F.lit(least)).otherwise(bits)
    return F.coalesce(F.when(~allowed & bits.isNotNull(), window_entropy(value) >= bits), F.lit(False))


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id with arrays of matches (start, end, value): assign, access, hex, and entropy for other random strings.

    Values of assignments need six characters. A random string that overlaps a match of a known format isn't repeated.
    A null text counts as empty; repeated rows each get their own row.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    found = with_matches(rows, "text", KINDS | {"entropy": CANDIDATE})
    value = r"""^[^:=]*[:=]\x20*["']?"""
    found = found.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_replace(m["value"], value, "")) >= 6))
    known = F.concat("assign", "access", "hex")
    apart = lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    found = found.withColumn("entropy", F.filter("entropy", lambda m: F.when(apart(m), is_random(m["value"])).otherwise(False)))
    return found.select("doc_id", *KINDS, "entropy")
