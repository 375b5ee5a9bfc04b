"""Cleaning and selecting events of a session log.

Logs arrive dirty: exact repeated rows, targets written twice, click-outs whose
clicked item is not in their slate. These operators turn the raw log into the
inputs the rest of the library expects. They are narrow (filters and
projections) except for de-duplication, which is one shuffle; Catalyst pushes
the filters of the callers below it, so only the rows a job needs are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.functions import columns as C

# Deterministic order of events inside a session: time, then step, then the
# remaining content so that two different rows never tie.
SESSION_ORDER = ["timestamp", "step", "action_type", "reference"]

ROWS_PER_TASK = 100_000


def distinct_rows(log: DataFrame) -> DataFrame:
    """Drop exact repeated rows (all columns equal)."""
    return log.dropDuplicates()


def distinct_by_session(log: DataFrame) -> DataFrame:
    """Drop exact repeated rows, leaving the log hash-partitioned by session.

    The de-duplicating aggregate accepts the session partitioning (its keys
    include session_id), so session windows that follow need no further
    shuffle: one exchange serves both. A task gets about as many rows however
    long the log is, as windows sort all that it gets.
    """
    tasks = max(log.sparkSession.sparkContext.defaultParallelism, math.ceil(log.count() / ROWS_PER_TASK))
    return log.repartition(tasks, "session_id").dropDuplicates()


def clickouts(log: DataFrame) -> DataFrame:
    """Click-out events, targets included."""
    return log.filter(C.is_clickout())


def clicks(log: DataFrame) -> DataFrame:
    """Click-outs with a known clicked item (reference not null)."""
    return log.filter(C.is_clickout() & F.col("reference").isNotNull())


def targets(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Click-outs whose reference is hidden: one row per click-out key.

    Repeated target rows collapse to one; if two rows share a key but differ
    elsewhere, the smallest by content is kept so that reruns agree.
    """
    key = schemas.CLICKOUT_KEY
    rest = columns or [c for c in log.columns if c not in key and c != "reference"]
    picked = F.min(F.struct(*[F.col(c) for c in rest])).alias("_row")
    return (
        log.filter(C.is_target())
        .groupBy(*key)
        .agg(picked)
        .select(*key, *[F.col("_row")[c].alias(c) for c in rest])
    )


def recent_events(log: DataFrame, days: float = 7, reference: DataFrame | None = None) -> DataFrame:
    """Events with timestamp > max(timestamp) - days * 86400 (strict).

    The maximum is one row, so it is joined to every event as a broadcast of
    known size one; the plan stays lazy and is computed in the same job.
    """
    ref = reference if reference is not None else log
    cutoff = ref.agg((F.max("timestamp") - F.lit(int(days * 86400))).alias("_cutoff"))
    return log.crossJoin(F.broadcast(cutoff)).filter(F.col("timestamp") > F.col("_cutoff")).drop("_cutoff")


def unlisted_click(reference: str = "reference", impressions: str = "impressions"):
    """A click-out with a clicked item that is not one of its slate entries."""
    entries = C.split_list(impressions)
    return (
        C.is_clickout()
        & F.col(reference).isNotNull()
        & ~F.coalesce(F.array_contains(entries, F.col(reference)), F.lit(False))
    )


def drop_unlisted_clicks(log: DataFrame) -> DataFrame:
    """Remove click-outs whose item is not in the slate; keep targets and other events."""
    return log.filter(~unlisted_click())


def normalize_actions(log: DataFrame) -> DataFrame:
    """Fold sort and filter values into the action and keep items only on item actions."""
    folded = F.when(
        F.col("action_type").isin("change of sort order", "filter selection"),
        F.concat_ws(" ", F.col("action_type"), F.col("reference")),
    ).otherwise(F.col("action_type"))
    return log.withColumn("action", folded).withColumn("item_id", C.item_reference())


def typed_log(log: DataFrame, split: str) -> DataFrame:
    """The log with parsed slates, split tag, numeric item reference and target flag."""
    return log.select(
        F.lit(split).alias("split"),
        "user_id",
        "session_id",
        "timestamp",
        "step",
        "action_type",
        "reference",
        C.item_reference().alias("item_id"),
        "platform",
        "city",
        "device",
        "current_filters",
        C.long_list("impressions").alias("impressions"),
        C.int_list("prices").alias("prices"),
        C.is_target().alias("is_target"),
    )


def union_splits(**frames: DataFrame) -> DataFrame:
    """Stack logs by name, tagging each row with its split; duplicates are kept."""
    parts = [df.withColumn("split", F.lit(name)) for name, df in frames.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def handle_missing(df: DataFrame, mode: str = "fill", value=0, subset: list[str] | None = None) -> DataFrame:
    """Fill nulls with a value, drop rows holding them, or list only those rows."""
    if mode == "fill":
        return df.na.fill(value, subset=subset)
    if mode == "drop":
        return df.na.drop(subset=subset)
    if mode == "list":
        cols = subset or df.columns
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNull()
        return df.filter(cond)
    raise ValueError(f"unknown mode {mode!r}")


def select_features(
    df: DataFrame,
    keep: list[str] | None = None,
    drop: list[str] | None = None,
    rename: dict[str, str] | None = None,
    casts: dict[str, str] | None = None,
    regex: str | None = None,
) -> DataFrame:
    """Pick columns by name or regex, drop keys or label-derived columns, rename and cast."""
    out = df
    if regex:
        out = out.select(out.colRegex(f"`{regex}`"))
    if keep:
        out = out.select(*keep)
    if drop:
        out = out.drop(*drop)
    for old, new in (rename or {}).items():
        out = out.withColumnRenamed(old, new)
    for c, t in (casts or {}).items():
        out = out.withColumn(c, F.col(c).cast(t))
    return out


def deduplicate(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per key: the first in `order` (a min over a struct, so a hot key is combined map-side)."""
    rest = [c for c in df.columns if c not in keys]
    first = F.min(F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in rest])).alias("_r")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col("_r")[c].alias(c) for c in rest])


def row_range(df: DataFrame, order: list[str], skip: int = 0, n: int | None = None, index_col: str = "row_id") -> DataFrame:
    """Contiguous 0-based row numbers in `order` and the rows numbered skip .. skip + n - 1.

    `order` must make rows unique. Numbering uses the range-partitioned global
    index, so no single task sees all rows.
    """
    from slatewise.operators.ordering import with_global_index

    idx = with_global_index(df, order, index_col=index_col)
    cond = F.col(index_col) >= skip
    if n is not None:
        cond = cond & (F.col(index_col) < skip + n)
    return idx.filter(cond)
