"""Global positions and running sums without a single-task window.

`Window.orderBy(...)` with no partition moves every row into one task. These
helpers give the same answers with range partitioning instead:

1. rows are range-partitioned on the order and sorted inside each partition;
2. a vectorised pass numbers the rows (and sums a weight) inside each
   partition, in order;
3. per-partition totals (one row per partition, a known bound) are turned into
   offsets and broadcast back.

The numbered rows are checkpointed (to the shared `spark.checkpoint.dir`)
before the totals are taken: both uses then read the same materialised
partitions, so a re-sampled range boundary or a re-run task can never give the
totals and the rows different layouts.

The order columns must form a total order (no two rows tie), so that every
evaluation of the plan numbers rows the same way. The explicit partition count
keeps adaptive execution from merging the range partitions.
"""

from __future__ import annotations

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _partitions(df: DataFrame, partitions: int | None) -> int:
    if partitions:
        return partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def _local_pass(weight_col: str | None):
    def run(batches):
        part = TaskContext.get().partitionId()
        seen = 0
        acc = 0.0
        for pdf in batches:
            n = len(pdf)
            out = pdf.copy()
            out["_part"] = part
            out["_lidx"] = pd.RangeIndex(seen, seen + n).to_numpy(dtype="int64")
            if weight_col is not None:
                w = pdf[weight_col].fillna(0).astype("float64")
                out["_lcum"] = w.cumsum().to_numpy() + acc
                acc += float(w.sum())
            seen += n
            yield out

    return run


def with_global_index(
    df: DataFrame,
    order: list[Column | str],
    index_col: str = "row_index",
    weight: str | None = None,
    cumulative_col: str = "cumulative",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 0-based global position in `order` (and an inclusive running sum of `weight`)."""
    n = _partitions(df, partitions)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    schema = T.StructType(
        ranged.schema.fields
        + [T.StructField("_part", T.IntegerType()), T.StructField("_lidx", T.LongType())]
        + ([T.StructField("_lcum", T.DoubleType())] if weight else [])
    )
    from slatewise.sources.storage import checkpoint_root

    checkpoint_root(df.sparkSession)
    local = ranged.mapInPandas(_local_pass(weight), schema).checkpoint(eager=True)
    totals = local.groupBy("_part").agg(
        F.count("*").alias("_n"), *([F.sum(weight).cast("double").alias("_w")] if weight else [])
    )
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"),
        *([F.coalesce(F.sum("_w").over(w), F.lit(0.0)).alias("_woff")] if weight else []),
    )
    out = local.join(F.broadcast(offsets), "_part").withColumn(index_col, F.col("_off") + F.col("_lidx"))
    if weight:
        out = out.withColumn(cumulative_col, F.col("_woff") + F.col("_lcum"))
    return out.drop("_part", "_lidx", "_lcum", "_off", "_woff")


def dense_codes(values: DataFrame, order: list[Column | str], code_col: str = "code") -> DataFrame:
    """Codes 0, 1, 2, ... for the rows of `values` in `order` (rows must be distinct in it)."""
    return with_global_index(values, order, index_col=code_col).withColumn(code_col, F.col(code_col).cast("int"))
