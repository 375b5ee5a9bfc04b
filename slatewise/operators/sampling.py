"""Splits, hold-outs and re-sampling.

Random choices come from a seeded 64-bit hash of each row's key, so a row's
fate does not depend on partitioning, task retries or run order. "Last per
group" is a max over a struct (a partial aggregate, so a user or session with
a large share of the rows is combined map-side instead of sorted in one task).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slatewise.operators import ordering

UNIT = 1 << 30


def unit_hash(seed: int, *cols) -> Column:
    """A number in [0, 1) fixed by the seed and the given columns."""
    return F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols]), F.lit(UNIT)) / F.lit(float(UNIT))


def random_split(df: DataFrame, keys: list[str], test: float = 0.2, seed: int = 7, out: str = "split") -> DataFrame:
    """Tag rows 'test' with probability `test`, decided by key and seed only."""
    return df.withColumn(out, F.when(unit_hash(seed, *keys) < test, "test").otherwise("train"))


def last_per_group(df: DataFrame, group: str, order: list[str], payload: list[str]) -> DataFrame:
    """The last row of each group in `order`, with `payload` columns, as a partial aggregate."""
    key = F.struct(*[F.col(c) for c in order], *[F.col(c).alias(f"_p_{c}") for c in payload if c not in order])
    last = df.groupBy(group).agg(F.max(key).alias("_last"))
    return last.select(
        group,
        *[F.col("_last")[c].alias(c) for c in order if c != group],
        *[F.col("_last")[f"_p_{c}"].alias(c) for c in payload if c not in order and c != group],
    )


def last_clickout_holdout(clicks: DataFrame, limit: int = 50000) -> DataFrame:
    """Each session's last click-out goes to 'val' for the first `limit` of them by (timestamp, session_id)."""
    lasts = last_per_group(clicks, "session_id", ["timestamp", "step"], [])
    ranked = ordering.with_global_index(lasts, ["timestamp", "session_id", "step"], index_col="_r")
    val = ranked.filter(F.col("_r") < limit).select("session_id", "timestamp", "step", F.lit("val").alias("_v"))
    return (
        clicks.select("session_id", "timestamp", "step")
        .join(val, ["session_id", "timestamp", "step"], "left")
        .select("session_id", "timestamp", "step", F.coalesce("_v", F.lit("train")).alias("split"))
    )


def undersample(df: DataFrame, keys: list[str], label: str = "label", seed: int = 7) -> DataFrame:
    """Keep all rows of the smaller class and exactly as many of the larger, chosen by seeded hash."""
    scored = df.withColumn("_h", unit_hash(seed, *keys))
    ranked = ordering.with_global_index(scored, [label, "_h", *keys], index_col="_g")
    starts = ranked.groupBy(label).agg(F.min("_g").alias("_g0"), F.count("*").alias("_n"))
    smallest = starts.agg(F.min("_n").alias("_m"))
    return (
        ranked.join(F.broadcast(starts), label)  # one row for each class; a shuffle by class would gather its rows
        .crossJoin(F.broadcast(smallest))
        .filter(F.col("_g") - F.col("_g0") < F.col("_m"))
        .drop("_h", "_g", "_g0", "_n", "_m")
    )


def stratified_folds(df: DataFrame, keys: list[str], label: str, folds: int = 5, seed: int = 7, out: str = "fold") -> DataFrame:
    """Fold numbers 0..folds-1 dealt round-robin within each class in seeded-hash order."""
    scored = df.withColumn("_h", unit_hash(seed, *keys))
    ranked = ordering.with_global_index(scored, [label, "_h", *keys], index_col="_g")
    starts = ranked.groupBy(label).agg(F.min("_g").alias("_g0"))
    return ranked.join(F.broadcast(starts), label).withColumn(out, F.pmod(F.col("_g") - F.col("_g0"), F.lit(folds)).cast("int")).drop(
        "_h", "_g", "_g0"
    )


def in_blocks(df: DataFrame, group: list[str], order: list[str], reach: int, size: int) -> DataFrame:
    """Deal the rows of each group to blocks of neighbours, so that no task has to sort a whole group.

    Adds the position `_at`, the number `_block` and the flag `_own`. A block also holds copies of up to `reach` rows on
    either side (`_own` false), so a window of that many rows inside a block sees what it would see in the whole group.
    """
    ranked = ordering.with_global_index(df, [*group, *order], index_col="_at")
    blocks = [F.floor((F.col("_at") + move) / size) for move in (0, -reach, reach)]
    return ranked.withColumn("_block", F.explode(F.array_distinct(F.array(*blocks)))).withColumn("_own", F.col("_block") == blocks[0])


def adasyn(
    df: DataFrame,
    features: list[str],
    cell: list[str],
    order: str,
    keys: list[str],
    label: str = "label",
    k: int = 5,
    seed: int = 7,
    chunk: int = 10000,
    block: int = 100000,
) -> DataFrame:
    """Adaptive synthetic oversampling of label 1 up to the size of label 0.

    Neighbours are approximate: rows sharing the `cell` columns, nearest in
    `order` (the k before and after in sorted order). Each minority row gets
    a share of the synthetic rows proportional to the fraction of majority
    rows among its neighbours; shares are rounded through a running sum so
    the total is exact. Synthetic rows lie on the segment between a minority
    row and one of its minority neighbours, both picked by seeded hashes. Rows
    without a value in `order` are returned and counted, but have no neighbours.
    """
    cols = list(dict.fromkeys([*keys, *features, label]))
    base = df.select(*cols).withColumn("_maj", (F.col(label) == 0).cast("int"))
    around = Window.partitionBy(*cell, "_block").orderBy("_at").rowsBetween(-k, k)
    extra = ["_at", "_block", "_own"]
    near = in_blocks(base.filter(F.col(order).isNotNull()), cell, [order, *keys], k, block).withColumn(
        "_r", (F.sum("_maj").over(around) - F.col("_maj")) / F.lit(2.0 * k)
    )
    point = F.struct(*[F.col(c).cast("double").alias(c) for c in features])
    minority = near.filter(F.col("_own") & (F.col(label) == 1)).drop(*extra).withColumn("_pt", point)
    minority = in_blocks(minority, cell, [order, *keys], k, block).withColumn("_nbrs", F.collect_list("_pt").over(around))
    minority = minority.filter("_own").drop(*extra).withColumn("_nbrs", F.filter("_nbrs", lambda p: p != F.col("_pt")))
    counts = base.agg(F.sum("_maj").alias("_n0"), F.sum(1 - F.col("_maj")).alias("_n1"))
    tot_r = minority.agg(F.sum("_r").alias("_sr"), F.count("*").alias("_m"))
    g = F.greatest(F.col("_n0") - F.col("_n1"), F.lit(0))
    share = F.when(F.col("_sr") > 0, F.col("_r") / F.col("_sr")).otherwise(F.lit(1.0) / F.col("_m"))
    weighted = minority.crossJoin(F.broadcast(counts)).crossJoin(F.broadcast(tot_r)).withColumn("_w", share * g)
    cum = ordering.with_global_index(weighted, keys, index_col="_i", weight="_w", cumulative_col="_cw")
    n_new = (F.floor(F.col("_cw") + 1e-9) - F.floor(F.col("_cw") - F.col("_w") + 1e-9)).cast("long")
    per_row = cum.withColumn("_g", n_new).filter(F.col("_g") > 0)
    # split large allotments into chunks spread over tasks before generating rows
    chunks = per_row.withColumn(
        "_c", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("_g") - 1) / chunk).cast("long")))
    ).repartition(F.col("_c"), *[F.col(x) for x in keys])
    gen = chunks.withColumn(
        "_j",
        F.explode(F.sequence(F.col("_c") * chunk, F.least((F.col("_c") + 1) * chunk, F.col("_g")) - 1)),
    )
    n_nb = F.size("_nbrs")
    pick = F.pmod(F.xxhash64(F.lit(seed), *[F.col(x) for x in keys], F.col("_j")), F.greatest(n_nb, F.lit(1)))
    nbr = F.when(n_nb > 0, F.get(F.col("_nbrs"), pick.cast("int"))).otherwise(F.col("_pt"))
    lam = unit_hash(seed + 1, *keys, "_j")
    synth = gen.select(
        *[(F.col("_pt")[c] + lam * (nbr[c] - F.col("_pt")[c])).alias(c) for c in features],
        F.lit(1).alias(label),
        F.lit(True).alias("synthetic"),
    )
    originals = df.select(*[F.col(c).cast("double").alias(c) for c in features], F.col(label), F.lit(False).alias("synthetic"))
    return originals.unionByName(synth)
