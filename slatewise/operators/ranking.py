"""Rankers: reorder each pending slate and emit a submission.

Every ranker attaches a score to each candidate and hands the candidates to
`rank_by_score`, which gathers each slate back into one row. The order is
score descending, null scores last, and ties in displayed order, so the output
is always a permutation of the slate, repeats included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.operators import items as I
from slatewise.operators import prepare, slates


def rank_by_score(
    candidates: DataFrame,
    score: str,
    keys: list[str] | None = None,
    item: str = "item_text",
    position: str = "position",
    out: str = "item_recommendations",
) -> DataFrame:
    """Each slate's items, space-separated, by score descending (nulls last), ties by position.

    Slates are bounded (tens of entries), so the collected array per key is
    small; the single shuffle is by click-out key, which is evenly spread.
    """
    keys = keys or schemas.CLICKOUT_KEY
    s = F.col(score).cast("double")
    entry = F.struct(
        s.isNull().cast("int").alias("_null"),
        F.coalesce(-s, F.lit(0.0)).alias("_neg"),
        F.col(position).alias("_pos"),
        F.col(item).cast("string").alias("_item"),
    )
    return candidates.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_item"]), " ").alias(out)
    )


def target_candidates(test_log: DataFrame) -> DataFrame:
    """Candidates of the targets of a test log (one slate per target key)."""
    return slates.explode_with_slate_stats(
        prepare.targets(test_log, ["impressions", "prices", "platform", "city", "device"]),
        keep=schemas.CLICKOUT_KEY + ["platform", "city", "device"],
    )


def rank_by_popularity(target_cands: DataFrame, popularity: DataFrame) -> DataFrame:
    """Order each slate by click count (reference, n_clicks), never-clicked items last.

    The join is by item text; the popularity side holds one row per clicked
    item, and adaptive execution broadcasts it only when its measured size is
    under the broadcast threshold, otherwise it stays a sort-merge join with
    skewed (hot) items split across tasks.
    """
    pop = popularity.select(F.col("reference").alias("item_text"), "n_clicks")
    scored = target_cands.join(pop, "item_text", "left")
    return rank_by_score(scored, "n_clicks")


def zscore(c: str, stats_alias: str):
    """(x - mean) / sample standard deviation, using a one-row stats table; 0 if all values are equal."""
    mean, deviation = F.col(f"{stats_alias}_mean_{c}"), F.col(f"{stats_alias}_sd_{c}")
    return F.when(deviation > 0, (F.col(c) - mean) / deviation).when(F.col(c).isNotNull(), 0.0)


def rank_by_blend(target_cands: DataFrame, clicks: DataFrame, catalog: DataFrame, price_sign: float = -1.0) -> DataFrame:
    """Sum of global z-scores of item clicks, property count and signed price.

    Means and deviations over all candidates are one row, broadcast to every
    candidate. A null term (unknown item, null properties, missing price)
    makes the score null, which ranks last.
    """
    n_clicks = I.item_popularity(clicks).select(F.col("reference").alias("item_text"), "n_clicks")
    n_props = catalog.select(
        "item_id",
        F.when(F.col("properties").isNotNull(), F.size(I.C.property_set("properties"))).alias("n_props"),
    )
    feats = (
        target_cands.join(n_clicks, "item_text", "left")
        .join(n_props, "item_id", "left")
        .withColumn("n_clicks", F.coalesce("n_clicks", F.lit(0)).cast("double"))
        .withColumn("n_props", F.col("n_props").cast("double"))
        .withColumn("price", F.col("price").cast("double"))
    )
    cols = ["n_clicks", "n_props", "price"]
    stats = feats.agg(
        *[F.avg(c).alias(f"g_mean_{c}") for c in cols], *[F.stddev_samp(c).alias(f"g_sd_{c}") for c in cols]
    )
    score = zscore("n_clicks", "g") + zscore("n_props", "g") + F.lit(price_sign) * zscore("price", "g")
    # Rounded so that floating-point noise in the global statistics never decides an order.
    scored = feats.crossJoin(F.broadcast(stats)).withColumn("blend", F.round(score, 9))
    return rank_by_score(scored, "blend")


def rank_by_typical_price(target_cands: DataFrame) -> DataFrame:
    """Items priced closest to their slate's mean price first.

    The distance comes with the candidates (computed on the slate row before
    exploding), so this ranker shuffles only once, to gather the slates.
    """
    return rank_by_score(target_cands.withColumn("_neg_dist", -F.col("price_distance")), "_neg_dist")


def for_every_target(ranked: DataFrame, test_log: DataFrame) -> DataFrame:
    """The ranked lists with a row for every target of the log; a target without a slate has a null list."""
    targets = prepare.targets(test_log).select(*schemas.CLICKOUT_KEY)
    return targets.join(ranked, schemas.CLICKOUT_KEY, "left").select(*schemas.CLICKOUT_KEY, "item_recommendations")


def best_scores(scores: DataFrame) -> DataFrame:
    """One score per (session_id, step, item_id): the highest non-null one, else null."""
    return scores.groupBy("session_id", "step", "item_id").agg(F.max("score").alias("score"))


def rank_by_candidate_scores(target_cands: DataFrame, scores: DataFrame) -> DataFrame:
    """Order each target's slate by stored model scores matched on (session, step, item)."""
    scored = target_cands.join(best_scores(scores), ["session_id", "step", "item_id"], "left")
    return rank_by_score(scored, "score")


def attach_submission_keys(template: DataFrame, ranked: DataFrame) -> DataFrame:
    """Replace a template submission's lists with ranked lists matched by session."""
    lists = ranked.select("session_id", "item_recommendations")
    return template.select("user_id", "session_id", "timestamp", "step").join(lists, "session_id", "inner").select(
        "user_id", "session_id", "timestamp", "step", "item_recommendations"
    )
