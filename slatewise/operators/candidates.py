"""The candidate table: one row per slate entry with everything known before the click.

Work is done where it is cheapest. Facts of a click-out are running windows over the session's events, kept in one row per
click-out with an id of its own. Its slate is exploded once, into narrow rows. What a session or a user did with an item
before exists for few entries, so only those are looked for, gathered per click-out, and read by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.operators import history, items, ordering, prepare, slates

DAY = 86400
ITEM_COUNTS = ["n_clicks", "impression_count", "global_image", "global_deals", "global_interactions"]
PRIOR = ["image", "deals", "rating", "clickout", "all_non_clickout", "is_interacted", "dwell_max", "dwell_sum", "dwell_mean", "recency"]
PRIOR_COUNTS = PRIOR[:6]
AVERAGED = ["is_interacted", "image", "deals", "clickout", "global_image", "global_deals", "global_interactions", "is_clicked"]


def both_logs(train: DataFrame, test: DataFrame) -> DataFrame:
    """Distinct rows of both logs, partitioned by session; ``from_test`` tells them apart."""
    tagged = train.withColumn("from_test", F.lit(False)).unionByName(test.withColumn("from_test", F.lit(True)))
    return prepare.distinct_by_session(tagged)


def clickout_facts(log: DataFrame) -> DataFrame:
    """One row per distinct click-out: its columns, what went before in its session, and its part in training.

    ``split`` is 'val' for the last click-out of a session with a known click (all if tied on time and step), 'train' for
    the earlier ones, 'test' for targets of the test log, and 'other' for the rest. Write the result before using
    ``row_id``: only then is it fixed.
    """
    events = history.with_time_gaps(history.with_last_items(history.with_session_context(log)))
    outs = history.with_previous_clickout(events.filter(C.is_clickout()))
    known = ~F.col("from_test") & F.col("reference").isNotNull()
    time = F.struct("timestamp", "step")
    last = F.max(F.when(known, time)).over(Window.partitionBy("session_id"))
    split = (
        F.when(known & time.eqNullSafe(last), "val").when(known, "train")
        .when(F.col("from_test") & F.col("reference").isNull(), "test").otherwise("other")
    )
    indexes = {f"i{x}": history.slate_index(f"item_{x}") for x in "abc"}
    return outs.withColumns({"split": split, **indexes}).withColumn("row_id", F.monotonically_increasing_id())


def item_days(log: DataFrame) -> DataFrame:
    """(item_id, day, ``ITEM_COUNTS``): clicks, views and other session actions of every item and UTC day."""
    day = F.floor(F.col("timestamp") / DAY).cast("int").alias("day")
    act = F.col("action_type")
    entry = lambda item, *ones: F.struct(item.alias("item_id"), *((F.lit(1) if c in ones else F.lit(0)).cast("long").alias(c) for c in ITEM_COUNTS))
    shown = F.transform(C.long_list("impressions"), lambda i: entry(i, "impression_count"))
    own = C.item_reference()
    acted = (
        F.when(C.is_clickout(), entry(own, "n_clicks"))
        .when(act == "interaction item image", entry(own, "global_image", "global_interactions"))
        .when(act == "interaction item deals", entry(own, "global_deals", "global_interactions"))
        .otherwise(entry(own, "global_interactions"))
    )
    seen = F.concat(F.when(C.is_clickout() & F.col("impressions").isNotNull(), shown).otherwise(F.array()), F.array(acted))
    rows = log.select(day, F.explode(seen).alias("e")).select("day", "e.*").where("item_id is not null")
    return rows.groupBy("item_id", "day").agg(*(F.sum(c).alias(c) for c in ITEM_COUNTS))


def by_position(rows: DataFrame, columns: list[str], name: str) -> DataFrame:
    """One map per click-out from slate position to ``columns``; a slate bounds its size."""
    pair = F.struct(F.col("position"), F.struct(*columns))
    return rows.groupBy("row_id").agg(F.map_from_entries(F.collect_list(pair)).alias(name))


def session_hits(log: DataFrame, entries: DataFrame) -> DataFrame:
    """Earlier actions of the session on the same item, for the entries that have any action in it at all."""
    touched = log.select("session_id", C.as_item_id("reference").alias("item_id")).where("item_id is not null").distinct()
    some = entries.select("session_id", "row_id", "timestamp", "step", "position", "item_id").join(touched, ["session_id", "item_id"], "left_semi")
    return by_position(history.prefix_item_stats(log, some), PRIOR, "prior")


def user_hits(facts: DataFrame, entries: DataFrame) -> DataFrame:
    """How many click-outs ago the user clicked the same item, for the entries where that happened."""
    order = ["user_id", "timestamp", "session_id", "step", "row_id"]
    numbered = ordering.with_global_index(facts.select(*order, C.as_item_id("reference").alias("item_id")), order, "n").select("user_id", "row_id", "item_id", "n")
    clicks = numbered.where("item_id is not null").select("user_id", "item_id", "n")
    some = entries.select("user_id", "item_id", "row_id", "position").join(clicks.select("user_id", "item_id").distinct(), ["user_id", "item_id"], "left_semi")
    some = some.join(numbered.select("row_id", "n"), "row_id")
    events = clicks.select("*", F.lit(None).cast("long").alias("row_id"), F.lit(None).cast("int").alias("position"), F.col("n").alias("clicked"))
    both = events.unionByName(some.withColumn("clicked", F.lit(None).cast("long")))
    earlier = Window.partitionBy("user_id", "item_id").orderBy("n").rangeBetween(Window.unboundedPreceding, -1)
    last = both.select("*", F.max("clicked").over(earlier).alias("last")).where("row_id is not null and last is not null")
    return by_position(last.withColumn("click_diff", F.col("n") - F.col("last")), ["click_diff"], "clicked")


def catalog_grades(catalog: DataFrame) -> DataFrame:
    """item_id with number of properties, star class, rating grade and the two amenities that the model sees."""
    props = C.property_set("properties")
    best, stars = C.rating_grade(props), C.max_stars(props)
    return catalog.select(
        "item_id",
        F.size(props).alias("n_props"),
        F.when(stars > 0, stars).when(best > 0, best + 5).alias("star"),
        best.alias("rating_grade"),
        *(F.array_contains(props, name).cast("int").alias(name) for name in ("Beach", "Bed & Breakfast")),
    )


def candidates(log: DataFrame, facts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every entry of every slate in ``facts`` (a written result of ``clickout_facts(log)``) with all features.

    Item counts cover the training log up to the day before the click-out, so neither its own click nor a later event is
    in them.
    """
    keys = ["row_id", "session_id", "user_id", "timestamp", "step"]
    entries = slates.explode_with_slate_stats(facts, keep=keys).withColumn("day", F.floor(F.col("timestamp") / DAY).cast("int"))
    counts = items.counts_before(item_days(log.where("not from_test")), entries.where("item_id is not null"), ITEM_COUNTS)
    known = counts.join(catalog_grades(catalog), "item_id", "left")
    # Only what belongs to the item travels with an entry; what its slate says is read from the click-out's own row.
    # The explicit partitioning keeps a broadcast of small tables from widening the rows before they are sent.
    of_item = [c for c in known.columns if c not in ("item_id", "day")]
    own = entries.select("row_id", "item_id", "item_text", "position", "day")
    shown = own.join(known, ["item_id", "day"], "left").drop("day").repartition("row_id")
    slate = {"_prices": slates.slate_prices(), "mean_price": slates.mean_price(), "list_len": F.size(C.split_list("impressions"))}
    slated = facts.withColumns(slate)
    facts = facts.drop("impressions", "prices", "current_filters", "action_type")
    rows = shown.join(slated.select(*facts.columns, *slate), "row_id")
    rows = rows.withColumns({"price": F.get("_prices", F.col("position") - 1), "label": slates.is_reference()}).withColumns(slates.price_stats(F.col("price")))
    of_entry = ["item_id", "item_text", "price", "position", "list_len", "mean_price", "price_distance", "price_rank", "label"]
    rows = (
        rows.select("row_id", *of_entry, *of_item, *(c for c in facts.columns if c != "row_id"))
        .join(session_hits(log, entries), "row_id", "left")
        .join(user_hits(facts, entries), "row_id", "left")
    )
    prior = F.try_element_at(F.col("prior"), F.col("position"))
    ago = F.try_element_at(F.col("clicked"), F.col("position"))["click_diff"]
    rows = rows.withColumns(
        {c: F.coalesce(prior[c], F.lit(0)) if c in PRIOR_COUNTS else prior[c] for c in PRIOR}
        | {c: F.coalesce(F.col(c), F.lit(0)) for c in ITEM_COUNTS}
        | {"click_diff": ago, "is_clicked": ago.isNotNull().cast("int")}
    )
    slate = Window.partitionBy("row_id")
    rows = rows.withColumns(
        {f"avg_{c}": F.avg(F.col(c).cast("double")).over(slate) for c in AVERAGED}
        | {f"std_{c}": F.stddev_pop(c).over(slate) for c in ("global_image", "global_interactions")}
        | {"_top": F.max("image").over(slate)}
    )
    same = lambda item: F.coalesce((F.col("item_id") == F.col(item)).cast("int"), F.lit(0))
    return rows.withColumns(
        {
            "equal_max_image": ((F.col("image") == F.col("_top")) & (F.col("_top") > 0)).cast("int"),
            "last_index": F.col("ia"),
            "idx_diff": F.col("ia") - F.col("ib"),
            "predicted": 2 * F.col("ia") - F.col("ib"),
            "velocity": F.col("ia") - 2 * F.col("ib") + F.col("ic"),
            "equal_last": same("item_a"),
            "equal_second_last": same("item_b"),
            "price_diff": F.col("price") - F.col("last_price"),
            "price_ratio": F.try_divide(F.col("price").cast("double"), F.col("last_price")),
            "step_log": F.log1p("step"),
            "hour": C.utc_hour("timestamp"),
        }
    ).drop("prior", "clicked", "_top", "ia", "ib", "ic", "item_a", "item_b", "item_c")
