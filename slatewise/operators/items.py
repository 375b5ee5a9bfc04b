"""Per-item statistics over the logs and the catalog.

All are grouped aggregates, which Spark runs as a partial aggregate before the
shuffle and a final one after it. That matters here: a handful of items are
shown in nearly every slate, and map-side combining turns each hot item into
one row per task before anything crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.operators import prepare, slates


def item_popularity(clicks: DataFrame) -> DataFrame:
    """Click-outs per clicked reference text (null references are not counted)."""
    return clicks.filter(F.col("reference").isNotNull()).groupBy("reference").agg(F.count("*").alias("n_clicks"))


def item_clicks(clicks: DataFrame) -> DataFrame:
    """Click-outs per numeric item id."""
    return (
        clicks.select(C.as_item_id("reference").alias("item_id"))
        .filter(F.col("item_id").isNotNull())
        .groupBy("item_id")
        .agg(F.count("*").alias("n_clicks"))
    )


def slate_entries(clickouts: DataFrame) -> DataFrame:
    """Every numeric slate entry of the click-outs, one row each."""
    return (
        clickouts.filter(F.col("impressions").isNotNull())
        .select(F.explode(C.split_list("impressions")).alias("_e"))
        .select(C.as_item_id("_e").alias("item_id"))
        .filter(F.col("item_id").isNotNull())
    )


def item_views(clickouts: DataFrame) -> DataFrame:
    """Times each item was shown in a slate."""
    return slate_entries(clickouts).groupBy("item_id").agg(F.count("*").alias("views"))


def item_ctr(clickouts: DataFrame, min_views: int = 0, min_clicks: int = 0) -> DataFrame:
    """Clicks over views for every shown item; null unless clicks pass the floor."""
    views = item_views(clickouts)
    clicks_ = item_clicks(prepare.clicks(clickouts))
    joined = views.join(clicks_, "item_id", "left").withColumn("n_clicks", F.coalesce("n_clicks", F.lit(0)))
    ctr = F.when((F.col("n_clicks") > min_clicks) & (F.col("n_clicks") > 0), F.col("n_clicks") / F.col("views"))
    return joined.filter(F.col("views") > min_views).select("item_id", "n_clicks", "views", ctr.alias("ctr"))


def item_interaction_counts(log: DataFrame) -> DataFrame:
    """Per item: sessions with an image view, with a deals view, and (session, action) pairs off click-outs."""
    triples = (
        log.select("session_id", "action_type", C.item_reference().alias("item_id"))
        .filter(F.col("item_id").isNotNull())
        .distinct()
    )
    return triples.groupBy("item_id").agg(
        F.count_if(F.col("action_type") == "interaction item image").alias("image"),
        F.count_if(F.col("action_type") == "interaction item deals").alias("deals"),
        F.count_if(F.col("action_type") != C.CLICKOUT).alias("interactions"),
    )


def property_count(catalog: DataFrame) -> DataFrame:
    """Distinct trimmed properties per catalog item (0 when none)."""
    return catalog.select("item_id", F.size(C.property_set("properties")).alias("n_props"))


def catalog_properties(catalog: DataFrame) -> DataFrame:
    """One row per (item, distinct property name)."""
    return catalog.select("item_id", F.explode(C.property_set("properties")).alias("property"))


def property_vocabulary(catalog: DataFrame) -> DataFrame:
    """Distinct property names and how many catalog rows list each."""
    return catalog_properties(catalog).groupBy("property").agg(F.count("*").alias("items"))


def property_lift(item_counts: DataFrame, catalog: DataFrame, min_clicks: int = 0) -> DataFrame:
    """Per property: clicks and views summed over items having it, and their ratio.

    `item_counts` holds item_id, clicked and shown. Counting per item first and
    then joining the (item, property) pairs keeps the join at item grain:
    the hot items become single rows before they meet the catalog.
    """
    per_prop = (
        catalog_properties(catalog)
        .join(item_counts, "item_id")
        .groupBy("property")
        .agg(F.sum("clicked").alias("clicked"), F.sum("shown").alias("shown"))
    )
    return per_prop.filter(F.col("clicked") > min_clicks).withColumn(
        "ratio", F.when(F.col("shown") > 0, F.col("clicked") / F.col("shown"))
    )


def merge_partial_counts(parts: list[DataFrame], key: str | list[str]) -> DataFrame:
    """Add up count tables computed separately (one per chunk)."""
    keys = [key] if isinstance(key, str) else key
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    value_cols = [c for c in out.columns if c not in keys]
    return out.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in value_cols])


def time_weighted_clicks(clicks: DataFrame, buckets: int = 10) -> DataFrame:
    """Recency weight of each click (0.2 to 1.1) times its item's click count.

    weight = 0.1 * max(2, floor(buckets * (t - t0) / span) + 1); a zero span
    gives null. The bounds and the counts are one-row and per-item aggregates
    joined back; the one-row side is broadcast, its size being one.
    """
    c = clicks.filter(F.col("reference").isNotNull())
    bounds = c.agg(F.min("timestamp").alias("_t0"), (F.max("timestamp") - F.min("timestamp")).alias("_span"))
    counts = item_popularity(c)
    weight = F.when(
        F.col("_span") > 0,
        F.lit(0.1)
        * F.greatest(F.lit(2), F.floor(F.lit(buckets) * (F.col("timestamp") - F.col("_t0")) / F.col("_span")) + 1),
    )
    return (
        c.crossJoin(F.broadcast(bounds))
        .join(counts, "reference", "left")
        .select(
            "user_id",
            "session_id",
            "timestamp",
            "step",
            "reference",
            weight.alias("weight"),
            "n_clicks",
            (weight * F.col("n_clicks")).alias("weighted"),
        )
    )


def item_profile(clickouts: DataFrame, catalog: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One wide row per catalog item: clicks, views, ratio, property count and flags.

    `vocabulary` is the list of property names (read from the stored
    vocabulary table); each becomes one 0/1 column computed with
    `array_contains` in a single projection, not one join per property.
    """
    views = item_views(clickouts)
    clicks_ = item_clicks(prepare.clicks(clickouts))
    props = C.property_set("properties")
    base = (
        catalog.select("item_id", props.alias("_props"))
        .join(clicks_, "item_id", "left")
        .join(views, "item_id", "left")
        .withColumn("n_clicks", F.coalesce("n_clicks", F.lit(0)))
        .withColumn("views", F.coalesce("views", F.lit(0)))
    )
    ratio = F.when((F.col("n_clicks") > 0) & (F.col("views") > 0), F.col("n_clicks") / F.col("views"))
    flags = [F.array_contains("_props", name).cast("int").alias(name) for name in vocabulary]
    return base.select(
        "item_id",
        F.col("n_clicks").cast("long").alias("n_clicks"),
        F.col("views").cast("long").alias("views"),
        ratio.alias("clicks_views_ratio"),
        F.size("_props").alias("sum_of_properties"),
        *flags,
    )


def item_universe(log: DataFrame) -> DataFrame:
    """Distinct items shown in a slate or named by an item action."""
    shown = slate_entries(prepare.clickouts(log))
    acted = log.select(C.item_reference().alias("item_id")).filter(F.col("item_id").isNotNull())
    return shown.unionByName(acted).distinct()


def keep_known_items(catalog: DataFrame, universe: DataFrame) -> DataFrame:
    """Catalog rows whose item occurs in the logs (a semi-join, rows never multiply)."""
    return catalog.join(universe, "item_id", "left_semi")


def missing_items(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Shown or clicked items without a catalog row, with their show and click counts."""
    clickouts_ = prepare.clickouts(log)
    shown = item_views(clickouts_).withColumnRenamed("views", "shown")
    clicked = item_clicks(prepare.clicks(log)).withColumnRenamed("n_clicks", "clicked")
    ids = item_universe(log)
    return (
        ids.join(catalog.select("item_id"), "item_id", "left_anti")
        .join(shown, "item_id", "left")
        .join(clicked, "item_id", "left")
        .select("item_id", F.coalesce("shown", F.lit(0)).alias("shown"), F.coalesce("clicked", F.lit(0)).alias("clicked"))
    )


def attach_items(candidates: DataFrame, items: DataFrame, key: str = "item_id", fill: dict | None = None) -> DataFrame:
    """Left-join item attributes to candidates, optionally filling missing values."""
    out = candidates.join(items, key, "left")
    return out.na.fill(fill) if fill else out


def session_max_popularity(candidates: DataFrame, popularity: DataFrame) -> DataFrame:
    """Per session, the highest click count among the items of its slates (0 if none)."""
    return (
        candidates.join(popularity, "item_id", "left")
        .groupBy("session_id")
        .agg(F.coalesce(F.max("n_clicks"), F.lit(0)).cast("long").alias("max_clicks"))
    )


def slates_of(log: DataFrame) -> DataFrame:
    """Shortcut: candidates of all click-outs of a log."""
    return slates.explode_slates(prepare.clickouts(log))


def counts_before(daily: DataFrame, asked: DataFrame, measures: list[str], days: int | None = None, item: str = "item_id") -> DataFrame:
    """Each measure of an item summed over the days before a given one, as `sums_before` does; ``days`` limits it to so many days."""
    return sums_before(daily, asked, {m: (m, days) for m in measures}, item)


def sums_before(daily: DataFrame, asked: DataFrame, sums: dict[str, tuple[str, int | None]], item: str = "item_id") -> DataFrame:
    """Sums over the days before a given one; the day itself and later ones never count.

    ``daily`` (item, day, measures) may have several rows for a day, ``asked`` holds the pairs (item, day) to answer; days
    are numbered. ``sums`` names each sum, its measure and the number of days that it covers, None for all. A hot item has at
    most one row for each day here.
    """
    measures = list(dict.fromkeys(measure for measure, _ in sums.values()))
    totals = daily.groupBy(item, "day").agg(*(F.sum(m).alias(m) for m in measures)).withColumn("_asked", F.lit(False))
    blank = asked.select(item, "day").distinct().select(item, "day", *(F.lit(0).cast("long").alias(m) for m in measures), F.lit(True).alias("_asked"))

    def before(measure: str, days: int | None):
        earlier = Window.partitionBy(item).orderBy("day").rangeBetween(Window.unboundedPreceding if days is None else -days, -1)
        return F.coalesce(F.sum(measure).over(earlier), F.lit(0)).cast("long")

    running = totals.unionByName(blank).select(item, "day", "_asked", *(before(*of).alias(name) for name, of in sums.items()))
    return running.filter("_asked").drop("_asked")
