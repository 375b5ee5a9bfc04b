"""Item-level jobs: click and view statistics, catalog grades, the item table.

Counting happens at item grain before anything meets the catalog, so the hot
items that appear in almost every slate are single rows by the time they are
joined. Catalog-derived grades are array expressions on the catalog row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.operators import candidates, items, prepare, slates
from slatewise.sources import storage
from slatewise.sources.tables import load_catalog as parse_catalog
from slatewise.sources.tables import read_table


def _train(spark, data_dir):
    return prepare.distinct_rows(read_table(spark, data_dir, "train_sessions"))


def _both(spark, data_dir):
    return _train(spark, data_dir).unionByName(prepare.distinct_rows(read_table(spark, data_dir, "test_sessions")))


def item_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-outs per clicked reference in the training log."""
    return items.item_popularity(prepare.clicks(_train(spark, data_dir)))


def item_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Times each item was shown, over both logs."""
    train = prepare.clickouts(_train(spark, data_dir))
    test = prepare.clickouts(prepare.distinct_rows(read_table(spark, data_dir, "test_sessions")))
    return items.item_views(train.unionByName(test))


def item_ctr(spark: SparkSession, data_dir: str, min_views: int = 0, min_clicks: int = 0) -> DataFrame:
    """Training clicks over training views per shown item."""
    return items.item_ctr(prepare.clickouts(_train(spark, data_dir)), min_views, min_clicks)


def item_interaction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions with image views, deals views and any non-click-out action per item."""
    return items.item_interaction_counts(_both(spark, data_dir))


def item_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct items shown or acted on in either log."""
    return items.item_universe(_both(spark, data_dir))


def keep_known_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows of items that occur in the logs."""
    catalog = read_table(spark, data_dir, "item_metadata")
    return items.keep_known_items(catalog, items.item_universe(_both(spark, data_dir)))


def missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shown or clicked items absent from the catalog, with show and click counts."""
    return items.missing_items(_both(spark, data_dir), read_table(spark, data_dir, "item_metadata"))


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with properties as a list and the distinct property count."""
    return parse_catalog(read_table(spark, data_dir, "item_metadata"))


def property_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct property names with the number of items listing each; stored and read back."""
    vocab = items.property_vocabulary(read_table(spark, data_dir, "item_metadata"))
    path = os.path.join(storage.run_folder(spark, "property_vocabulary"), "vocabulary.json")
    storage.write_json(vocab, path)
    return spark.read.schema("property string, items long").json(path)


def item_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Star class (1-5 stars, else 6-9 by best rating), numeric rating and two amenity flags."""
    cat = read_table(spark, data_dir, "item_metadata")
    p = C.property_list("properties")
    best = C.rating_grade(p)
    stars = C.max_stars(p)
    star = F.when(stars > 0, stars).when(best > 0, best + 5)
    rating = F.when(best > 0, F.lit(6.5) + F.lit(0.5) * best)
    return cat.select(
        "item_id",
        F.when(F.col("properties").isNotNull(), star).cast("int").alias("star"),
        F.when(F.col("properties").isNotNull(), rating).cast("double").alias("rating"),
        F.array_contains(p, "Beach").cast("int").alias("beach"),
        F.array_contains(p, "Bed & Breakfast").cast("int").alias("bnb"),
    )


def ordinal_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed star grade and 0-4 rating grade per catalog item."""
    cat = read_table(spark, data_dir, "item_metadata")
    p = C.property_set("properties")
    return cat.select("item_id", C.summed_stars(p).alias("stars"), C.rating_grade(p).alias("grade"))


def time_weighted_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency-weighted click counts per training click-out, written as CSV."""
    out = items.time_weighted_clicks(prepare.clicks(_train(spark, data_dir)))
    path = os.path.join(storage.run_folder(spark, "time_weighted_clicks"), "weighted.csv")
    storage.write_csv(out, path)
    schema = "user_id string, session_id string, timestamp long, step int, reference string, weight double, n_clicks long, weighted double"
    return spark.read.schema(schema).option("header", True).csv(path)


def chunked_item_counts(clickouts: DataFrame, chunks: int = 16) -> DataFrame:
    """Clicked and shown counts per item, counted per chunk of sessions and then merged.

    The chunk number is a hash of the session, so each chunk's counts are a
    self-contained partial result (the chunk also spreads a hot item over
    `chunks` groups before the final merge).
    """
    chunk = F.pmod(F.xxhash64("session_id"), F.lit(chunks)).alias("chunk")
    shown = (
        clickouts.filter(F.col("impressions").isNotNull())
        .select(chunk, F.explode(C.split_list("impressions")).alias("_e"))
        .select("chunk", C.as_item_id("_e").alias("item_id"))
        .groupBy("chunk", "item_id")
        .agg(F.count("*").alias("shown"), F.lit(0).cast("long").alias("clicked"))
    )
    clicked = (
        prepare.clicks(clickouts)
        .select(chunk, C.as_item_id("reference").alias("item_id"))
        .groupBy("chunk", "item_id")
        .agg(F.lit(0).cast("long").alias("shown"), F.count("*").alias("clicked"))
    )
    parts = items.merge_partial_counts([shown, clicked], ["chunk", "item_id"])
    return items.merge_partial_counts([parts.drop("chunk")], "item_id").filter(F.col("item_id").isNotNull())


def top_properties(spark: SparkSession, data_dir: str, k: int = 20, min_clicks: int = 0) -> DataFrame:
    """Properties whose items convert views to clicks best: the top `k` by ratio."""
    counts = chunked_item_counts(prepare.clickouts(_train(spark, data_dir)))
    lift = items.property_lift(counts, read_table(spark, data_dir, "item_metadata"), min_clicks)
    top = lift.orderBy(F.col("ratio").desc_nulls_last(), F.col("property")).limit(k)
    w = Window.orderBy(F.col("ratio").desc_nulls_last(), F.col("property"))
    return top.select("property", "clicked", "shown", "ratio", F.row_number().over(w).cast("int").alias("rank"))


def item_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per catalog item (statistics and a flag per property); writes vocabulary and table.

    The property vocabulary is a catalog-wide list of names, small by nature;
    it is written, read back and turned into column names (as a pivot would).
    """
    catalog = read_table(spark, data_dir, "item_metadata")
    folder = storage.run_folder(spark, "item_profile")
    vocab_path = os.path.join(folder, "vocabulary.json")
    storage.write_json(items.property_vocabulary(catalog), vocab_path)
    names = [r["property"] for r in spark.read.schema("property string, items long").json(vocab_path).orderBy("property").collect()]
    profile = items.item_profile(prepare.clickouts(_train(spark, data_dir)), catalog, names)
    path = os.path.join(folder, "item_profile")
    storage.write_parquet(profile, path)
    return spark.read.parquet(path)


def attach_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training candidates with their item's click count and property count (0 if unknown)."""
    train = _train(spark, data_dir)
    cands = slates.explode_slates(prepare.clickouts(train), keep=["session_id", "timestamp", "step"])
    clicks = items.item_clicks(prepare.clicks(train))
    props = items.property_count(read_table(spark, data_dir, "item_metadata"))
    out = items.attach_items(cands, clicks.join(props, "item_id", "full_outer"), fill={"n_clicks": 0, "n_props": 0})
    return out.select(
        "session_id", "timestamp", "step", "position", "item_id",
        F.col("n_clicks").cast("long").alias("n_clicks"), F.col("n_props").cast("int").alias("n_props"),
    )


def session_max_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest click count among the items shown to each training session."""
    train = _train(spark, data_dir)
    outs = prepare.clickouts(train)
    cands = slates.explode_slates(outs, keep=["session_id"])
    per = items.session_max_popularity(cands, items.item_clicks(prepare.clicks(train)))
    sessions = outs.select("session_id").distinct()
    return sessions.join(per, "session_id", "left").select(
        "session_id", F.coalesce("max_clicks", F.lit(0)).cast("long").alias("max_clicks")
    )


def value_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate counts by clicked or not, highest star and rating grade of the item."""
    train = _train(spark, data_dir)
    cands = slates.explode_slates(prepare.clicks(train), keep=["session_id", "timestamp", "step", "reference"])
    cat = read_table(spark, data_dir, "item_metadata").select(
        "item_id",
        C.max_stars(C.property_list("properties")).alias("stars"),
        C.rating_grade(C.property_list("properties")).alias("grade"),
    )
    j = cands.join(cat, "item_id", "left").select(
        F.col("label").alias("clicked"), F.coalesce("stars", F.lit(0)).alias("stars"), F.coalesce("grade", F.lit(0)).alias("grade")
    )
    return j.groupBy("clicked", "stars", "grade").agg(F.count("*").alias("count"))


def explode_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per slate entry of every training click-out."""
    return slates.explode_slates(prepare.clickouts(_train(spark, data_dir))).drop("item_text")


def pad_slates(spark: SparkSession, data_dir: str, width: int = 25, fill: int = -1) -> DataFrame:
    """Item and price arrays right-padded to `width` entries per training click-out."""
    return slates.pad_slates(prepare.clickouts(_train(spark, data_dir)), width, fill)


def widen_slates(spark: SparkSession, data_dir: str, width: int = 25) -> DataFrame:
    """One column per slot for item, price and price minus slate mean."""
    return slates.widen_slates(prepare.clickouts(_train(spark, data_dir)), width)


def clicked_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot of the clicked item per training click-out (unlisted clicks dropped)."""
    return slates.clicked_position(prepare.clicks(_train(spark, data_dir)))


def price_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of strictly cheaper entries in the same slate, per training candidate."""
    c = slates.explode_with_slate_stats(prepare.clickouts(_train(spark, data_dir)), keep=["session_id", "timestamp", "step"])
    return c.select("session_id", "timestamp", "step", "position", "price_rank")


def slate_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slate mean price and each entry's distance from it, per training candidate."""
    c = slates.explode_with_slate_stats(prepare.clickouts(_train(spark, data_dir)), keep=["session_id", "timestamp", "step"])
    return c.select("session_id", "timestamp", "step", "position", "price", "mean_price", "price_distance")


def drop_incomplete_slates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training click-outs whose clicked item and every shown item have catalog rows."""
    # A row is identified by its key and slate text: two rows may share a key.
    key = ["user_id", "session_id", "timestamp", "step", "impressions"]
    clicks = prepare.clicks(_train(spark, data_dir))
    known = read_table(spark, data_dir, "item_metadata").select("item_id")
    entries = clicks.select(*key, F.explode(C.split_list("impressions")).alias("_e")).select(
        *key, C.as_item_id("_e").alias("item_id")
    )
    bad = entries.join(known, "item_id", "left_anti").select(*key).distinct()
    kept = clicks.withColumn("item_id", C.as_item_id("reference")).join(known, "item_id", "left_semi")
    return kept.join(bad, key, "left_anti").select("session_id", "timestamp", "step", "reference", "impressions")


def slot_attributes(spark: SparkSession, data_dir: str, width: int = 25) -> DataFrame:
    """Highest star and property count of the catalog item in each of the slots, per click-out."""
    key = ["user_id", "session_id", "timestamp", "step"]
    log = prepare.clickouts(read_table(spark, data_dir, "train_sessions"))
    # One row per click-out; the set leaves out repeated rows.
    outs = log.groupBy(*key).agg(F.collect_set(C.long_list("impressions")).alias("lists")).withColumn("row_id", F.xxhash64(*key))
    props = C.property_set("properties")
    cat = read_table(spark, data_dir, "item_metadata").select("item_id", C.max_stars(props).alias("stars"), F.size(props).alias("n_props"))
    # Only positions and item ids are sent to meet the catalog, and only what it says is sent back.
    shown = outs.select("row_id", F.explode("lists").alias("items")).select("row_id", F.posexplode("items").alias("place", "item_id"))
    shown = shown.where((F.col("place") < width) & F.col("item_id").isNotNull()).withColumn("position", F.col("place") + 1)
    known = shown.join(cat, "item_id").repartition("row_id").groupBy("row_id", "position").agg(F.max("stars").alias("stars"), F.max("n_props").alias("n_props"))
    found = outs.select(*key, "row_id").join(candidates.by_position(known, ["stars", "n_props"], "facts"), "row_id", "left")
    fact = lambda i, name: F.try_element_at("facts", F.lit(i))[name].cast("int").alias(f"{name}_{i}")
    return found.select(*key[1:], *(fact(i, name) for i in range(1, width + 1) for name in ("stars", "n_props")))


_ITEM_ACTIONS_SQL = (
    "('clickout item', 'interaction item rating', 'interaction item info', "
    "'interaction item image', 'interaction item deals', 'search for item')"
)
_T = "(SELECT DISTINCT * FROM train_sessions)"
_B = "(SELECT DISTINCT * FROM train_sessions UNION ALL SELECT DISTINCT * FROM test_sessions)"
_PROPS = "list_distinct(list_filter(list_transform(string_split(properties, '|'), lambda x: trim(x)), lambda x: x <> ''))"
_ENTRIES = """
  SELECT session_id, timestamp, step, reference,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS position,
         unnest(string_split(prices, '|'))::INT AS price
"""

ITEM_POPULARITY_SQL = f"""
SELECT reference, count(*) AS n_clicks FROM {_T}
WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
"""

ITEM_VIEWS_SQL = f"""
SELECT try_cast(item AS BIGINT) AS item_id, count(*) AS views
FROM (SELECT unnest(string_split(impressions, '|')) AS item FROM {_B} WHERE action_type = 'clickout item')
WHERE try_cast(item AS BIGINT) IS NOT NULL GROUP BY 1
"""

ITEM_CTR_SQL = f"""
WITH v AS (SELECT try_cast(item AS BIGINT) AS item_id, count(*) AS views
           FROM (SELECT unnest(string_split(impressions, '|')) AS item FROM {_T} WHERE action_type = 'clickout item')
           GROUP BY 1),
c AS (SELECT try_cast(reference AS BIGINT) AS item_id, count(*) AS n FROM {_T}
      WHERE action_type = 'clickout item' AND regexp_full_match(reference, '[0-9]+') GROUP BY 1)
SELECT v.item_id, coalesce(c.n, 0) AS n_clicks, v.views,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.n / v.views END AS ctr
FROM v LEFT JOIN c USING (item_id) WHERE v.item_id IS NOT NULL AND v.views > 0
"""

ITEM_INTERACTION_COUNTS_SQL = f"""
WITH t AS (SELECT DISTINCT session_id, action_type, try_cast(reference AS BIGINT) AS item_id FROM {_B}
           WHERE action_type IN {_ITEM_ACTIONS_SQL} AND regexp_full_match(reference, '[0-9]+'))
SELECT item_id, count_if(action_type = 'interaction item image') AS image,
       count_if(action_type = 'interaction item deals') AS deals,
       count_if(action_type <> 'clickout item') AS interactions
FROM t WHERE item_id IS NOT NULL GROUP BY item_id
"""

_UNIVERSE_SQL = f"""
(SELECT try_cast(item AS BIGINT) AS item_id FROM (SELECT unnest(string_split(impressions, '|')) AS item FROM {_B}
   WHERE action_type = 'clickout item')
 UNION
 SELECT try_cast(reference AS BIGINT) FROM {_B} WHERE action_type IN {_ITEM_ACTIONS_SQL} AND regexp_full_match(reference, '[0-9]+'))
"""

ITEM_UNIVERSE_SQL = f"SELECT item_id FROM {_UNIVERSE_SQL} WHERE item_id IS NOT NULL"

KEEP_KNOWN_ITEMS_SQL = f"SELECT item_id, properties FROM item_metadata WHERE item_id IN (SELECT item_id FROM {_UNIVERSE_SQL})"

MISSING_ITEMS_SQL = f"""
WITH u AS (SELECT item_id FROM {_UNIVERSE_SQL} WHERE item_id IS NOT NULL
           AND item_id NOT IN (SELECT item_id FROM item_metadata)),
s AS (SELECT try_cast(item AS BIGINT) AS item_id, count(*) AS n
      FROM (SELECT unnest(string_split(impressions, '|')) AS item FROM {_B} WHERE action_type = 'clickout item') GROUP BY 1),
c AS (SELECT try_cast(reference AS BIGINT) AS item_id, count(*) AS n FROM {_B}
      WHERE action_type = 'clickout item' AND regexp_full_match(reference, '[0-9]+') GROUP BY 1)
SELECT u.item_id, coalesce(s.n, 0) AS shown, coalesce(c.n, 0) AS clicked
FROM u LEFT JOIN s USING (item_id) LEFT JOIN c USING (item_id)
"""

LOAD_CATALOG_SQL = """
SELECT item_id,
  coalesce(list_filter(list_transform(string_split(properties, '|'), lambda x: trim(x)), lambda x: x <> ''), []) AS properties,
  len(list_distinct(coalesce(list_filter(list_transform(string_split(properties, '|'), lambda x: trim(x)), lambda x: x <> ''), [])))::INT AS n_properties
FROM item_metadata
"""

PROPERTY_VOCABULARY_SQL = f"""
SELECT property, count(*) AS items FROM (SELECT item_id, unnest({_PROPS}) AS property FROM item_metadata) GROUP BY property
"""

ITEM_QUALITY_SQL = f"""
WITH p AS (SELECT item_id, properties IS NULL AS pnull, coalesce({_PROPS}, []) AS p FROM item_metadata),
g AS (SELECT item_id, pnull, p,
  greatest(0, CASE WHEN list_contains(p, '1 Star') THEN 1 ELSE 0 END, CASE WHEN list_contains(p, '2 Star') THEN 2 ELSE 0 END,
    CASE WHEN list_contains(p, '3 Star') THEN 3 ELSE 0 END, CASE WHEN list_contains(p, '4 Star') THEN 4 ELSE 0 END,
    CASE WHEN list_contains(p, '5 Star') THEN 5 ELSE 0 END) AS st,
  CASE WHEN list_contains(p, 'Excellent Rating') THEN 4 WHEN list_contains(p, 'Very Good Rating') THEN 3
       WHEN list_contains(p, 'Good Rating') THEN 2 WHEN list_contains(p, 'Satisfactory Rating') THEN 1 ELSE 0 END AS rg
  FROM p)
SELECT item_id,
  CASE WHEN pnull THEN NULL WHEN st > 0 THEN st WHEN rg > 0 THEN rg + 5 END::INT AS star,
  CASE WHEN pnull OR rg = 0 THEN NULL ELSE 6.5 + 0.5 * rg END::DOUBLE AS rating,
  list_contains(p, 'Beach')::INT AS beach, list_contains(p, 'Bed & Breakfast')::INT AS bnb
FROM g
"""

ORDINAL_GRADES_SQL = f"""
WITH p AS (SELECT item_id, coalesce({_PROPS}, []) AS p FROM item_metadata)
SELECT item_id,
  (list_contains(p, '1 Star')::INT + 2 * list_contains(p, '2 Star')::INT + 3 * list_contains(p, '3 Star')::INT
   + 4 * list_contains(p, '4 Star')::INT + 5 * list_contains(p, '5 Star')::INT) AS stars,
  CASE WHEN list_contains(p, 'Excellent Rating') THEN 4 WHEN list_contains(p, 'Very Good Rating') THEN 3
       WHEN list_contains(p, 'Good Rating') THEN 2 WHEN list_contains(p, 'Satisfactory Rating') THEN 1 ELSE 0 END AS grade
FROM p
"""

TIME_WEIGHTED_CLICKS_SQL = f"""
WITH c AS (SELECT * FROM {_T} WHERE action_type = 'clickout item' AND reference IS NOT NULL),
b AS (SELECT min(timestamp) AS t0, max(timestamp) - min(timestamp) AS span FROM c),
n AS (SELECT reference, count(*) AS n_clicks FROM c GROUP BY reference)
SELECT user_id, session_id, timestamp, step, c.reference,
  CASE WHEN span > 0 THEN 0.1 * greatest(2, floor(10 * (timestamp - t0) / span) + 1) END AS weight, n_clicks,
  CASE WHEN span > 0 THEN 0.1 * greatest(2, floor(10 * (timestamp - t0) / span) + 1) END * n_clicks AS weighted
FROM c, b, n WHERE c.reference = n.reference
"""

TOP_PROPERTIES_SQL = f"""
WITH s AS (SELECT try_cast(item AS BIGINT) AS item_id, count(*) AS shown
           FROM (SELECT unnest(string_split(impressions, '|')) AS item FROM {_T} WHERE action_type = 'clickout item') GROUP BY 1),
c AS (SELECT try_cast(reference AS BIGINT) AS item_id, count(*) AS clicked FROM {_T}
      WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY 1),
ic AS (SELECT item_id, coalesce(clicked, 0) AS clicked, coalesce(shown, 0) AS shown FROM s FULL JOIN c USING (item_id)
       WHERE item_id IS NOT NULL),
p AS (SELECT item_id, unnest({_PROPS}) AS property FROM item_metadata),
l AS (SELECT property, sum(clicked) AS clicked, sum(shown) AS shown FROM p JOIN ic USING (item_id) GROUP BY property),
r AS (SELECT *, CASE WHEN shown > 0 THEN clicked / shown END AS ratio FROM l WHERE clicked > 0)
SELECT property, clicked::BIGINT AS clicked, shown::BIGINT AS shown, ratio,
       row_number() OVER (ORDER BY ratio DESC NULLS LAST, property)::INT AS rank
FROM r QUALIFY rank <= 20
"""

EXPLODE_SLATES_SQL = f"""
WITH e AS (
  SELECT user_id, session_id, timestamp, step, reference,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS position,
         string_split(prices, '|') AS pl, len(string_split(impressions, '|')) AS list_len
  FROM {_T} WHERE action_type = 'clickout item' AND impressions IS NOT NULL)
SELECT user_id, session_id, timestamp, step, reference, try_cast(item AS BIGINT) AS item_id,
       try_cast(pl[position] AS INTEGER) AS price, position::INT AS position, list_len::INT AS list_len,
       coalesce((item = reference)::INT, 0) AS label
FROM e
"""

PAD_SLATES_SQL = f"""
WITH c AS (SELECT session_id, timestamp, step,
  coalesce(list_transform(string_split(impressions, '|'), lambda x: try_cast(x AS BIGINT)), []) AS it,
  coalesce(list_transform(string_split(prices, '|'), lambda x: try_cast(x AS INTEGER)), [])[1:coalesce(len(string_split(impressions, '|')), 0)] AS pr
  FROM {_T} WHERE action_type = 'clickout item')
SELECT session_id, timestamp, step,
  list_concat(it, list_transform(range(greatest(0, 25 - len(it))), lambda x: -1::BIGINT))[1:25] AS items,
  list_concat(pr, list_transform(range(greatest(0, 25 - len(pr))), lambda x: -1::INTEGER))[1:25] AS prices,
  least(len(it), 25)::INT AS n_real
FROM c
"""

CLICKED_POSITION_SQL = f"""
SELECT session_id, timestamp, step, reference, list_position(string_split(impressions, '|'), reference)::INT AS position
FROM {_T} WHERE action_type = 'clickout item' AND reference IS NOT NULL
  AND coalesce(list_position(string_split(impressions, '|'), reference), 0) > 0
"""

PRICE_RANK_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM {_T} WHERE action_type = 'clickout item' AND impressions IS NOT NULL),
e AS ({_ENTRIES}, rid FROM r)
SELECT a.session_id, a.timestamp, a.step, a.position::INT AS position,
  (SELECT count(*) FROM e b WHERE b.rid = a.rid AND b.price < a.price)::INT AS price_rank
FROM e a
"""

SLATE_PRICE_STATS_SQL = f"""
WITH r AS (SELECT *, row_number() OVER () AS rid FROM {_T} WHERE action_type = 'clickout item' AND impressions IS NOT NULL),
e AS ({_ENTRIES}, rid FROM r)
SELECT session_id, timestamp, step, position::INT AS position, price,
  avg(price) OVER (PARTITION BY rid) AS mean_price,
  abs(price - avg(price) OVER (PARTITION BY rid)) AS price_distance
FROM e
"""

ATTACH_ITEMS_SQL = f"""
WITH e AS ({_ENTRIES} FROM {_T} WHERE action_type = 'clickout item' AND impressions IS NOT NULL),
c AS (SELECT try_cast(reference AS BIGINT) AS item_id, count(*) AS n FROM {_T}
      WHERE action_type = 'clickout item' AND regexp_full_match(reference, '[0-9]+') GROUP BY 1),
p AS (SELECT item_id, len(coalesce({_PROPS}, [])) AS np FROM item_metadata)
SELECT e.session_id, e.timestamp, e.step, e.position::INT AS position, try_cast(e.item AS BIGINT) AS item_id,
  coalesce(c.n, 0) AS n_clicks, coalesce(p.np, 0)::INT AS n_props
FROM e LEFT JOIN c ON try_cast(e.item AS BIGINT) = c.item_id LEFT JOIN p ON try_cast(e.item AS BIGINT) = p.item_id
"""

SESSION_MAX_POPULARITY_SQL = f"""
WITH e AS (SELECT session_id, try_cast(unnest(string_split(impressions, '|')) AS BIGINT) AS item_id FROM {_T}
           WHERE action_type = 'clickout item'),
c AS (SELECT try_cast(reference AS BIGINT) AS item_id, count(*) AS n FROM {_T}
      WHERE action_type = 'clickout item' AND regexp_full_match(reference, '[0-9]+') GROUP BY 1),
s AS (SELECT DISTINCT session_id FROM {_T} WHERE action_type = 'clickout item')
SELECT s.session_id, coalesce(max(c.n), 0) AS max_clicks
FROM s LEFT JOIN e USING (session_id) LEFT JOIN c USING (item_id) GROUP BY s.session_id
"""

VALUE_DISTRIBUTION_SQL = f"""
WITH e AS (SELECT reference, unnest(string_split(impressions, '|')) AS item FROM {_T}
           WHERE action_type = 'clickout item' AND reference IS NOT NULL),
p AS (SELECT item_id, coalesce({_PROPS}, []) AS p FROM item_metadata),
g AS (SELECT item_id,
  greatest(0, CASE WHEN list_contains(p, '1 Star') THEN 1 ELSE 0 END, CASE WHEN list_contains(p, '2 Star') THEN 2 ELSE 0 END,
    CASE WHEN list_contains(p, '3 Star') THEN 3 ELSE 0 END, CASE WHEN list_contains(p, '4 Star') THEN 4 ELSE 0 END,
    CASE WHEN list_contains(p, '5 Star') THEN 5 ELSE 0 END) AS stars,
  CASE WHEN list_contains(p, 'Excellent Rating') THEN 4 WHEN list_contains(p, 'Very Good Rating') THEN 3
       WHEN list_contains(p, 'Good Rating') THEN 2 WHEN list_contains(p, 'Satisfactory Rating') THEN 1 ELSE 0 END AS grade FROM p)
SELECT (item = reference)::INT AS clicked, coalesce(stars, 0) AS stars, coalesce(grade, 0) AS grade, count(*) AS count
FROM e LEFT JOIN g ON try_cast(e.item AS BIGINT) = g.item_id GROUP BY ALL
"""

DROP_INCOMPLETE_SLATES_SQL = f"""
WITH c AS (SELECT * FROM {_T} WHERE action_type = 'clickout item' AND reference IS NOT NULL)
SELECT session_id, timestamp, step, reference, impressions FROM c
WHERE try_cast(reference AS BIGINT) IN (SELECT item_id FROM item_metadata)
  AND NOT EXISTS (SELECT 1 FROM (SELECT unnest(string_split(c.impressions, '|')) AS x) u
                  WHERE try_cast(u.x AS BIGINT) IS NULL OR try_cast(u.x AS BIGINT) NOT IN (SELECT item_id FROM item_metadata))
"""


def slot_attributes_sql(width: int = 25) -> str:
    cols = ",\n  ".join(
        f"max(CASE WHEN position = {i} THEN stars END)::INT AS stars_{i}, max(CASE WHEN position = {i} THEN np END)::INT AS n_props_{i}"
        for i in range(1, width + 1)
    )
    return f"""
WITH c AS (SELECT DISTINCT user_id, session_id, timestamp, step, impressions FROM {_T} WHERE action_type = 'clickout item'),
e AS (SELECT user_id, session_id, timestamp, step, try_cast(unnest(string_split(impressions, '|')) AS BIGINT) AS item_id,
             unnest(range(1, len(string_split(impressions, '|')) + 1)) AS position FROM c),
p AS (SELECT item_id, coalesce({_PROPS}, []) AS p FROM item_metadata),
g AS (SELECT item_id, len(p) AS np,
  greatest(0, CASE WHEN list_contains(p, '1 Star') THEN 1 ELSE 0 END, CASE WHEN list_contains(p, '2 Star') THEN 2 ELSE 0 END,
    CASE WHEN list_contains(p, '3 Star') THEN 3 ELSE 0 END, CASE WHEN list_contains(p, '4 Star') THEN 4 ELSE 0 END,
    CASE WHEN list_contains(p, '5 Star') THEN 5 ELSE 0 END) AS stars FROM p),
j AS (SELECT e.*, g.stars, g.np FROM e LEFT JOIN g USING (item_id)),
k AS (SELECT DISTINCT user_id, session_id, timestamp, step FROM c)
SELECT k.session_id, k.timestamp, k.step,
  {cols}
FROM k LEFT JOIN j USING (user_id, session_id, timestamp, step) GROUP BY k.user_id, k.session_id, k.timestamp, k.step
"""


SLOT_ATTRIBUTES_SQL = slot_attributes_sql()

