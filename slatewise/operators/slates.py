"""Slates: the ordered item lists shown at click-outs.

A slate lives in one row as two parallel '|'-separated texts. Operators here
either work on the row with array functions (no shuffle at all) or expand it to
one row per candidate with `posexplode`, a narrow generator inside whole-stage
code generation. Slates hold at most a few dozen entries, so per-row arrays are
always small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.functions import columns as C


def explode_slates(clickouts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per slate entry: item, price, 1-based position, slate length, label.

    `item_text` is the entry as written (rankers emit it unchanged); `item_id`
    is its numeric value. label is 1 where the entry's text equals reference.
    Null impressions give no rows.
    """
    keep = keep if keep is not None else ["user_id", "session_id", "timestamp", "step", "reference"]
    with_lists = clickouts.filter(F.col("impressions").isNotNull()).select(
        *keep,
        C.split_list("impressions").alias("_items"),
        C.int_list("prices").alias("_prices"),
    )
    exploded = with_lists.select(
        *keep,
        "_prices",
        F.size("_items").alias("list_len"),
        F.posexplode("_items").alias("_pos", "item_text"),
    )
    out = exploded.select(
        *keep,
        "item_text",
        C.as_item_id("item_text").alias("item_id"),
        F.get(F.col("_prices"), F.col("_pos")).alias("price"),
        (F.col("_pos") + 1).alias("position"),
        "list_len",
    )
    if "reference" in keep:
        out = out.withColumn("label", is_reference())
    return out


def pad_slates(clickouts: DataFrame, width: int = 25, fill: int = -1, keep: list[str] | None = None) -> DataFrame:
    """Right-pad item and price arrays to `width` entries (a longer slate is cut)."""
    keep = keep if keep is not None else ["session_id", "timestamp", "step"]
    items_t = F.coalesce(C.long_list("impressions"), F.array().cast("array<long>"))
    prices_t = F.coalesce(slate_prices(), F.array().cast("array<int>"))
    items_p = F.slice(
        F.concat(items_t, F.array_repeat(F.lit(fill).cast("long"), F.greatest(F.lit(0), F.lit(width) - F.size(items_t)))),
        1,
        width,
    )
    prices_p = F.slice(
        F.concat(prices_t, F.array_repeat(F.lit(fill).cast("int"), F.greatest(F.lit(0), F.lit(width) - F.size(prices_t)))),
        1,
        width,
    )
    return clickouts.select(
        *keep,
        items_p.alias("items"),
        prices_p.alias("prices"),
        F.least(F.size(items_t), F.lit(width)).alias("n_real"),
    )


def slate_prices(prices: str = "prices", impressions: str = "impressions"):
    """Price list cut to the slate's length, so stray extra prices never count."""
    return F.slice(C.int_list(prices), 1, F.greatest(F.size(C.split_list(impressions)), F.lit(0)))


def mean_price(prices: str = "prices", impressions: str = "impressions"):
    """Average of the real prices of a slate (padding never enters it)."""
    arr = slate_prices(prices, impressions)
    total = F.aggregate(arr, F.lit(0).cast("long"), lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("long"))
    n = F.size(F.filter(arr, lambda x: x.isNotNull()))
    return F.when(n > 0, total / n)


def widen_slates(clickouts: DataFrame, width: int = 25, keep: list[str] | None = None) -> DataFrame:
    """One row per click-out with item_i, price_i and diff_i = price_i - mean for each slot."""
    keep = keep if keep is not None else ["session_id", "timestamp", "step"]
    base = clickouts.select(
        *keep,
        C.long_list("impressions").alias("_items"),
        slate_prices().alias("_prices"),
        mean_price("prices").alias("mean_price"),
    )
    slots = []
    for i in range(width):
        n = i + 1
        slots += [
            F.get(F.col("_items"), i).alias(f"item_{n}"),
            F.get(F.col("_prices"), i).alias(f"price_{n}"),
            (F.get(F.col("_prices"), i) - F.col("mean_price")).alias(f"diff_{n}"),
        ]
    return base.select(*keep, "mean_price", *slots)


def clicked_position(clicks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """1-based first slot of the clicked item; click-outs without it are dropped."""
    keep = keep if keep is not None else ["session_id", "timestamp", "step", "reference"]
    pos = F.array_position(C.split_list("impressions"), F.col("reference")).cast("int")
    return clicks.select(*keep, pos.alias("position")).filter(F.col("position") > 0)


def slate_price_stats(candidates: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Mean price of each slate and each entry's absolute distance from it.

    Candidates of one slate come from one exploded row, so the window by slate
    key only needs the rows partitioned by that key (AQE keeps the partitions
    few when slates are small).
    """
    from pyspark.sql import Window

    key = key or schemas.CLICKOUT_KEY
    w = Window.partitionBy(*key)
    return candidates.withColumn("mean_price", F.avg("price").over(w)).withColumn(
        "price_distance", F.abs(F.col("price") - F.col("mean_price"))
    )


def price_stats(price: Column) -> dict[str, Column]:
    """Distance from the slate's ``mean_price``, and the number of strictly cheaper ones among its ``_prices``."""
    return {
        "price_distance": F.abs(price - F.col("mean_price")),
        "price_rank": F.coalesce(F.size(F.filter("_prices", lambda p: p < price)), F.lit(0)).cast("int"),
    }


def is_reference() -> Column:
    """1 for the entry whose text is the click-out's reference, else 0."""
    return F.coalesce((F.col("item_text") == F.col("reference")).cast("int"), F.lit(0))


def explode_with_slate_stats(clickouts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Candidates with mean_price, price_distance and price_rank, all shuffle-free.

    price_rank counts strictly cheaper entries of the same slate; it is
    computed from the row's price array before exploding, so no window (and
    no shuffle) by click-out key is needed.
    """
    keep = keep if keep is not None else ["user_id", "session_id", "timestamp", "step", "reference"]
    base = clickouts.filter(F.col("impressions").isNotNull()).select(
        *keep,
        C.split_list("impressions").alias("_items"),
        slate_prices().alias("_prices"),
        mean_price().alias("mean_price"),
    )
    exploded = base.select(
        *keep,
        "_prices",
        "mean_price",
        F.size("_items").alias("list_len"),
        F.posexplode("_items").alias("_pos", "item_text"),
    )
    price = F.get(F.col("_prices"), F.col("_pos"))
    out = exploded.select(
        *keep,
        "item_text",
        C.as_item_id("item_text").alias("item_id"),
        price.alias("price"),
        (F.col("_pos") + 1).alias("position"),
        "list_len",
        "mean_price",
        *(value.alias(name) for name, value in price_stats(price).items()),
    )
    if "reference" in keep:
        out = out.withColumn("label", is_reference())
    return out


def ordered_concat(df: DataFrame, keys: list[str], value: str, order: list, sep: str = " ") -> DataFrame:
    """Join each group's `value`s in the given order into one string.

    Order does not survive a shuffle, so instead of sorting globally the
    values are collected with their sort keys and sorted inside each group's
    array. Groups here are slates, bounded by the slate length.
    """
    entry = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], F.col(value).cast("string").alias("_v"))
    return df.groupBy(*keys).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["_v"]), sep).alias(value)
    )


def parse_list(df: DataFrame, col: str, sep: str = "|", kind: str = "string", out: str | None = None) -> DataFrame:
    """Delimited text to an array of strings, longs or ints; null or empty text gives an empty array."""
    parts = C.split_list(F.when(F.col(col) != "", F.col(col)), sep)
    if kind == "long":
        parts = F.transform(parts, lambda x: C.as_item_id(x))
    elif kind == "int":
        parts = F.transform(parts, lambda x: x.try_cast("int"))
    empty = F.array().cast(f"array<{'bigint' if kind == 'long' else kind}>")
    return df.withColumn(out or col, F.coalesce(parts, empty))


def explode_list(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """One row per array element; empty and null arrays give no rows."""
    return df.withColumn(out or col, F.explode(col))


def multi_hot(catalog: DataFrame, vocabulary: list[str]) -> DataFrame:
    """One 0/1 column per property name, all computed in one projection of the catalog row."""
    props = C.property_set("properties")
    return catalog.select("item_id", *[F.array_contains(props, name).cast("int").alias(name) for name in vocabulary])
