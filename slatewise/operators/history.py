"""Session-history features that only look at the past.

Every feature of a click-out is computed from its prefix: the same session's
events strictly before it in (timestamp, step) order. Nothing later and never
the click-out's own label can leak in.

Instead of re-scanning the prefix for each click-out (quadratic in a long
session), the features are running window aggregates:

* per event, windows partitioned by session and ordered by time;
* per candidate, candidates are unioned with the events that touch the same
  (session, item) and one running window yields counts, dwell and recency for
  all candidates at once. A candidate row sorts before events of the same
  (timestamp, step), so "strictly before" holds.

Windows partitioned by session are fed by a log already hash-partitioned by
session (see `prepare.distinct_by_session`), so stacked windows share one
exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.operators import ordering, slates
from slatewise.operators.prepare import SESSION_ORDER

UNBOUNDED = Window.unboundedPreceding
PEERS = ["session_id", "timestamp", "step"]


def session_window():
    return Window.partitionBy("session_id").orderBy(*SESSION_ORDER)


def prefix_window():
    """All earlier events of the session, excluding the current one."""
    return session_window().rowsBetween(UNBOUNDED, -1)


def peer_first(df: DataFrame, cols: list[str]) -> DataFrame:
    """Replace each column by its value at the first event sharing this (timestamp, step).

    Prefix features are evaluated at the first row of the event's (timestamp,
    step) group, so rows tied with a click-out on both never enter its prefix.
    The data is already partitioned by session and sorted in its order, so this
    window adds neither a shuffle nor a sort.
    """
    w = Window.partitionBy(*PEERS).orderBy(*[c for c in SESSION_ORDER if c not in PEERS])
    return df.withColumns({c: F.first(c).over(w) for c in cols})


def with_numeric_ref(log: DataFrame) -> DataFrame:
    return log.withColumn("ref_id", C.as_item_id("reference"))


def session_ranks(log: DataFrame) -> DataFrame:
    """Ranks by step, time and step descending; peers share the highest rank."""

    def by(c):
        return Window.partitionBy("session_id").orderBy(c).rangeBetween(UNBOUNDED, Window.currentRow)

    return log.select(
        "session_id",
        "timestamp",
        "step",
        "action_type",
        F.count("*").over(by(F.col("step"))).alias("rank_step"),
        F.count("*").over(by(F.col("timestamp"))).alias("rank_time"),
        F.count("*").over(by(F.col("step").desc())).alias("rank_step_desc"),
    )


def previous_items(log: DataFrame, n: int = 3) -> DataFrame:
    """Numeric reference of the 1st..nth earlier event of the same session."""
    w = session_window()
    ref = C.as_item_id("reference")
    return log.select(
        "session_id", "timestamp", "step", *[F.lag(ref, k).over(w).alias(f"prev_{k}") for k in range(1, n + 1)]
    )


def with_time_gaps(log: DataFrame) -> DataFrame:
    """The log with each event's gap to the one before it, the gap's two lags, and its first and second differences."""
    w = session_window()
    g = log.withColumn("gap", F.col("timestamp") - F.lag("timestamp").over(w))
    g = g.withColumn("gap_lag1", F.lag("gap", 1).over(w)).withColumn("gap_lag2", F.lag("gap", 2).over(w))
    g = g.withColumn("gap_diff", F.col("gap") - F.col("gap_lag1"))
    return g.withColumn("gap_diff2", F.col("gap_diff") - F.lag("gap_diff").over(w))


def time_gaps(log: DataFrame) -> DataFrame:
    """Gap to the previous event, its two lags, and its first and second differences."""
    return with_time_gaps(log).select("session_id", "timestamp", "step", "gap", "gap_lag1", "gap_lag2", "gap_diff", "gap_diff2")


def first_flags(log: DataFrame) -> DataFrame:
    """Flags marking the first event of each (session, item) and of each (session, item, action)."""
    w_item = Window.partitionBy("session_id", "ref_id").orderBy(*SESSION_ORDER)
    w_act = Window.partitionBy("session_id", "ref_id", "action_type").orderBy(*SESSION_ORDER)
    # Windows with the same order follow each other, so the log is sorted once for both.
    return (
        log.withColumn("_first_act", F.when(F.col("ref_id").isNotNull() & (F.row_number().over(w_act) == 1), 1).otherwise(0))
        .withColumn("_first_item", F.when(F.col("ref_id").isNotNull() & (F.row_number().over(w_item) == 1), 1).otherwise(0))
        .withColumn(
            "_item_actions",
            F.when(F.col("ref_id").isNotNull(), F.sum("_first_act").over(w_item.rowsBetween(UNBOUNDED, 0))),
        )
    )


def with_session_context(log: DataFrame) -> DataFrame:
    """The log with, per event: previous action, distinct earlier items, distinct actions on the last item, mean gap."""
    w = session_window()
    ev = first_flags(with_numeric_ref(log))
    ev = ev.select(
        "*",
        F.lag("action_type").over(w).alias("last_action"),
        F.coalesce(F.sum("_first_item").over(w.rowsBetween(UNBOUNDED, -1)), F.lit(0)).cast("long").alias("num_items"),
        F.lag("_item_actions").over(w).cast("long").alias("last_item_actions"),
        F.first("timestamp").over(w.rowsBetween(UNBOUNDED, 0)).alias("_t0"),
        (F.row_number().over(w) - 1).alias("_k"),
    )
    ev = peer_first(ev, ["last_action", "num_items", "last_item_actions", "_k"])
    mean_gap = F.when(F.col("_k") > 0, (F.col("timestamp") - F.col("_t0")) / F.col("_k"))
    return ev.select(*log.columns, "last_action", "num_items", "last_item_actions", mean_gap.alias("mean_gap"))


def session_context(log: DataFrame) -> DataFrame:
    """Per click-out: previous action, distinct earlier items, distinct actions on the last item, mean gap."""
    return with_session_context(log).filter(C.is_clickout()).select(
        "session_id", "timestamp", "step", "last_action", "num_items", "last_item_actions", "mean_gap"
    )


KIND_CANDIDATE = 0
KIND_EVENT = 1


def prefix_item_stats(log: DataFrame, candidates: DataFrame) -> DataFrame:
    """Counts, dwell and recency of earlier same-item events for every candidate.

    `candidates` holds session_id, timestamp, step, position and item_id of each
    slate entry. Output adds: image, deals, rating, clickout, all_non_clickout,
    is_interacted, dwell_max, dwell_sum, dwell_mean, recency.
    """
    w = session_window()
    ev = with_numeric_ref(log).select(
        "session_id",
        "timestamp",
        "step",
        "action_type",
        "ref_id",
        F.lead("timestamp").over(w).alias("_next_ts"),
        F.lead("step").over(w).alias("_next_step"),
    )
    ev = ev.filter(F.col("ref_id").isNotNull())
    act = F.col("action_type")
    counts = ev.select(
        "session_id",
        F.col("ref_id").alias("item_id"),
        F.col("timestamp").alias("_ts"),
        F.col("step").alias("_step"),
        F.lit(KIND_EVENT).alias("_kind"),
        (act == "interaction item image").cast("int").alias("_img"),
        (act == "interaction item deals").cast("int").alias("_deals"),
        (act == "interaction item rating").cast("int").alias("_rating"),
        (act == C.CLICKOUT).cast("int").alias("_clk"),
        (act.isin(C.ITEM_ACTIONS) & (act != C.CLICKOUT)).cast("int").alias("_nonclk"),
        F.col("timestamp").alias("_ev_ts"),
        F.lit(None).cast("long").alias("_dwell"),
    )
    # An event's dwell becomes part of a prefix only once its next event is in that prefix too.
    dwell = ev.filter(F.col("_next_ts").isNotNull()).select(
        "session_id",
        F.col("ref_id").alias("item_id"),
        F.col("_next_ts").alias("_ts"),
        F.col("_next_step").alias("_step"),
        F.lit(KIND_EVENT).alias("_kind"),
        *[F.lit(0).alias(c) for c in ("_img", "_deals", "_rating", "_clk", "_nonclk")],
        F.lit(None).cast("long").alias("_ev_ts"),
        (F.col("_next_ts") - F.col("timestamp")).alias("_dwell"),
    )
    cand_cols = [c for c in candidates.columns if c not in ("session_id", "item_id")]
    cands = candidates.select(
        "session_id",
        "item_id",
        F.col("timestamp").alias("_ts"),
        F.col("step").alias("_step"),
        F.lit(KIND_CANDIDATE).alias("_kind"),
        *[F.lit(0).alias(c) for c in ("_img", "_deals", "_rating", "_clk", "_nonclk")],
        F.lit(None).cast("long").alias("_ev_ts"),
        F.lit(None).cast("long").alias("_dwell"),
        F.struct(*cand_cols).alias("_cand"),
    )
    blank = F.lit(None).cast(cands.schema["_cand"].dataType).alias("_cand")
    u = counts.select("*", blank).unionByName(dwell.select("*", blank)).unionByName(cands)
    wi = Window.partitionBy("session_id", "item_id").orderBy("_ts", "_step", "_kind").rowsBetween(UNBOUNDED, 0)
    r = u.select(
        "session_id",
        "item_id",
        "_kind",
        "_cand",
        F.sum("_img").over(wi).alias("image"),
        F.sum("_deals").over(wi).alias("deals"),
        F.sum("_rating").over(wi).alias("rating"),
        F.sum("_clk").over(wi).alias("clickout"),
        F.sum("_nonclk").over(wi).alias("all_non_clickout"),
        F.max("_dwell").over(wi).alias("dwell_max"),
        F.sum("_dwell").over(wi).alias("dwell_sum"),
        F.avg("_dwell").over(wi).alias("dwell_mean"),
        F.max("_ev_ts").over(wi).alias("_last_ts"),
    ).filter(F.col("_kind") == KIND_CANDIDATE)
    out = r.select(
        "session_id",
        "item_id",
        "_cand.*",
        *[F.col(c).cast("long").alias(c) for c in ("image", "deals", "rating", "clickout", "all_non_clickout")],
        (F.col("all_non_clickout") > 0).cast("int").alias("is_interacted"),
        "dwell_max",
        "dwell_sum",
        "dwell_mean",
        "_last_ts",
    )
    return out.withColumn("recency", F.col("timestamp") - F.col("_last_ts")).drop("_last_ts")


def with_last_items(log: DataFrame) -> DataFrame:
    """The log with the numeric references item_a, item_b, item_c of the last three earlier events that have one."""
    w1 = prefix_window()
    ev = with_numeric_ref(log)
    ev = ev.withColumn("_p1", F.last("ref_id", ignorenulls=True).over(w1))
    ev = ev.withColumn(
        "_pp", F.last(F.when(F.col("ref_id").isNotNull(), F.struct(F.col("_p1").alias("v"))), ignorenulls=True).over(w1)
    )
    trip = F.when(
        F.col("ref_id").isNotNull(),
        F.struct(F.col("ref_id").alias("a"), F.col("_p1").alias("b"), F.col("_pp")["v"].alias("c")),
    )
    ev = ev.withColumn("_abc", F.last(trip, ignorenulls=True).over(w1))
    ev = peer_first(ev, ["_abc"])
    return ev.select(*log.columns, *(F.col("_abc")[x].alias(f"item_{x}") for x in "abc"))


def last_three_items(log: DataFrame) -> DataFrame:
    """Per click-out, the numeric references a, b, c of its last three earlier events that have one."""
    return with_last_items(log).filter(C.is_clickout()).select(
        "user_id", "session_id", "timestamp", "step", "reference", "impressions", "prices", "item_a", "item_b", "item_c"
    )


def slate_index(item: str, impressions: str = "impressions"):
    """0-based place of an item in the row's slate, null if it is not there."""
    place = F.array_position(C.long_list(impressions), F.col(item))
    return F.when(place > 0, place - 1).cast("int")


def position_trajectory(log: DataFrame) -> DataFrame:
    """Where the last three touched items sit in the current slate, and the implied next position."""
    c = last_three_items(log)
    c = c.select("*", *(slate_index(f"item_{x}").alias(f"i{x}") for x in "abc"))
    cands = slates.explode_slates(
        c, keep=["session_id", "timestamp", "step", "item_a", "item_b", "ia", "ib", "ic"]
    )
    return cands.select(
        "session_id",
        "timestamp",
        "step",
        "position",
        F.col("ia").alias("last_index"),
        (F.col("ia") - F.col("ib")).alias("idx_diff"),
        (2 * F.col("ia") - F.col("ib")).alias("predicted"),
        (F.col("ia") - 2 * F.col("ib") + F.col("ic")).alias("velocity"),
        F.coalesce((F.col("item_id") == F.col("item_a")).cast("int"), F.lit(0)).alias("equal_last"),
        F.coalesce((F.col("item_id") == F.col("item_b")).cast("int"), F.lit(0)).alias("equal_second_last"),
    )


PREVIOUS_CLICKOUT = ["last_click_item", "last_click_index", "last_price", "equal_last_impressions", "clickout_time_diff"]


def with_previous_clickout(outs: DataFrame) -> DataFrame:
    """Click-outs with facts of the session's earlier ones, see ``previous_clickout``; ties on (timestamp, step) are not earlier."""
    w = session_window()
    place = F.array_position(C.split_list("impressions"), F.col("reference"))
    o = outs.select(
        "*",
        F.when(place > 0, place - 1).cast("int").alias("_cidx"),
        F.when(place > 0, F.get(slates.slate_prices(), (place - 1).cast("int"))).alias("_cprice"),
    )
    o = o.select(
        "*",
        C.as_item_id(F.lag("reference").over(w)).alias("last_click_item"),
        F.last("_cidx", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1)).alias("last_click_index"),
        F.last("_cprice", ignorenulls=True).over(w.rowsBetween(UNBOUNDED, -1)).alias("last_price"),
        F.coalesce((F.col("impressions") == F.lag("impressions").over(w)).cast("int"), F.lit(0)).alias("equal_last_impressions"),
        (F.col("timestamp") - F.lag("timestamp").over(w)).alias("clickout_time_diff"),
    )
    return peer_first(o, PREVIOUS_CLICKOUT).drop("_cidx", "_cprice")


def previous_clickout(log: DataFrame) -> DataFrame:
    """Per candidate: facts of the session's earlier click-outs.

    last_click_item: item clicked at the previous click-out (null if that one
    was a target, which resets it); last_click_index and last_price: slot
    (0-based) and price of the most recent known click, which a target does not
    reset; equal_last_impressions: same slate as the previous click-out;
    clickout_time_diff: seconds since it; price_diff and price_ratio compare
    the candidate's price with last_price.
    """
    o = with_previous_clickout(log.filter(C.is_clickout()))
    cands = slates.explode_slates(
        o,
        keep=["user_id", "session_id", "timestamp", "step", "last_click_item", "last_click_index", "last_price",
              "equal_last_impressions", "clickout_time_diff"],
    )
    return cands.select(
        "user_id", "session_id", "timestamp", "step", "position", "item_id", "price",
        "last_click_item", "last_click_index", "last_price", "equal_last_impressions", "clickout_time_diff",
        (F.col("price") - F.col("last_price")).alias("price_diff"),
        F.try_divide(F.col("price").cast("double"), F.col("last_price")).alias("price_ratio"),
    )


def user_click_history(log: DataFrame) -> DataFrame:
    """Per candidate: whether the user clicked that item at an earlier click-out, and how many ago.

    A user's click-outs go by (timestamp, session_id, step). A busy user can
    hold a large share of all click-outs, so nothing is gathered by user: rows
    get a global position in (user, time, session, step, content) order from
    the range-partitioned index, where the click-outs of one user follow each
    other, and the difference of two positions says how many lie between.
    """
    order = ["user_id", "timestamp", "session_id", "step", "reference", "impressions", "prices", "city", "platform", "device", "current_filters"]
    numbered = ordering.with_global_index(log.filter(C.is_clickout()), [F.col(c).asc_nulls_first() for c in order], index_col="n")
    clicks = numbered.select(
        "user_id", C.as_item_id("reference").alias("item_id"), F.col("n").alias("_n"), F.lit(KIND_EVENT).alias("_kind"),
        F.col("n").alias("_click_n"), F.lit(None).cast("struct<session_id:string,timestamp:bigint,step:int,position:int>").alias("_cand"),
    ).filter(F.col("item_id").isNotNull())
    cands = slates.explode_slates(numbered, keep=["user_id", "session_id", "timestamp", "step", "n"]).select(
        "user_id", "item_id", F.col("n").alias("_n"), F.lit(KIND_CANDIDATE).alias("_kind"),
        F.lit(None).cast("long").alias("_click_n"),
        F.struct("session_id", "timestamp", "step", "position").alias("_cand"),
    )
    wi = Window.partitionBy("user_id", "item_id").orderBy("_n", "_kind").rowsBetween(UNBOUNDED, 0)
    r = clicks.unionByName(cands).select("*", F.max("_click_n").over(wi).alias("_last")).filter(F.col("_kind") == KIND_CANDIDATE)
    return r.select(
        "user_id",
        "_cand.*",
        F.col("_last").isNotNull().cast("int").alias("is_clicked"),
        (F.col("_n") - F.col("_last")).alias("click_diff"),
    )


def longest_runs(log: DataFrame) -> DataFrame:
    """Longest block of consecutive same-action events per action type."""
    # Rows are numbered once; the per-action numbering follows that number, so rows tied on
    # the session order are ordered the same way in both and a run is never split.
    numbered = log.select("session_id", "action_type", F.row_number().over(session_window()).alias("_rn"))
    wa = Window.partitionBy("session_id", "action_type").orderBy("_rn")
    g = numbered.select("session_id", "action_type", (F.col("_rn") - F.row_number().over(wa)).alias("_grp"))
    runs = g.groupBy("session_id", "action_type", "_grp").agg(F.count("*").alias("_len"))
    return runs.groupBy("action_type").agg(F.max("_len").alias("longest"))


def padded_history(log: DataFrame, length: int = 30) -> DataFrame:
    """Items and actions of the last `length` earlier events of each click-out, left-padded."""
    w = session_window().rowsBetween(-length, -1)
    ev = log.select(
        "*",
        F.collect_list(F.struct(C.as_item_id("reference").alias("i"), F.col("action_type").alias("a"))).over(w).alias("_h"),
    )
    ev = peer_first(ev, ["_h"]).filter(C.is_clickout())
    pad = F.greatest(F.lit(0), F.lit(length) - F.size("_h"))
    items = F.concat(F.array_repeat(F.lit(None).cast("long"), pad), F.transform("_h", lambda x: x["i"]))
    actions = F.concat(F.array_repeat(F.lit(""), pad), F.transform("_h", lambda x: x["a"]))
    return ev.select("session_id", "timestamp", "step", items.alias("items"), actions.alias("actions"))


def session_sequences(log: DataFrame) -> DataFrame:
    """Per session, item, action and gap sequences in event order."""
    w = session_window()
    ev = log.select(
        "session_id",
        F.struct(
            F.row_number().over(w).alias("_rn"),
            C.as_item_id("reference").alias("i"),
            F.col("action_type").alias("a"),
            F.coalesce(F.col("timestamp") - F.lag("timestamp").over(w), F.lit(0)).alias("g"),
        ).alias("_e"),
    )
    seq = ev.groupBy("session_id").agg(F.array_sort(F.collect_list("_e")).alias("_s"))
    return seq.select(
        "session_id",
        F.transform("_s", lambda e: e["i"]).alias("items"),
        F.transform("_s", lambda e: e["a"]).alias("actions"),
        F.transform("_s", lambda e: e["g"]).alias("gaps"),
    )
