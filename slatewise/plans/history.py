"""Session-history jobs over the training log: per event, per click-out and per candidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewise.operators import history, prepare, slates
from slatewise.sources.tables import read_table


def _log(spark: SparkSession, data_dir: str, table: str = "train_sessions") -> DataFrame:
    return prepare.distinct_by_session(read_table(spark, data_dir, table))


def _candidates(log: DataFrame) -> DataFrame:
    return slates.explode_slates(prepare.clickouts(log), keep=["session_id", "timestamp", "step"]).select(
        "session_id", "timestamp", "step", "position", "item_id"
    )


def session_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of every event in its session by step, time and step descending."""
    return history.session_ranks(_log(spark, data_dir))


def previous_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric references of the three previous events of the same session."""
    return history.previous_items(_log(spark, data_dir))


def time_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps between consecutive events, their lags and differences."""
    return history.time_gaps(_log(spark, data_dir))


def session_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per click-out: previous action, distinct earlier items, actions on the last item, mean gap."""
    return history.session_context(_log(spark, data_dir))


def prior_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: earlier actions of the session on the same item, by kind."""
    log = _log(spark, data_dir)
    s = history.prefix_item_stats(log, _candidates(log))
    return s.select(
        "session_id", "timestamp", "step", "position", "item_id",
        "image", "deals", "rating", "clickout", "all_non_clickout", "is_interacted",
    )


def item_dwell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: max, sum and mean seconds spent after earlier events on the item."""
    log = _log(spark, data_dir)
    s = history.prefix_item_stats(log, _candidates(log))
    return s.select("session_id", "timestamp", "step", "position", "dwell_max", "dwell_sum", "dwell_mean")


def item_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: seconds since the session last touched the item."""
    log = _log(spark, data_dir)
    s = history.prefix_item_stats(log, _candidates(log))
    return s.select("session_id", "timestamp", "step", "position", "recency")


def position_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: slate positions of the last three touched items and the implied next one."""
    return history.position_trajectory(_log(spark, data_dir))


def previous_clickout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate of both logs: the session's previous click-out, last known click and price change."""
    both = prepare.distinct_by_session(
        read_table(spark, data_dir, "train_sessions").unionByName(read_table(spark, data_dir, "test_sessions"))
    )
    return history.previous_clickout(both)


def user_click_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per candidate: did the user click this item at an earlier click-out, and how many ago."""
    return history.user_click_history(prepare.distinct_rows(read_table(spark, data_dir, "train_sessions")))


def longest_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of consecutive same-action events, per action type."""
    return history.longest_runs(_log(spark, data_dir))


def padded_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last 30 earlier items and actions of each click-out, left-padded."""
    return history.padded_history(_log(spark, data_dir), 30)


def session_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session of both logs, its item, action and gap sequences."""
    both = prepare.distinct_by_session(
        read_table(spark, data_dir, "train_sessions").unionByName(read_table(spark, data_dir, "test_sessions"))
    )
    return history.session_sequences(both)


_T = "(SELECT DISTINCT * FROM train_sessions)"
_ORD = "ORDER BY timestamp, step, action_type, reference NULLS FIRST"
_ID = "CASE WHEN regexp_full_match(reference, '[0-9]+') THEN try_cast(reference AS BIGINT) END"
# Events numbered in session order; grn is the number of the first event with the same (timestamp, step),
# so the strict prefix of an event is every event numbered below its grn.
_NUMBERED = f"""(SELECT *, min(rn) OVER (PARTITION BY session_id, timestamp, step) AS grn FROM
  (SELECT *, {_ID} AS rid, row_number() OVER (PARTITION BY session_id {_ORD}) AS rn FROM {_T}))"""

SESSION_RANKS_SQL = f"""
SELECT session_id, timestamp, step, action_type,
  count(*) OVER (PARTITION BY session_id ORDER BY step RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank_step,
  count(*) OVER (PARTITION BY session_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank_time,
  count(*) OVER (PARTITION BY session_id ORDER BY step DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rank_step_desc
FROM {_T}
"""

PREVIOUS_ITEMS_SQL = f"""
SELECT session_id, timestamp, step,
  lag({_ID}, 1) OVER (PARTITION BY session_id {_ORD}) AS prev_1,
  lag({_ID}, 2) OVER (PARTITION BY session_id {_ORD}) AS prev_2,
  lag({_ID}, 3) OVER (PARTITION BY session_id {_ORD}) AS prev_3
FROM {_T}
"""

TIME_GAPS_SQL = f"""
WITH g AS (SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY session_id {_ORD}) AS gap FROM {_T}),
l AS (SELECT *, lag(gap, 1) OVER (PARTITION BY session_id {_ORD}) AS gap_lag1,
               lag(gap, 2) OVER (PARTITION BY session_id {_ORD}) AS gap_lag2 FROM g),
d AS (SELECT *, gap - gap_lag1 AS gap_diff FROM l)
SELECT session_id, timestamp, step, gap, gap_lag1, gap_lag2, gap_diff,
  gap_diff - lag(gap_diff) OVER (PARTITION BY session_id {_ORD}) AS gap_diff2
FROM d
"""

# Brute force: each click-out scans its whole prefix.
_PREFIX = f"""
WITH t AS {_NUMBERED},
c AS (SELECT * FROM t WHERE action_type = 'clickout item'),
e AS (SELECT c.session_id, c.timestamp, c.step, c.reference,
             unnest(string_split(c.impressions, '|')) AS item,
             unnest(range(1, len(string_split(c.impressions, '|')) + 1)) AS position, c.rn, c.grn
      FROM c WHERE c.impressions IS NOT NULL),
p AS (SELECT e.session_id, e.timestamp, e.step, e.position, try_cast(e.item AS BIGINT) AS item_id, e.rn AS crn,
             t.action_type AS pa, t.timestamp AS pts, t.rn AS prn
      FROM e LEFT JOIN t ON t.session_id = e.session_id AND t.rn < e.grn AND t.rid = try_cast(e.item AS BIGINT))
"""

PRIOR_INTERACTIONS_SQL = _PREFIX + """
SELECT session_id, timestamp, step, position::INT AS position, item_id,
  count(*) FILTER (WHERE pa = 'interaction item image') AS image,
  count(*) FILTER (WHERE pa = 'interaction item deals') AS deals,
  count(*) FILTER (WHERE pa = 'interaction item rating') AS rating,
  count(*) FILTER (WHERE pa = 'clickout item') AS clickout,
  count(*) FILTER (WHERE pa IN ('interaction item rating', 'interaction item info', 'interaction item image',
                  'interaction item deals', 'search for item')) AS all_non_clickout,
  (count(*) FILTER (WHERE pa IN ('interaction item rating', 'interaction item info', 'interaction item image',
                   'interaction item deals', 'search for item')) > 0)::INT AS is_interacted
FROM p GROUP BY session_id, timestamp, step, position, item_id, crn
"""

ITEM_RECENCY_SQL = _PREFIX + """
SELECT session_id, timestamp, step, position::INT AS position, timestamp - max(pts) AS recency
FROM p GROUP BY session_id, timestamp, step, position, crn
"""

ITEM_DWELL_SQL = f"""
WITH t AS {_NUMBERED},
n AS (SELECT *, lead(timestamp) OVER (PARTITION BY session_id ORDER BY rn) AS nts FROM t),
c AS (SELECT * FROM t WHERE action_type = 'clickout item' AND impressions IS NOT NULL),
e AS (SELECT c.session_id, c.timestamp, c.step, unnest(string_split(c.impressions, '|')) AS item,
             unnest(range(1, len(string_split(c.impressions, '|')) + 1)) AS position, c.rn, c.grn FROM c),
p AS (SELECT e.*, n.nts - n.timestamp AS d FROM e LEFT JOIN n
      ON n.session_id = e.session_id AND n.rn < e.grn - 1 AND n.rid = try_cast(e.item AS BIGINT))
SELECT session_id, timestamp, step, position::INT AS position, max(d) AS dwell_max, sum(d)::BIGINT AS dwell_sum, avg(d) AS dwell_mean
FROM p GROUP BY session_id, timestamp, step, position, rn
"""

SESSION_CONTEXT_SQL = f"""
WITH t AS {_NUMBERED},
c AS (SELECT * FROM t WHERE action_type = 'clickout item'),
last AS (SELECT c.session_id, c.rn, t.action_type AS la, t.rid AS lrid FROM c LEFT JOIN t ON t.session_id = c.session_id AND t.rn = c.grn - 1)
SELECT c.session_id, c.timestamp, c.step, last.la AS last_action,
  (SELECT count(DISTINCT p.rid) FROM t p WHERE p.session_id = c.session_id AND p.rn < c.grn) AS num_items,
  CASE WHEN last.lrid IS NULL THEN NULL ELSE
    (SELECT count(DISTINCT p.action_type) FROM t p WHERE p.session_id = c.session_id AND p.rn < c.grn AND p.rid = last.lrid) END AS last_item_actions,
  CASE WHEN c.grn > 1 THEN (c.timestamp - (SELECT p.timestamp FROM t p WHERE p.session_id = c.session_id AND p.rn = 1)) / (c.grn - 1) END AS mean_gap
FROM c JOIN last ON c.session_id = last.session_id AND c.rn = last.rn
"""

POSITION_TRAJECTORY_SQL = f"""
WITH t AS {_NUMBERED},
c AS (SELECT * FROM t WHERE action_type = 'clickout item' AND impressions IS NOT NULL),
nums AS (SELECT c.session_id, c.rn AS crn, t.rid, row_number() OVER (PARTITION BY c.session_id, c.rn ORDER BY t.rn DESC) AS k
         FROM c JOIN t ON t.session_id = c.session_id AND t.rn < c.grn AND t.rid IS NOT NULL),
abc AS (SELECT session_id, crn, max(rid) FILTER (WHERE k = 1) AS a, max(rid) FILTER (WHERE k = 2) AS b,
               max(rid) FILTER (WHERE k = 3) AS cc FROM nums GROUP BY ALL),
x AS (SELECT c.session_id, c.timestamp, c.step, abc.a, abc.b, abc.cc,
        list_transform(string_split(c.impressions, '|'), lambda s: try_cast(s AS BIGINT)) AS il
      FROM c LEFT JOIN abc ON abc.session_id = c.session_id AND abc.crn = c.rn),
w AS (SELECT *, nullif(list_position(il, a), 0) - 1 AS ia, nullif(list_position(il, b), 0) - 1 AS ib,
        nullif(list_position(il, cc), 0) - 1 AS ic FROM x),
e AS (SELECT session_id, timestamp, step, a, b, ia, ib, ic, unnest(il) AS item_id,
             unnest(range(1, len(il) + 1)) AS position FROM w)
SELECT session_id, timestamp, step, position::INT AS position, ia::INT AS last_index, (ia - ib)::INT AS idx_diff,
  (2 * ia - ib)::INT AS predicted, (ia - 2 * ib + ic)::INT AS velocity,
  coalesce((item_id = a)::INT, 0) AS equal_last, coalesce((item_id = b)::INT, 0) AS equal_second_last
FROM e
"""

USER_CLICK_HISTORY_SQL = f"""
WITH c AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, session_id, step, reference NULLS FIRST,
                                        impressions NULLS FIRST, prices NULLS FIRST, city, platform, device,
                                        current_filters NULLS FIRST) AS n
           FROM {_T} WHERE action_type = 'clickout item'),
e AS (SELECT user_id, session_id, timestamp, step, n, try_cast(unnest(string_split(impressions, '|')) AS BIGINT) AS item_id,
             unnest(range(1, len(string_split(impressions, '|')) + 1)) AS position FROM c WHERE impressions IS NOT NULL),
h AS (SELECT e.user_id, e.session_id, e.timestamp, e.step, e.position, e.n, max(p.n) AS ln
      FROM e LEFT JOIN c p ON p.user_id = e.user_id AND p.n < e.n AND {_ID.replace('reference', 'p.reference')} = e.item_id
      GROUP BY ALL)
SELECT user_id, session_id, timestamp, step, position::INT AS position, (ln IS NOT NULL)::INT AS is_clicked, n - ln AS click_diff FROM h
"""

LONGEST_RUNS_SQL = f"""
WITH n AS (SELECT session_id, action_type, row_number() OVER (PARTITION BY session_id {_ORD}) AS rn FROM {_T}),
t AS (SELECT session_id, action_type, rn - row_number() OVER (PARTITION BY session_id, action_type ORDER BY rn) AS g FROM n),
r AS (SELECT action_type, count(*) AS len FROM t GROUP BY session_id, action_type, g)
SELECT action_type, max(len) AS longest FROM r GROUP BY action_type
"""

PADDED_HISTORY_SQL = f"""
WITH t AS {_NUMBERED},
c AS (SELECT * FROM t WHERE action_type = 'clickout item'),
h AS (SELECT c.session_id, c.timestamp, c.step, c.rn,
        list(p.rid ORDER BY p.rn) FILTER (WHERE p.rn IS NOT NULL) AS it, list(p.action_type ORDER BY p.rn) FILTER (WHERE p.rn IS NOT NULL) AS ac
      FROM c LEFT JOIN t p ON p.session_id = c.session_id AND p.rn < c.grn AND p.rn >= c.grn - 30 GROUP BY ALL)
SELECT session_id, timestamp, step,
  list_concat(list_transform(range(30 - len(coalesce(it, []))), lambda x: NULL::BIGINT), coalesce(it, [])) AS items,
  list_concat(list_transform(range(30 - len(coalesce(ac, []))), lambda x: ''), coalesce(ac, [])) AS actions
FROM h
"""

SESSION_SEQUENCES_SQL = """
WITH b AS (SELECT DISTINCT * FROM (SELECT * FROM train_sessions UNION ALL SELECT * FROM test_sessions)),
n AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp, step, action_type, reference NULLS FIRST) AS rn FROM b),
g AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER (PARTITION BY session_id ORDER BY rn), 0) AS gap,
             CASE WHEN regexp_full_match(reference, '[0-9]+') THEN try_cast(reference AS BIGINT) END AS rid FROM n)
SELECT session_id, list(rid ORDER BY rn) AS items, list(action_type ORDER BY rn) AS actions, list(gap ORDER BY rn) AS gaps
FROM g GROUP BY session_id
"""
