"""The candidate and model tables against plain reference queries, and what must not leak into them."""

import pytest
from pyspark.sql import functions as F
from conftest import data_dirs, duck_for
from slatewise.functions import columns as C
from slatewise.operators import candidates, items
from slatewise.plans import submissions
from slatewise.sources import storage
from slatewise.sources.tables import read_table

# Every candidate of the model table with its means, by joins and grouping alone.
MODEL_TABLE_SQL = """
WITH logs AS (SELECT DISTINCT *, false AS test FROM train_sessions UNION ALL SELECT DISTINCT *, true FROM test_sessions),
o AS (SELECT *, row_number() OVER () AS id, string_split(impressions, '|') AS items, string_split(prices, '|') AS ps FROM logs
      WHERE action_type = 'clickout item' AND (reference IS NULL) = test),
m AS (SELECT session_id, max((timestamp, step)) AS last FROM o WHERE NOT test GROUP BY 1),
s AS (SELECT o.*, CASE WHEN test THEN 'test' WHEN (timestamp, step) = m.last THEN 'val' ELSE 'train' END AS split
      FROM o LEFT JOIN m ON o.session_id IS NOT DISTINCT FROM m.session_id),
e AS (SELECT s.*, unnest(range(len(items))) AS i FROM s WHERE items IS NOT NULL),
c AS (SELECT split, user_id, session_id, timestamp, step, id, platform, device, city, i::INT AS impression_index,
             try_cast(items[i + 1] AS BIGINT) AS item_id, CASE WHEN split <> 'test' THEN (items[i + 1] = reference)::INT END AS label,
             try_cast(ps[i + 1] AS INT) AS price, trim(list_last(string_split(city, ','))) AS country,
             len(list_filter(ps[1:len(items)], lambda p: try_cast(p AS INT) < try_cast(ps[i + 1] AS INT))) AS price_rank FROM e),
g AS (SELECT item_id, list_transform(string_split(properties, '|'), lambda p: trim(p)) AS p FROM item_metadata),
q AS (SELECT item_id, coalesce((SELECT max(n) FROM range(1, 6) t(n) WHERE list_contains(p, n || ' Star')),
             CASE WHEN list_contains(p, 'Excellent Rating') THEN 9 WHEN list_contains(p, 'Very Good Rating') THEN 8
                  WHEN list_contains(p, 'Good Rating') THEN 7 WHEN list_contains(p, 'Satisfactory Rating') THEN 6 END)::INT AS star FROM g),
r AS (SELECT c.*, q.star FROM c LEFT JOIN q USING (item_id)),
t AS (SELECT * FROM r WHERE split = 'train')
SELECT split, user_id, session_id, timestamp, step, impression_index, item_id, label, price, coalesce(price_rank, 0)::INT AS price_rank, country, star,
       a1.v AS price_rank_label_avg, a2.v AS city_label_avg, a3.v AS platform_label_avg, a4.v AS device_label_avg, a5.v AS country_label_avg,
       a6.v AS impression_index_label_avg, a7.v AS star_label_avg, a2.p AS city_price_avg, a6.p AS impression_index_price_avg, a3.p AS platform_price_avg
FROM r
LEFT JOIN (SELECT coalesce(price_rank, 0) AS k, avg(label) AS v FROM t GROUP BY 1) a1 ON a1.k = coalesce(r.price_rank, 0)
LEFT JOIN (SELECT city AS k, avg(label) AS v, avg(price) AS p FROM t GROUP BY 1) a2 ON a2.k = r.city
LEFT JOIN (SELECT platform AS k, avg(label) AS v, avg(price) AS p FROM t GROUP BY 1) a3 ON a3.k = r.platform
LEFT JOIN (SELECT device AS k, avg(label) AS v FROM t GROUP BY 1) a4 ON a4.k = r.device
LEFT JOIN (SELECT country AS k, avg(label) AS v FROM t GROUP BY 1) a5 ON a5.k = r.country
LEFT JOIN (SELECT impression_index AS k, avg(label) AS v, avg(price) AS p FROM t GROUP BY 1) a6 ON a6.k = r.impression_index
LEFT JOIN (SELECT star AS k, avg(label) AS v FROM t GROUP BY 1) a7 ON a7.k = r.star
"""


def log_of(spark, rows):
    """A made-up log; rows are (session, timestamp, step, action, reference, impressions)."""
    full = [("u", s, t, k, a, r, "AA", "Rome, Italy", "mobile", None, i, "|".join("9" for _ in (i or "").split("|")) if i else None) for s, t, k, a, r, i in rows]
    return spark.createDataFrame(full, "user_id string, session_id string, timestamp long, step int, action_type string, reference string, platform string, city string, device string, current_filters string, impressions string, prices string")


def build(spark, train):
    catalog = spark.createDataFrame([(1, "4 Star|Beach")], "item_id long, properties string")
    log = candidates.both_logs(train, train.limit(0)).checkpoint()
    path = storage.run_folder(spark, "test") + "/facts"
    candidates.clickout_facts(log).write.parquet(path)
    rows = candidates.candidates(log, spark.read.parquet(path), catalog).collect()
    return {(r.session_id, r.timestamp, r.reference, r.item_id): r for r in rows}


def test_features_of_a_small_log(spark):
    day = 86400
    events = [
        ("a", 10, 1, "interaction item image", "1", None),
        ("a", 15, 2, "clickout item", "2", "1|2|3"),
        ("a", 15, 2, "clickout item", "3", "1|2|3"),
        ("b", day + 5, 1, "clickout item", "1", "3|2|1"),
        ("b", day + 9, 2, "clickout item", "2", "2|1"),
    ]
    got = build(spark, log_of(spark, events + events[:2]))
    assert len(got) == 3 + 3 + 3 + 2  # two click-outs share session, time and step
    first = got["a", 15, "2", 1]
    assert (first.image, first.is_interacted, first.recency, first.dwell_max) == (1, 1, 5, None)
    assert (first.n_clicks, first.impression_count, first.is_clicked) == (0, 0, 0)
    assert (first.last_index, first.equal_last, first.gap, first.star, first.Beach) == (0, 1, 5, 4, 1)
    assert first.avg_image == pytest.approx(1 / 3) and first.equal_max_image == 1
    # A day later both clicks of the first day count, those of the same day don't.
    later = got["b", day + 9, "2", 1]
    assert (later.n_clicks, later.impression_count, later.global_image) == (0, 2, 1)
    assert (later.is_clicked, later.click_diff, later.clickout, later.last_click_item) == (1, 1, 1, 1)
    own = got["b", day + 9, "2", 2]
    assert (own.n_clicks, own.is_clicked, own.last_click_index, own.clickout_time_diff) == (1, 1, 2, 4)
    # Whatever comes later changes nothing.
    more = build(spark, log_of(spark, [*events, ("b", day + 9, 3, "interaction item image", "2", None), ("a", 3 * day, 9, "clickout item", "1", "1|2")]))
    for key, row in got.items():
        for name in set(row.asDict()) - {"row_id", "split"}:
            assert row[name] == more[key][name], (key, name)


def test_counts_before_a_day(spark):
    daily = spark.createDataFrame([("x", d, 1) for d in (1, 2, 2, 5, 9)] + [("y", 3, 4)], "item_id string, day int, n long")
    asked = spark.createDataFrame([("x", 2), ("x", 6), ("x", 6), ("x", 1), ("y", 3), ("y", 9), ("z", 1)], "item_id string, day int")
    count = lambda days: {(r.item_id, r.day): r.n for r in items.counts_before(daily, asked, ["n"], days).collect()}
    assert count(None) == {("x", 2): 1, ("x", 6): 4, ("x", 1): 0, ("y", 3): 0, ("y", 9): 4, ("z", 1): 0}
    assert count(3) == {("x", 2): 1, ("x", 6): 1, ("x", 1): 0, ("y", 3): 0, ("y", 9): 0, ("z", 1): 0}


@pytest.mark.parametrize("data_dir", data_dirs())
def test_backtest_of_simple_rankers(spark, data_dir):
    got = {(str(r.day), r.ranker): (r.clickouts, round(r.mrr, 9)) for r in submissions.ranker_backtest(spark, data_dir).collect()}
    rows = duck_for(data_dir).sql("SELECT DISTINCT * FROM train_sessions WHERE action_type = 'clickout item' AND reference IS NOT NULL").df()
    clicks, want = {}, {}
    for reference, time in zip(rows.reference, rows.timestamp):
        clicks[reference, time // 86400] = clicks.get((reference, time // 86400), 0) + 1
    number = lambda p: int(p) if p.lstrip("-").isdigit() else None
    for row in rows.itertuples():
        slate = row.impressions.split("|") if isinstance(row.impressions, str) else []
        prices = [number(p) for p in row.prices.split("|")][: len(slate)] if isinstance(row.prices, str) else []
        prices += [None] * (len(slate) - len(prices))
        known = [p for p in prices if p is not None]
        mean, day = sum(known) / len(known) if known else 0, row.timestamp // 86400
        past = lambda i, days: -sum(clicks.get((slate[i], day - k), 0) for k in range(1, days + 1))
        keys = {
            "displayed": lambda i: i,
            "last_day": lambda i: past(i, 1),
            "seven_days": lambda i: past(i, 7),
            "typical_price": lambda i: float("inf") if prices[i] is None else abs(prices[i] - mean),
        }
        for ranker, key in keys.items():
            order = [slate[i] for i in sorted(range(len(slate)), key=key)]
            score = 1 / (order.index(row.reference) + 1) if order.count(row.reference) == 1 else 0
            want.setdefault((day, ranker), []).append(score)
    day_name = lambda d: str(__import__("datetime").date.fromordinal(719163 + d))
    assert got == {(day_name(d), r): (len(v), round(sum(v) / len(v), 9)) for (d, r), v in want.items()}


def test_a_given_value_is_worked_out_once_for_all_elements(spark):
    drawn = C.given(F.rand(1), lambda value: F.transform(F.sequence(F.lit(1), F.lit(9)), lambda _: value))
    assert all(len(set(row.drawn)) == 1 for row in spark.range(5).select(drawn.alias("drawn")).collect())


def test_displayed_order(spark, sf001):
    row = submissions.displayed_order_mrr(spark, sf001).first()
    want = duck_for(sf001).sql(
        """SELECT avg(CASE WHEN len(list_filter(l, lambda x: x = reference)) = 1 THEN 1.0 / list_position(l, reference) ELSE 0 END), count(*)
        FROM (SELECT reference, string_split(impressions, '|')::BIGINT[] AS l FROM ground_truth)"""
    ).fetchall()[0]
    assert row.mrr == pytest.approx(float(want[0])) and row.targets == want[1]
    assert read_table(spark, sf001, "ground_truth").count() == want[1]
