"""Hand-built cases with known answers, run through the operators directly.

All ids, sessions and items below are made up for the tests.
"""

import math

from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.operators import evaluate, history, items, prepare, ranking, slates

LOG_COLS = schemas.SESSION_LOG.fieldNames()


def log_rows(spark, rows):
    """Rows as dicts with defaults for the columns a case does not care about."""
    base = dict(user_id="U1", session_id="S1", timestamp=0, step=1, action_type="interaction item image", reference=None,
                platform="US", city="Town, Land", device="desktop", current_filters=None, impressions=None, prices=None)
    full = [{**base, **r} for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in LOG_COLS) for r in full], schemas.SESSION_LOG)


def test_score_submission_is_the_mean_of_reciprocal_places(spark):
    places = [1, 2, 5, 8]
    lists = {p: [900 + i for i in range(1, 10) if i != p] for p in places}
    sub = [(f"u{p}", f"s{p}", p, 1, " ".join(map(str, items_[: p - 1] + [77] + items_[p - 1 :]))) for p, items_ in lists.items()]
    truth = [(f"u{p}", f"s{p}", p, 1, 77, "77", "1") for p in places]
    r = evaluate.score_submission(spark.createDataFrame(sub, schemas.SUBMISSION), spark.createDataFrame(truth, schemas.GROUND_TRUTH)).first()
    assert math.isclose(r["mrr"], sum(1 / p for p in places) / len(places)) and r["matched"] == 4 and r["coverage"] == 1.0


def test_score_submission_absent_repeated_null_and_unanswered(spark):
    sub = spark.createDataFrame(
        [("u", "a", 1, 1, "1 2 3"), ("u", "b", 1, 1, "7 7 8"), ("u", "c", 1, 1, None)], schemas.SUBMISSION
    )
    truth = spark.createDataFrame(
        [("u", "a", 1, 1, 9, "", ""), ("u", "b", 1, 1, 7, "", ""), ("u", "c", 1, 1, 5, "", ""), ("u", "d", 1, 1, 5, "", "")],
        schemas.GROUND_TRUTH,
    )
    r = evaluate.score_submission(sub, truth).first()
    assert r["mrr"] == 0.0 and r["matched"] == 3 and r["truth_rows"] == 4 and math.isclose(r["coverage"], 0.75)


def test_mrr_of_labels_is_one_over_the_first_clicked_place(spark):
    clicked = {0: 4, 1: None, 2: 1, 3: 6}
    rows = [(g, p, int(p == at), float(-p)) for g, at in clicked.items() for p in range(1, 8)]
    df = spark.createDataFrame(rows, "g int, position int, label int, score double")
    rr = {r["g"]: r["rr"] for r in evaluate.mrr_of_labels(df, "score", ["g"]).collect()}
    assert all(math.isclose(rr[g], 1 / at if at else 0.0) for g, at in clicked.items())


def test_blend_survives_equal_prices_and_keeps_targets_without_slate(spark):
    test = log_rows(spark, [
        dict(action_type="clickout item", impressions="3|1|2", prices="10|10|10"),
        dict(action_type="clickout item", session_id="S2"),
    ])
    clicks = log_rows(spark, [dict(action_type="clickout item", reference="2", impressions="2", prices="10")])
    catalog = spark.createDataFrame([(i, "Pool") for i in (1, 2, 3)], schemas.CATALOG)
    ranked = ranking.rank_by_blend(ranking.target_candidates(test), clicks, catalog)
    out = {r["session_id"]: r["item_recommendations"] for r in ranking.for_every_target(ranked, test).collect()}
    assert out == {"S1": "2 3 1", "S2": None}


def test_widened_slate_has_no_prices_beyond_its_items(spark):
    log = log_rows(spark, [dict(action_type="clickout item", prices="5|6"), dict(action_type="clickout item", step=2, impressions="8", prices="5|6")])
    none, one = slates.widen_slates(log, width=2).orderBy("step").collect()
    assert (none["mean_price"], none["price_1"], none["diff_1"]) == (None, None, None)
    assert (one["mean_price"], one["price_1"], one["price_2"]) == (5.0, 5, None)


def test_submission_with_a_wrong_column_fails(spark):
    sub = spark.createDataFrame([("u", "s", 1, 1, "1")], schemas.SUBMISSION)
    log = log_rows(spark, [dict(action_type="clickout item", session_id="s")])
    given = ["user_id", "session_id", "timestamp", "step", "items"]
    checks = {r["check"]: (r["passed"], r["failures"]) for r in evaluate.verify_submission(sub, log, given).collect()}
    assert checks["columns"] == (False, 2) and checks["sessions"] == (True, 0)


def test_rank_by_popularity_ties_and_unclicked(spark):
    test = log_rows(spark, [dict(action_type="clickout item", impressions="1|2|3|4", prices="10|10|10|10")])
    pop = spark.createDataFrame([("2", 2), ("3", 5), ("4", 2)], "reference string, n_clicks long")
    out = ranking.rank_by_popularity(ranking.target_candidates(test), pop).first()
    assert out["item_recommendations"] == "3 2 4 1"


def test_recent_events_cutoff_is_strict(spark):
    log = log_rows(spark, [dict(timestamp=t, step=i) for i, t in enumerate([100, 100 + 86400, 100 + 2 * 86400])])
    kept = [r["timestamp"] for r in prepare.recent_events(log, 1).collect()]
    assert kept == [100 + 2 * 86400]


def test_explode_slates_null_impressions_give_no_rows(spark):
    log = log_rows(spark, [dict(action_type="clickout item", reference="5", impressions=None)])
    assert slates.explode_slates(log).count() == 0


def test_price_rank_example(spark):
    log = log_rows(spark, [dict(action_type="clickout item", reference="2", impressions="1|2|3|4", prices="80|50|80|120")])
    c = slates.explode_with_slate_stats(log).orderBy("position").collect()
    assert [r["price_rank"] for r in c] == [1, 0, 1, 3]
    assert math.isclose(c[0]["mean_price"], 82.5)


def test_session_ranks_ties_share_highest(spark):
    log = log_rows(spark, [dict(timestamp=t, step=i + 1, reference=str(i)) for i, t in enumerate([10, 20, 20, 30])])
    got = sorted((r["step"], r["rank_time"]) for r in history.session_ranks(log).collect())
    assert [x[1] for x in got] == [1, 3, 3, 4]


def test_time_weighted_clicks_weights(spark):
    log = log_rows(spark, [dict(action_type="clickout item", reference="7", timestamp=t, step=i + 1) for i, t in enumerate([0, 19, 20, 99, 100])])
    w = sorted((r["timestamp"], r["weight"]) for r in items.time_weighted_clicks(log).collect())
    assert [round(x[1], 6) for x in w] == [0.2, 0.2, 0.3, 1.0, 1.1]


def test_longest_runs(spark):
    acts = ["a", "a", "b", "a", "a", "a"]
    log = log_rows(spark, [dict(action_type=a, timestamp=i, step=i + 1) for i, a in enumerate(acts)])
    assert dict((r["action_type"], r["longest"]) for r in history.longest_runs(log).collect()) == {"a": 3, "b": 1}


def test_dwell_and_recency_example(spark):
    log = log_rows(spark, [
        dict(reference="100", timestamp=0, step=1),
        dict(reference="200", timestamp=10, step=2),
        dict(reference="100", timestamp=25, step=3),
        dict(action_type="clickout item", reference="100", timestamp=40, step=4, impressions="100|200", prices="5|6"),
    ])
    cands = slates.explode_slates(prepare.clickouts(log), keep=["session_id", "timestamp", "step"]).select(
        "session_id", "timestamp", "step", "position", "item_id"
    )
    got = {r["item_id"]: r for r in history.prefix_item_stats(log, cands).collect()}
    assert got[100]["dwell_sum"] == 10 and got[200]["dwell_sum"] == 15
    assert got[100]["recency"] == 15 and got[200]["recency"] == 30
    assert got[100]["image"] == 2 and got[100]["is_interacted"] == 1


def test_position_trajectory_example(spark):
    slate = "|".join(str(i) for i in range(10, 20))
    # the last three touched items sit at indexes 5, 3 and 2 of the slate
    log = log_rows(spark, [
        dict(reference="12", timestamp=1, step=1),
        dict(reference="13", timestamp=2, step=2),
        dict(reference="15", timestamp=3, step=3),
        dict(action_type="clickout item", reference="11", timestamp=4, step=4, impressions=slate, prices="|".join(["1"] * 10)),
    ])
    r = history.position_trajectory(log).filter(F.col("position") == 6).first()
    assert (r["last_index"], r["idx_diff"], r["predicted"], r["velocity"], r["equal_last"]) == (5, 2, 7, 1, 1)


def test_previous_items_never_cross_sessions(spark):
    log = log_rows(spark, [
        dict(session_id="S1", reference="1", timestamp=1, step=1),
        dict(session_id="S1", reference="2", timestamp=2, step=2),
        dict(session_id="S2", reference="3", timestamp=3, step=1),
    ])
    first = history.previous_items(log).filter(F.col("session_id") == "S2").first()
    assert (first["prev_1"], first["prev_2"], first["prev_3"]) == (None, None, None)


def test_tied_event_is_not_in_prefix(spark):
    # an image view logged with the same (timestamp, step) as the click-out is not earlier than it
    log = log_rows(spark, [
        dict(reference="100", timestamp=5, step=2),
        dict(action_type="clickout item", reference="100", timestamp=5, step=2, impressions="100", prices="9"),
    ])
    cands = slates.explode_slates(prepare.clickouts(log), keep=["session_id", "timestamp", "step"]).select(
        "session_id", "timestamp", "step", "position", "item_id"
    )
    r = history.prefix_item_stats(log, cands).first()
    assert r["image"] == 0 and r["recency"] is None
    ctx = history.session_context(log).first()
    assert ctx["last_action"] is None and ctx["num_items"] == 0


def test_item_quality_best_rating_wins(spark):
    from slatewise.functions import columns as C

    cat = spark.createDataFrame([(1, "Good Rating|Very Good Rating"), (2, None), (3, "2 Star| 4 Star|Beach")], schemas.CATALOG)
    p = C.property_list("properties")
    out = {
        r["item_id"]: r
        for r in cat.select("item_id", C.rating_grade(p).alias("g"), C.max_stars(p).alias("s"), C.summed_stars(p).alias("sum")).collect()
    }
    assert out[1]["g"] == 3 and out[1]["s"] == 0
    assert out[2]["g"] == 0 and out[2]["sum"] == 0
    assert out[3]["s"] == 4 and out[3]["sum"] == 6


def test_verify_submission_each_check(spark):
    test = log_rows(spark, [
        dict(session_id="A", action_type="clickout item", impressions="1|2", prices="1|1"),
        dict(session_id="B", action_type="clickout item", impressions="1|2", prices="1|1"),
    ])
    sub = spark.createDataFrame([("U1", "A", 0, 1, "1 2", 1), ("U1", "A", 0, 1, "2 1", 1)],
                                "user_id string, session_id string, timestamp long, step int, item_recommendations string, extra int")
    got = {r["check"]: (r["passed"], r["failures"]) for r in evaluate.verify_submission(sub, test).collect()}
    assert got == {"columns": (False, 1), "duplicates": (False, 1), "sessions": (False, 1)}


def test_row_range_and_deduplicate(spark):
    df = spark.createDataFrame([(k, i) for i in range(50) for k in ("a", "b")], "k string, i int")
    got = [(r["row_id"], r["k"], r["i"]) for r in prepare.row_range(df, ["i", "k"], skip=10, n=4).orderBy("row_id").collect()]
    assert got == [(10, "a", 5), (11, "b", 5), (12, "a", 6), (13, "b", 6)]
    first = {r["k"]: r["i"] for r in prepare.deduplicate(df, ["k"], ["i"]).collect()}
    assert first == {"a": 0, "b": 0}


def test_parse_and_explode_lists(spark):
    df = spark.createDataFrame([(1, "3|x|5"), (2, None), (3, "")], "id int, s string")
    parsed = {r["id"]: r["s"] for r in slates.parse_list(df, "s", kind="long").collect()}
    assert parsed == {1: [3, None, 5], 2: [], 3: []}
    exploded = slates.explode_list(slates.parse_list(df, "s"), "s")
    assert sorted(r["s"] for r in exploded.collect()) == ["3", "5", "x"]
