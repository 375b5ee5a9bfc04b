"""Quality bars of the model jobs on the sf0.01 tables (slow: each fits a model)."""

import math

import pytest
from pyspark.sql import functions as F

from conftest import duck_for
from slatewise.operators import evaluate
from slatewise.plans import models as MD
from slatewise.sources.tables import read_table

BASELINES = """
WITH g AS (SELECT *, string_split(impressions, '|') l FROM ground_truth)
SELECT avg(CASE WHEN list_position(l, reference::VARCHAR) IS NULL THEN 0 ELSE 1.0 / list_position(l, reference::VARCHAR) END),
       avg((SELECT sum(1.0 / k) FROM range(1, len(l) + 1) t(k)) / len(l)) FROM g
"""


def _mrr(spark, sub, d):
    return evaluate.score_submission(sub, read_table(spark, d, "ground_truth")).first()["mrr"]


def test_gbt_ranking_beats_displayed_order(spark, sf001):
    displayed, _ = duck_for(sf001).sql(BASELINES).fetchall()[0]
    sub = MD.gbt_click_ranking(spark, sf001)
    assert _mrr(spark, sub, sf001) >= displayed


def test_logistic_ranking_beats_random_order(spark, sf001):
    _, random_order = duck_for(sf001).sql(BASELINES).fetchall()[0]
    sub = MD.logistic_click_ranking(spark, sf001)
    assert _mrr(spark, sub, sf001) > random_order


def test_feature_importance_sums_to_one(spark, sf001):
    rows = MD.feature_importance(spark, sf001).collect()
    assert math.isclose(sum(r["importance"] for r in rows), 1.0, abs_tol=1e-6)
    assert all(r["importance"] >= 0 for r in rows)
    assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
    assert not {"label", "reference", "split"} & {r["feature"] for r in rows}


def test_score_candidates_threshold(spark, sf001):
    rows = MD.score_candidates(spark, sf001).collect()
    assert rows
    for r in rows:
        assert 0.0 <= r["probability"] <= 1.0
        assert r["predicted"] == (1 if r["probability"] > 0.5 else 0)


def test_click_mlp_auc_above_chance(spark, sf001):
    held = MD.click_mlp(spark, sf001)
    auc = evaluate.roc_auc(held.select("label", F.col("probability").alias("score"))).first()["auc"]
    assert auc > 0.5


def test_incremental_model_losses_are_finite(spark, sf001):
    rows = MD.fit_incremental(spark, sf001).collect()
    assert rows and all(math.isfinite(r["log_loss"]) for r in rows)



@pytest.mark.parametrize("job,slack", [(MD.clicked_slot_model, 0.0), (MD.fit_decision_tree, 0.02)])
def test_slot_models_beat_majority_slot(spark, sf001, job, slack):
    pred = job(spark, sf001).collect()
    assert pred
    assert all(1 <= r["predicted_slot"] <= 25 for r in pred)
    acc = sum(r["slot"] == r["predicted_slot"] for r in pred) / len(pred)
    share = max(sum(r["slot"] == s for r in pred) for s in range(1, 26)) / len(pred)
    assert acc >= share - slack


def test_cross_validate_five_folds(spark, sf001):
    rows = MD.cross_validate(spark, sf001).collect()
    folds = [r for r in rows if r["fold"] is not None]
    assert len(folds) == 5
    mean = [r for r in rows if r["fold"] is None][0]["accuracy"]
    assert math.isclose(mean, sum(r["accuracy"] for r in folds) / 5)


@pytest.mark.parametrize("job", [MD.fit_rating_logistic, MD.fit_rating_network])
def test_rating_models_auc(spark, sf001, job):
    held = job(spark, sf001)
    auc = evaluate.roc_auc(held.select(F.col("liked").alias("label"), F.col("probability").alias("score"))).first()["auc"]
    assert auc > 0.6


@pytest.mark.parametrize("mode", ["wide", "deep", "both"])
def test_wide_deep_beats_mean(spark, sf001, mode):
    held = MD.fit_wide_deep(spark, sf001, mode=mode)
    train_mean = read_table(spark, sf001, "movie_ratings").agg(F.avg("rating")).first()[0]
    err = held.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("m"),
        F.sqrt(F.avg((F.lit(train_mean) - F.col("rating")) ** 2)).alias("b"),
    ).first()
    assert err["m"] < err["b"]
