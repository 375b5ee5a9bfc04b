"""What large tables send between tasks."""

import re

import pytest

from slatewise.operators import candidates, evaluate, prepare, sampling
from slatewise.plans import catalog, history, models
from slatewise.sources.tables import read_table


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def exchanged(df, capsys) -> list[set[str]]:
    """The columns of every shuffle in the plan of ``df``."""
    found = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]", plan_of(df, capsys))
    return [{re.sub(r"#\d+L?$", "", c) for c in columns.split(", ")} for columns in found]


@pytest.fixture
def no_small_tables(spark):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_simple_candidates_travel_without_their_session(spark, sf001, capsys, no_small_tables):
    train, catalog = read_table(spark, sf001, "train_sessions").distinct(), read_table(spark, sf001, "item_metadata")
    columns = exchanged(models.six_feature_candidates(train, train, catalog, clicks_only=True), capsys)
    assert {"row_id", "position", "item_id"} in columns
    assert not any({"session_id", "item_id"} <= sent for sent in columns)


def test_slots_travel_without_their_session(spark, sf001, capsys, no_small_tables):
    columns = exchanged(models.wide_clickouts(spark, sf001), capsys)
    assert {"row_id", "position", "item_id"} in columns
    assert not any({"session_id", "item_id"} <= sent for sent in columns)


@pytest.mark.parametrize("choose", [sampling.undersample, sampling.stratified_folds])
def test_classes_are_not_gathered(spark, capsys, no_small_tables, choose):
    rows = spark.range(200).selectExpr("id", "cast(id % 10 = 0 as int) as label")
    assert not any("id" in columns for columns in exchanged(choose(rows, ["id"], "label"), capsys))


@pytest.mark.parametrize("job,sorts", [(history.padded_history, 1), (history.position_trajectory, 1), (history.session_context, 3)])
def test_windows_of_a_session_share_their_sort(spark, sf001, capsys, job, sorts):
    assert len(re.findall(r"\(\d+\) Sort\n", plan_of(job(spark, sf001), capsys))) == sorts


def test_a_longer_log_is_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(prepare, "ROWS_PER_TASK", 10)
    log = spark.range(1000).selectExpr("id as session_id")
    assert prepare.distinct_by_session(log).rdd.getNumPartitions() == 100


def test_click_outs_of_a_user_are_not_gathered(spark, sf001, capsys, no_small_tables):
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan_of(history.user_click_history(spark, sf001), capsys))


def test_attributes_are_looked_up_without_the_session(spark, sf001, capsys, no_small_tables):
    columns = exchanged(catalog.slot_attributes(spark, sf001), capsys)
    assert columns and not any({"session_id", "item_id"} <= sent for sent in columns)


def test_backtest_counts_clicks_of_all_spans_together(spark, sf001, capsys):
    clickouts = evaluate.clickouts_to_rank(read_table(spark, sf001, "train_sessions"))
    assert len(re.findall(r"\(\d+\) Window\n", plan_of(evaluate.daily_mrr(clickouts), capsys))) == 1
