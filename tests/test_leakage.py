"""History features must not see the future: cutting every event after time T changes no feature of a click-out before T."""

import pytest
from pyspark.sql import functions as F

from compare import assert_same_frames
from conftest import data_dirs
from slatewise.operators import history, prepare, slates
from slatewise.sources.tables import read_table


def _features(log):
    cands = slates.explode_slates(prepare.clickouts(log), keep=["session_id", "timestamp", "step"]).select(
        "session_id", "timestamp", "step", "position", "item_id"
    )
    key = ["session_id", "timestamp", "step", "position"]
    prefix = history.prefix_item_stats(log, cands).drop("item_id")
    traj = history.position_trajectory(log)
    prev = history.previous_clickout(log).select(*key, "last_click_item", "last_click_index", "last_price", "clickout_time_diff")
    users = history.user_click_history(log).drop("user_id")
    ctx = history.session_context(log)
    return prefix.join(traj, key).join(prev, key).join(users, key).join(ctx, ["session_id", "timestamp", "step"])


@pytest.mark.parametrize("data_dir", data_dirs())
def test_later_events_change_nothing(spark, data_dir):
    log = prepare.distinct_rows(read_table(spark, data_dir, "train_sessions"))
    cut = log.approxQuantile("timestamp", [0.5], 0.0)[0]
    full = _features(log).filter(F.col("timestamp") < cut)
    truncated = _features(log.filter(F.col("timestamp") < cut))
    assert full.count() > 0
    assert_same_frames(full, truncated)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_results_survive_repartitioning(spark, data_dir):
    log = prepare.distinct_rows(read_table(spark, data_dir, "train_sessions"))
    a = _features(log)
    b = _features(log.repartition(13, "user_id"))
    assert_same_frames(a, b)
