import pytest

from compare import assert_same
from conftest import data_dirs, duck_for
from slatewise.plans import history as H

CASES = [
    (H.session_ranks, H.SESSION_RANKS_SQL),
    (H.previous_items, H.PREVIOUS_ITEMS_SQL),
    (H.time_gaps, H.TIME_GAPS_SQL),
    (H.prior_interactions, H.PRIOR_INTERACTIONS_SQL),
    (H.item_recency, H.ITEM_RECENCY_SQL),
    (H.item_dwell, H.ITEM_DWELL_SQL),
    (H.session_context, H.SESSION_CONTEXT_SQL),
    (H.position_trajectory, H.POSITION_TRAJECTORY_SQL),
    (H.user_click_history, H.USER_CLICK_HISTORY_SQL),
    (H.longest_runs, H.LONGEST_RUNS_SQL),
    (H.padded_history, H.PADDED_HISTORY_SQL),
    (H.session_sequences, H.SESSION_SEQUENCES_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_brute_force_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir).sql(sql))
