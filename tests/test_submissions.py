import pytest

from compare import assert_same
from conftest import data_dirs, duck_for
from slatewise.plans import submissions as S

CASES = [
    (S.popularity_submission, S.POPULARITY_SUBMISSION_SQL),
    (S.last_day_popularity_submission, S.LAST_DAY_POPULARITY_SUBMISSION_SQL),
    (S.typical_price_submission, S.TYPICAL_PRICE_SUBMISSION_SQL),
    (S.score_ranking, S.SCORE_RANKING_SQL),
    (S.blend_submission, S.BLEND_SUBMISSION_SQL),
    (S.score_submission, S.SCORE_SUBMISSION_SQL),
    (S.verify_submission, S.VERIFY_SUBMISSION_SQL),
    (S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    (S.threshold_metrics, S.THRESHOLD_METRICS_SQL),
    (S.roc_auc, S.ROC_AUC_SQL),
    (S.mrr_from_scores, S.MRR_FROM_SCORES_SQL),
    (S.audit_data, S.AUDIT_DATA_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir).sql(sql))
