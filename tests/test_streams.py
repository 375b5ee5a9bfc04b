import os
import tempfile

import pytest

from compare import assert_same
from conftest import data_dirs, duck_for
from slatewise.plans import streams as S
from slatewise.plans import submissions
from slatewise.sources.tables import read_table
from slatewise.streaming import jobs


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize(
    "job,sql",
    [
        (S.stream_item_clicks, S.STREAM_ITEM_CLICKS_SQL),
        (S.stream_session_activity, S.STREAM_SESSION_ACTIVITY_SQL),
        (S.stream_hourly_clickouts, S.STREAM_HOURLY_CLICKOUTS_SQL),
        (S.stream_target_ranking, submissions.POPULARITY_SUBMISSION_SQL),
    ],
    ids=["item_clicks", "session_activity", "hourly_clickouts", "target_ranking"],
)
def test_stream_equals_batch(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir).sql(sql))


def _split_into_files(spark, df, folder, parts):
    """Write the table as several files, shuffled, so the stream sees many small batches in any order."""
    df.repartition(parts).write.parquet(folder)
    return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))


def test_item_clicks_restart_counts_each_row_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    staged = os.path.join(work, "all")
    files = _split_into_files(spark, read_table(spark, sf001, "train_sessions"), staged, 6)
    src = os.path.join(work, "src")
    os.makedirs(src)
    out = os.path.join(work, "out")
    for f in files[:3]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    jobs.item_clicks_stream(spark, src, out, max_files=1)
    for f in files[3:]:
        os.link(os.path.join(staged, f), os.path.join(src, f))
    final = jobs.item_clicks_stream(spark, src, out, max_files=2)
    # a third run with nothing new changes nothing
    again = jobs.item_clicks_stream(spark, src, out, max_files=2)
    assert_same(final, duck_for(sf001).sql(S.STREAM_ITEM_CLICKS_SQL))
    assert final.exceptAll(again).count() == 0
