"""Streaming jobs over the logs, each returning its final table after the stream is drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slatewise.plans.submissions import POPULARITY_SUBMISSION_SQL
from slatewise.sources import storage
from slatewise.sources.tables import read_table, table_path
from slatewise.streaming import jobs


def stream_item_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-out counts per reference maintained over the training log read as a stream."""
    folder = storage.run_folder(spark, "stream_item_clicks")
    return jobs.item_clicks_stream(spark, table_path(data_dir, "train_sessions"), folder)


def stream_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session activity totals maintained over both logs read as streams."""
    folder = storage.run_folder(spark, "stream_session_activity")
    paths = [table_path(data_dir, "train_sessions"), table_path(data_dir, "test_sessions")]
    return jobs.session_activity_stream(spark, paths, folder)


def stream_hourly_clickouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click-outs and sessions per platform and UTC hour over the streamed training log."""
    folder = storage.run_folder(spark, "stream_hourly_clickouts")
    return jobs.hourly_clickouts_stream(spark, table_path(data_dir, "train_sessions"), folder)


def stream_target_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity ranking of each target as the test log streams in, appended once per target."""
    folder = storage.run_folder(spark, "stream_target_ranking")
    train = read_table(spark, data_dir, "train_sessions")
    return jobs.target_ranking_stream(spark, train, table_path(data_dir, "test_sessions"), folder)


STREAM_ITEM_CLICKS_SQL = """
SELECT reference, count(*) AS n_clicks, max(timestamp) AS last_ts FROM (SELECT DISTINCT * FROM train_sessions)
WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference
"""

STREAM_SESSION_ACTIVITY_SQL = """
SELECT session_id, min(user_id) AS user_id, count(*) AS events, count_if(action_type = 'clickout item') AS clickouts,
  count_if(action_type = 'clickout item' AND reference IS NULL) AS targets, min(timestamp) AS first_ts,
  max(timestamp) AS last_ts, max(timestamp) - min(timestamp) AS duration
FROM (SELECT DISTINCT * FROM (SELECT * FROM train_sessions UNION ALL SELECT * FROM test_sessions)) GROUP BY session_id
"""

STREAM_HOURLY_CLICKOUTS_SQL = """
SELECT platform, (timestamp // 3600) * 3600 AS hour_start, count(*) AS clickouts, count(DISTINCT session_id) AS sessions
FROM (SELECT DISTINCT * FROM train_sessions) WHERE action_type = 'clickout item' GROUP BY 1, 2
"""

# The streamed ranking must equal the batch seven-day popularity submission.
STREAM_TARGET_RANKING_SQL = POPULARITY_SUBMISSION_SQL
