"""Hold-out, masking and re-sampling jobs over the training log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.functions import columns as C
from slatewise.operators import prepare, sampling, slates
from slatewise.sources import storage
from slatewise.sources.tables import read_table

CANDIDATE_KEY = ["session_id", "timestamp", "step", "position"]


def _train(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare.distinct_rows(read_table(spark, data_dir, "train_sessions"))


def _candidates(spark: SparkSession, data_dir: str, clicks_only: bool) -> DataFrame:
    t = _train(spark, data_dir)
    outs = prepare.clicks(t) if clicks_only else prepare.clickouts(t)
    return slates.explode_slates(outs, keep=["session_id", "timestamp", "step", "reference"])


def random_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 7) -> DataFrame:
    """Row-level 80/20 split of training candidates by a seeded hash of the candidate key."""
    c = _candidates(spark, data_dir, clicks_only=False)
    return sampling.random_split(c, CANDIDATE_KEY, test, seed).select(*CANDIDATE_KEY, "split")


def session_split(spark: SparkSession, data_dir: str, test: float = 0.2, seed: int = 7) -> DataFrame:
    """80/20 split of training sessions, keeping each session whole."""
    s = read_table(spark, data_dir, "train_sessions").select("session_id").distinct()
    return sampling.random_split(s, ["session_id"], test, seed)


def last_clickout_holdout(spark: SparkSession, data_dir: str, limit: int = 50000) -> DataFrame:
    """Each session's last known click-out to validation (first `limit` by time), the rest to training."""
    return sampling.last_clickout_holdout(prepare.clicks(_train(spark, data_dir)), limit)


def mask_clickouts(clicks: DataFrame, by: str = "session") -> DataFrame:
    """The last click-out per session (or per user) in (timestamp, session_id, step) order."""
    group = "session_id" if by == "session" else "user_id"
    order = ["timestamp", "session_id", "step", "reference", "impressions", "prices"]
    payload = ["user_id", "session_id"]
    return sampling.last_per_group(clicks, group, order, payload)


def mask_last_clickout(spark: SparkSession, data_dir: str, by: str = "session") -> DataFrame:
    """Hide the last click-out per session (or user); write the masked log and return the truth."""
    train = _train(spark, data_dir)
    masked = mask_clickouts(prepare.clicks(train), by)
    key = ["user_id", "session_id", "timestamp", "step", "reference"]
    flag = masked.select(*key, F.lit(True).alias("_masked"))
    log = train.join(flag, key, "left").withColumn(
        "reference", F.when(F.col("_masked"), F.lit(None).cast("string")).otherwise(F.col("reference"))
    ).select(*schemas.SESSION_LOG.fieldNames())
    storage.write_parquet(log, os.path.join(storage.run_folder(spark, "mask_last_clickout"), "masked_log"))
    return masked.select(
        "user_id", "session_id", "timestamp", "step", C.as_item_id("reference").alias("reference"), "impressions", "prices"
    )


def undersample(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    """Clicked and unclicked training candidates cut to equal counts by a seeded rule."""
    c = _candidates(spark, data_dir, clicks_only=True).select(*CANDIDATE_KEY, "label")
    return sampling.undersample(c, CANDIDATE_KEY, "label", seed).select(*CANDIDATE_KEY, "label")


def adasyn(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 7) -> DataFrame:
    """All training candidates plus synthetic clicked rows, more where neighbours are unclicked."""
    c = _candidates(spark, data_dir, clicks_only=False)
    return sampling.adasyn(
        c, ["price", "position", "list_len"], cell=["position", "list_len"], order="price", keys=CANDIDATE_KEY, k=k, seed=seed
    )


LAST_CLICKOUT_HOLDOUT_SQL = """
WITH c AS (SELECT DISTINCT * FROM train_sessions WHERE action_type = 'clickout item' AND reference IS NOT NULL),
l AS (SELECT session_id, max((timestamp, step)) AS m FROM c GROUP BY session_id),
v AS (SELECT session_id, m[1] AS timestamp, m[2] AS step FROM l ORDER BY m[1], session_id, m[2] LIMIT 50000)
SELECT c.session_id, c.timestamp, c.step, CASE WHEN v.session_id IS NULL THEN 'train' ELSE 'val' END AS split
FROM c LEFT JOIN v ON c.session_id = v.session_id AND c.timestamp = v.timestamp AND c.step = v.step
"""

MASK_LAST_CLICKOUT_SQL = """
WITH c AS (SELECT DISTINCT * FROM train_sessions WHERE action_type = 'clickout item' AND reference IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY session_id ORDER BY timestamp DESC, step DESC, reference DESC,
                                   impressions DESC NULLS LAST, prices DESC NULLS LAST, user_id DESC) AS k FROM c)
SELECT user_id, session_id, timestamp, step,
  CASE WHEN regexp_full_match(reference, '[0-9]+') THEN try_cast(reference AS BIGINT) END AS reference, impressions, prices
FROM r WHERE k = 1
"""


def row_range(spark: SparkSession, data_dir: str, skip: int = 0, n: int | None = None) -> DataFrame:
    """`n` rows of the training log from row `skip` on, in time order, with their numbers; by default all of them."""
    log = read_table(spark, data_dir, "train_sessions")
    first = ["timestamp", "session_id", "step", "user_id", "action_type", "reference", "platform", "city", "device", "current_filters", "impressions", "prices"]
    return prepare.row_range(log, [F.col(c).asc_nulls_first() for c in first], skip, n, "row_number").select("row_number", *log.columns)
