"""Streaming versions of the counting and ranking jobs.

Each job reads the log as a file stream, removes exact repeated rows with a
stateful de-duplication (no watermark: late rows must still count, so the
state keeps every distinct row; on a cluster use the RocksDB state store),
and folds each micro-batch into a versioned table with `foreachBatch`. The
checkpoint holds source offsets and de-duplication state, so a restarted job
resumes where it stopped and never counts a row twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from slatewise.functions import columns as C
from slatewise.operators import items, prepare, ranking
from slatewise.streaming.tables import VersionedTable, stream_log

ITEM_CLICKS = T.StructType(
    [T.StructField("reference", T.StringType()), T.StructField("n_clicks", T.LongType()), T.StructField("last_ts", T.LongType())]
)
SESSION_ACTIVITY = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("clickouts", T.LongType()),
        T.StructField("targets", T.LongType()),
        T.StructField("first_ts", T.LongType()),
        T.StructField("last_ts", T.LongType()),
    ]
)
HOURLY_DETAIL = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("hour_start", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("clickouts", T.LongType()),
    ]
)
SUBMISSION_ROWS = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("item_recommendations", T.StringType()),
    ]
)


def _run(stream: DataFrame, fn, checkpoint: str) -> None:
    q = (
        stream.writeStream.foreachBatch(fn)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def item_clicks_stream(spark: SparkSession, train_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Running click-out counts and latest click time per reference, upserted per micro-batch."""
    table = VersionedTable(spark, os.path.join(folder, "item_clicks"), ITEM_CLICKS)
    rows = prepare.clicks(stream_log(spark, train_path, max_files)).dropDuplicates()

    def contribution(batch):
        return batch.groupBy("reference").agg(F.count("*").alias("n_clicks"), F.max("timestamp").alias("last_ts"))

    def merge(current, new):
        return current.unionByName(new).groupBy("reference").agg(
            F.sum("n_clicks").cast("long").alias("n_clicks"), F.max("last_ts").alias("last_ts")
        )

    _run(rows, table.merger(contribution, merge), os.path.join(folder, "checkpoint_item_clicks"))
    return table.read()


def session_activity_stream(spark: SparkSession, paths: list[str], folder: str, max_files: int | None = None) -> DataFrame:
    """Per-session totals over several streamed logs, upserted per micro-batch."""
    table = VersionedTable(spark, os.path.join(folder, "session_activity"), SESSION_ACTIVITY)
    streams = [stream_log(spark, p, max_files) for p in paths]
    union = streams[0]
    for s in streams[1:]:
        union = union.unionByName(s)
    rows = union.dropDuplicates()

    def contribution(batch):
        return batch.groupBy("session_id").agg(
            F.min("user_id").alias("user_id"),
            F.count("*").alias("events"),
            F.count_if(C.is_clickout()).alias("clickouts"),
            F.count_if(C.is_target()).alias("targets"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )

    def merge(current, new):
        return current.unionByName(new).groupBy("session_id").agg(
            F.min("user_id").alias("user_id"),
            F.sum("events").cast("long").alias("events"),
            F.sum("clickouts").cast("long").alias("clickouts"),
            F.sum("targets").cast("long").alias("targets"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )

    _run(rows, table.merger(contribution, merge), os.path.join(folder, "checkpoint_session_activity"))
    return table.read().withColumn("duration", F.col("last_ts") - F.col("first_ts"))


def hourly_clickouts_stream(spark: SparkSession, train_path: str, folder: str, max_files: int | None = None) -> DataFrame:
    """Click-outs and distinct sessions per (platform, UTC hour), kept exact across micro-batches.

    Distinct sessions cannot be summed across batches, so the table keeps one
    row per (platform, hour, session) with its click-out count, and the final
    per-hour figures aggregate that table.
    """
    table = VersionedTable(spark, os.path.join(folder, "hourly_detail"), HOURLY_DETAIL)
    rows = prepare.clickouts(stream_log(spark, train_path, max_files)).dropDuplicates()
    hour = (F.floor(F.col("timestamp") / 3600) * 3600).cast("long")

    def contribution(batch):
        return batch.groupBy("platform", hour.alias("hour_start"), "session_id").agg(F.count("*").alias("clickouts"))

    def merge(current, new):
        return current.unionByName(new).groupBy("platform", "hour_start", "session_id").agg(
            F.sum("clickouts").cast("long").alias("clickouts")
        )

    _run(rows, table.merger(contribution, merge), os.path.join(folder, "checkpoint_hourly"))
    return table.read().groupBy("platform", "hour_start").agg(
        F.sum("clickouts").cast("long").alias("clickouts"), F.count("*").alias("sessions")
    )


def target_ranking_stream(spark: SparkSession, train: DataFrame, test_path: str, folder: str, days: float = 7, max_files: int | None = None) -> DataFrame:
    """Rank each target of the streamed test log by training popularity; append each new target once."""
    recent = prepare.recent_events(prepare.clicks(prepare.distinct_rows(train)), days, reference=train)
    pop = items.item_popularity(recent)
    table = VersionedTable(spark, os.path.join(folder, "submission"), SUBMISSION_ROWS)
    targets = stream_log(spark, test_path, max_files).filter(C.is_target()).dropDuplicates(
        ["user_id", "session_id", "timestamp", "step"]
    )
    key = ["user_id", "session_id", "timestamp", "step"]

    def new_rows(batch, so_far):
        ranked = ranking.for_every_target(ranking.rank_by_popularity(ranking.target_candidates(batch), pop), batch)
        return ranked.join(so_far.select(*key), key, "left_anti")

    _run(targets, table.appender(new_rows), os.path.join(folder, "checkpoint_targets"))
    return table.all_versions()
