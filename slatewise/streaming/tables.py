"""Sources and an idempotent merge sink for Structured Streaming jobs.

Without a transactional table format, upserts are written the way a MERGE
would commit them: every micro-batch writes the merged table as a new version
folder named after its epoch, and readers take the newest committed version.
A replayed epoch (after a crash between the write and the checkpoint commit)
finds its version already committed and skips, so no batch is counted twice,
and nothing a previous run wrote is ever deleted.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from slatewise import schemas


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stream_path(path: str) -> str:
    """A file stream needs a folder or a glob; a single file becomes a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def stream_log(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A session log read as a stream of Parquet files, with the declared schema."""
    reader = spark.readStream.schema(schemas.SESSION_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_path(path))


class VersionedTable:
    """A Parquet table whose every micro-batch commit is a new `epoch=<n>-<tag>` folder."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _committed(self) -> list[tuple[int, str]]:
        p, fs = _fs(self.spark, self.root)
        if not fs.exists(p):
            return []
        out = []
        for st in fs.listStatus(p):
            name = st.getPath().getName()
            if not name.startswith("epoch="):
                continue
            full = os.path.join(self.root, name)
            marker, mfs = _fs(self.spark, os.path.join(full, "_SUCCESS"))
            if mfs.exists(marker):
                out.append((int(name[len("epoch="):].split("-")[0]), full))
        return sorted(out)

    def latest(self) -> str | None:
        versions = self._committed()
        return versions[-1][1] if versions else None

    def read(self) -> DataFrame:
        path = self.latest()
        if path is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(path)

    def all_versions(self) -> DataFrame:
        """Union of every committed version (for append-only tables)."""
        paths = [p for _, p in self._committed()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def has_epoch(self, epoch: int) -> bool:
        return any(e == epoch for e, _ in self._committed())

    def commit(self, df: DataFrame, epoch: int) -> None:
        if self.has_epoch(epoch):
            return
        path = os.path.join(self.root, f"epoch={epoch:012d}-{uuid.uuid4().hex[:8]}")
        df.select(*self.schema.fieldNames()).write.mode("errorifexists").parquet(path)

    def merger(self, contribution: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame, DataFrame], DataFrame]):
        """A foreachBatch function: fold the batch's contribution into the newest version."""

        def apply(batch: DataFrame, epoch: int) -> None:
            if self.has_epoch(epoch):
                return
            self.commit(merge(self.read(), contribution(batch)), epoch)

        return apply

    def appender(self, rows: Callable[[DataFrame, DataFrame], DataFrame]):
        """A foreachBatch function that appends the batch's new rows (given everything so far) as a version."""

        def apply(batch: DataFrame, epoch: int) -> None:
            if self.has_epoch(epoch):
                return
            self.commit(rows(batch, self.all_versions()), epoch)

        return apply
