"""Where jobs write, and the writers themselves.

Jobs write into the shared folder the cluster names in `spark.checkpoint.dir`,
one fresh sub-folder per run, so a rerun never overwrites or deletes anything
it did not make itself. Only when the setting is absent and Spark runs in local
mode does the library create its own folder for it.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="slatewise-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of `job` under the checkpoint root (on whatever filesystem it names)."""
    path = os.path.join(checkpoint_root(spark), "slatewise", job, "run-" + uuid.uuid4().hex[:12])
    p, fs = _hadoop_path(spark, path)
    fs.mkdirs(p)
    return path


def write_small_text(spark: SparkSession, path: str, text: str) -> str:
    """Write a short report file through the cluster filesystem (never over an existing file)."""
    p, fs = _hadoop_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return path


def write_csv(df: DataFrame, path: str, overwrite: bool = False) -> str:
    """CSV with a header; one file per partition, as Spark writes it."""
    df.write.mode("overwrite" if overwrite else "errorifexists").option("header", True).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, overwrite: bool = False, partition_by: list[str] | None = None) -> str:
    writer = df.write.mode("overwrite" if overwrite else "errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_text(df: DataFrame, column: str, path: str, overwrite: bool = False) -> str:
    """One value per line, in the DataFrame's order within each file."""
    df.select(column).write.mode("overwrite" if overwrite else "errorifexists").text(path)
    return path


def write_json(df: DataFrame, path: str, overwrite: bool = False) -> str:
    df.write.mode("overwrite" if overwrite else "errorifexists").json(path)
    return path


def committed(spark: SparkSession, path: str) -> bool:
    """True once a Spark write to `path` has committed (its _SUCCESS marker exists)."""
    p, fs = _hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def free_try(spark: SparkSession, folder: str) -> tuple[str, bool]:
    """Where a result under `folder` is or will be written, and whether it is complete.

    A stop in the middle of a write leaves a try without commit marker; the next one goes beside it.
    """
    attempt = 0
    while True:
        path = os.path.join(folder, f"try={attempt}")
        if committed(spark, path):
            return path, True
        p, fs = _hadoop_path(spark, path)
        if not fs.exists(p):
            return path, False
        attempt += 1


def data_version(spark: SparkSession, paths: list[str]) -> str:
    """Changes when files are added to, removed from or rewritten in one of the given tables."""
    parts = []
    for path in paths:
        p, fs = _hadoop_path(spark, path)
        size = fs.getContentSummary(p)
        parts.append(f"{fs.makeQualified(p)}:{size.getLength()}:{size.getFileCount()}:{fs.getFileStatus(p).getModificationTime()}")
    return hashlib.sha256("\n".join(parts).encode()).hexdigest()[:16]


def shared_folder(spark: SparkSession, name: str, paths: list[str], parameters: dict[str, object]) -> str:
    """The folder for a result that later jobs may reuse: named by its input tables as they are now and all parameters."""
    given = hashlib.sha256(repr(sorted(parameters.items())).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "slatewise", name, f"{data_version(spark, paths)}-{given}")
