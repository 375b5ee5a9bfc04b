import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

TABLES = [
    "train_sessions",
    "test_sessions",
    "ground_truth",
    "submission",
    "candidate_scores",
    "item_metadata",
    "platform_zones",
    "movie_ratings",
    "movie_genres",
    "movie_actors",
    "conversion_log",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def data_dirs():
    """The scale folders the oracle tests run on: sf0.01 and the odd copy."""
    root = data_root()
    dirs = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    for cand in (os.path.join(root, "odd"), odd):
        if os.path.isdir(cand):
            dirs.append(cand)
            break
    return dirs


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="slatewise-test-ckpt-")
    s = (
        SparkSession.builder.master("local[*]")
        .appName("slatewise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "6g")
        .config("spark.checkpoint.dir", ckpt)
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(ckpt)
    yield s
    s.stop()


def duck_for(data_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, t + ".parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def sf001():
    return os.path.join(data_root(), "sf0.01")
