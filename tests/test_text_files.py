"""Rows survive delimited text files whatever their texts hold, and row ranges make up the whole log."""

import csv

import pytest
from pyspark.sql.types import StructType

from compare import assert_same_frames
from conftest import data_dirs
from slatewise import schemas
from slatewise.plans import sampling
from slatewise.sources.tables import read_delimited, read_sessions, read_table

# Made-up texts that delimited files often damage.
AWKWARD = ["a,b", 'say "hi"', '"', "back\\slash\\", 'mixed \\" one', "two\nlines", "carriage\r\nreturn", "tab\there", "  spaces  ", "NA", "null", "São Paulo", "#no comment", "0012", None]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_session_csv(spark, tmp_path, quoting):
    rows = [(f"u{i}", text, 10**10 + i, i, "clickout item", text, text, text, "mobile", text, "1|2", "3|4") for i, text in enumerate(AWKWARD)]
    with open(tmp_path / "log.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, quoting=quoting, lineterminator="\n")
        writer.writerow(["index", *schemas.SESSION_LOG.names])
        writer.writerows([i, *row] for i, row in enumerate(rows))
    got = read_sessions(spark, str(tmp_path / "log.csv"), "csv")
    assert got.schema == schemas.SESSION_LOG
    assert sorted(map(tuple, got.collect())) == sorted(rows)


def test_tab_separated_without_header(spark, tmp_path):
    with open(tmp_path / "t.tsv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, delimiter="\t", lineterminator="\n").writerows([[i, text, -1] for i, text in enumerate(AWKWARD)])
    got = read_delimited(spark, str(tmp_path / "t.tsv"), StructType.fromDDL("a long, b string, c int"), columns=["b", "a"])
    assert [tuple(r) for r in got.orderBy("a").collect()] == [(text, i) for i, text in enumerate(AWKWARD)]


@pytest.mark.parametrize("data_dir", data_dirs())
def test_row_ranges(spark, data_dir):
    log = read_table(spark, data_dir, "train_sessions")
    whole = sampling.row_range(spark, data_dir)
    count = log.count()
    assert_same_frames(whole.drop("row_number"), log)
    assert sorted(r.row_number for r in whole.select("row_number").collect()) == list(range(count))
    part = sampling.row_range(spark, data_dir, 100, 50)
    assert_same_frames(part, whole.where("row_number between 100 and 149"))
    assert sampling.row_range(spark, data_dir, count, 5).count() == 0
    times = [r.timestamp for r in whole.orderBy("row_number").select("timestamp").collect()]
    assert times == sorted(times, key=lambda t: (t is not None, t))
