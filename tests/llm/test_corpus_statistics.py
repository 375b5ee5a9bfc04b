"""Periodic runs, importance resampling and min-max near copies against plain versions, on small rows."""

import random

import numpy as np
import pytest

import brute
from slatewise.llm.minmax import band_count, signature_bands
from slatewise.llm.periods import find_runs
from slatewise.llm.resampling import kth_smallest, resample


def made_up_sequences():
    """Sequences with many overlapping periods, made up for these tests."""
    rng = random.Random(3)
    a, b = [0], [0, 1]
    while len(b) < 60:
        a, b = b, b + a
    yield b
    yield ([0, 1] * 8 + [0]) * 4
    for _ in range(150):
        out = []
        while len(out) < 50:
            part = [rng.randrange(3) for _ in range(rng.randint(1, 9))]
            out += part * rng.randint(1, 5) + out[-rng.randint(1, 20) :]
        yield out


def test_runs_of_words():
    codes = np.random.default_rng(1).integers(1, 1 << 63, 3, dtype=np.uint64)
    for least in (2, 12):
        for words in made_up_sequences():
            got = find_runs(codes[words], np.zeros(len(words), int), least)
            assert list(zip(*(x.tolist() for x in got))) == brute.word_runs(words, least)


def test_resampling_draws_repeated_rows_once_each(spark):
    text = " ".join(f"w{i}" for i in range(25))
    rows = spark.createDataFrame([(7, text)] * 10 + [(None, text)], "doc_id long, text string")
    ranks = [row["rank"] for row in resample(rows, rows, 50).collect()]
    assert sorted(r for r in ranks if r) == [1, 2, 3, 4, 5] and len(ranks) == 11


def test_kth_smallest_key(spark):
    rng = random.Random(2)
    keys = [(rng.randrange(4), rng.randrange(3), i) for i in range(300)]
    rows = spark.createDataFrame(keys, "a long, b long, c long").repartition(4)
    for k in (1, 2, 150, 299, 300):
        assert kth_smallest(rows, ["a", "b", "c"], k) == sorted(keys)[k - 1]
    assert kth_smallest(rows, ["a", "b", "c"], 301) is None


def test_bands_find_pairs_at_the_limit():
    """Of 3,000 pairs of sets with a similarity of exactly 0.8, all share a band; values agree as often as that."""
    rng = np.random.default_rng(4)
    values = rng.integers(1, 1 << 63, (3000, 20), dtype=np.uint64)
    left, right = values[:, :18], np.delete(values, [0, 1], axis=1)
    bounds = np.arange(0, 3000 * 18 + 1, 18)
    same = signature_bands(left.ravel(), bounds, band_count()) == signature_bands(right.ravel(), bounds, band_count())
    assert same.any(axis=1).all()
    assert abs(same.mean() - 0.8**4) < 0.02
