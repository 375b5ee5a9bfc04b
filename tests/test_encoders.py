import math
import statistics

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dirs, duck_for
from slatewise.plans import encoders as E

CASES = [
    (E.encode_first_seen, E.ENCODE_FIRST_SEEN_SQL),
    (E.extend_vocabulary, E.EXTEND_VOCABULARY_SQL),
    (E.encode_sorted, E.ENCODE_SORTED_SQL),
    (E.mean_encode, E.MEAN_ENCODE_SQL),
    (E.standardize, E.STANDARDIZE_SQL),
    (E.group_quantile_bins, E.GROUP_QUANTILE_BINS_SQL),
]


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir).sql(sql))


@pytest.mark.parametrize("data_dir", data_dirs())
def test_gauss_rank_against_scaled_ranks(spark, data_dir):
    x = {r[0]: r[1] for r in duck_for(data_dir).sql(E.GAUSS_RANK_SCALED_SQL).fetchall()}
    got = {r["price"]: r["value"] for r in E.gauss_rank(spark, data_dir).collect()}
    assert set(got) == set(x)
    for price, v in got.items():
        want = None if x[price] is None else statistics.NormalDist().inv_cdf((x[price] + 1) / 2) / math.sqrt(2)
        assert (v is None and want is None) or math.isclose(v, want, rel_tol=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("data_dir", data_dirs())
def test_target_encode_rates_are_training_means(spark, data_dir):
    out = E.target_encode(spark, data_dir)
    rows = out.collect()
    assert rows, "no test candidates"
    for r in rows:
        for c in ("platform_rate", "device_rate", "position_rate", "price_rank_rate"):
            assert r[c] is None or 0.0 <= r[c] <= 1.0
    # position rates agree with a direct count over training candidates
    sql = """
    WITH c AS (SELECT reference, unnest(string_split(impressions, '|')) AS item,
                      unnest(range(1, len(string_split(impressions, '|')) + 1)) AS position
               FROM (SELECT DISTINCT * FROM train_sessions) WHERE action_type = 'clickout item' AND reference IS NOT NULL
                 AND impressions IS NOT NULL)
    SELECT position, avg((item = reference)::INT) FROM c GROUP BY position"""
    want = dict(duck_for(data_dir).sql(sql).fetchall())
    for r in rows:
        if r["position"] in want:
            assert math.isclose(r["position_rate"], want[r["position"]], rel_tol=1e-9)
        else:
            assert r["position_rate"] is None


@pytest.mark.parametrize("data_dir", data_dirs())
def test_one_hot_has_one_flag_per_family(spark, data_dir):
    df = E.one_hot(spark, data_dir)
    dev = [c for c in df.columns if c.startswith("device_")]
    plat = [c for c in df.columns if c.startswith("platform_")]
    assert dev and plat
    sums = df.select(sum(F.col(c) for c in dev).alias("d"), sum(F.col(c) for c in plat).alias("p")).distinct().collect()
    for r in sums:
        assert r["d"] in (0, 1) and r["p"] in (0, 1)


def test_hash_features_are_stable(spark, sf001):
    a = E.hash_features(spark, sf001)
    b = E.hash_features(spark, sf001).repartition(7)
    assert a.exceptAll(b).count() == 0
    assert a.filter((F.col("user_bucket") < 0) | (F.col("user_bucket") >= 10000)).count() == 0
