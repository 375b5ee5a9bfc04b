import pytest
from pyspark.sql import functions as F

from compare import assert_same
from conftest import data_dirs, duck_for
from slatewise.operators import sampling
from slatewise.plans import sampling as S


@pytest.mark.parametrize("data_dir", data_dirs())
@pytest.mark.parametrize("job,sql", [(S.last_clickout_holdout, S.LAST_CLICKOUT_HOLDOUT_SQL), (S.mask_last_clickout, S.MASK_LAST_CLICKOUT_SQL)],
                         ids=["last_clickout_holdout", "mask_last_clickout"])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same(job(spark, data_dir), duck_for(data_dir).sql(sql))


def test_random_split_share_and_stability(spark, sf001):
    a = S.random_split(spark, sf001)
    n = a.count()
    assert n >= 10000
    share = a.filter(F.col("split") == "test").count() / n
    assert abs(share - 0.2) <= 0.01
    b = S.random_split(spark, sf001).repartition(5)
    assert a.exceptAll(b).count() == 0


def test_session_split_share(spark, sf001):
    a = S.session_split(spark, sf001)
    share = a.filter(F.col("split") == "test").count() / a.count()
    assert abs(share - 0.2) <= 0.05


@pytest.mark.parametrize("data_dir", data_dirs())
def test_undersample_balances_exactly(spark, data_dir):
    u = S.undersample(spark, data_dir)
    counts = dict(u.groupBy("label").count().collect())
    assert counts.get(0) == counts.get(1)
    again = S.undersample(spark, data_dir)
    assert u.exceptAll(again).count() == 0


def test_adasyn_balances_and_interpolates(spark, sf001):
    out = S.adasyn(spark, sf001)
    c = dict(out.groupBy("label").count().collect())
    assert abs(c[1] - c[0]) <= 0.05 * c[0]
    synth = out.filter("synthetic")
    assert synth.filter(F.col("label") != 1).count() == 0
    # synthetic rows stay inside the range of the clicked rows
    rng = out.filter("not synthetic and label = 1").agg(F.min("price"), F.max("price")).first()
    bad = synth.filter((F.col("price") < rng[0] - 1e-9) | (F.col("price") > rng[1] + 1e-9)).count()
    assert bad == 0


@pytest.mark.parametrize("data_dir", data_dirs())
def test_adasyn_returns_every_candidate(spark, data_dir):
    kept = S.adasyn(spark, data_dir).filter("not synthetic").count()
    assert kept == S.random_split(spark, data_dir).count()


def test_adasyn_is_the_same_in_small_blocks(spark):
    rows = [(i, (i * 37) % 101 if i % 19 else None, i % 2, int(i % 7 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "id int, price int, cell int, label int")

    def run(block):
        return sampling.adasyn(df, ["price", "cell"], ["cell"], "price", ["id"], k=3, block=block).collect()

    whole, cut = run(10**6), run(11)
    assert sorted(map(str, whole)) == sorted(map(str, cut))
    assert sum(r.label for r in whole) == pytest.approx(sum(1 - r.label for r in whole), rel=0.05)
