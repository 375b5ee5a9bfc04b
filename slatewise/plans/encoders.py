"""Encoding and scaling jobs: categorical codes, target and mean encodings, scalers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.operators import encode, prepare, ranking, slates
from slatewise.sources.tables import read_table

FIRST_SEEN_ORDER = ["timestamp", "session_id", "step"]


def _train_cands(spark: SparkSession, data_dir: str, clicks_only: bool) -> DataFrame:
    train = prepare.distinct_rows(read_table(spark, data_dir, "train_sessions"))
    outs = prepare.clicks(train) if clicks_only else prepare.clickouts(train)
    return slates.explode_with_slate_stats(
        outs, keep=["user_id", "session_id", "timestamp", "step", "reference", "platform", "device", "city"]
    )


def _test_target_cands(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranking.target_candidates(read_table(spark, data_dir, "test_sessions"))


def encode_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for platform, city and device by first appearance in the training, then the test log."""
    frames = [read_table(spark, data_dir, "train_sessions"), read_table(spark, data_dir, "test_sessions")]
    return encode.encode_first_seen(frames, ["platform", "city", "device"], FIRST_SEEN_ORDER)


def extend_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training city codes, extended with the test log's new cities after them."""
    train = read_table(spark, data_dir, "train_sessions")
    test = read_table(spark, data_dir, "test_sessions")
    old = encode.encode_first_seen([train], ["city"], FIRST_SEEN_ORDER).select("value", "code")
    return encode.extend_vocabulary(old, test, "city", FIRST_SEEN_ORDER)


def encode_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for platform and device in sorted value order."""
    return encode.encode_sorted(read_table(spark, data_dir, "train_sessions"), ["platform", "device"])


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device and platform indicators of every test event, vocabulary from the training log.

    The vocabulary (distinct devices and site codes) is a short list of
    column names, read to the driver the way a pivot reads its values.
    """
    train = read_table(spark, data_dir, "train_sessions")
    vocab = {
        c: sorted(r[0] for r in train.select(c).filter(F.col(c).isNotNull()).distinct().collect())
        for c in ("device", "platform")
    }
    test = prepare.distinct_rows(read_table(spark, data_dir, "test_sessions"))
    return encode.one_hot(test, ["device", "platform"], vocab, keep=["session_id", "timestamp", "step"])


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training click rates by platform, device, position and price rank, on test target candidates."""
    train = _train_cands(spark, data_dir, clicks_only=True)
    out = encode.target_encode(train, _test_target_cands(spark, data_dir), ["platform", "device", "position", "price_rank"])
    return out.select("session_id", "step", "position", "platform_rate", "device_rate", "position_rate", "price_rank_rate")


def mean_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training mean price by city, position and platform, on test target candidates."""
    train = _train_cands(spark, data_dir, clicks_only=False)
    names = {"city": "city_price", "position": "position_price", "platform": "platform_price"}
    out = encode.mean_encode(train, _test_target_cands(spark, data_dir), ["city", "position", "platform"], "price", names)
    return out.select("session_id", "step", "position", "city_price", "position_price", "platform_price")


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of price, position and slate length of test target candidates, fitted on training."""
    train = _train_cands(spark, data_dir, clicks_only=False)
    out = encode.standardize(train, _test_target_cands(spark, data_dir), ["price", "position", "list_len"])
    return out.select("session_id", "step", "position", "price_z", "position_z", "list_len_z")


def l2_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length (price, position, slate length) of every training candidate."""
    c = _train_cands(spark, data_dir, clicks_only=False)
    out = encode.l2_normalize(c, ["price", "position", "list_len"])
    return out.select("session_id", "timestamp", "step", "position", "price_n", "position_n", "list_len_n")


def gauss_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal score of every distinct training slate price by its rank."""
    c = _train_cands(spark, data_dir, clicks_only=False)
    return encode.gauss_rank(c, "price")


def group_quantile_bins(spark: SparkSession, data_dir: str, q: int = 40) -> DataFrame:
    """Equal-count bins of each city's distinct training slate prices."""
    c = _train_cands(spark, data_dir, clicks_only=False)
    return encode.group_quantile_bins(c, "city", "price", q)


def hash_features(spark: SparkSession, data_dir: str, buckets: int = 10000) -> DataFrame:
    """User and movie ids of every rating hashed into `buckets` buckets."""
    r = read_table(spark, data_dir, "movie_ratings")
    return r.select(
        "user_id",
        "movie_id",
        encode.hash_buckets("user_id", buckets).alias("user_bucket"),
        encode.hash_buckets("movie_id", buckets).alias("movie_bucket"),
    )


_CODES = """
m AS (SELECT "column", value, f, timestamp, session_id, step,
             row_number() OVER (PARTITION BY "column", value ORDER BY f, timestamp, session_id, step) AS k
      FROM s WHERE value IS NOT NULL),
c AS (SELECT "column", value,
             (row_number() OVER (PARTITION BY "column" ORDER BY f, timestamp, session_id, step, value) - 1)::INT AS code
      FROM m WHERE k = 1)
"""

ENCODE_FIRST_SEEN_SQL = f"""
WITH u AS (SELECT 0 AS f, * FROM train_sessions UNION ALL SELECT 1, * FROM test_sessions),
s AS (SELECT 'platform' AS "column", platform AS value, f, timestamp, session_id, step FROM u
      UNION ALL SELECT 'city', city, f, timestamp, session_id, step FROM u
      UNION ALL SELECT 'device', device, f, timestamp, session_id, step FROM u),
{_CODES}
SELECT "column", value, code FROM c
"""

EXTEND_VOCABULARY_SQL = """
WITH a AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY timestamp, session_id, step) AS k,
                  timestamp, session_id, step FROM train_sessions),
old AS (SELECT city AS value, (row_number() OVER (ORDER BY timestamp, session_id, step, city) - 1)::INT AS code FROM a WHERE k = 1),
b AS (SELECT city, row_number() OVER (PARTITION BY city ORDER BY timestamp, session_id, step) AS k,
             timestamp, session_id, step FROM test_sessions WHERE city NOT IN (SELECT value FROM old)),
new AS (SELECT city AS value, ((SELECT count(*) FROM old) + row_number() OVER (ORDER BY timestamp, session_id, step, city) - 1)::INT AS code
        FROM b WHERE k = 1)
SELECT value, code, false AS is_new FROM old UNION ALL SELECT value, code, true FROM new
"""

ENCODE_SORTED_SQL = """
WITH s AS (SELECT DISTINCT 'platform' AS "column", platform AS value FROM train_sessions
           UNION SELECT DISTINCT 'device', device FROM train_sessions)
SELECT "column", value, (row_number() OVER (PARTITION BY "column" ORDER BY value) - 1)::INT AS code FROM s
"""

_CANDS = """
  SELECT user_id, session_id, timestamp, step, reference, platform, device, city,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1))::INT AS position,
         string_split(prices, '|') AS pl, len(string_split(impressions, '|')) AS list_len
"""
_TRAIN_CANDS = f"""
tr AS (SELECT *, try_cast(pl[position] AS INTEGER) AS price FROM ({_CANDS} FROM (SELECT DISTINCT * FROM train_sessions)
       WHERE action_type = 'clickout item' AND impressions IS NOT NULL {{cond}}))
"""
_TEST_CANDS = f"""
tg AS (SELECT user_id, session_id, timestamp, step, min(impressions) AS impressions, min(prices) AS prices,
              min(platform) AS platform, min(city) AS city, min(device) AS device
       FROM test_sessions WHERE action_type = 'clickout item' AND reference IS NULL GROUP BY ALL),
te AS (SELECT *, try_cast(pl[position] AS INTEGER) AS price FROM (
  SELECT user_id, session_id, timestamp, step, NULL AS reference, platform, device, city,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1))::INT AS position,
         string_split(prices, '|') AS pl, len(string_split(impressions, '|')) AS list_len
  FROM tg WHERE impressions IS NOT NULL))
"""

MEAN_ENCODE_SQL = (
    "WITH "
    + _TRAIN_CANDS.format(cond="")
    + ","
    + _TEST_CANDS
    + """
SELECT te.session_id, te.step, te.position,
  (SELECT avg(price) FROM tr WHERE tr.city = te.city) AS city_price,
  (SELECT avg(price) FROM tr WHERE tr.position = te.position) AS position_price,
  (SELECT avg(price) FROM tr WHERE tr.platform = te.platform) AS platform_price
FROM te
"""
)

STANDARDIZE_SQL = (
    "WITH "
    + _TRAIN_CANDS.format(cond="")
    + ","
    + _TEST_CANDS
    + """,
m AS (SELECT avg(price) mp, stddev_pop(price) sp, avg(position) mq, stddev_pop(position) sq,
             avg(list_len) ml, stddev_pop(list_len) sl FROM tr)
SELECT te.session_id, te.step, te.position,
  CASE WHEN sp > 0 THEN (te.price - mp) / sp ELSE 0.0 END AS price_z,
  CASE WHEN sq > 0 THEN (te.position - mq) / sq ELSE 0.0 END AS position_z,
  CASE WHEN sl > 0 THEN (te.list_len - ml) / sl ELSE 0.0 END AS list_len_z
FROM te, m
"""
)

# Scaled ranks x only; the inverse error function of x is checked separately.
GAUSS_RANK_SCALED_SQL = (
    "WITH "
    + _TRAIN_CANDS.format(cond="")
    + """,
d AS (SELECT DISTINCT price FROM tr WHERE price IS NOT NULL),
r AS (SELECT price, row_number() OVER (ORDER BY price) - 1 AS r, count(*) OVER () AS n FROM d)
SELECT price, CASE WHEN n > 1 THEN greatest(least(2.0 * r / (n - 1) - 1, 1 - 1e-9), -(1 - 1e-9)) END AS x FROM r
"""
)

GROUP_QUANTILE_BINS_SQL = (
    "WITH "
    + _TRAIN_CANDS.format(cond="")
    + """,
d AS (SELECT DISTINCT city, price FROM tr WHERE price IS NOT NULL),
r AS (SELECT city, price, row_number() OVER (PARTITION BY city ORDER BY price) - 1 AS r,
             count(*) OVER (PARTITION BY city) AS n FROM d)
SELECT city, price, CASE WHEN n = 1 THEN 0 ELSE greatest(0, ceil(r * least(40, n) / (n - 1)) - 1) END::INT AS bin FROM r
"""
)
