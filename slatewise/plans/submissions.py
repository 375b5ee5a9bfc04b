"""Ranking jobs that turn a test log into a submission, and the jobs that check one.

Each job takes the Spark session and the folder holding the input tables and
returns a DataFrame; jobs whose purpose is a file also write it (into a fresh
run folder under the checkpoint root) and return what they wrote.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.operators import evaluate, items, prepare, ranking
from slatewise.sources import storage
from slatewise.sources.tables import read_table, table_path

SUBMISSION_COLUMNS = evaluate.SUBMISSION_COLUMNS


def _write_submission(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """Write a submission CSV with a header and read it back with its schema."""
    from slatewise import schemas

    path = os.path.join(storage.run_folder(spark, job), "submission.csv")
    storage.write_csv(df.select(*SUBMISSION_COLUMNS), path)
    return spark.read.schema(schemas.SUBMISSION).option("header", True).csv(path)


def popularity_ranking(spark: SparkSession, data_dir: str, days: float = 7) -> DataFrame:
    """Order each target slate by click-outs of the last `days` of the training log."""
    train = read_table(spark, data_dir, "train_sessions")
    test = read_table(spark, data_dir, "test_sessions")
    recent = prepare.recent_events(prepare.clicks(prepare.distinct_rows(train)), days, reference=train)
    pop = items.item_popularity(recent)
    return ranking.for_every_target(ranking.rank_by_popularity(ranking.target_candidates(test), pop), test)


def popularity_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day popularity ranking of every target slate, written as the submission CSV."""
    return _write_submission(spark, popularity_ranking(spark, data_dir, 7), "popularity_submission")


def last_day_popularity_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity ranking from the last 24 hours of the training log only."""
    return _write_submission(spark, popularity_ranking(spark, data_dir, 1), "last_day_popularity_submission")


def blend_submission(spark: SparkSession, data_dir: str, price_sign: float = -1.0) -> DataFrame:
    """Rank by z(clicks) + z(property count) + price_sign * z(price), over all target candidates."""
    train = read_table(spark, data_dir, "train_sessions")
    test = read_table(spark, data_dir, "test_sessions")
    catalog = read_table(spark, data_dir, "item_metadata")
    clicks = prepare.clicks(prepare.distinct_rows(train))
    return ranking.for_every_target(ranking.rank_by_blend(ranking.target_candidates(test), clicks, catalog, price_sign), test)


def typical_price_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each target slate by closeness of price to the slate's mean price."""
    test = read_table(spark, data_dir, "test_sessions")
    return ranking.for_every_target(ranking.rank_by_typical_price(ranking.target_candidates(test)), test)


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turn stored per-candidate model scores into a submission and write it."""
    test = read_table(spark, data_dir, "test_sessions")
    scores = read_table(spark, data_dir, "candidate_scores")
    ranked = ranking.for_every_target(ranking.rank_by_candidate_scores(ranking.target_candidates(test), scores), test)
    return _write_submission(spark, ranked, "score_ranking")


def attach_submission_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the template submission's lists with score-ranked lists matched by session."""
    test = read_table(spark, data_dir, "test_sessions")
    scores = read_table(spark, data_dir, "candidate_scores")
    template = read_table(spark, data_dir, "submission")
    ranked = ranking.for_every_target(ranking.rank_by_candidate_scores(ranking.target_candidates(test), scores), test)
    return ranking.attach_submission_keys(template, ranked)


def verify_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column, duplicate and session-set checks of the given submission."""
    sub = read_table(spark, data_dir, "submission")
    test = read_table(spark, data_dir, "test_sessions")
    given = spark.read.parquet(table_path(data_dir, "submission")).columns  # as handed in, before the schema applies
    return evaluate.verify_submission(sub, test, given)


def score_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR of the given submission against the ground truth, with coverage."""
    sub = read_table(spark, data_dir, "submission")
    truth = read_table(spark, data_dir, "ground_truth")
    return evaluate.score_submission(sub, truth)


def displayed_order_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR of the truth's slates as they were shown: what a ranker has to beat."""
    items = C.long_list("impressions")
    found = F.size(F.filter(items, lambda i: i == F.col("reference"))) == 1
    score = F.when(found, 1 / F.array_position(items, F.col("reference"))).otherwise(0.0)
    return read_table(spark, data_dir, "ground_truth").agg(F.avg(score).alias("mrr"), F.count("*").alias("targets"))


def ranker_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR of four simple rankers on every day of the training log, each day ranked by what earlier days show."""
    train = read_table(spark, data_dir, "train_sessions")
    path = os.path.join(storage.run_folder(spark, "ranker_backtest"), "clickouts")
    storage.write_parquet(evaluate.clickouts_to_rank(train), path)
    return evaluate.daily_mrr(spark.read.parquet(path))


def mrr_from_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reciprocal rank of the stored candidate scores per truth session, and their mean."""
    truth = read_table(spark, data_dir, "ground_truth")
    scores = read_table(spark, data_dir, "candidate_scores")
    return evaluate.mrr_from_scores(truth, scores)


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.labelled_scores(read_table(spark, data_dir, "candidate_scores"), read_table(spark, data_dir, "ground_truth"))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True versus predicted click (score > 0.5) of the stored scores."""
    return evaluate.confusion_matrix(_labelled(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall and F1 of the stored scores."""
    return evaluate.classification_report(_labelled(spark, data_dir))


def threshold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 at 0.5 and log loss of the stored scores."""
    return evaluate.threshold_metrics(_labelled(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC of the stored scores against the clicked items."""
    return evaluate.roc_auc(_labelled(spark, data_dir))


def audit_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality counts of both logs."""
    train = read_table(spark, data_dir, "train_sessions")
    test = read_table(spark, data_dir, "test_sessions")
    return evaluate.audit_counts(train, "train").unionByName(evaluate.audit_counts(test, "test"))


def popularity_mrr(spark: SparkSession, data_dir: str) -> DataFrame:
    """MRR of the seven-day popularity ranking against the ground truth."""
    truth = read_table(spark, data_dir, "ground_truth")
    return evaluate.score_submission(popularity_ranking(spark, data_dir, 7), truth).withColumn(
        "ranker", F.lit("popularity_7d")
    )


# SQL (DuckDB dialect, tables as views under their own names) stating what the
# jobs above return; the test suite runs both and compares.


def _every_target_sql(ranked: str) -> str:
    return f"""
WITH ranked AS ({ranked})
SELECT user_id, session_id, timestamp, step, item_recommendations
FROM (SELECT DISTINCT user_id, session_id, timestamp, step FROM test_sessions
      WHERE action_type = 'clickout item' AND reference IS NULL)
LEFT JOIN ranked USING (user_id, session_id, timestamp, step)
"""


_TARGET_CANDIDATES_SQL = """
tg AS (
  SELECT user_id, session_id, timestamp, step, min(impressions) AS impressions
  FROM test_sessions WHERE action_type = 'clickout item' AND reference IS NULL
  GROUP BY ALL),
cand AS (
  SELECT user_id, session_id, timestamp, step,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS pos
  FROM tg WHERE impressions IS NOT NULL)
"""


def _popularity_sql(seconds: int) -> str:
    return f"""
WITH t AS (SELECT DISTINCT * FROM train_sessions),
cut AS (SELECT max(timestamp) - {seconds} AS c FROM train_sessions),
pop AS (
  SELECT reference, count(*) AS n FROM t, cut
  WHERE action_type = 'clickout item' AND reference IS NOT NULL AND timestamp > c
  GROUP BY reference),
{_TARGET_CANDIDATES_SQL}
SELECT user_id, session_id, timestamp, step,
       string_agg(item, ' ' ORDER BY (n IS NULL), n DESC, pos) AS item_recommendations
FROM cand LEFT JOIN pop ON cand.item = pop.reference
GROUP BY ALL
"""


POPULARITY_SUBMISSION_SQL = _every_target_sql(_popularity_sql(604800))
LAST_DAY_POPULARITY_SUBMISSION_SQL = _every_target_sql(_popularity_sql(86400))

TYPICAL_PRICE_SUBMISSION_SQL = _every_target_sql(
    """
WITH tg AS (
  SELECT user_id, session_id, timestamp, step, min(impressions) AS impressions, min(prices) AS prices
  FROM test_sessions WHERE action_type = 'clickout item' AND reference IS NULL
  GROUP BY ALL),
cand AS (
  SELECT user_id, session_id, timestamp, step,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS pos,
         string_split(prices, '|') AS pl
  FROM tg WHERE impressions IS NOT NULL),
priced AS (SELECT *, try_cast(pl[pos] AS INTEGER) AS price FROM cand),
m AS (SELECT *, avg(price) OVER (PARTITION BY user_id, session_id, timestamp, step) AS mp FROM priced)
SELECT user_id, session_id, timestamp, step,
       string_agg(item, ' ' ORDER BY (price IS NULL), abs(price - mp), pos) AS item_recommendations
FROM m GROUP BY ALL
"""
)

SCORE_RANKING_SQL = _every_target_sql(
    f"""
WITH s AS (SELECT session_id, step, item_id, max(score) AS score FROM candidate_scores GROUP BY ALL),
{_TARGET_CANDIDATES_SQL}
SELECT user_id, cand.session_id, timestamp, cand.step,
       string_agg(item, ' ' ORDER BY (score IS NULL), score DESC, pos) AS item_recommendations
FROM cand LEFT JOIN s ON cand.session_id = s.session_id AND cand.step = s.step
  AND try_cast(cand.item AS BIGINT) = s.item_id
GROUP BY ALL
"""
)

BLEND_SUBMISSION_SQL = _every_target_sql(
    f"""
WITH t AS (SELECT DISTINCT * FROM train_sessions),
clk AS (SELECT reference, count(*) AS n FROM t
        WHERE action_type = 'clickout item' AND reference IS NOT NULL GROUP BY reference),
props AS (
  SELECT item_id, CASE WHEN properties IS NULL THEN NULL ELSE
    len(list_distinct(list_filter(list_transform(string_split(properties, '|'), lambda x: trim(x)), lambda x: x <> ''))) END AS np
  FROM item_metadata),
tg AS (
  SELECT user_id, session_id, timestamp, step, min(impressions) AS impressions, min(prices) AS prices
  FROM test_sessions WHERE action_type = 'clickout item' AND reference IS NULL
  GROUP BY ALL),
cand AS (
  SELECT user_id, session_id, timestamp, step,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS pos,
         string_split(prices, '|') AS pl
  FROM tg WHERE impressions IS NOT NULL),
f AS (
  SELECT cand.*, coalesce(clk.n, 0)::DOUBLE AS n, props.np::DOUBLE AS np,
         try_cast(pl[pos] AS DOUBLE) AS price
  FROM cand LEFT JOIN clk ON cand.item = clk.reference
  LEFT JOIN props ON try_cast(cand.item AS BIGINT) = props.item_id),
g AS (SELECT avg(n) mn, stddev_samp(n) sn, avg(np) mp, stddev_samp(np) sp, avg(price) mr, stddev_samp(price) sr FROM f),
sc AS (SELECT f.*, (n - mn) / sn + (np - mp) / sp - (price - mr) / sr AS score FROM f, g)
SELECT user_id, session_id, timestamp, step,
       string_agg(item, ' ' ORDER BY (score IS NULL), round(score, 9) DESC, pos) AS item_recommendations
FROM sc GROUP BY ALL
"""
)

SCORE_SUBMISSION_SQL = """
WITH j AS (
  SELECT s.user_id, s.session_id, s.timestamp, s.step,
         string_split(trim(s.item_recommendations), ' ') AS recs, g.reference::VARCHAR AS ref
  FROM submission s JOIN ground_truth g USING (user_id, session_id, timestamp, step)),
r AS (
  SELECT *, CASE WHEN recs IS NULL THEN 0.0
                 WHEN len(list_filter(recs, lambda x: x = ref)) = 1 THEN 1.0 / list_position(recs, ref)
                 ELSE 0.0 END AS rr FROM j)
SELECT (SELECT avg(rr) FROM r) AS mrr, (SELECT count(*) FROM r) AS matched,
       (SELECT count(*) FROM ground_truth) AS truth_rows,
       (SELECT count(*) FROM (SELECT DISTINCT user_id, session_id, timestamp, step FROM r))
         / (SELECT count(*) FROM ground_truth) AS coverage
"""

VERIFY_SUBMISSION_SQL = """
WITH tg AS (SELECT DISTINCT session_id FROM test_sessions WHERE action_type = 'clickout item' AND reference IS NULL),
sb AS (SELECT DISTINCT session_id FROM submission),
dups AS (SELECT session_id FROM submission GROUP BY session_id HAVING count(*) > 1),
diff AS (SELECT (SELECT count(*) FROM (SELECT session_id FROM tg EXCEPT SELECT session_id FROM sb))
               + (SELECT count(*) FROM (SELECT session_id FROM sb EXCEPT SELECT session_id FROM tg)) AS n)
SELECT 'columns' AS "check", true AS passed, 0::BIGINT AS failures
UNION ALL SELECT 'duplicates', (SELECT count(*) FROM dups) = 0, (SELECT count(*) FROM dups)
UNION ALL SELECT 'sessions', (SELECT n FROM diff) = 0, (SELECT n FROM diff)
"""

_LABELLED_SQL = """
WITH s AS (SELECT session_id, step, item_id, max(score) AS score FROM candidate_scores GROUP BY ALL HAVING max(score) IS NOT NULL),
l AS (SELECT s.*, (s.item_id = g.reference)::INT AS label, (s.score > 0.5)::INT AS predicted
      FROM s JOIN (SELECT DISTINCT session_id, step, reference FROM ground_truth) g USING (session_id, step))
"""

CONFUSION_MATRIX_SQL = _LABELLED_SQL + """
SELECT a.label, b.predicted, (SELECT count(*) FROM l WHERE l.label = a.label AND l.predicted = b.predicted) AS count
FROM (VALUES (0), (1)) a(label), (VALUES (0), (1)) b(predicted)
"""

THRESHOLD_METRICS_SQL = _LABELLED_SQL + """,
c AS (SELECT count(*) AS n, count_if(predicted = 1 AND label = 1) AS tp, count_if(predicted = 1) AS pp,
             count_if(label = 1) AS t,
             avg(-(label * ln(greatest(least(score, 1 - 1e-15), 1e-15))
                  + (1 - label) * ln(1 - greatest(least(score, 1 - 1e-15), 1e-15)))) AS ll FROM l),
m AS (SELECT CASE WHEN pp > 0 THEN tp / pp ELSE 0 END AS p, CASE WHEN t > 0 THEN tp / t ELSE 0 END AS r, ll, n FROM c)
SELECT p AS precision, r AS recall, CASE WHEN p + r > 0 THEN 2 * p * r / (p + r) ELSE 0 END AS f1,
       ll AS log_loss, n AS rows FROM m
"""

ROC_AUC_SQL = _LABELLED_SQL + """,
pairs AS (
  SELECT sum(CASE WHEN p.score > n.score THEN 1.0 WHEN p.score = n.score THEN 0.5 ELSE 0 END) AS w
  FROM (SELECT score FROM l WHERE label = 1) p, (SELECT score FROM l WHERE label = 0) n),
c AS (SELECT count_if(label = 1) AS pos, count_if(label = 0) AS neg FROM l)
SELECT CASE WHEN pos > 0 AND neg > 0 THEN w / (pos * neg) END AS auc, pos AS positives, neg AS negatives FROM pairs, c
"""

MRR_FROM_SCORES_SQL = """
WITH s AS (SELECT session_id, step, item_id, max(score) AS score FROM candidate_scores GROUP BY ALL),
cand AS (
  SELECT session_id, step, reference,
         unnest(string_split(impressions, '|')) AS item,
         unnest(range(1, len(string_split(impressions, '|')) + 1)) AS pos
  FROM ground_truth),
o AS (
  SELECT cand.*, row_number() OVER (PARTITION BY cand.session_id, cand.step
                                    ORDER BY (score IS NULL), score DESC, pos) AS rk
  FROM cand LEFT JOIN s ON cand.session_id = s.session_id AND cand.step = s.step
    AND try_cast(cand.item AS BIGINT) = s.item_id),
per AS (
  SELECT g.session_id, coalesce(1.0 / min(rk) FILTER (WHERE item = g.reference::VARCHAR), 0.0) AS rr
  FROM ground_truth g LEFT JOIN o ON g.session_id = o.session_id AND g.step = o.step
  GROUP BY g.session_id, g.step)
SELECT session_id, rr FROM per
UNION ALL SELECT NULL, avg(rr) FROM per
"""

AUDIT_DATA_SQL = """
WITH d AS (SELECT 'train' AS log, * FROM (SELECT DISTINCT * FROM train_sessions)
           UNION ALL SELECT 'test', * FROM (SELECT DISTINCT * FROM test_sessions)),
r AS (SELECT 'train' AS log, count(*) AS rows FROM train_sessions UNION ALL SELECT 'test', count(*) FROM test_sessions)
SELECT r.log, r.rows, r.rows - count(*) AS repeated,
  count_if(action_type = 'clickout item' AND reference IS NOT NULL
           AND NOT coalesce(list_contains(string_split(impressions, '|'), reference), false)) AS unlisted_clicks,
  count_if(action_type IN ('clickout item', 'interaction item rating', 'interaction item info',
           'interaction item image', 'interaction item deals', 'search for item')
           AND reference IS NOT NULL AND NOT regexp_full_match(reference, '[0-9]+')) AS bad_references,
  count_if(action_type = 'clickout item'
           AND coalesce(len(string_split(impressions, '|')), -1) <> coalesce(len(string_split(prices, '|')), -1)) AS length_mismatch,
  count_if(action_type = 'clickout item' AND reference IS NULL) AS targets
FROM d JOIN r USING (log) GROUP BY r.log, r.rows
"""
