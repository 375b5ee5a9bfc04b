"""Scoring rankings and classifiers.

Everything reduces to joins on keys and grouped counts, so a metric over
billions of candidates is a handful of partial aggregates; only the final
numbers (a row or a few) reach the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slatewise import schemas
from slatewise.functions import columns as C
from slatewise.operators import items, ordering, prepare, slates

SUBMISSION_COLUMNS = ["user_id", "session_id", "timestamp", "step", "item_recommendations"]


def reciprocal_ranks(submission: DataFrame, truth: DataFrame, objective=None) -> DataFrame:
    """Per matched (submission, truth) row: 1/p if the clicked item appears exactly once at p, else 0.

    `objective` may replace the per-row score: a function of the recommended
    array column and the clicked item text column returning a Column.
    """
    key = schemas.CLICKOUT_KEY
    t = truth.select(*key, F.col("reference").cast("string").alias("_ref"))
    s = submission.select(*key, F.split(F.trim("item_recommendations"), " ").alias("_recs"))
    joined = s.join(t, key, "inner")
    if objective is not None:
        score = objective(F.col("_recs"), F.col("_ref"))
    else:
        hits = F.size(F.filter("_recs", lambda x: x == F.col("_ref")))
        pos = F.array_position("_recs", F.col("_ref"))
        score = F.when(F.col("_recs").isNull(), F.lit(0.0)).when(hits == 1, F.lit(1.0) / pos).otherwise(F.lit(0.0))
    return joined.select(*key, score.alias("rr"))


def score_submission(submission: DataFrame, truth: DataFrame, objective=None) -> DataFrame:
    """Mean reciprocal rank over matched rows, with matched count and coverage of the truth."""
    rr = reciprocal_ranks(submission, truth, objective)
    stats = rr.agg(
        F.avg("rr").alias("mrr"),
        F.count("*").alias("matched"),
    )
    covered = rr.select(*schemas.CLICKOUT_KEY).distinct().agg(F.count("*").alias("_covered"))
    total = truth.agg(F.count("*").alias("truth_rows"))
    return (
        stats.crossJoin(covered)
        .crossJoin(total)
        .select(
            "mrr",
            "matched",
            "truth_rows",
            F.when(F.col("truth_rows") > 0, F.col("_covered") / F.col("truth_rows")).alias("coverage"),
        )
    )


def verify_submission(submission: DataFrame, test_log: DataFrame, given_columns: list[str] | None = None) -> DataFrame:
    """Three checks: exact column set, no repeated session, same sessions as the targets.

    `given_columns` are the columns of the file as handed in, if `submission` was read with a schema of its own.
    """
    spark = submission.sparkSession
    cols = set(given_columns or submission.columns)
    want = set(SUBMISSION_COLUMNS)
    col_failures = len(want - cols) + len(cols - want)
    columns_row = spark.createDataFrame(
        [("columns", col_failures == 0, col_failures)], "check string, passed boolean, failures long"
    )
    dup = (
        submission.groupBy("session_id")
        .count()
        .filter(F.col("count") > 1)
        .agg(F.count("*").alias("failures"))
        .select(F.lit("duplicates").alias("check"), (F.col("failures") == 0).alias("passed"), "failures")
    )
    subs = submission.select("session_id").distinct()
    tgt = test_log.filter(C.is_target()).select("session_id").distinct()
    only_one_side = (
        subs.withColumn("_s", F.lit(1))
        .join(tgt.withColumn("_t", F.lit(1)), "session_id", "full_outer")
        .filter(F.col("_s").isNull() | F.col("_t").isNull())
        .agg(F.count("*").alias("failures"))
        .select(F.lit("sessions").alias("check"), (F.col("failures") == 0).alias("passed"), "failures")
    )
    return columns_row.unionByName(dup).unionByName(only_one_side)


def slate_reciprocal_ranks(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """Per truth row: 1 / rank of the clicked item in its slate ordered by score (0 if absent).

    Order: score descending, nulls last, ties by position. The rank of the
    first labelled entry is 1 + the number of entries ordered before it, which
    is computed from the exploded slate with one group-by per click-out.
    """
    from slatewise.operators import ranking, slates

    cands = slates.explode_slates(
        truth.select("session_id", "step", "impressions", "prices", F.col("reference").cast("string").alias("reference")),
        keep=["session_id", "step", "reference"],
    )
    scored = cands.join(ranking.best_scores(scores), ["session_id", "step", "item_id"], "left")
    key = F.struct(
        F.col("score").isNull().cast("int").alias("n"),
        F.coalesce(-F.col("score"), F.lit(0.0)).alias("s"),
        F.col("position").alias("p"),
    )
    per = scored.groupBy("session_id", "step").agg(
        F.min(F.when(F.col("label") == 1, key)).alias("_first"),
        F.collect_list(key).alias("_keys"),
    )
    rank = F.size(F.filter("_keys", lambda k: k < F.col("_first"))) + 1
    return per.select("session_id", "step", F.when(F.col("_first").isNotNull(), F.lit(1.0) / rank).otherwise(0.0).alias("rr"))


def mrr_from_scores(truth: DataFrame, scores: DataFrame) -> DataFrame:
    """rr per truth session plus one row (session_id null) with the mean over all truth rows."""
    rr = slate_reciprocal_ranks(truth, scores)
    per = truth.select("session_id", "step").join(rr, ["session_id", "step"], "left").select(
        "session_id", F.coalesce("rr", F.lit(0.0)).alias("rr")
    )
    overall = per.agg(F.avg("rr").alias("rr")).select(F.lit(None).cast("string").alias("session_id"), "rr")
    return per.unionByName(overall)


def mrr_of_labels(candidates: DataFrame, score: str, keys: list[str], label: str = "label", position: str = "position") -> DataFrame:
    """MRR of the first positive label per group after ordering by score; 0 for groups without one."""
    key = F.struct(
        F.col(score).isNull().cast("int").alias("n"),
        F.coalesce(-F.col(score), F.lit(0.0)).alias("s"),
        F.col(position).alias("p"),
    )
    per = candidates.groupBy(*keys).agg(
        F.min(F.when(F.col(label) == 1, key)).alias("_first"), F.collect_list(key).alias("_keys")
    )
    rank = F.size(F.filter("_keys", lambda k: k < F.col("_first"))) + 1
    return per.select(*keys, F.when(F.col("_first").isNotNull(), F.lit(1.0) / rank).otherwise(0.0).alias("rr"))


def labelled_scores(scores: DataFrame, truth: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Distinct scored candidates of truth click-outs, with label and thresholded prediction."""
    from slatewise.operators import ranking

    best = ranking.best_scores(scores).filter(F.col("score").isNotNull())
    t = truth.select("session_id", "step", F.col("reference").alias("_ref")).dropDuplicates(["session_id", "step"])
    return best.join(t, ["session_id", "step"], "inner").select(
        "session_id",
        "step",
        "item_id",
        "score",
        (F.col("item_id") == F.col("_ref")).cast("int").alias("label"),
        (F.col("score") > threshold).cast("int").alias("predicted"),
    )


def confusion_matrix(df: DataFrame, label: str = "label", prediction: str = "predicted", classes=(0, 1)) -> DataFrame:
    """Counts per (label, predicted), every pair of classes present."""
    spark = df.sparkSession
    grid = spark.createDataFrame([(a, b) for a in classes for b in classes], f"{label} int, {prediction} int")
    counts = df.groupBy(label, prediction).agg(F.count("*").alias("count"))
    return grid.join(counts, [label, prediction], "left").select(
        label, prediction, F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )


def classification_report(df: DataFrame, label: str = "label", prediction: str = "predicted", classes=(0, 1)) -> DataFrame:
    """Per-class precision, recall, F1, support; macro and weighted means; accuracy figures.

    All numbers come from one aggregate over the rows (one count per class
    and outcome); the report itself is a few rows of arithmetic.
    """
    aggs = [F.count("*").alias("_n"), F.count_if(F.col(label) == F.col(prediction)).alias("_ok")]
    for c in classes:
        aggs += [
            F.count_if(F.col(label) == c).alias(f"_t{c}"),
            F.count_if(F.col(prediction) == c).alias(f"_p{c}"),
            F.count_if((F.col(label) == c) & (F.col(prediction) == c)).alias(f"_tp{c}"),
        ]
    tot = df.agg(*aggs)
    rows = []
    for c in classes:
        p = F.when(F.col(f"_p{c}") > 0, F.col(f"_tp{c}") / F.col(f"_p{c}")).otherwise(0.0)
        r = F.when(F.col(f"_t{c}") > 0, F.col(f"_tp{c}") / F.col(f"_t{c}")).otherwise(0.0)
        rows.append((str(c), p, r, F.col(f"_t{c}")))
    recalls = [r for _, _, r, _ in rows]

    def f1(p, r):
        return F.when((p + r) > 0, 2 * p * r / (p + r)).otherwise(0.0)

    acc = F.when(F.col("_n") > 0, F.col("_ok") / F.col("_n")).otherwise(0.0)
    bal = sum(recalls[1:], recalls[0]) / len(recalls)
    errors = F.col("_n") - F.col("_ok")
    common = [acc.alias("accuracy"), bal.alias("balanced_accuracy"), errors.cast("long").alias("errors")]
    parts = []
    for name, p, r, s in rows:
        parts.append(tot.select(F.lit(name).alias("name"), p.alias("precision"), r.alias("recall"), f1(p, r).alias("f1"), s.cast("long").alias("support"), *common))
    k = len(rows)
    macro_p = sum([p for _, p, _, _ in rows[1:]], rows[0][1]) / k
    macro_r = sum([r for _, _, r, _ in rows[1:]], rows[0][2]) / k
    macro_f = sum([f1(p, r) for _, p, r, _ in rows[1:]], f1(rows[0][1], rows[0][2])) / k
    parts.append(tot.select(F.lit("macro").alias("name"), macro_p.alias("precision"), macro_r.alias("recall"), macro_f.alias("f1"), F.col("_n").cast("long").alias("support"), *common))

    def weighted(vals):
        num = sum([v * s for v, s in vals[1:]], vals[0][0] * vals[0][1])
        return F.when(F.col("_n") > 0, num / F.col("_n")).otherwise(0.0)

    wp = weighted([(p, s) for _, p, _, s in rows])
    wr = weighted([(r, s) for _, _, r, s in rows])
    wf = weighted([(f1(p, r), s) for _, p, r, s in rows])
    parts.append(tot.select(F.lit("weighted").alias("name"), wp.alias("precision"), wr.alias("recall"), wf.alias("f1"), F.col("_n").cast("long").alias("support"), *common))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def threshold_metrics(df: DataFrame, label: str = "label", score: str = "score", threshold: float = 0.5) -> DataFrame:
    """Precision, recall, F1 of class 1 at score > threshold, and mean log loss."""
    eps = 1e-15
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    ll = -(F.col(label) * F.log(p) + (1 - F.col(label)) * F.log(1 - p))
    pred = F.col(score) > threshold
    tot = df.agg(
        F.count("*").alias("rows"),
        F.count_if(pred & (F.col(label) == 1)).alias("_tp"),
        F.count_if(pred).alias("_pp"),
        F.count_if(F.col(label) == 1).alias("_t"),
        F.avg(ll).alias("log_loss"),
    )
    prec = F.when(F.col("_pp") > 0, F.col("_tp") / F.col("_pp")).otherwise(0.0)
    rec = F.when(F.col("_t") > 0, F.col("_tp") / F.col("_t")).otherwise(0.0)
    f1 = F.when((prec + rec) > 0, 2 * prec * rec / (prec + rec)).otherwise(0.0)
    return tot.select(prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), "log_loss", "rows")


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """Area under the ROC curve, ties counting one half.

    Rows are reduced to (score, positives, negatives) per distinct score; the
    number of negatives scoring below each score is a running sum over the
    distinct scores, computed with the range-partitioned global ordering
    rather than a single-task window.
    """
    per = df.groupBy(F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).cast("double").alias("_pos"),
        F.count_if(F.col(label) != 1).cast("double").alias("_neg"),
    )
    cum = ordering.with_global_index(per, ["_s"], index_col="_i", weight="_neg", cumulative_col="_negcum")
    # negatives strictly below this score = running sum up to and including it, minus its own.
    contrib = cum.select((F.col("_pos") * (F.col("_negcum") - F.col("_neg") + 0.5 * F.col("_neg"))).alias("_c"), "_pos", "_neg")
    tot = contrib.agg(F.sum("_c").alias("_c"), F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return tot.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_c") / (F.col("_p") * F.col("_n"))).alias("auc"),
        F.coalesce(F.col("_p"), F.lit(0.0)).cast("long").alias("positives"),
        F.coalesce(F.col("_n"), F.lit(0.0)).cast("long").alias("negatives"),
    )


def value_distribution(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row counts per combination of values."""
    return df.groupBy(*cols).agg(F.count("*").alias("count"))


def audit_counts(log: DataFrame, name: str) -> DataFrame:
    """Data-quality counts of one log: repeats, unlisted clicks, bad references, list mismatches, targets."""
    from slatewise.operators import prepare

    distinct = prepare.distinct_rows(log)
    n_items = F.size(C.split_list("impressions"))
    n_prices = F.size(C.split_list("prices"))
    q = distinct.agg(
        F.count_if(prepare.unlisted_click()).alias("unlisted_clicks"),
        F.count_if(
            F.col("action_type").isin(C.ITEM_ACTIONS) & F.col("reference").isNotNull() & ~C.is_digits("reference")
        ).alias("bad_references"),
        F.count_if(C.is_clickout() & (F.coalesce(n_items, F.lit(-1)) != F.coalesce(n_prices, F.lit(-1)))).alias(
            "length_mismatch"
        ),
        F.count_if(C.is_target()).alias("targets"),
        F.count("*").alias("_distinct"),
    )
    rows = log.agg(F.count("*").alias("rows"))
    return rows.crossJoin(q).select(
        F.lit(name).alias("log"),
        "rows",
        (F.col("rows") - F.col("_distinct")).alias("repeated"),
        "unlisted_clicks",
        "bad_references",
        "length_mismatch",
        "targets",
    )


def clickouts_to_rank(log: DataFrame) -> DataFrame:
    """(row_id, day, reference, items, distances): distinct click-outs with a known click.

    ``distances`` tells how far each price is from the slate's mean. Write the result before using ``row_id``.
    """
    distances = C.given(slates.mean_price(), lambda mean: F.transform(slates.slate_prices(), lambda p: F.abs(p - mean)))
    day = F.floor(F.col("timestamp") / 86400).cast("int")
    rows = prepare.clicks(prepare.distinct_rows(log))
    return rows.select(F.monotonically_increasing_id().alias("row_id"), day.alias("day"), "reference", C.split_list("impressions").alias("items"), distances.alias("distances"))


def daily_mrr(clickouts: DataFrame) -> DataFrame:
    """(day, ranker, clickouts, mrr): how well simple rankers order each day's slates from earlier days.

    'displayed' keeps the order; 'last_day' and 'seven_days' put items first that were clicked most in so many days before;
    'typical_price' goes by the distance from the slate's mean price, unknown prices last. Ties keep the displayed order.
    A clicked item that is missing or shown twice scores 0. ``clickouts`` is a written result of ``clickouts_to_rank``.
    """
    clicks = clickouts.groupBy(F.col("reference").alias("item"), "day").agg(F.count("*").alias("clicks"))
    entries = clickouts.select("row_id", "day", F.posexplode("items").alias("place", "item"))
    ranked = entries.join(items.sums_before(clicks, entries, {"last_day": ("clicks", 1), "seven_days": ("clicks", 7)}, item="item"), ["item", "day"])
    # One list per slate, by its order; the slate bounds it.
    listed = ranked.groupBy("row_id").agg(F.array_sort(F.collect_list(F.struct("place", "last_day", "seven_days"))).alias("counts"))
    rows = clickouts.join(listed, "row_id", "left")
    once = F.size(F.filter("items", lambda i: i == F.col("reference"))) == 1
    at = (F.array_position("items", F.col("reference")) - 1).cast("int")

    def score(keys: Column) -> Column:
        """1 / place of the clicked item when entries go by ascending key; a missing key comes last."""

        def place(known: Column) -> Column:
            own = F.coalesce(F.get(known["keys"], known["at"]), F.lit(float("inf")))
            return C.given(F.struct(known["at"].alias("at"), own.alias("own")), lambda o: 1 + F.size(F.filter(known["keys"], lambda k, i: is_ahead(k, i, o))))

        def is_ahead(k: Column, i: Column, clicked: Column) -> Column:
            key = F.coalesce(k, F.lit(float("inf")))
            return (key < clicked["own"]) | ((key == clicked["own"]) & (i < clicked["at"]))

        return F.when(once, 1 / C.given(F.struct(keys.cast("array<double>").alias("keys"), at.alias("at")), place)).otherwise(0.0)

    # A slate can have fewer prices than items; those without one have no distance.
    full = F.transform("items", lambda _, i: F.get("distances", i))
    scores = {
        "displayed": score(F.transform("items", lambda _, i: i)),
        "last_day": score(F.transform("counts", lambda c: -c["last_day"])),
        "seven_days": score(F.transform("counts", lambda c: -c["seven_days"])),
        "typical_price": score(full),
    }
    each = F.array(*(F.struct(F.lit(name).alias("ranker"), F.coalesce(value, F.lit(0.0)).alias("score")) for name, value in scores.items()))
    flat = rows.select(F.date_from_unix_date("day").alias("day"), F.inline(each))
    return flat.groupBy("day", "ranker").agg(F.count("*").alias("clickouts"), F.avg("score").alias("mrr"))
