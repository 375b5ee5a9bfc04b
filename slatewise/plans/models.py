"""Model jobs: click rankers, clicked-slot classifiers and the movie-rating models.

Each job builds its feature table with Spark, writes it once to the run folder
(so iterative learners and later scoring reread a materialised table instead
of recomputing the feature plan), fits a distributed `pyspark.ml` estimator,
writes its reports next to it, and returns the rows its purpose asks for.
"""

from __future__ import annotations

import json
import os

from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slatewise.functions import columns as C
from slatewise.ml import models as M
from slatewise.operators import candidates, evaluate, items, prepare, ranking, sampling, slates
from slatewise.plans import course, features
from slatewise.plans.catalog import top_properties
from slatewise.plans.submissions import _write_submission
from slatewise.sources import storage
from slatewise.sources.tables import read_table

SIX_FEATURES = ["mean_price_difference", "n_clicks", "clicks_views_ratio", "position", "Rating", "Stars"]


def _materialise(spark: SparkSession, df: DataFrame, folder: str, name: str) -> DataFrame:
    path = os.path.join(folder, name)
    storage.write_parquet(df, path)
    return spark.read.parquet(path)


def _report(spark: SparkSession, folder: str, name: str, payload) -> None:
    """Write a job's report (metrics, importances) as JSON next to its outputs."""
    storage.write_small_text(spark, os.path.join(folder, name), json.dumps(payload, indent=1, default=float))


CLICK_GBT = {"rate": 0.02, "depth": 10, "row_share": 0.9, "column_share": 0.8, "bins": 32, "seed": 7}


def click_gbt(spark: SparkSession, data_dir: str) -> tuple[GBTClassificationModel, DataFrame]:
    """The boosted click model and the candidate table that it was fitted on.

    It is trained once for each state of the input tables and each set of features and parameters, and then loaded.
    """
    cands = features.candidate_features(spark, data_dir)
    parameters = CLICK_GBT | {"features": features.FEATURE_COLUMNS}
    path, done = storage.free_try(spark, storage.shared_folder(spark, "click_gbt", features.input_paths(data_dir), parameters))
    if not done:
        train = cands.where("split in ('train', 'val')").withColumn("is_val", F.col("split") == "val")
        M.fit_click_gbt(train, features.FEATURE_COLUMNS, val_flag="is_val", **CLICK_GBT).save(os.path.join(path, "model"))
        storage.write_small_text(spark, os.path.join(path, "_SUCCESS"), "")
    return GBTClassificationModel.load(os.path.join(path, "model")), cands


def importances(model: GBTClassificationModel) -> list[tuple[str, float]]:
    return sorted(M.feature_importance(model, features.FEATURE_COLUMNS), key=lambda t: (-t[1], t[0]))


def validation_report(model: GBTClassificationModel, cands: DataFrame, top: int = 20) -> list[tuple[str, int | None, str | None, float | None]]:
    """(metric, rank, feature, value): MRR of the model and of the displayed order, number of trees, top features."""
    scored = M.score(model, cands.where("split = 'val'"), features.FEATURE_COLUMNS)
    ranks = [evaluate.mrr_of_labels(scored.withColumn("_s", s), "_s", ["row_id"]).agg(F.avg("rr")).first()[0] for s in (F.col("probability"), -F.col("position"))]
    rows = [("mrr", None, None, ranks[0]), ("displayed_mrr", None, None, ranks[1]), ("trees", None, None, float(model.getNumTrees))]
    return rows + [("importance", i + 1, name, value) for i, (name, value) in enumerate(importances(model)[:top])]


def gbt_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the boosted click model does on the last click-outs of the training sessions, its size and its top features."""
    return spark.createDataFrame(validation_report(*click_gbt(spark, data_dir)), "metric string, rank int, feature string, value double")


def gbt_click_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree click model on history, item and slate features; ranks every test target's slate.

    Writes the validation report, candidate scores as a table and the submission as CSV.
    """
    folder = storage.run_folder(spark, "gbt_click_ranking")
    model, cands = click_gbt(spark, data_dir)
    _report(spark, folder, "report.json", validation_report(model, cands, top=len(features.FEATURE_COLUMNS)))
    test = M.score(model, cands.filter(F.col("split") == "test"), features.FEATURE_COLUMNS)
    storage.write_parquet(
        test.select(F.col("probability").alias("score"), "session_id", "item_id", "step"), os.path.join(folder, "scores")
    )
    ranked = ranking.for_every_target(ranking.rank_by_score(test, "probability"), read_table(spark, data_dir, "test_sessions"))
    return _write_submission(spark, ranked, "gbt_click_ranking")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features of the boosted click model by importance (summing to 1)."""
    rows = [(name, value, i + 1) for i, (name, value) in enumerate(importances(click_gbt(spark, data_dir)[0]))]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def with_item_facts(clickouts: DataFrame, facts: DataFrame) -> DataFrame:
    """Add ``row_id`` and ``facts``, a map from slate position to what the table `facts` says of the item there.

    Only positions and item ids are sent to meet the items, and only what was found is sent back to the click-outs.
    Click-outs must be distinct, as a hash of the whole row tells them apart.
    """
    columns = [c for c in facts.columns if c != "item_id"]
    outs = clickouts.withColumn("row_id", F.xxhash64(*clickouts.columns))
    entries = outs.select("row_id", F.posexplode(C.long_list("impressions")).alias("position", "item_id")).where("item_id is not null")
    found = entries.withColumn("position", F.col("position") + 1).join(facts.dropDuplicates(["item_id"]), "item_id")
    return outs.join(candidates.by_position(found, columns, "facts"), "row_id", "left")


def six_feature_candidates(log: DataFrame, train_log: DataFrame, catalog: DataFrame, clicks_only: bool) -> DataFrame:
    """Candidates with the six simple features: price minus slate mean, clicks, click rate, position, grades."""
    outs = prepare.clicks(log) if clicks_only else prepare.clickouts(log)
    ctr = items.item_ctr(prepare.clickouts(train_log)).select("item_id", "n_clicks", F.col("ctr").alias("clicks_views_ratio"))
    props = C.property_set("properties")
    grades = catalog.select("item_id", C.rating_grade(props).alias("Rating"), C.summed_stars(props).alias("Stars"))
    c = slates.explode_with_slate_stats(
        with_item_facts(outs, ctr.join(grades, "item_id", "full")), keep=["user_id", "session_id", "timestamp", "step", "reference", "facts"]
    )
    known = {name: F.coalesce(F.try_element_at("facts", F.col("position"))[name], F.lit(0)) for name in ("n_clicks", "clicks_views_ratio", "Rating", "Stars")}
    return c.withColumns({"mean_price_difference": F.col("price") - F.col("mean_price"), **known}).drop("facts")


def _six(spark: SparkSession, data_dir: str):
    folder = storage.run_folder(spark, "six_feature_model")
    train = prepare.clickouts(prepare.distinct_rows(read_table(spark, data_dir, "train_sessions")))
    train = _materialise(spark, train, folder, "clickouts")
    catalog = read_table(spark, data_dir, "item_metadata")
    tr = six_feature_candidates(train, train, catalog, clicks_only=True).select(*features.CAND_KEY, "label", *(c for c in SIX_FEATURES if c != "position"))
    tr = sampling.random_split(tr, features.CAND_KEY, 0.2, 7)
    tr = _materialise(spark, tr, folder, "train_candidates")
    return folder, train, catalog, tr


def _test_targets_six(spark: SparkSession, data_dir: str, train: DataFrame, catalog: DataFrame) -> DataFrame:
    test = read_table(spark, data_dir, "test_sessions")
    tg = prepare.targets(test, ["impressions", "prices", "platform", "city", "device"])
    return six_feature_candidates(tg.withColumn("action_type", F.lit(C.CLICKOUT)).withColumn("reference", F.lit(None).cast("string")), train, catalog, clicks_only=False)


def logistic_click_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted L2 logistic model on six features; ranks test slates by its probability."""
    folder, train, catalog, tr = _six(spark, data_dir)
    model = M.fit_click_logistic(tr.filter(F.col("split") == "train"), SIX_FEATURES)
    held = M.score(model, tr.filter(F.col("split") == "test"), SIX_FEATURES)
    report = [r.asDict() for r in evaluate.classification_report(held).collect()]
    _report(spark, folder, "holdout_report.json", report)
    scored = M.score(model, _test_targets_six(spark, data_dir, train, catalog), SIX_FEATURES)
    ranked = ranking.for_every_target(ranking.rank_by_score(scored, "probability"), read_table(spark, data_dir, "test_sessions"))
    return _write_submission(spark, ranked, "logistic_click_ranking")


def score_candidates(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Probability and class of every test target candidate from the six-feature click model.

    The model is fitted on the training log first; keys come from each
    candidate row itself.
    """
    _, train, catalog, tr = _six(spark, data_dir)
    model = M.fit_click_logistic(tr.filter(F.col("split") == "train"), SIX_FEATURES)
    scored = M.score(model, _test_targets_six(spark, data_dir, train, catalog), SIX_FEATURES, threshold)
    return scored.select("session_id", "step", "position", "item_id", "probability", "predicted")


def click_mlp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense network (32 hidden units) on the six features; click probability of held-out candidates."""
    _, _, _, tr = _six(spark, data_dir)
    model = M.fit_click_mlp(tr.filter(F.col("split") == "train"), SIX_FEATURES)
    held = M.score(model, tr.filter(F.col("split") == "test"), SIX_FEATURES)
    return held.select(*features.CAND_KEY, "label", "probability")


def fit_incremental(spark: SparkSession, data_dir: str, batches: int = 10, rate: float = 0.5, weights=(1 / 25, 24 / 25)) -> DataFrame:
    """Log-loss click model updated batch by batch (class weights 1/25 and 24/25).

    Candidates are dealt to batches by a hash of the session. Each batch costs
    one distributed aggregate of the weighted gradient; only the coefficient
    vector (seven numbers) lives on the driver. Returns one row per batch with
    its weighted log loss before the update and the coefficients after it.
    """
    _, _, _, tr = _six(spark, data_dir)
    m = tr.agg(*[F.avg(c).alias(f"m_{c}") for c in SIX_FEATURES], *[F.stddev_pop(c).alias(f"s_{c}") for c in SIX_FEATURES]).first()
    z = [
        F.coalesce((F.col(c).cast("double") - F.lit(m[f"m_{c}"] or 0.0)) / F.lit(m[f"s_{c}"] or 1.0), F.lit(0.0)).alias(c)
        for c in SIX_FEATURES
    ]
    data = tr.select(
        *z, F.col("label").cast("double").alias("y"), F.pmod(F.xxhash64("session_id"), F.lit(batches)).alias("batch")
    )
    theta = [0.0] * (len(SIX_FEATURES) + 1)
    rows = []
    w = F.when(F.col("y") == 1, F.lit(weights[1])).otherwise(F.lit(weights[0]))
    for b in range(batches):
        part = data.filter(F.col("batch") == b)
        lin = F.lit(theta[0])
        for j, c in enumerate(SIX_FEATURES):
            lin = lin + F.lit(theta[j + 1]) * F.col(c)
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-lin))
        pc = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        err = w * (p - F.col("y"))
        agg = part.agg(
            F.sum(w).alias("_sw"),
            F.count("*").alias("_n"),
            F.sum(-w * (F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc))).alias("_ll"),
            F.sum(err).alias("_g0"),
            *[F.sum(err * F.col(c)).alias(f"_g{j + 1}") for j, c in enumerate(SIX_FEATURES)],
        ).first()
        if not agg["_n"]:
            continue
        sw = agg["_sw"]
        theta = [t - rate * agg[f"_g{j}"] / sw for j, t in enumerate(theta)]
        rows.append((b, int(agg["_n"]), float(agg["_ll"] / sw), [float(t) for t in theta]))
    return spark.createDataFrame(rows, "batch int, rows long, log_loss double, coefficients array<double>")


# --- clicked slot ----------------------------------------------------------------

# Number of catalog properties that the slot models see: those whose items turn views into clicks best.
N_AMENITIES = 5


def wide_clickouts(spark: SparkSession, data_dir: str, width: int = 25) -> DataFrame:
    """One row per usable training click-out: slot label and per-slot item, price and catalog columns."""
    clicks = prepare.clicks(prepare.distinct_rows(read_table(spark, data_dir, "train_sessions")))
    clicks = _materialise(spark, clicks, storage.run_folder(spark, "clicked_slot_input"), "clicks")
    best = [row.property for row in top_properties(spark, data_dir, k=N_AMENITIES).orderBy("rank").collect()]
    amenities = [*best, *[""] * (N_AMENITIES - len(best))]  # an empty name is no item's property
    props = C.property_set("properties")
    of_item = {"stars": C.max_stars(props), "grade": C.rating_grade(props)}
    of_item |= {f"a{i}": F.array_contains(props, a).cast("int") for i, a in enumerate(amenities)}
    known = with_item_facts(clicks, read_table(spark, data_dir, "item_metadata").select("item_id", *(value.alias(name) for name, value in of_item.items())))
    slot = F.array_position(C.split_list("impressions"), F.col("reference")).cast("int")
    known = known.withColumns({"slot": slot, "list_len": F.size(C.split_list("impressions"))}).where((F.col("slot") > 0) & (F.size("facts") == F.col("list_len")))
    keep = ["user_id", "session_id", "timestamp", "step", "row_id", "slot", "list_len", "platform", "device"]
    by_slot = F.transform(F.sequence(F.lit(1), F.lit(width)), lambda i: F.try_element_at("facts", i))
    lists = known.select(
        *keep, C.long_list("impressions").alias("_items"), slates.slate_prices().alias("_prices"), slates.mean_price().alias("_mean"), by_slot.alias("_facts")
    )
    price = lambda i: F.get("_prices", F.lit(i))
    slots = []
    for i in range(width):
        own = {"item_id": F.get("_items", F.lit(i)), "price": price(i), "price_distance": price(i) - F.col("_mean")}
        own |= {c: F.get("_facts", F.lit(i))[c] for c in of_item}
        slots += [value.alias(f"{c}_{i + 1}") for c, value in own.items()]
    wide = lists.select(*keep, *slots)
    return wide.withColumn("hour", C.utc_hour("timestamp")).withColumn(
        "platform_code", F.pmod(F.xxhash64("platform"), F.lit(1000)).cast("double")
    ).withColumn("device_code", F.pmod(F.xxhash64("device"), F.lit(1000)).cast("double")).withColumn(
        "slot_index", (F.col("slot") - 1).cast("double")
    )


def slot_features(width: int = 25) -> list[str]:
    cols = ["item_id", "price", "price_distance", "stars", "grade"] + [f"a{i}" for i in range(N_AMENITIES)]
    return ["step", "platform_code", "device_code", "hour"] + [f"{c}_{i}" for i in range(1, width + 1) for c in cols]


def _slot_split(spark: SparkSession, data_dir: str):
    folder = storage.run_folder(spark, "clicked_slot")
    wide = sampling.random_split(wide_clickouts(spark, data_dir), ["session_id", "timestamp", "step", "row_id"], 0.2, 7)
    wide = _materialise(spark, wide, folder, "wide")
    return folder, wide


def _slot_report(spark: SparkSession, folder: str, pred: DataFrame, train: DataFrame, name: str):
    p = pred.withColumn("label", F.col("slot")).withColumn("predicted", F.col("predicted_slot"))
    classes = tuple(range(1, 26))
    report = [r.asDict() for r in evaluate.classification_report(p, classes=classes).filter(F.col("name").isin("macro", "weighted")).collect()]
    confusion = [r.asDict() for r in p.groupBy("label", "predicted").count().collect()]
    top = train.groupBy("slot").count().orderBy(F.desc("count"), "slot").first()
    _report(spark, folder, name, {"report": report, "confusion": confusion, "majority_slot": top["slot"] if top else None})


def clicked_slot_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest predicting the clicked slot from one wide row per click-out; evaluated on a 20% hold-out."""
    folder, wide = _slot_split(spark, data_dir)
    train = wide.filter(F.col("split") == "train")
    model = M.fit_slot_forest(train, slot_features())
    pred = M.predict_slot(model, wide.filter(F.col("split") == "test"), slot_features())
    _slot_report(spark, folder, pred, train, "slot_model_report.json")
    return pred.select("session_id", "timestamp", "step", "slot", "predicted_slot")


def fit_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """One decision tree (depth at most 30) on the clicked slot; hold-out predictions."""
    folder, wide = _slot_split(spark, data_dir)
    train = wide.filter(F.col("split") == "train")
    model = M.fit_slot_tree(train, slot_features())
    pred = M.predict_slot(model, wide.filter(F.col("split") == "test"), slot_features(), shares=M.class_shares(train))
    _slot_report(spark, folder, pred, train, "tree_report.json")
    return pred.select("session_id", "timestamp", "step", "slot", "predicted_slot")


def cross_validate(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Accuracy of a clicked-slot tree on each of five stratified folds, and their mean (fold null)."""
    folder = storage.run_folder(spark, "cross_validate")
    wide = _materialise(spark, wide_clickouts(spark, data_dir), folder, "wide")
    # Folds are dealt to keys alone, without the columns of all slots.
    key = ["session_id", "timestamp", "step", "row_id"]
    dealt = sampling.stratified_folds(wide.select(*key, "slot"), key, "slot", folds).select("row_id", "fold")
    wide = _materialise(spark, wide.join(dealt, "row_id"), folder, "folds")
    rows = []
    for k in range(folds):
        model = M.fit_slot_tree(wide.filter(F.col("fold") != k), slot_features(), depth=10)
        pred = M.predict_slot(model, wide.filter(F.col("fold") == k), slot_features())
        acc = pred.agg(F.avg((F.col("slot") == F.col("predicted_slot")).cast("double"))).first()[0]
        rows.append((k, float(acc) if acc is not None else None))
    accs = [a for _, a in rows if a is not None]
    rows.append((None, sum(accs) / len(accs) if accs else None))
    return spark.createDataFrame(rows, "fold int, accuracy double")


# --- ratings ---------------------------------------------------------------------


def rating_tokens(spark: SparkSession, data_dir: str, actors: bool) -> DataFrame:
    """Distinct ratings with the liked label and their user, movie, genre (and actor) tokens."""
    r = course.liked(read_table(spark, data_dir, "movie_ratings").dropDuplicates())
    g = read_table(spark, data_dir, "movie_genres").select("movie_id", F.concat(F.lit("genre_"), "genre").alias("t"))
    if actors:
        g = g.unionByName(read_table(spark, data_dir, "movie_actors").select("movie_id", F.concat(F.lit("actor_"), "actor_id").alias("t")))
    per_movie = g.groupBy("movie_id").agg(F.collect_set("t").alias("_mt"))
    own = F.array(F.concat(F.lit("user_"), F.col("user_id").cast("string")), F.concat(F.lit("movie_"), F.col("movie_id").cast("string")))
    return r.join(per_movie, "movie_id", "left").withColumn(
        "tokens", F.concat(own, F.coalesce("_mt", F.array().cast("array<string>")))
    ).drop("_mt")


def _rating_model(spark: SparkSession, data_dir: str, actors: bool, job: str, encode, fit) -> DataFrame:
    folder = storage.run_folder(spark, job)
    data = sampling.random_split(rating_tokens(spark, data_dir, actors), ["user_id", "movie_id", "rating"], 0.2, 11)
    data = _materialise(spark, data, folder, "tokens")
    data = encode(data)
    model = fit(data.filter(F.col("split") == "train"))
    held = M.positive_probability(model.transform(data.filter(F.col("split") == "test")))
    auc = evaluate.roc_auc(held.select(F.col("liked").alias("label"), F.col("probability").alias("score"))).first()
    _report(spark, folder, "holdout_auc.json", auc.asDict())
    return held.select("user_id", "movie_id", "liked", "probability")


def fit_rating_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Liked-or-not from user, movie and genre indicators, as many as the data need; hold-out probabilities, AUC reported."""
    encode = lambda data: M.hashed_tokens(data, "tokens", M.token_widths(data, "tokens", ["user", "movie", "genre"]))
    return _rating_model(spark, data_dir, False, "fit_rating_logistic", encode, M.fit_token_logistic)


# Input columns of the rating network for each kind of token; ids beyond them share columns with others of their kind.
NETWORK_INPUTS = {"user": 512, "movie": 256, "genre": 32, "actor": 224}


def fit_rating_network(spark: SparkSession, data_dir: str, widths: dict[str, int] = NETWORK_INPUTS) -> DataFrame:
    """Dense network (100 hidden units) on hashed user, movie, genre and actor indicators."""
    encode = lambda data: M.token_inputs(data, "tokens", widths)
    return _rating_model(spark, data_dir, True, "fit_rating_network", encode, lambda d: M.fit_token_network(d, sum(widths.values())))


def fit_wide_deep(spark: SparkSession, data_dir: str, mode: str = "both", buckets: int = 10000) -> DataFrame:
    """Rating regression on user and movie ids hashed into `buckets` each: wide, deep or both.

    Reports root mean squared error on the hold-out overall and on its
    long-tail ratings (movies among the least rated 5% of ratings), next to
    the error of always predicting the training mean.
    """
    from slatewise.operators.encode import hash_buckets

    folder = storage.run_folder(spark, f"fit_wide_deep_{mode}")
    r = read_table(spark, data_dir, "movie_ratings")
    r = r.withColumn("ub", hash_buckets("user_id", buckets)).withColumn("mb", hash_buckets("movie_id", buckets))
    r = sampling.random_split(r, ["user_id", "movie_id", "rating"], 0.2, 13)
    data = M.bucket_indicators(_materialise(spark, r, folder, "hashed"), ["ub", "mb"])
    train = data.filter(F.col("split") == "train")
    model = M.fit_rating_regressor(train, mode)
    held = model.transform(data.filter(F.col("split") == "test")).withColumnRenamed("prediction", "predicted")
    mean = train.agg(F.avg("rating")).first()[0]
    tail_movies = course.long_tail(spark, data_dir).select("movie_id").distinct().withColumn("_tail", F.lit(True))
    h = held.join(tail_movies, "movie_id", "left")
    err = h.agg(
        F.sqrt(F.avg((F.col("predicted") - F.col("rating")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.lit(mean) - F.col("rating")) ** 2)).alias("rmse_mean"),
        F.sqrt(F.avg(F.when(F.col("_tail"), (F.col("predicted") - F.col("rating")) ** 2))).alias("rmse_tail"),
    ).first()
    _report(spark, folder, "errors.json", err.asDict())
    return held.select("user_id", "movie_id", "rating", "predicted")
