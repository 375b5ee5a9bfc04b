"""Explicit schemas of the input tables.

Every reader applies one of these instead of inferring types, so a column that
drifts in the source (say, a numeric id written as text) fails loudly at the
scan instead of silently changing the meaning of a join key.
"""

from __future__ import annotations

from pyspark.sql import types as T

SESSION_LOG = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("action_type", T.StringType()),
        T.StructField("reference", T.StringType()),
        T.StructField("platform", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("current_filters", T.StringType()),
        T.StructField("impressions", T.StringType()),
        T.StructField("prices", T.StringType()),
    ]
)

CATALOG = T.StructType(
    [
        T.StructField("item_id", T.LongType()),
        T.StructField("properties", T.StringType()),
    ]
)

GROUND_TRUTH = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("reference", T.LongType()),
        T.StructField("impressions", T.StringType()),
        T.StructField("prices", T.StringType()),
    ]
)

SUBMISSION = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("item_recommendations", T.StringType()),
    ]
)

CANDIDATE_SCORES = T.StructType(
    [
        T.StructField("score", T.DoubleType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("item_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
    ]
)

PLATFORM_ZONES = T.StructType(
    [
        T.StructField("platform", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("utc_offset_minutes", T.IntegerType()),
    ]
)

MOVIE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
    ]
)

MOVIE_GENRES = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("genre", T.StringType()),
    ]
)

MOVIE_ACTORS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("actor_id", T.StringType()),
        T.StructField("actor_name", T.StringType()),
        T.StructField("ranking", T.IntegerType()),
    ]
)

# Ad-click log of the conversion side task: six numeric columns, then hashed
# category strings, where a missing category is the text '-1'.
CONVERSION_CATEGORIES = [
    "product_age_group",
    "device_type",
    "audience_id",
    "product_gender",
    "product_brand",
    "product_category1",
    "product_category2",
    "product_category3",
    "product_category4",
    "product_category5",
    "product_category6",
    "product_category7",
    "product_country",
    "product_id",
    "product_title",
    "partner_id",
    "user_id",
]

CONVERSION_LOG = T.StructType(
    [
        T.StructField("sale", T.IntegerType()),
        T.StructField("sales_amount_in_euro", T.DoubleType()),
        T.StructField("time_delay_for_conversion", T.LongType()),
        T.StructField("click_timestamp", T.LongType()),
        T.StructField("nb_clicks_1week", T.LongType()),
        T.StructField("product_price", T.DoubleType()),
    ]
    + [T.StructField(c, T.StringType()) for c in CONVERSION_CATEGORIES]
)

TABLES = {
    "train_sessions": SESSION_LOG,
    "test_sessions": SESSION_LOG,
    "item_metadata": CATALOG,
    "ground_truth": GROUND_TRUTH,
    "submission": SUBMISSION,
    "candidate_scores": CANDIDATE_SCORES,
    "platform_zones": PLATFORM_ZONES,
    "movie_ratings": MOVIE_RATINGS,
    "movie_genres": MOVIE_GENRES,
    "movie_actors": MOVIE_ACTORS,
    "conversion_log": CONVERSION_LOG,
}

# The click-out key: one click-out (and its slate) per value.
CLICKOUT_KEY = ["user_id", "session_id", "timestamp", "step"]
