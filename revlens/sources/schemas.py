"""Declared schemas of the inputs.

Every reader passes one of these to Spark, so nothing is inferred and a
file that does not fit fails fast instead of silently changing types.
"""

from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType(
    [
        T.StructField("review_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.DoubleType()),
        T.StructField("useful", T.LongType()),
        T.StructField("funny", T.LongType()),
        T.StructField("cool", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("date", T.StringType()),
    ]
)

REVIEW_COLUMNS = [f.name for f in REVIEW_SCHEMA.fields]

# The five fields every review job relies on.
REQUIRED_REVIEW_FIELDS = ["review_id", "user_id", "business_id", "stars", "date"]

BUSINESS_SCHEMA = T.StructType(
    [
        T.StructField("business_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_open", T.IntegerType()),
        T.StructField("categories", T.StringType()),
        T.StructField(
            "attributes",
            T.StructType(
                [
                    T.StructField("price_range", T.IntegerType()),
                    T.StructField("takes_reservations", T.BooleanType()),
                    T.StructField("wifi", T.StringType()),
                    T.StructField("noise_level", T.StringType()),
                ]
            ),
        ),
        T.StructField(
            "hours",
            T.StructType(
                [
                    T.StructField(day, T.StringType())
                    for day in (
                        "monday",
                        "tuesday",
                        "wednesday",
                        "thursday",
                        "friday",
                        "saturday",
                        "sunday",
                    )
                ]
            ),
        ),
    ]
)

# The ratings file is read by position: user, business, rating text.
RATINGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("business_id", T.StringType()),
        T.StructField("stars", T.StringType()),
    ]
)

# One raw line of the review feed with its load metadata.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("line", T.StringType()),
    ]
)

# A feed line set aside by validation, with the first reason that applies.
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("batch_id", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("reason", T.StringType()),
    ]
)
