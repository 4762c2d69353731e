"""Parsing, validating and merging the raw review feed.

Each feed line is parsed once into Spark's VARIANT type (JVM-side, no
Python), after a check that it is exactly one JSON object
(:func:`revlens.functions.columns.is_one_json_object`).  An object that repeats
a field is malformed.  Field types come from ``schema_of_variant``,
which tells a JSON number from a numeric string.

A valid line carries non-empty string ``review_id``, ``user_id``,
``business_id`` and ``date`` and a numeric ``stars`` in [1, 5]; ``useful``,
``funny``, ``cool`` and ``text`` are optional.  A valid line that repeats an
earlier one byte for byte is a replay and counts for nothing, also when an edit
came between.  Among the others the one with the latest ``loaded_at`` (then the
larger ``line_id``) wins per review id and replaces every earlier row of that id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import is_one_json_object
from revlens.sources.schemas import REVIEW_COLUMNS

STRING_FIELDS = ("review_id", "user_id", "business_id", "date")
REQUIRED_FIELDS = ("review_id", "user_id", "business_id", "date", "stars")
VERSION_COLUMNS = ("_loaded_at", "_line_id")
LINE_DIGEST = "_digest"

# Reasons a non-blank line is set aside, in the order they are tested.
MALFORMED = "malformed"
MISSING_FIELD = "missing_field"
BAD_TYPE = "bad_type"
OUT_OF_RANGE = "out_of_range"


def _field_type(obj: Column, name: str) -> Column:
    """Variant type name of a field: null when absent, 'VOID' for JSON null."""
    return F.schema_of_variant(F.try_variant_get(obj, f"$.{name}", "variant"))


def _is_number(type_name: Column) -> Column:
    return (
        type_name.isin("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")
        | type_name.startswith("DECIMAL")
    )


def classify_feed(feed: DataFrame) -> DataFrame:
    """Feed rows with ``kind`` ('blank', 'invalid', 'valid'), ``reason``, and the
    parsed review fields and the line's ``digest`` (null unless valid)."""
    parsed = feed.select(
        "line_id",
        "batch_id",
        "loaded_at",
        F.col("line").rlike(r"^\s*$").alias("blank"),
        F.when(is_one_json_object("line"), F.try_parse_json("line")).alias("obj"),
        F.unhex(F.sha2("line", 256)).alias("digest"),
    )
    obj = F.col("obj")
    types = {f: _field_type(obj, f) for f in REQUIRED_FIELDS}
    strings = {f: F.try_variant_get(obj, f"$.{f}", "string") for f in STRING_FIELDS}
    stars = F.try_variant_get(obj, "$.stars", "double")

    missing = F.lit(False)
    for f in REQUIRED_FIELDS:
        missing = missing | types[f].isNull() | (types[f] == "VOID")
    for f in STRING_FIELDS:
        missing = missing | ((types[f] == "STRING") & (strings[f] == ""))
    bad_type = ~_is_number(types["stars"])
    for f in STRING_FIELDS:
        bad_type = bad_type | (types[f] != "STRING")
    out_of_range = (stars < 1) | (stars > 5)

    reason = (
        F.when(F.col("blank"), F.lit(None))
        .when(obj.isNull(), F.lit(MALFORMED))
        .when(missing, F.lit(MISSING_FIELD))
        .when(bad_type, F.lit(BAD_TYPE))
        .when(out_of_range, F.lit(OUT_OF_RANGE))
    )
    kind = F.when(F.col("blank"), F.lit("blank")).when(reason.isNotNull(), F.lit("invalid")).otherwise(
        F.lit("valid")
    )
    staged = parsed.select("line_id", "batch_id", "loaded_at", "obj", "digest", reason.alias("reason"), kind.alias("kind"))
    o = F.col("obj")

    def when_valid(c: Column) -> Column:
        return F.when(F.col("kind") == "valid", c)

    row = F.struct(
        "line_id",
        "batch_id",
        "loaded_at",
        "kind",
        "reason",
        when_valid(F.try_variant_get(o, "$.review_id", "string")).alias("review_id"),
        when_valid(F.try_variant_get(o, "$.user_id", "string")).alias("user_id"),
        when_valid(F.try_variant_get(o, "$.business_id", "string")).alias("business_id"),
        when_valid(F.try_variant_get(o, "$.stars", "double")).alias("stars"),
        when_valid(F.try_variant_get(o, "$.useful", "bigint")).alias("useful"),
        when_valid(F.try_variant_get(o, "$.funny", "bigint")).alias("funny"),
        when_valid(F.try_variant_get(o, "$.cool", "bigint")).alias("cool"),
        when_valid(F.try_variant_get(o, "$.text", "string")).alias("text"),
        when_valid(F.try_variant_get(o, "$.date", "string")).alias("date"),
        when_valid(F.col("digest")).alias("digest"),
    )
    # Spark moves a filter on these columns below a projection, and then parses the
    # line again for each one that the filter mentions; it doesn't pass a generator
    return staged.select(F.inline(F.array(row)))


def quarantine_rows(classified: DataFrame) -> DataFrame:
    """One row per invalid line: line_id, batch_id, loaded_at, reason."""
    return classified.filter(F.col("kind") == "invalid").select("line_id", "batch_id", "loaded_at", "reason")


def valid_versions(classified: DataFrame) -> DataFrame:
    """Valid lines as review rows carrying their version (_loaded_at, _line_id) and _digest."""
    return classified.filter(F.col("kind") == "valid").select(
        *REVIEW_COLUMNS,
        F.col("loaded_at").alias("_loaded_at"),
        F.col("line_id").alias("_line_id"),
        F.col("digest").alias(LINE_DIGEST),
    )


def _best(versions: DataFrame, keys: list[str], choose) -> DataFrame:
    """One whole row for each key, by its version.

    ``min_by`` and ``max_by`` combine map-side, so each key is reduced to one
    row per task before the shuffle.
    """
    row = F.struct(*[F.col(c) for c in versions.columns])
    order = F.struct(*[F.col(c) for c in VERSION_COLUMNS])
    return versions.groupBy(*keys).agg(choose(row, order).alias("_best")).select("_best.*")


def first_arrivals(versions: DataFrame) -> DataFrame:
    """Each distinct line once, as it first arrived: the versions without replays.

    A replay can come long after its line.  State that is kept between batches
    therefore holds the first arrival of every line, not only the winners.
    """
    return _best(versions, ["review_id", LINE_DIGEST], F.min_by)


def latest_versions(versions: DataFrame) -> DataFrame:
    """The winning version of every review id: of the lines that are no replay the
    one with the latest _loaded_at, then the larger _line_id."""
    return _best(first_arrivals(versions), ["review_id"], F.max_by)


def apply_versions(reviews: DataFrame, winners: DataFrame) -> DataFrame:
    """Replace all rows of every review id in ``winners`` by its winning row."""
    kept = reviews.select(*REVIEW_COLUMNS).join(winners.select("review_id"), "review_id", "left_anti")
    return kept.select(*REVIEW_COLUMNS).unionByName(winners.select(*REVIEW_COLUMNS))


def ingest(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """The review table after upserting every valid feed line (latest load wins)."""
    winners = latest_versions(valid_versions(classify_feed(feed)))
    return apply_versions(reviews, winners)
