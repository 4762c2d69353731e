"""The cleaned business directory, and what lies around each business.

Competitors are found by a grid join.  Positions become points on a sphere, whose
straight-line distances need no care at the poles or the date line.  Space is cut
into cubes, and a listing goes into every cube that the middle between it and a
near point could fall into: eight at most.  Each pair is kept in the cube of its
middle alone.  Crowded cubes are split over many tasks by
:mod:`revlens.operators.pairs`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import composed, list_parts, trimmed
from revlens.operators.pairs import pairs_sharing_key
from revlens.operators.relational import per_business_stars
from revlens.plans.common import businesses_table, reviews_table

EARTH_RADIUS_KM = 6371.0
NEARBY_KM = 5.0


def _plain_value(raw: Column) -> Column:
    """An attribute value without the quotes of its source; null for none."""
    value = F.regexp_replace(raw, r"(?s)\Au?'(.*)'\z", "$1")
    return F.when((value != "") & (value != "None"), value)


def load_businesses(businesses: DataFrame) -> DataFrame:
    """The directory as a clean table, each distinct listing once.

    Cities are composed (NFC) and trimmed, categories a sorted list, attributes
    columns of their own; a position of two zeros or with one half missing is
    null, as is any empty value.  Listings of a business that differ all stay.
    """
    city = trimmed(composed("city"))
    categories = list_parts("categories")
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    return businesses.select(
        "business_id", "name", "address", F.when(city != "", city).alias("city"), "state", "postal_code",
        F.when(placed, F.col("latitude")).alias("latitude"), F.when(placed, F.col("longitude")).alias("longitude"), "is_open",
        F.when(F.size(categories) > 0, categories).alias("categories"),
        "attributes.price_range", "attributes.takes_reservations",
        _plain_value(F.col("attributes.wifi")).alias("wifi"), _plain_value(F.col("attributes.noise_level")).alias("noise_level"),
        "hours",
    ).distinct()


def _open_places(businesses: DataFrame) -> DataFrame:
    """``business_id, category, x, y, z``: open listings with a category and a real position, in km from the Earth's centre."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    real = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180) & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    return businesses.filter((F.col("is_open") == 1) & real).select(
        "business_id", F.explode(list_parts("categories")).alias("category"),
        (F.cos(lat) * F.cos(lon) * EARTH_RADIUS_KM).alias("x"), (F.cos(lat) * F.sin(lon) * EARTH_RADIUS_KM).alias("y"),
        (F.sin(lat) * EARTH_RADIUS_KM).alias("z"),
    ).distinct()


def competitor_pairs(places: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """Pairs of ids that share a category at most ``km`` apart by great circle, smaller id first, each once.

    ``places`` may carry more columns, which must follow from the id.
    """
    side = 2 * km
    reach = km / 2 + 1e-6  # from a place to the middle of a pair, and rounding
    carried = [c for c in places.columns if c not in ("business_id", "category")]
    cells = places
    for axis in ("x", "y", "z"):
        cube = lambda at: F.floor(at / side)
        cells = cells.withColumn(f"cell_{axis}", F.explode(F.sequence(cube(F.col(axis) - reach), cube(F.col(axis) + reach))))
    pairs = pairs_sharing_key(cells, ["category", "cell_x", "cell_y", "cell_z"], "business_id", [*carried, "cell_x", "cell_y", "cell_z"])
    chord = 2 * EARTH_RADIUS_KM * math.sin(km / (2 * EARTH_RADIUS_KM))
    apart, here = F.lit(0.0), F.lit(True)
    for axis in ("x", "y", "z"):
        a, b = F.col(f"{axis}_1"), F.col(f"{axis}_2")
        apart = apart + (a - b) * (a - b)
        here = here & (F.floor((a + b) / 2 / side) == F.col(f"cell_{axis}_1"))
    kept = [f"{c}_{i}" for i in (1, 2) for c in ("business_id", *carried) if c not in ("x", "y", "z")]
    return pairs.filter((apart <= chord * chord) & here).select(*kept).distinct()


def nearby_competitors(businesses: DataFrame, reviews: DataFrame, km: float = NEARBY_KM) -> DataFrame:
    """For each open business its stars, how many of its kind lie near, and the mean stars of their reviews."""
    rated = _open_places(businesses).join(per_business_stars(reviews), "business_id", "left").fillna(0, ["n", "stars_sum"])
    pairs = competitor_pairs(rated, km)
    sides = [
        pairs.select(F.col(f"business_id_{a}").alias("business_id"), F.col(f"n_{b}").alias("n"), F.col(f"stars_sum_{b}").alias("stars_sum"))
        for a, b in ((1, 2), (2, 1))
    ]
    around = sides[0].unionByName(sides[1]).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n_competitors"), F.try_divide(F.sum("stars_sum"), F.sum("n")).alias("competitor_stars")
    )
    own = rated.select("business_id", F.col("n").alias("n_reviews"), F.try_divide("stars_sum", "n").alias("stars")).distinct()
    return own.join(around, "business_id", "left").select(
        "business_id", "n_reviews", "stars", F.coalesce("n_competitors", F.lit(0)).alias("n_competitors"), "competitor_stars"
    )


def load_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_businesses(businesses_table(spark, root))


def nearby_competitors_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return nearby_competitors(businesses_table(spark, root), reviews_table(spark, root))


# ---------------------------------------------------------------- reference SQL

_CATEGORY_LIST = r"list_sort(list_distinct(list_filter(list_transform(string_split(categories, ','), lambda c: regexp_replace(c, '^\s+|\s+$', '', 'g')), lambda c: c <> '')))"

LOAD_BUSINESSES_SQL = rf"""
WITH cleaned AS (
  SELECT *, regexp_replace(nfc_normalize(city), '^\s+|\s+$', '', 'g') AS plain_city, {_CATEGORY_LIST} AS list,
         coalesce(latitude, 0) <> 0 OR coalesce(longitude, 0) <> 0 AS somewhere,
         regexp_replace(attributes.wifi, '^u?''(.*)''$', '\1') AS plain_wifi,
         regexp_replace(attributes.noise_level, '^u?''(.*)''$', '\1') AS plain_noise
  FROM businesses)
SELECT DISTINCT business_id, name, address, nullif(plain_city, '') AS city, state, postal_code,
       CASE WHEN somewhere AND longitude IS NOT NULL THEN latitude END AS latitude,
       CASE WHEN somewhere AND latitude IS NOT NULL THEN longitude END AS longitude,
       is_open, CASE WHEN len(list) > 0 THEN list END AS categories,
       attributes.price_range AS price_range, attributes.takes_reservations AS takes_reservations,
       nullif(nullif(plain_wifi, ''), 'None') AS wifi, nullif(nullif(plain_noise, ''), 'None') AS noise_level, hours
FROM cleaned
"""

NEARBY_COMPETITORS_SQL = rf"""
WITH listed AS (
  SELECT DISTINCT business_id, radians(latitude) AS lat, radians(longitude) AS lon, {_CATEGORY_LIST} AS list
  FROM businesses
  WHERE is_open = 1 AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND NOT (latitude = 0 AND longitude = 0)),
places AS (SELECT * FROM listed WHERE len(list) > 0),
rated AS (SELECT business_id, count(*) AS n, sum(stars) AS total FROM reviews GROUP BY business_id),
near AS (
  SELECT DISTINCT a.business_id, b.business_id AS other
  FROM places a JOIN places b ON a.business_id <> b.business_id AND list_has_any(a.list, b.list)
  WHERE 2 * 6371 * asin(sqrt(least(1, sin((a.lat - b.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((a.lon - b.lon) / 2) ** 2))) <= 5),
around AS (
  SELECT near.business_id, count(*) AS n_competitors, sum(total) / sum(n) AS competitor_stars
  FROM near LEFT JOIN rated ON near.other = rated.business_id GROUP BY near.business_id)
SELECT p.business_id, coalesce(n, 0) AS n_reviews, total / n AS stars, coalesce(n_competitors, 0) AS n_competitors, competitor_stars
FROM (SELECT DISTINCT business_id FROM places) p LEFT JOIN rated USING (business_id) LEFT JOIN around USING (business_id)
"""
