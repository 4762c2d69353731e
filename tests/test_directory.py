"""The cleaned directory, and competitors near a business, against slow versions."""

import math
import random

import pytest

from revlens.operators import pairs
from revlens.plans import directory
from revlens.sources.schemas import BUSINESS_SCHEMA
from tests.compare import assert_same

DAYS = ("8:0-17:0",) + (None,) * 6


def listing(i, lat=1.0, lon=1.0, categories="Food", is_open=1, city="Graz", attributes=(2, True, "free", "quiet")):
    return (i, f"name {i}", "", city, "ST", None, lat, lon, is_open, categories, attributes, DAYS)


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_directory_jobs_match_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(directory.load_businesses_from_tables(spark, root), root, directory.LOAD_BUSINESSES_SQL)
    assert_same(directory.nearby_competitors_from_tables(spark, root), root, directory.NEARBY_COMPETITORS_SQL)


def test_cleaning_rules(spark):
    cases = [
        # (changed input, column, expected)
        ({"city": "  Québec \n"}, "city", "Québec"),
        ({"city": "GRAZ  Ost"}, "city", "GRAZ  Ost"),
        ({"city": " \t"}, "city", None),
        ({"city": None}, "city", None),
        ({"lat": None}, "longitude", None),
        ({"lon": None}, "latitude", None),
        ({"lat": 0.0, "lon": 0.0}, "latitude", None),
        ({"lat": 0.0, "lon": 7.5}, "latitude", 0.0),
        ({"categories": " Pubs,Bars , ,Bars,été,Zoo"}, "categories", ["Bars", "Pubs", "Zoo", "été"]),
        ({"categories": " , "}, "categories", None),
        ({"categories": None}, "categories", None),
        ({"attributes": (1, None, "u'free'", "'no'")}, "wifi", "free"),
        ({"attributes": (1, None, "u'free'", "'no'")}, "noise_level", "no"),
        ({"attributes": (1, None, "None", "u'None'")}, "wifi", None),
        ({"attributes": (1, None, "None", "u'None'")}, "noise_level", None),
        ({"attributes": (1, None, "''", "")}, "wifi", None),
        ({"attributes": (1, None, "''", "")}, "noise_level", None),
        ({"attributes": (1, None, "it's", "'open")}, "wifi", "it's"),
        ({"attributes": None}, "price_range", None),
    ]
    rows = [listing(str(i), **change) for i, (change, _, _) in enumerate(cases)]
    got = {r.business_id: r for r in directory.load_businesses(spark.createDataFrame(rows + rows, BUSINESS_SCHEMA)).collect()}
    assert {i: got[str(i)][column] for i, (_, column, _) in enumerate(cases)} == {i: want for i, (_, _, want) in enumerate(cases)}
    assert got["0"].hours.monday == "8:0-17:0" and len(got) == len(cases)


def test_repeats_leave_and_differing_listings_stay(spark):
    rows = [listing("a", categories="X,Y"), listing("a", categories="Y, X"), listing("a", city="Linz"), listing("b", attributes=None), listing("b", attributes=None)]
    got = directory.load_businesses(spark.createDataFrame(rows, BUSINESS_SCHEMA)).collect()
    assert sorted((r.business_id, r.city) for r in got) == [("a", "Graz"), ("a", "Linz"), ("b", "Graz")]


def km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2))


def test_competitors_at_poles_date_line_and_in_crowded_cells(spark, monkeypatch):
    monkeypatch.setattr(pairs.pairs_sharing_key, "__defaults__", ((), 10))  # split groups of more than ten rows
    rng = random.Random(1)
    centres = [(90, 0), (-90, 10), (10, 180), (47, 15), (0, 0)]
    rows = []
    for i in range(300):
        lat, lon = centres[i % 5]
        lat = max(-90.0, min(90.0, lat + rng.uniform(-0.06, 0.06)))
        lon = rng.uniform(-180, 180) if abs(lat) > 80 else (lon + rng.uniform(-0.06, 0.06) + 180) % 360 - 180
        rows.append(listing(f"b{i % 280}", lat, lon, rng.choice(["Food", "Food, Bars", "Bars", "Zoo"])))
    rows += [listing("closed", 47.0, 15.0, is_open=0), listing("nowhere", 0.0, 0.0), listing("off", 91.0, 0.0), listing("none", 47.0, 15.0, " ")]
    near = {}
    for a in rows[:300]:
        mine = near.setdefault(a[0], set())
        kinds = {c.strip() for c in a[9].split(",")}
        mine |= {b[0] for b in rows[:300] if b[0] != a[0] and kinds & {c.strip() for c in b[9].split(",")} and km(a[6:8], b[6:8]) <= 5}
    reviews = spark.createDataFrame([("b3", 1.0), ("b3", 4.0), ("b8", 5.0)], "business_id string, stars double")
    got = directory.nearby_competitors(spark.createDataFrame(rows, BUSINESS_SCHEMA), reviews).collect()
    assert {r.business_id: r.n_competitors for r in got} == {i: len(others) for i, others in near.items()}
    stars = {"b3": [1, 4], "b8": [5]}
    for r in got:
        around = [s for i in near[r.business_id] for s in stars.get(i, [])]
        assert r.competitor_stars == (sum(around) / len(around) if around else None)
        assert (r.n_reviews, r.stars) == ({"b3": (2, 2.5), "b8": (1, 5.0)}.get(r.business_id, (0, None)))
