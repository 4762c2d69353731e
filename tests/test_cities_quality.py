import pytest

from revlens.plans import cities as c
from revlens.plans import quality as q
from tests.compare import assert_same

CASES = [
    (c.join_businesses_from_tables, c.JOIN_BUSINESSES_SQL, False),
    (c.city_ratings_from_tables, c.CITY_RATINGS_SQL, True),
    (c.top_cities_from_tables, c.TOP_CITIES_SQL, True),
    (c.city_review_counts_from_tables, c.CITY_REVIEW_COUNTS_SQL, True),
    (c.yearly_city_ratings_from_tables, c.YEARLY_CITY_RATINGS_SQL, True),
    (c.city_ratings_normalized_from_tables, c.CITY_RATINGS_NORMALIZED_SQL, True),
    (c.top_businesses_per_city_from_tables, c.TOP_BUSINESSES_PER_CITY_SQL, False),
    (q.orphan_reviews_from_tables, q.ORPHAN_REVIEWS_SQL, True),
    (q.duplicate_reviews_from_tables, q.DUPLICATE_REVIEWS_SQL, True),
    (q.dedupe_reviews_from_tables, q.DEDUPE_REVIEWS_SQL, False),
    (q.businesses_without_reviews_from_tables, q.BUSINESSES_WITHOUT_REVIEWS_SQL, False),
    (q.conflicting_listings_from_tables, q.CONFLICTING_LISTINGS_SQL, True),
    (q.skewed_keys_from_tables, q.SKEWED_KEYS_SQL, True),
    (q.business_city_changes_from_tables, q.BUSINESS_CITY_CHANGES_SQL, True),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, ordered=ordered)
