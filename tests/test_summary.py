import pytest

from revlens.plans import summary as s
from tests.compare import assert_same

CASES = [
    (s.count_reviews_from_tables, s.COUNT_REVIEWS_SQL, False),
    (s.count_reviews_in_year_from_tables, s.COUNT_REVIEWS_IN_YEAR_SQL, False),
    (s.count_users_from_tables, s.COUNT_USERS_SQL, False),
    (s.count_businesses_from_tables, s.COUNT_BUSINESSES_SQL, False),
    (s.reviews_per_business_from_tables, s.REVIEWS_PER_BUSINESS_SQL, False),
    (s.reviews_per_user_from_tables, s.REVIEWS_PER_USER_SQL, False),
    (s.top_users_from_tables, s.TOP_USERS_SQL, True),
    (s.top_businesses_from_tables, s.TOP_BUSINESSES_SQL, True),
    (s.mean_stars_per_business_from_tables, s.MEAN_STARS_PER_BUSINESS_SQL, False),
    (s.validate_reviews_from_tables, s.VALIDATE_REVIEWS_SQL, False),
    (s.reviews_in_year_from_tables, s.REVIEWS_IN_YEAR_SQL, False),
    (s.review_summary_from_tables, s.REVIEW_SUMMARY_SQL, True),
    (s.business_rating_summary_from_tables, s.BUSINESS_RATING_SUMMARY_SQL, False),
    (s.user_rating_summary_from_tables, s.USER_RATING_SUMMARY_SQL, False),
    (s.star_histogram_per_business_from_tables, s.STAR_HISTOGRAM_PER_BUSINESS_SQL, False),
    (s.yearly_review_counts_from_tables, s.YEARLY_REVIEW_COUNTS_SQL, True),
    (s.top_users_per_year_from_tables, s.TOP_USERS_PER_YEAR_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, ordered=ordered)


def test_years_do_not_depend_on_session_time_zone(spark, odd):
    from revlens.plans import cities

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    try:
        assert_same(s.yearly_review_counts_from_tables(spark, odd), odd, s.YEARLY_REVIEW_COUNTS_SQL, ordered=True)
        assert_same(cities.yearly_city_ratings_from_tables(spark, odd), odd, cities.YEARLY_CITY_RATINGS_SQL, ordered=True)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
