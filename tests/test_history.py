"""The cleaned review table and history features."""

import pytest

from revlens.plans import history
from revlens.sources.schemas import REVIEW_SCHEMA
from tests.compare import assert_same


@pytest.mark.parametrize("where", ["sf01", "odd"])
def test_history_jobs_match_sql(spark, request, where):
    root = request.getfixturevalue(where)
    assert_same(history.load_reviews_from_tables(spark, root), root, history.LOAD_REVIEWS_SQL)
    assert_same(history.review_history_features_from_tables(spark, root), root, history.REVIEW_HISTORY_FEATURES_SQL)


def review(i, stars, date, text="fine", user="u", business="b"):
    return (i, user, business, float(stars), 0, 0, 0, text, date)


def test_current_versions(spark):
    rows = [
        review("a", 1, "2019-01-01"), review("a", 2, "2019-01-01 00:00:01"), review("a", 3, "31/02/2019"),
        review("b", 4, "05/03/2018"), review("b", 5, "2018-03-05", " \n"), review("b", 5, "2018-03-05", " \n"),
        review("c", 1, "soon"), review("C", 2, "2018-13-01"),
    ]
    got = sorted((r.review_id, r.stars, r.text) for r in history.load_reviews(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect())
    # both rows of b are of midnight that day
    assert got == [("C", 2.0, "fine"), ("a", 2.0, "fine"), ("b", 4.0, "fine"), ("b", 5.0, None)] + [("c", 1.0, "fine")]


def test_only_earlier_reviews_count(spark):
    rows = [
        review("a", 1, "2019-01-01 10:00:00"), review("b", 5, "2019-01-01 10:00:00", user="v"), review("c", 3, "2019-01-01 11:00:00"),
        review("d", 2, "2019-01-03", user="v"), review("e", 4, "2019-01-02", business="z"), review("f", 4, "never"),
    ]
    got = history.review_history_features(spark.createDataFrame(rows, REVIEW_SCHEMA)).collect()
    assert {r.review_id: (r.business_n_reviews, r.business_stars, r.user_n_reviews, r.user_stars) for r in got} == {
        "a": (0, None, 0, None), "b": (0, None, 0, None), "c": (2, 3.0, 1, 1.0), "d": (3, 3.0, 1, 5.0), "e": (0, None, 2, 2.0),
    }
