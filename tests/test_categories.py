import pytest

from revlens.plans import categories as C
from tests.compare import assert_same


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_category_ratings_matches_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(C.category_ratings_from_tables(spark, root), root, C.CATEGORY_RATINGS_SQL, ordered=True)
