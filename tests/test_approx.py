import pytest

from revlens.plans import approximate as A
from tests.compare import duck_rows


@pytest.fixture(params=["sf01", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def test_count_users_within_5_percent(spark, root):
    got = A.approx_count_users_from_tables(spark, root).collect()[0]["n_user"]
    exact = duck_rows(root, "SELECT count(DISTINCT user_id) FROM reviews")[0][0]
    assert abs(got - exact) <= 0.05 * exact


def test_users_per_city(spark, root):
    got = {r["city"]: r["n_users"] for r in A.approx_users_per_city_from_tables(spark, root).collect()}
    exact = dict(duck_rows(root, """
        SELECT b.city, count(DISTINCT r.user_id) FROM reviews r
        JOIN businesses b ON r.business_id = b.business_id GROUP BY b.city"""))
    assert set(got) == set(exact)
    for city, n in exact.items():
        assert abs(got[city] - n) <= 0.05 * n + 1, city


def test_heavy_hitters(spark, root):
    got = A.approx_top_businesses_from_tables(spark, root).collect()
    counts = dict(duck_rows(root, "SELECT business_id, count(*) FROM reviews GROUP BY 1"))
    total = sum(counts.values())
    ids = {r["business_id"] for r in got}
    assert {b for b, c in counts.items() if c >= 0.01 * total} <= ids
    assert all(counts[b] >= 0.005 * total for b in ids)
    assert all(abs(r["n"] - counts[r["business_id"]]) <= 0.001 * total for r in got)
    order = [(-r["n"], r["business_id"]) for r in got]
    assert order == sorted(order)


def test_city_median(spark, root):
    rows = A.approx_city_median_stars_from_tables(spark, root).collect()
    values = {}
    for city, stars in duck_rows(root, """
            SELECT b.city, r.stars FROM reviews r JOIN businesses b ON r.business_id = b.business_id"""):
        values.setdefault(city, []).append(stars)
    assert {r["city"] for r in rows} == set(values)
    for r in rows:
        vals = sorted(values[r["city"]])
        n = len(vals)
        assert r["n_reviews"] == n
        ranks = [i + 1 for i, v in enumerate(vals) if v == r["median_stars"]]
        assert ranks, r
        assert min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1
