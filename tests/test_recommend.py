import math
import os

import pytest
from pyspark.sql import functions as F

from revlens.operators.relational import global_rank
from revlens.plans import recommend as R
from revlens.plans.common import ratings_table


def _rmse(rows, col):
    return math.sqrt(sum((r["stars"] - r[col]) ** 2 for r in rows) / len(rows))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_rating_model_beats_mean(spark, request, which, scratch):
    root = request.getfixturevalue(which)
    ratings = ratings_table(spark, root)
    path = os.path.join(scratch, f"model-{which}")
    rows = R.rating_model(ratings, model_path=path).collect()
    assert rows
    assert all(1.0 <= r["prediction"] <= 5.0 for r in rows)
    pairs = R.rating_pairs(ratings)
    mu = pairs.filter(~R.is_held_out()).agg(F.avg("stars")).first()[0]
    base = math.sqrt(sum((r["stars"] - mu) ** 2 for r in rows) / len(rows))
    assert _rmse(rows, "prediction") <= 0.95 * base
    # served again from the saved tables, without retraining
    again = R.BiasModel.load(spark, path).predict(spark.createDataFrame(
        [(r["user_id"], r["business_id"]) for r in rows], "user_id string, business_id string"))
    got = {(r["user_id"], r["business_id"]): r["prediction"] for r in again.collect()}
    assert all(abs(got[(r["user_id"], r["business_id"])] - r["prediction"]) < 1e-9 for r in rows)


def test_holdout_is_about_a_fifth(spark, sf01):
    pairs = R.rating_pairs(ratings_table(spark, sf01))
    share = pairs.filter(R.is_held_out()).count() / pairs.count()
    assert 0.15 < share < 0.25


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.range(0, 1000).select(F.pmod(F.col("id") * 7919, F.lit(1000)).alias("v"))
    rows = global_rank(df, [F.col("v").desc()], n_partitions=7).collect()
    assert sorted(r["rank"] for r in rows) == list(range(1, 1001))
    assert all(r["rank"] == 1000 - r["v"] for r in rows)


@pytest.mark.parametrize("hot,chunk", [(R.HOT_POSITIONS, R.POSITION_CHUNK), (3, 2)])
def test_recommendations_equal_brute_force(spark, sf01, hot, chunk):
    ratings = ratings_table(spark, sf01)
    got = {}
    for r in R.recommend_businesses(ratings, hot_positions=hot, chunk=chunk).collect():
        got.setdefault(r["user_id"], []).append((r["rank"], r["business_id"]))
    pairs = R.rating_pairs(ratings)
    model = R.fit_bias_model(pairs)
    bias = {r["business_id"]: r["b_business"] for r in model.businesses.collect()}
    order = sorted(bias, key=lambda b: (-bias[b], b))
    rated = {}
    for r in pairs.collect():
        rated.setdefault(r["user_id"], set()).add(r["business_id"])
    assert set(got) == set(rated)
    for user, done in rated.items():
        want = [b for b in order if b not in done][:5]
        assert [b for _, b in sorted(got[user])] == want, user


def test_item_similarity_predictions(spark, sf01):
    ratings = ratings_table(spark, sf01)
    rows = R.item_similarity_predictions(ratings).collect()
    assert rows
    assert all(1.0 <= r["prediction"] <= 5.0 and r["n_neighbours"] >= 1 for r in rows)
    pairs = {(r["user_id"], r["business_id"]) for r in R.rating_pairs(ratings).collect()}
    assert not any((r["user_id"], r["business_id"]) in pairs for r in rows)


def test_item_similarity_equals_brute_force(spark, odd):
    ratings = ratings_table(spark, odd)
    pairs = R.rating_pairs(ratings)
    model = R.fit_bias_model(pairs)
    neighbours = R.similar_neighbours(ratings)
    got = {
        (r["user_id"], r["business_id"]): (r["prediction"], r["n_neighbours"])
        for r in R.neighbourhood_predictions(pairs, model, neighbours).collect()
    }
    mu = model.mu.first()["mu"]
    bu = {r["user_id"]: r["b_user"] for r in model.users.collect()}
    bb = {r["business_id"]: r["b_business"] for r in model.businesses.collect()}
    rated = {(r["user_id"], r["business_id"]): r["stars"] for r in pairs.collect()}
    nbrs = {}
    for r in neighbours.collect():
        nbrs.setdefault(r["business_id"], []).append((r["neighbour"], r["similarity"]))

    def base(u, b):
        return mu + bu.get(u, 0.0) + bb.get(b, 0.0)

    want = {}
    users = {u for u, _ in rated}
    for u in users:
        for b, around in nbrs.items():
            if (u, b) in rated:
                continue
            terms = [(s, rated[(u, j)] - base(u, j)) for j, s in around if (u, j) in rated]
            if terms:
                adjust = sum(s * d for s, d in terms) / sum(s for s, _ in terms)
                want[(u, b)] = (min(max(base(u, b) + adjust, 1.0), 5.0), len(terms))
    assert set(got) == set(want)
    for k, (p, n) in want.items():
        assert abs(got[k][0] - p) < 1e-9 and got[k][1] == n


def test_candidate_positions_cover_each_range_once(spark):
    per_user = spark.createDataFrame([("a", 0), ("b", 7), ("c", 1)], "user_id string, d bigint")
    for chunk in (1, 3, 100):
        got = sorted((r["user_id"], r["position"]) for r in R.candidate_positions(per_user, 5, chunk).collect())
        want = sorted((u, p) for u, d in (("a", 0), ("b", 7), ("c", 1)) for p in range(1, d + 6))
        assert got == want
