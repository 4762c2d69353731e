"""Adjusted ratings against the exact solution of their equations."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.plans.fair_ratings import adjusted_business_ratings
from revlens.plans.history import load_reviews


def exact(rows):
    businesses, users = sorted({r.business_id for r in rows}), sorted({r.user_id for r in rows})
    at = {("b", x): i for i, x in enumerate(businesses)} | {("u", x): len(businesses) + i for i, x in enumerate(users)}
    mean = sum(r.stars for r in rows) / len(rows)
    a, y = np.eye(len(at)) * 10, np.zeros(len(at))
    for r in rows:
        i, j = at["b", r.business_id], at["u", r.user_id]
        for p, q in ((i, i), (i, j), (j, i), (j, j)):
            a[p, q] += 1
        y[[i, j]] += r.stars - mean
    return dict(zip(businesses, mean + np.linalg.solve(a, y)[: len(businesses)]))


@pytest.mark.parametrize("where", ["sf001", "odd"])
def test_ratings_equal_the_exact_solution(spark, request, where):
    reviews = spark.read.parquet(f"{request.getfixturevalue(where)}/reviews.parquet")
    want = exact(load_reviews(reviews).select("business_id", "user_id", "stars").collect())
    got = adjusted_business_ratings(reviews).collect()
    assert {r.business_id for r in got} == set(want)
    assert max(abs(r.adjusted_stars / want[r.business_id] - 1) for r in got) < 1e-4
    assert got == sorted(got, key=lambda r: (-r.adjusted_stars, r.business_id))


def test_turned_stars_turn_the_result(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviews.parquet")
    plain, turned = ({r.business_id: r.adjusted_stars for r in adjusted_business_ratings(t).collect()} for t in (reviews, reviews.withColumn("stars", 6 - F.col("stars"))))
    assert all(abs(plain[i] + turned[i] - 6) < 1e-3 for i in plain)
    assert adjusted_business_ratings(reviews.limit(0)).collect() == []
