import pytest

from revlens.operators import minhash as mh
from revlens.operators.setsim import jaccard_scores
from revlens.plans import similarity as S
from revlens.plans.common import ratings_table
from tests.compare import assert_same, spark_rows

CASES = [
    (S.load_ratings_from_tables, S.LOAD_RATINGS_SQL, False),
    (S.member_sets_from_tables, S.MEMBER_SETS_SQL, False),
    (S.hash_members_from_tables, S.HASH_MEMBERS_SQL, False),
    (S.minhash_signatures_from_tables, S.MINHASH_SIGNATURES_SQL, False),
    (S.lsh_bands_from_tables, S.LSH_BANDS_SQL, False),
    (S.shared_buckets_from_tables, S.SHARED_BUCKETS_SQL, False),
    (S.candidate_pairs_from_tables, S.CANDIDATE_PAIRS_SQL, False),
    (S.jaccard_scores_from_tables, S.JACCARD_SCORES_SQL, False),
    (S.similar_businesses_from_tables, S.SIMILAR_BUSINESSES_SQL, True),
    (S.similar_businesses_exact_from_tables, S.SIMILAR_BUSINESSES_EXACT_SQL, True),
    (S.similarity_clusters_from_tables, S.SIMILARITY_CLUSTERS_SQL, False),
    (S.minhash_jaccard_estimates_from_tables, S.MINHASH_JACCARD_ESTIMATES_SQL, False),
]


@pytest.mark.parametrize("fn,sql,ordered", CASES, ids=[x[0].__name__ for x in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_matches_sql(spark, request, which, fn, sql, ordered):
    root = request.getfixturevalue(which)
    assert_same(fn(spark, root), root, sql, ordered=ordered)




def _sigs(df):
    return {r["business_id"]: list(r["signature"]) for r in mh.minhash_signatures(mh.hash_members(df)).collect()}


def test_signatures_ignore_order_and_repeats(spark):
    edges = [("b1", "u1"), ("b1", "u2"), ("b2", "u3"), ("b1", "u9")]
    a = spark.createDataFrame(edges, "business_id string, user_id string")
    b = spark.createDataFrame(list(reversed(edges)) + edges[:2], "business_id string, user_id string").repartition(3)
    assert _sigs(a) == _sigs(b)


def test_signature_of_union_is_elementwise_min(spark):
    e1 = [("x", u) for u in ("u1", "u2", "u3")]
    e2 = [("y", u) for u in ("u3", "u4")]
    union = [("z", u) for u in ("u1", "u2", "u3", "u4")]
    sigs = _sigs(spark.createDataFrame(e1 + e2 + union, "business_id string, user_id string"))
    assert sigs["z"] == [min(p, q) for p, q in zip(sigs["x"], sigs["y"])]
    assert len(sigs["z"]) == 150


def test_edge_join_scores_equal_member_array_scores(spark, sf01):
    edges = mh.rater_edges(ratings_table(spark, sf01))
    pairs = mh.candidate_pairs(mh.lsh_bands(mh.minhash_signatures(mh.hash_members(edges))))
    by_join = sorted(spark_rows(jaccard_scores(pairs, edges)), key=repr)
    by_arrays = sorted(spark_rows(mh.jaccard_of_members(mh.attach_member_sets(pairs, mh.member_sets(edges)))), key=repr)
    assert by_join == by_arrays


def test_identical_sets_are_candidates(spark):
    edges = [("a", "u1"), ("a", "u2"), ("b", "u1"), ("b", "u2"), ("c", "u7")]
    df = spark.createDataFrame(edges, "business_id string, user_id string")
    got = spark_rows(mh.candidate_pairs(mh.lsh_bands(mh.minhash_signatures(mh.hash_members(df)))))
    assert ("a", "b") in got


def test_lsh_plan_has_no_python_or_cartesian_steps(spark, sf01):
    df = S.similar_businesses(ratings_table(spark, sf01))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_estimates_within_error_bounds(spark, request, which):
    root = request.getfixturevalue(which)
    rows = S.minhash_jaccard_estimates_from_tables(spark, root).collect()
    assert rows
    errors = [abs(r["estimate"] - r["exact"]) for r in rows]
    assert max(errors) <= 0.25
    assert sum(errors) / len(errors) <= 0.06
    assert all(abs(r["estimate"] * 150 - round(r["estimate"] * 150)) < 1e-9 for r in rows)


def test_signature_grouping_does_not_change_values(spark, odd):
    hashed = mh.hash_members(mh.rater_edges(ratings_table(spark, odd)))
    base = sorted(spark_rows(mh.minhash_signatures(hashed)))
    for group in (1, 40, 150):
        assert sorted(spark_rows(mh.minhash_signatures(hashed, group_size=group))) == base
