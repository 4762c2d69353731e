import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.operators.setsim import all_pairs_at_least

edge_sets = st.sets(
    st.tuples(st.sampled_from([f"b{i}" for i in range(12)]), st.sampled_from([f"u{i}" for i in range(8)])),
    min_size=1,
    max_size=60,
)


def _brute(edges, t):
    sets = {}
    for b, u in edges:
        sets.setdefault(b, set()).add(u)
    out = []
    for a, b in itertools.combinations(sorted(sets), 2):
        j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if j >= t:
            out.append((a, b, round(j, 9)))
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(edges=edge_sets, t=st.sampled_from([0.25, 0.5, 0.75, 1.0]), target=st.sampled_from([2, 3, 2000]))
def test_all_pairs_equal_brute_force(spark, edges, t, target):
    df = spark.createDataFrame(sorted(edges), "business_id string, user_id string")
    got = sorted((r[0], r[1], round(r[2], 9)) for r in all_pairs_at_least(df, t, target_rows=target).collect())
    assert got == _brute(edges, t)
