import itertools
import random


from revlens.operators.pairs import pairs_sharing_key
from revlens.operators.setsim import all_pairs_at_least
from tests.compare import spark_rows


def _brute(rows):
    groups = {}
    for k, i in rows:
        groups.setdefault(k, set()).add(i)
    out = set()
    for k, ids in groups.items():
        for a, b in itertools.combinations(sorted(ids), 2):
            out.add((k, a, b))
    return out


def test_salted_pairs_equal_plain_pairs(spark):
    rnd = random.Random(7)
    # one hot key holding a third of the rows, many small ones
    rows = [("hot", f"i{n:04d}") for n in range(300)]
    rows += [(f"k{rnd.randrange(200)}", f"i{rnd.randrange(2000):04d}") for _ in range(600)]
    rows = list(dict.fromkeys(rows))
    df = spark.createDataFrame(rows, "k string, id string")
    want = _brute(rows)
    for target in (10_000, 37, 5):
        got = pairs_sharing_key(df, ["k"], "id", target_rows=target).collect()
        # keys are not returned, so compare the multiset of pairs
        assert sorted((r["id_1"], r["id_2"]) for r in got) == sorted((a, b) for _, a, b in want)


def test_salting_spreads_a_hot_key(spark):
    rows = [("hot", f"i{n:04d}") for n in range(400)]
    df = spark.createDataFrame(rows, "k string, id string")
    pairs = pairs_sharing_key(df, ["k"], "id", target_rows=50)
    assert pairs.count() == 400 * 399 // 2


def test_exact_pairs_do_not_depend_on_salting(spark):
    rnd = random.Random(3)
    edges = {(f"b{rnd.randrange(60)}", f"u{rnd.randrange(40)}") for _ in range(500)}
    # a popular user rating most businesses, and a set of identical businesses
    edges |= {(f"b{i}", "popular") for i in range(55)}
    edges |= {(f"c{i}", u) for i in range(5) for u in ("u1", "u2", "u3")}
    df = spark.createDataFrame(sorted(edges), "business_id string, user_id string")
    plain = sorted(spark_rows(all_pairs_at_least(df, 0.5)))
    salted = sorted(spark_rows(all_pairs_at_least(df, 0.5, target_rows=4)))
    assert plain == salted
    sets = {}
    for b, u in edges:
        sets.setdefault(b, set()).add(u)
    brute = sorted(
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in itertools.combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= 0.5
    )
    assert [(a, b, round(s, 9)) for a, b, s in plain] == [(a, b, round(s, 9)) for a, b, s in brute]
