import random

from revlens.operators.components import connected_components


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    return {n: min(m for m in nodes if find(m) == find(n)) for n in nodes}


def test_chains_stars_and_pairs(spark):
    rnd = random.Random(11)
    ids = [f"n{i:04d}" for i in range(400)]
    rnd.shuffle(ids)
    path = [(ids[i], ids[i + 1]) for i in range(199)]  # a 200-node chain in random id order
    star = [(ids[200], ids[j]) for j in range(201, 260)]
    pairs = [(ids[j], ids[j + 1]) for j in range(260, 300, 2)]
    edges = path + star + pairs
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(edges)
