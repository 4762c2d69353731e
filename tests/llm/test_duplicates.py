"""SimHash groups, shared lines and near-duplicate vectors, each against a brute-force version."""

import hashlib
import re
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

from revlens.llm import line_dedup, simhash, vector_dups
from revlens.llm.common import stored
from tests.llm.corpus import LONG, corpus


def components(n, linked):
    root = list(range(n))
    for i in range(n):
        for j in range(i):
            if linked(i, j):
                a, b = sorted((root[i], root[j]))
                root = [a if r == b else r for r in root]
    return root


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    base = " ".join(f"word{i}" for i in range(300))
    texts = [base, base.upper(), base.replace("word299", "other"), None, "", " \n", "ab cd", "AB  cd", "ÄB", "äb", LONG, "x y z w"]
    prints = [slow_fingerprint(t) for t in texts]
    want = components(len(texts), lambda i, j: (prints[i] ^ prints[j]).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(corpus(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", want[i]) for i, p in enumerate(prints)}


def test_links_of_close_fingerprints(spark):
    rng = np.random.default_rng(3)
    centre = int(rng.integers(0, 1 << 62))
    near = {centre ^ (1 << int(a)) ^ (1 << int(b)) for a, b in rng.integers(0, 63, (60, 2))} | {centre, centre ^ 7}
    near |= {-centre - 1, 0, -1}
    rows = spark.createDataFrame([(x,) for x in near], "fingerprint long")
    got = {tuple(sorted(r)) for r in simhash.link_fingerprints(rows).collect()}
    bits = lambda a, b: ((a ^ b) & ((1 << 64) - 1)).bit_count()
    assert got == {(a, b) for a in near for b in near if a < b and bits(a, b) <= 2}


def test_links_do_not_pass_through_the_driver(spark, capsys):
    rows = stored(spark.range(100).select(F.xxhash64("id").alias("fingerprint")))
    simhash.link_fingerprints(rows).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(spark):
    docs = corpus(spark, [(5, "a b c d"), (2, "A b c d"), (2, "A b c d"), (None, "a b c d"), (None, "no id here"), (9, None), (8, "")])
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0, r.text) for r in kept.collect()) == [(False, 2, "A b c d"), (False, 8, ""), (True, 0, "no id here")]
    assert simhash.keep_one_of_each_group(corpus(spark, [])).collect() == []


def test_shared_lines(spark):
    line = "This line is long enough."
    texts = [f"a\n{line}\n{line}", f"  {line.upper()} \t\nb\n", f"{line}\n{line}\nc", "short\n\n", "short", "short", None, "", "x" * 20, "x" * 20, "é" * 20]
    held = defaultdict(set)
    key = lambda s: re.sub("[A-Z]", lambda m: m[0].lower(), s.strip(" \t\n\x0b\f\r"))
    for i, t in enumerate(texts):
        for part in (t or "").split("\n"):
            held[key(part)].add(i)
    want = {}
    for i, t in enumerate(texts):
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(held[key(x)]) < 3 or i == max(held[key(x)])]
        want[i] = (len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest())
    got = {r.doc_id: (r.n_lines, r.n_dropped, r.kept_sha256) for r in line_dedup.line_dedup_digest(corpus(spark, texts)).collect()}
    assert got == want
    assert want[0][1] == 2 and want[2][1] == 0
    assert line_dedup.drop_shared_lines(corpus(spark, [])).collect() == []


def test_vector_links(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((120, 16))
    near = np.repeat(base[:20], 6, axis=0) + rng.standard_normal((120, 16)) * 0.25
    vectors = [v.tolist() for v in np.concatenate([base, near])]
    vectors += [vectors[0], [2 * x for x in vectors[0]], None, [], [0.0] * 16, [float("nan")] * 16, [1.0] * 15 + [None], [1.0, 2.0], [2.0, 4.0]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")

    def linked(i, j):
        a, b = vectors[i], vectors[j]
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        size = np.linalg.norm(a) * np.linalg.norm(b)
        return bool(size > 0 and np.dot(a, b) / size >= 0.9)

    n = len(vectors)
    want = components(n, linked)
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in vector_dups.near_duplicate_vectors(rows).collect()}
    assert got == {i: (sum(linked(i, j) for j in range(n) if j != i), want[i], want[i] == i) for i in range(n)}
    assert vector_dups.near_duplicate_vectors(rows.limit(0)).collect() == []


def test_windows_hold_what_lies_near_on_a_line():
    rng = np.random.default_rng(8)
    for n in (1, 200, 300):
        places = rng.standard_normal(n).round(1)
        rank, low, held = vector_dups.sorted_windows(places, 0.25)
        inside = (rank[None, :] - low[:, None]) < held[:, None]
        assert (inside == (np.abs(places[:, None] - places) <= 0.25)).all()


def test_links_are_found_across_many_cells(spark):
    """4,000 pairs barely above the threshold, among vectors that fall into some sixteen cells each time."""
    rng = np.random.default_rng(9)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    a = unit(rng.standard_normal((4000, 64)))
    side = rng.standard_normal(a.shape)
    side = unit(side - (side * a).sum(axis=1, keepdims=True) * a)
    cosine = rng.uniform(0.9001, 0.91, (4000, 1))
    vectors = np.concatenate([a, cosine * a + np.sqrt(1 - cosine**2) * side])
    assert vector_dups.meeting_plan(len(vectors), 0.9)[0] == 4
    rows = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, embedding array<double>")
    want = [np.flatnonzero(row >= 0.9) for row in vectors @ vectors.T]
    got = {r.vec_id: r for r in vector_dups.near_duplicate_vectors(rows).collect()}
    assert all(got[i].n_links <= len(w) - 1 for i, w in enumerate(want))
    assert sum(r.n_links for r in got.values()) >= 0.99 * sum(len(w) - 1 for w in want)
    assert all(r.component_id in (i, i % 4000) for i, r in got.items())


def test_parts_of_a_large_cell_find_each_pair_once():
    rng = np.random.default_rng(6)
    x = np.repeat(rng.standard_normal((10, 8)), 4, axis=0) + 0.01 * rng.standard_normal((40, 8))
    keys, copies = np.zeros((40, 1), np.int32), np.ones(40, np.int64)
    part = np.arange(40) % 2
    links = np.zeros(40, np.int64)
    for own in (part == 0, part == 1, part >= 0):
        links[own] += vector_dups.linked_members(x[own], copies[own], keys[own], 0, part[own], 0.9)[0]
    assert (links >= 3).all() and (links == vector_dups.linked_members(x, copies, keys, 0, np.zeros(40), 0.9)[0]).all()
