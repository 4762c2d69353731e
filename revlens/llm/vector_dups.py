"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Two unit vectors at cosine c lie sqrt(2 - 2c) apart, and so, on average, do
their values on any random line.  The vectors are sorted along many such lines,
and on each a window is centred on every vector; pairs that fall into each other's
windows often enough are verified by their cosine.  Window and count are calibrated so that a pair right
at the threshold passes with a probability of RECALL.

Comparing all vectors on every line would take quadratic work.  Lines are first
used by sign: the signs on a few of them form a cell, and only members of a cell
are compared.  That is repeated with other lines until a pair at the threshold
meets in a cell with a probability of RECALL.  A cell's links leave it as counts
and as a spanning forest, never as pairs.  Equal vectors are one vector with a
number of copies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.common import read, stored
from revlens.operators.components import connected_components

MIN_COSINE = 0.9
RECALL = 0.9995
SEED = 7
LINES = 32
# Half-width of a window, in standard deviations of a pair at the threshold.
WINDOW = 1.5
# Members of an average cell, and of the largest part of a cell compared in one task.
CELL_ROWS = 512
PART_ROWS = 4096
# Members whose windows are searched together; small enough for a core's cache.
_AT_ONCE = 128


def meeting_plan(rows: int, min_cosine: float, recall: float = RECALL) -> tuple[int, int]:
    """Signs in a cell's key and repetitions, for so many distinct vectors."""
    signs = min(30, max(0, round(math.log2(max(1, rows) / CELL_ROWS))))
    meets = (1 - math.acos(min_cosine) / math.pi) ** signs
    return signs, 1 if meets >= recall else math.ceil(math.log(1 - recall) / math.log(1 - meets))


def least_collisions(lines: int = LINES, window: float = WINDOW, recall: float = RECALL) -> int:
    """The highest count that a pair at the threshold reaches with a probability of ``recall``."""
    p = math.erf(window / math.sqrt(2))
    reached = 0.0
    for count in range(lines, -1, -1):
        reached += math.comb(lines, count) * p**count * (1 - p) ** (lines - count)
        if reached >= recall:
            return count
    return 0


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _forest(n: int, i: np.ndarray, j: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Roots of ``n`` members after joining those of the pairs (i, j)."""
    while True:
        a, b = root[i], root[j]
        if (a == b).all():
            return root
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root != root[root]).any():
            root = root[root]


def sorted_windows(places: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each member's rank on a line, the first rank in the window around it, and how many the window holds."""
    order = np.argsort(places)
    ranked = places[order]
    low, high = np.searchsorted(ranked, places - reach), np.searchsorted(ranked, places + reach, "right")
    # the smallest type for ranks: a rank below the window wraps around to a number beyond its size
    kind = np.min_scalar_type(len(places))
    rank = np.empty(len(places), kind)
    rank[order] = np.arange(len(places), dtype=kind)
    return rank, low.astype(kind), (high - low).astype(kind)


def colliding_pairs(unit: np.ndarray, min_cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs i < j of unit vectors that share windows on enough lines, in batches."""
    lines = np.random.default_rng(SEED + 1).standard_normal((unit.shape[1], LINES))
    reach, least = WINDOW * math.sqrt(2 - 2 * min_cosine), least_collisions()
    windows = [sorted_windows(line, reach) for line in (unit @ lines).T]
    n = len(unit)
    for at in range(0, n, _AT_ONCE):
        end = min(n, at + _AT_ONCE)
        count = np.zeros((end - at, n - at), np.uint8)
        beyond, hit = np.empty(count.shape, windows[0][0].dtype), np.empty(count.shape, bool)
        for rank, low, held in windows:
            np.subtract(rank[None, at:], low[at:end, None], out=beyond)
            np.less(beyond, held[at:end, None], out=hit)
            np.add(count, hit.view(np.uint8), out=count)
        i, j = np.nonzero(count >= least)
        yield i[i < j] + at, j[i < j] + at


def linked_members(
    vectors: np.ndarray, copies: np.ndarray, keys: np.ndarray, repetition: int, part: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Within a cell: for each member the copies it is linked to, and the root of its links.

    Pairs that met in an earlier repetition are left to it.  ``part`` says which
    part of a split cell a member belongs to; of two parts only pairs across count.
    """
    n = len(vectors)
    unit = _unit(vectors)
    links, root = np.zeros(n, np.int64), np.arange(n)
    across = len(np.unique(part)) > 1
    for i, j in colliding_pairs(unit, min_cosine):
        if across:
            i, j = i[part[i] != part[j]], j[part[i] != part[j]]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k : k + (1 << 16)], j[k : k + (1 << 16)]
            near = np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine
            a, b = a[near], b[near]
            if repetition:
                new = ~(keys[a, :repetition] == keys[b, :repetition]).any(axis=1)
                a, b = a[new], b[new]
            links += np.bincount(a, copies[b], n).astype(np.int64) + np.bincount(b, copies[a], n).astype(np.int64)
            root = _forest(n, a, b, root)
    return links, root


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``node, links, root`` for distinct vectors ``node, copies, embedding``: copies linked to a node,
    summed up to one row for each cell and node, and a node that it is connected with."""
    signs, repetitions = meeting_plan(vectors.count(), min_cosine)

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(v, np.float64) for v in batch.column(2).to_pylist()]
            for size in {len(v) for v in rows}:
                own = np.array([i for i, v in enumerate(rows) if len(v) == size])
                unit = _unit(np.stack([rows[i] for i in own]))
                lines = np.random.default_rng(SEED).standard_normal((size, repetitions * signs))
                above = ((unit @ lines) > 0).reshape(len(own), repetitions, signs)
                keys = (above * (1 << np.arange(signs))).sum(axis=2).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(pa.array(own)) for c in range(3)), pa.array([k.tobytes() for k in keys], pa.binary()),
                     pa.array(keys.tolist(), pa.list_(pa.int32()))],
                    ["node", "copies", "embedding", "keys", "cells"],
                )

    def compare(group: pa.Table) -> pa.Table:
        nodes = group["node"].to_numpy()
        keys = np.stack([np.frombuffer(k, np.int32) for k in group["keys"].to_pylist()])
        links, root = linked_members(
            np.array(group["embedding"].to_pylist(), np.float64), group["copies"].to_numpy(), keys,
            group["repetition"][0].as_py(), group["part"].to_numpy(), min_cosine,
        )
        linked = links > 0
        return pa.table({"node": nodes[linked], "links": links[linked], "root": nodes[root[linked]]})

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = vectors.select("node", "copies", "embedding").mapInArrow(
        cells, f"node long, copies long, embedding {kind}, keys binary, cells array<int>"
    )
    members = placed.select("node", "copies", "embedding", "keys", F.size("embedding").alias("size"), F.posexplode("cells").alias("repetition", "cell"))
    cell = ["size", "repetition", "cell"]
    sizes = stored(placed.select(F.size("embedding").alias("size"), F.posexplode("cells").alias("repetition", "cell"))
                   .groupBy(*cell).count().filter(F.col("count") > 1))
    # a large cell is split into parts, and each pair of parts is a group of its own
    parts = F.ceil(F.col("count") / PART_ROWS).cast("int")
    split = members.join(sizes, cell).withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), parts - 1))
    )
    groups = split.withColumns({"low": F.least("part", "other"), "high": F.greatest("part", "other")}).drop("count", "other")
    return groups.groupBy(*cell, "low", "high").applyInArrow(compare, "node long, links long, root long")


def near_duplicate_vectors(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """One row per vector: ``vec_id, n_links, component_id, kept``.

    ``n_links`` counts the other rows at a cosine of ``min_cosine`` or more,
    ``component_id`` is the smallest id reachable by links.  Null, empty and zero
    vectors and those with null or non-finite parts link with nothing; nor do
    vectors of different lengths.  Null ids count as links but name no component.
    """
    v = F.col("embedding")
    whole = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    # two seeds make a 128-bit name for equal vectors
    code = F.when(F.coalesce(v.isNotNull() & whole, F.lit(False)), F.struct(F.xxhash64(v).alias("a"), F.xxhash64(F.lit(1), v).alias("b")))
    named = rows.select(F.col(id_col).alias("vec_id"), F.col(vector_col).alias("embedding")).withColumn("code", code)
    distinct = stored(
        named.filter(F.col("code").isNotNull())
        .groupBy("code").agg(F.first("embedding").alias("embedding"), F.min("vec_id").alias("low"), F.count(F.lit(1)).alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    found = stored(link_vectors(distinct, min_cosine))
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(found.select(F.col("node").alias("src"), F.col("root").alias("dst")))
    own = distinct.select("node", "code", "low", "copies").join(links, "node", "left").join(roots, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    lows = own.groupBy("component").agg(F.min("low").alias("component_id"))
    classes = own.join(lows, "component").select("code", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), "component_id")
    return named.select("vec_id", "code").join(classes, "code", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id")
    ).withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def near_duplicate_vectors_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
