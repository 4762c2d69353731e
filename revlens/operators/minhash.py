"""Min-hash signatures and locality-sensitive banding over rater sets.

A business's rater set is the distinct ``user_id`` values of its edges.
Users are encoded as ``x = H(user_id) mod p`` with ``H`` the first eight hex
digits of MD5 and ``p = 2^31 - 1``; hash function ``i`` maps ``x`` to
``(a_i * x + b_i) mod p``, with coefficients derived from the seed by the
same ``H``.  Every value stays below 2^63, so ANSI arithmetic never
overflows, and any engine with MD5 can reproduce the signatures.

Signatures are minima per (business, group of hash functions), so Spark
combines partial minima map-side: a business holding a large share of all
edges is reduced inside each task before anything is shuffled.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.columns import HASH_PRIME, md5_prefix_int
from revlens.operators.pairs import TARGET_GROUP_ROWS, pairs_sharing_key
from revlens.operators.relational import drop_header_rows

NUM_HASHES = 150
HASH_GROUP = 50  # hash functions evaluated per expanded row
BANDS = 75
ROWS_PER_BAND = 2
SEED = 42


def _h(text: str) -> int:
    return int(hashlib.md5(text.encode("utf-8")).hexdigest()[:8], 16)


def hash_coefficients(num_hashes: int = NUM_HASHES, seed: int = SEED) -> list[tuple[int, int]]:
    """``(a_i, b_i)`` for i = 0..num_hashes-1: a_i in [1, p-1], b_i in [0, p-1]."""
    return [
        (1 + _h(f"{seed}:a:{i}") % (HASH_PRIME - 1), _h(f"{seed}:b:{i}") % HASH_PRIME)
        for i in range(num_hashes)
    ]


def rater_edges(ratings: DataFrame) -> DataFrame:
    """Distinct ``(business_id, user_id)`` edges, repeated header rows dropped."""
    return drop_header_rows(ratings).select("business_id", "user_id").distinct()


def hash_members(edges: DataFrame) -> DataFrame:
    """Add ``member_hash = H(user_id) mod p`` to every edge."""
    return edges.withColumn("member_hash", F.pmod(md5_prefix_int("user_id"), F.lit(HASH_PRIME)))


def member_sets(edges: DataFrame) -> DataFrame:
    """Each business's distinct raters, sorted, with their number.

    This materialises whole sets as arrays and is meant for inspection and
    export; the similarity jobs never build it (they work on edges).
    """
    return edges.groupBy("business_id").agg(
        F.array_sort(F.collect_set("user_id")).alias("members"),
        F.count(F.lit(1)).alias("n_members"),
    )


def minhash_signatures(
    hashed: DataFrame, num_hashes: int = NUM_HASHES, seed: int = SEED, group_size: int = HASH_GROUP
) -> DataFrame:
    """``(business_id, signature ARRAY<BIGINT>)`` with ``num_hashes`` minima.

    Whole-stage code generation stops at 100 output fields, so the hash
    functions are evaluated in groups of ``group_size``: every edge is
    expanded into one row per group, carrying that group's coefficients as
    literal arrays, and minima are taken per (business, group) — a narrow,
    code-generated aggregation with a map-side partial phase.  The groups
    of a business are then concatenated in order.
    """
    coeffs = hash_coefficients(num_hashes, seed)
    groups = [coeffs[i : i + group_size] for i in range(0, num_hashes, group_size)]
    width = max(len(g) for g in groups)
    # pad the last group with a repeat of its first function; sliced off below
    padded = [g + [g[0]] * (width - len(g)) for g in groups]

    def literal_group(gi: int, g: list[tuple[int, int]]) -> str:
        a = ", ".join(f"{v}L" for v, _ in g)
        b = ", ".join(f"{v}L" for _, v in g)
        return f"named_struct('g', {gi}, 'a', array({a}), 'b', array({b}))"

    per_group = F.expr("array(" + ", ".join(literal_group(gi, g) for gi, g in enumerate(padded)) + ")")
    expanded = hashed.select("business_id", "member_hash", F.explode(per_group).alias("c"))
    mins = [
        F.expr(f"min(pmod(c.a[{j}] * member_hash + c.b[{j}], {HASH_PRIME})) AS m{j}") for j in range(width)
    ]
    per_business_group = expanded.groupBy("business_id", F.col("c.g").alias("g")).agg(*mins)
    values = ", ".join(f"m{j}" for j in range(width))
    slices = per_business_group.select("business_id", F.expr(f"named_struct('g', g, 'v', array({values})) AS s"))
    return slices.groupBy("business_id").agg(
        F.slice(
            F.flatten(F.transform(F.array_sort(F.collect_list("s")), lambda s: s["v"])), 1, num_hashes
        ).alias("signature")
    )


def lsh_bands(signatures: DataFrame, bands: int = BANDS, rows: int = ROWS_PER_BAND) -> DataFrame:
    """Cut signatures into consecutive bands: ``(business_id, band, bucket)``.

    The band number is part of the bucket's identity.
    """
    # one literal slice per band (no lambda), so the explode stays in generated code
    slices = F.expr(
        "array(" + ", ".join(f"slice(signature, {b * rows + 1}, {rows})" for b in range(bands)) + ")"
    )
    return signatures.select("business_id", F.posexplode(slices).alias("band", "bucket")).select(
        "business_id", F.col("band").cast("int").alias("band"), "bucket"
    )


def shared_buckets(bands: DataFrame) -> DataFrame:
    """Buckets held by two or more businesses, with their size ``n``.

    Useful to spot hot buckets before pairing: a bucket of size n yields
    n(n-1)/2 candidate pairs.
    """
    return (
        bands.groupBy("band", "bucket")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") >= 2)
    )


def candidate_pairs(bands: DataFrame, target_rows: int = TARGET_GROUP_ROWS) -> DataFrame:
    """Distinct pairs (smaller id first) that share a bucket in some band.

    No bucket is capped or skipped: buckets larger than ``target_rows``
    businesses are split over a grid of tasks (see
    :func:`revlens.operators.pairs.pairs_sharing_key`), and the pairs found
    in several bands are deduplicated with a map-side partial aggregation.
    """
    pairs = pairs_sharing_key(bands, ["band", "bucket"], "business_id", target_rows=target_rows)
    return pairs.select("business_id_1", "business_id_2").distinct()


def attach_member_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add ``members_1`` and ``members_2``, the rater arrays of both ends of each pair.

    Materialises whole sets per pair, so it suits inspecting a bounded list
    of pairs; the similarity jobs score pairs with edge joins instead.
    """
    s1 = sets.select(F.col("business_id").alias("business_id_1"), F.col("members").alias("members_1"))
    s2 = sets.select(F.col("business_id").alias("business_id_2"), F.col("members").alias("members_2"))
    return pairs.join(s1, "business_id_1").join(s2, "business_id_2")


def jaccard_of_members(with_sets: DataFrame) -> DataFrame:
    """Exact Jaccard of the attached member arrays."""
    inter = F.size(F.array_intersect("members_1", "members_2"))
    union = F.size(F.array_union("members_1", "members_2"))
    return with_sets.select("business_id_1", "business_id_2", (inter / union).alias("similarity"))


def signature_agreement(pairs: DataFrame, signatures: DataFrame) -> DataFrame:
    """Fraction of signature positions on which the two ends of a pair agree."""
    s1 = signatures.select(F.col("business_id").alias("business_id_1"), F.col("signature").alias("s1"))
    s2 = signatures.select(F.col("business_id").alias("business_id_2"), F.col("signature").alias("s2"))
    joined = pairs.join(s1, "business_id_1").join(s2, "business_id_2")
    agree = F.size(F.filter(F.zip_with("s1", "s2", lambda a, b: a == b), lambda e: e))
    return joined.withColumn("estimate", agree / F.size("s1")).drop("s1", "s2")
