"""Businesses with similar sets of raters.

``similar_businesses`` is the min-hash / LSH job: 150 min-hash values per
business, 75 bands of 2, candidate pairs from shared buckets, exact
verification on the ids themselves, threshold 0.5 inclusive.  A true pair
of similarity s is missed with probability (1 - s^2)^75 (about 4e-10 at
0.5); no reported pair is ever wrong.  ``similar_businesses_exact`` finds
every such pair with prefix filtering, and ``similarity_clusters`` groups
businesses connected by similar pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import minhash as mh
from revlens.operators.components import connected_components
from revlens.operators.relational import drop_header_rows, sort_by_key
from revlens.operators.setsim import all_pairs_at_least, filter_similarity, jaccard_scores
from revlens.plans.common import ratings_table
from revlens.session import reliable_checkpoint

THRESHOLD = 0.5
PLAIN_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
PAIR_KEYS = ["business_id_1", "business_id_2"]


def load_ratings(ratings: DataFrame) -> DataFrame:
    """Typed edges: header rows dropped, rating text trimmed and read as a number.

    ``'4'``, ``'4.0'`` and ``'4\\r'`` all give 4.0; empty, null or
    non-numeric text, ``NaN`` and ``4d`` included, gives null.  Nothing is deduplicated.
    """
    stars = F.regexp_replace("stars", r"^\s+|\s+$", "")
    return drop_header_rows(ratings).select(
        "user_id", "business_id", F.when(stars.rlike(PLAIN_NUMBER), stars.try_cast("double")).alias("stars")
    )


def signatures(ratings: DataFrame) -> DataFrame:
    return mh.minhash_signatures(mh.hash_members(mh.rater_edges(ratings)))


def bands(ratings: DataFrame) -> DataFrame:
    return mh.lsh_bands(signatures(ratings))


def lsh_candidates(ratings: DataFrame) -> DataFrame:
    # Both sides of the bucket self-join and the bucket sizes read the bands:
    # materialise the signatures (one row per business) once.
    return mh.candidate_pairs(mh.lsh_bands(reliable_checkpoint(signatures(ratings))))


def candidate_scores(ratings: DataFrame) -> DataFrame:
    """Exact similarity of every LSH candidate, no threshold."""
    return jaccard_scores(lsh_candidates(ratings), mh.rater_edges(ratings))


def similar_businesses(ratings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """LSH candidates verified exactly, kept at or above ``threshold``, sorted by id pair."""
    edges = mh.rater_edges(ratings)
    sigs = reliable_checkpoint(mh.minhash_signatures(mh.hash_members(edges)))
    pairs = mh.candidate_pairs(mh.lsh_bands(sigs))
    scored = jaccard_scores(pairs, edges, prune_below=threshold)
    return sort_by_key(filter_similarity(scored, threshold), PAIR_KEYS)


def similar_businesses_exact(ratings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Every pair at or above ``threshold``, found without approximation."""
    return sort_by_key(all_pairs_at_least(mh.rater_edges(ratings), threshold), PAIR_KEYS)


def similarity_clusters(ratings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Connected components of the similar-pair graph: id, smallest id, size."""
    pairs = all_pairs_at_least(mh.rater_edges(ratings), threshold)
    comp = connected_components(pairs, "business_id_1", "business_id_2")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("business_id"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
    )


def minhash_jaccard_estimates(ratings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Signature-agreement estimate next to the exact similarity of every truly similar pair."""
    edges = mh.rater_edges(ratings)
    exact = all_pairs_at_least(edges, threshold)
    sigs = mh.minhash_signatures(mh.hash_members(edges))
    return mh.signature_agreement(exact, sigs).select(
        "business_id_1", "business_id_2", "estimate", F.col("similarity").alias("exact")
    )


# ---------------------------------------------------------------- table level


def load_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_ratings(ratings_table(spark, root))


def member_sets_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return mh.member_sets(mh.rater_edges(ratings_table(spark, root)))


def hash_members_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return mh.hash_members(mh.rater_edges(ratings_table(spark, root)))


def minhash_signatures_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return signatures(ratings_table(spark, root))


def lsh_bands_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return bands(ratings_table(spark, root))


def shared_buckets_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return mh.shared_buckets(bands(ratings_table(spark, root)))


def candidate_pairs_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return lsh_candidates(ratings_table(spark, root))


def jaccard_scores_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return candidate_scores(ratings_table(spark, root))


def similar_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return similar_businesses(ratings_table(spark, root))


def similar_businesses_exact_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return similar_businesses_exact(ratings_table(spark, root))


def similarity_clusters_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return similarity_clusters(ratings_table(spark, root))


def minhash_jaccard_estimates_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return minhash_jaccard_estimates(ratings_table(spark, root))


# ---------------------------------------------------------------- reference SQL

LOAD_RATINGS_SQL = r"""
SELECT user_id, business_id,
       TRY_CAST(trim(stars, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE)
         AS stars
FROM ratings WHERE user_id IS DISTINCT FROM 'user_id'
"""

_EDGES = """
edges AS (SELECT DISTINCT business_id, user_id FROM ratings
          WHERE user_id IS DISTINCT FROM 'user_id')"""

MEMBER_SETS_SQL = f"""
WITH {_EDGES}
SELECT business_id, list_sort(list(user_id)) AS members, count(*) AS n_members
FROM edges GROUP BY business_id
"""

HASH_MEMBERS_SQL = f"""
WITH {_EDGES}
SELECT business_id, user_id,
       ('0x' || substr(md5(user_id), 1, 8))::BIGINT % 2147483647 AS member_hash
FROM edges
"""

_SIGNATURES = f"""
{_EDGES},
hashed AS (
  SELECT business_id, ('0x' || substr(md5(user_id), 1, 8))::BIGINT % 2147483647 AS x FROM edges),
coef AS (
  SELECT i,
         1 + ('0x' || substr(md5('42:a:' || i), 1, 8))::BIGINT % 2147483646 AS a,
         ('0x' || substr(md5('42:b:' || i), 1, 8))::BIGINT % 2147483647 AS b
  FROM range(150) t(i)),
mins AS (
  SELECT business_id, i, min((a * x + b) % 2147483647) AS v
  FROM hashed, coef GROUP BY business_id, i),
sigs AS (SELECT business_id, list(v ORDER BY i) AS signature FROM mins GROUP BY business_id),
bands AS (
  SELECT business_id, b::INTEGER AS band, [signature[2 * b + 1], signature[2 * b + 2]] AS bucket
  FROM sigs, range(75) t(b))"""

MINHASH_SIGNATURES_SQL = f"WITH {_SIGNATURES} SELECT business_id, signature FROM sigs"

LSH_BANDS_SQL = f"WITH {_SIGNATURES} SELECT business_id, band, bucket FROM bands"

SHARED_BUCKETS_SQL = f"""
WITH {_SIGNATURES}
SELECT band, bucket, count(*) AS n FROM bands GROUP BY band, bucket HAVING count(*) >= 2
"""

_CANDIDATES = f"""
{_SIGNATURES},
cand AS (
  SELECT DISTINCT l.business_id AS business_id_1, r.business_id AS business_id_2
  FROM bands l JOIN bands r ON l.band = r.band AND l.bucket = r.bucket
  WHERE l.business_id < r.business_id)"""

CANDIDATE_PAIRS_SQL = f"WITH {_CANDIDATES} SELECT business_id_1, business_id_2 FROM cand"

_SCORES = """
sizes AS (SELECT business_id, count(*) AS n FROM edges GROUP BY business_id),
common AS (
  SELECT a.business_id AS business_id_1, b.business_id AS business_id_2, count(*) AS c
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.business_id < b.business_id
  GROUP BY 1, 2),
scored AS (
  SELECT p.business_id_1, p.business_id_2,
         coalesce(c.c, 0) / (s1.n + s2.n - coalesce(c.c, 0)) AS similarity
  FROM pairs p
  JOIN sizes s1 ON s1.business_id = p.business_id_1
  JOIN sizes s2 ON s2.business_id = p.business_id_2
  LEFT JOIN common c ON c.business_id_1 = p.business_id_1 AND c.business_id_2 = p.business_id_2)"""

JACCARD_SCORES_SQL = f"""
WITH {_CANDIDATES}, pairs AS (SELECT * FROM cand), {_SCORES}
SELECT business_id_1, business_id_2, similarity FROM scored
"""

# Brute force over all pairs sharing a rater: the exact answer, which the LSH
# job equals except with vanishing probability.
SIMILAR_BUSINESSES_EXACT_SQL = f"""
WITH {_EDGES},
pairs AS (
  SELECT DISTINCT a.business_id AS business_id_1, b.business_id AS business_id_2
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.business_id < b.business_id),
{_SCORES}
SELECT business_id_1, business_id_2, similarity FROM scored WHERE similarity >= 0.5
ORDER BY business_id_1, business_id_2
"""

SIMILAR_BUSINESSES_SQL = SIMILAR_BUSINESSES_EXACT_SQL

SIMILARITY_CLUSTERS_SQL = f"""
WITH RECURSIVE sim AS ({SIMILAR_BUSINESSES_EXACT_SQL.replace("ORDER BY business_id_1, business_id_2", "")}),
e AS (SELECT business_id_1 AS s, business_id_2 AS d FROM sim
      UNION SELECT business_id_2, business_id_1 FROM sim),
reach(node, r) AS (
  SELECT s, s FROM e
  UNION
  SELECT reach.node, e.d FROM reach JOIN e ON reach.r = e.s),
comp AS (SELECT node, min(r) AS cluster_id FROM reach GROUP BY node)
SELECT node AS business_id, cluster_id,
       count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM comp
"""

MINHASH_JACCARD_ESTIMATES_SQL = f"""
WITH {_SIGNATURES},
pairs AS (
  SELECT DISTINCT a.business_id AS business_id_1, b.business_id AS business_id_2
  FROM edges a JOIN edges b ON a.user_id = b.user_id AND a.business_id < b.business_id),
{_SCORES}
SELECT s.business_id_1, s.business_id_2,
       len(list_filter(list_zip(g1.signature, g2.signature), lambda z: z[1] = z[2])) / 150 AS estimate,
       s.similarity AS exact
FROM scored s
JOIN sigs g1 ON g1.business_id = s.business_id_1
JOIN sigs g2 ON g2.business_id = s.business_id_2
WHERE s.similarity >= 0.5
"""
