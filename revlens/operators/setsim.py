"""Exact Jaccard similarity of rater sets, computed with joins on edges.

Sets are never materialised as arrays: the intersection of a pair is the
number of edges of its smaller business whose user also rates the larger
one, found with an equi-join on (business, user).  The work per pair is
the size of its smaller set, and every join key is fine-grained, so a
business with a huge rater set does not pin one task.

``all_pairs_at_least`` finds every pair at or above a threshold without
approximation using prefix filtering (Chaudhuri et al. 2006; Bayardo et
al. 2007; Vernica et al. 2010): with users ordered from rarest to most
common, two sets with Jaccard >= t must share a user among the first
``n - ceil(t n) + 1`` users of each.  Common users therefore rarely seed
pairs, and a length filter drops pairs whose sizes alone rule them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.operators.pairs import TARGET_GROUP_ROWS, pairs_sharing_key
from revlens.session import reliable_checkpoint


def set_sizes(edges: DataFrame) -> DataFrame:
    """``(business_id, n_members)``."""
    return edges.groupBy("business_id").agg(F.count(F.lit(1)).alias("n_members"))


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    s1 = sizes.select(F.col("business_id").alias("business_id_1"), F.col("n_members").alias("n_1"))
    s2 = sizes.select(F.col("business_id").alias("business_id_2"), F.col("n_members").alias("n_2"))
    return pairs.join(s1, "business_id_1").join(s2, "business_id_2")


def _length_compatible(threshold: float):
    """Jaccard <= min(n1, n2) / max(n1, n2), so smaller ratios cannot reach ``threshold``."""
    lo = F.least("n_1", "n_2")
    hi = F.greatest("n_1", "n_2")
    return lo >= F.lit(threshold) * hi


def jaccard_scores(
    pairs: DataFrame, edges: DataFrame, prune_below: float | None = None
) -> DataFrame:
    """Exact ``similarity`` for every pair of ``(business_id_1, business_id_2)``.

    Each pair is expanded over the raters of its smaller business and every
    expanded row probes the larger business's edges on (business, user), a
    fine-grained join key; counting the hits per pair gives the
    intersection.  Every business of a pair has at least one rater, so pairs
    without common raters keep a count of 0 and the pairs are read once.

    With ``prune_below`` set, pairs whose set sizes alone rule out reaching
    that similarity are dropped before any edge is touched (pairs below it
    may still be returned; see :func:`filter_similarity`).  Without it, every
    pair is scored, 0 included.
    """
    sized = _with_sizes(pairs, set_sizes(edges))
    if prune_below is not None:
        sized = sized.filter(_length_compatible(prune_below))
    first_is_small = F.col("n_1") <= F.col("n_2")
    oriented = sized.select(
        "business_id_1",
        "business_id_2",
        "n_1",
        "n_2",
        F.when(first_is_small, F.col("business_id_1")).otherwise(F.col("business_id_2")).alias("small"),
        F.when(first_is_small, F.col("business_id_2")).otherwise(F.col("business_id_1")).alias("large"),
    )
    small_edges = edges.select(F.col("business_id").alias("small"), "user_id")
    large_edges = edges.select(F.col("business_id").alias("large"), "user_id", F.lit(1).alias("hit"))
    counted = (
        oriented.join(small_edges, "small")
        .join(large_edges, ["large", "user_id"], "left")
        .groupBy("business_id_1", "business_id_2", "n_1", "n_2")
        .agg(F.count("hit").alias("n_common"))
    )
    return counted.select(
        "business_id_1",
        "business_id_2",
        (F.col("n_common") / (F.col("n_1") + F.col("n_2") - F.col("n_common"))).alias("similarity"),
    )


def filter_similarity(scored: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Keep pairs at or above the threshold (exactly ``threshold`` is kept)."""
    return scored.filter(F.col("similarity") >= F.lit(threshold))


def prefix_tokens(edges: DataFrame, threshold: float) -> DataFrame:
    """Edges whose user lies in the (superset of the) prefix of its business.

    Users are ordered by how many businesses they rate.  Instead of sorting
    every set, each business keeps a histogram of its users' frequencies (a
    partial aggregation whose size per business is bounded by the number of
    distinct frequencies, at most sqrt(2 * edges), however large the set);
    the frequency at which the running count reaches the prefix length is
    the cut.  Keeping every user up to that frequency keeps a
    superset of the exact prefix, which preserves the filter's guarantee.
    """
    freq = edges.groupBy("user_id").agg(F.count(F.lit(1)).alias("freq"))
    tokens = edges.join(freq, "user_id")
    sizes = set_sizes(edges)
    hist = tokens.groupBy("business_id", "freq").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("business_id").orderBy("freq").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.join(sizes, "business_id")
        .withColumn("running", F.sum("k").over(w))
        .withColumn(
            "prefix_len",
            F.col("n_members") - F.ceil(F.lit(threshold) * F.col("n_members")) + 1,
        )
        .filter(F.col("running") >= F.col("prefix_len"))
        .groupBy("business_id", "n_members")
        .agg(F.min("freq").alias("max_freq"))
    )
    return tokens.join(cut, "business_id").filter(F.col("freq") <= F.col("max_freq")).select(
        "business_id", "user_id", "n_members"
    )


def all_pairs_at_least(
    edges: DataFrame, threshold: float = 0.5, target_rows: int = TARGET_GROUP_ROWS
) -> DataFrame:
    """Every pair (smaller id first) with exact Jaccard >= ``threshold``.

    Candidates are pairs sharing a prefix user; a user in very many prefixes
    is split over a grid of tasks rather than pairing all its businesses in
    one.
    """
    # The prefix table feeds the group sizes and both sides of the self-join;
    # materialise it once instead of recomputing frequencies and histograms.
    prefixes = reliable_checkpoint(prefix_tokens(edges, threshold))
    shared = pairs_sharing_key(
        prefixes, ["user_id"], "business_id", carry=["n_members"], target_rows=target_rows
    ).withColumnRenamed("n_members_1", "n_1").withColumnRenamed("n_members_2", "n_2")
    candidates = (
        shared.filter(_length_compatible(threshold))
        .select("business_id_1", "business_id_2")
        .distinct()
    )
    return filter_similarity(jaccard_scores(candidates, edges, prune_below=threshold), threshold)
