"""Rating prediction and recommendation from the ratings file.

The model is the regularised baseline predictor
``r(u, b) ~ mu + b_u + b_b`` (global mean plus user and business
offsets, each shrunk towards zero by ``LAMBDA`` pseudo-ratings), fitted by
alternating aggregations: every step is a join and a ``groupBy`` with
map-side partial sums, so a business or user with a huge number of ratings
is reduced inside each task.  It is saved as three small Parquet tables and
reloaded to serve predictions without retraining.

``item_similarity_predictions`` refines the baseline with the user's own
deviations on businesses whose raters overlap the target's (Jaccard >= 0.5,
found exactly), weighted by that similarity.

``recommend_businesses`` ranks, for every user, the businesses they have not
rated by predicted rating.  Since ``mu + b_u`` is the same for all of a
user's candidates, the order is the global order of ``b_b``: with ``d``
rated businesses the answer lies among the first ``d + 5`` of that order,
so each user generates exactly ``d + 5`` candidate positions (linear in the
number of ratings, no pairing of users with businesses).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators.minhash import rater_edges
from revlens.operators.relational import global_rank, top_k_per_group
from revlens.operators.setsim import all_pairs_at_least
from revlens.plans.common import ratings_table
from revlens.plans.similarity import load_ratings
from revlens.session import reliable_checkpoint
from revlens.sources.storage import latest_complete, new_version_path

LAMBDA = 3.0
ROUNDS = 2
HOLDOUT_BUCKETS = 5  # one bucket of five, about 20 % of pairs, is held out
TOP_N = 5
HOT_POSITIONS = 10_000  # rows of the broadcast slice of the business ranking
POSITION_CHUNK = 100_000  # candidate positions expanded by one row
SIMILARITY_THRESHOLD = 0.5


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """(user_id, business_id, stars): numeric ratings, several ratings of a pair averaged."""
    return (
        load_ratings(ratings)
        .filter(F.col("stars").isNotNull())
        .groupBy("user_id", "business_id")
        .agg(F.avg("stars").alias("stars"))
    )


def is_held_out(seed: int = 17):
    """Hold-out flag from a hash of the pair: fixed, and independent of the rating."""
    return F.pmod(F.xxhash64(F.lit(seed), "user_id", "business_id"), F.lit(HOLDOUT_BUCKETS)) == 0


def _clip(c):
    return F.least(F.greatest(c, F.lit(1.0)), F.lit(5.0))


@dataclass
class BiasModel:
    mu: DataFrame  # one row: mu
    users: DataFrame  # user_id, b_user
    businesses: DataFrame  # business_id, b_business

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add the unclipped score ``mu + b_u + b_b`` (unknown offsets count as 0)."""
        mu = self.mu.select("mu").scalar()
        return (
            pairs.join(self.users, "user_id", "left")
            .join(self.businesses, "business_id", "left")
            .withColumn(
                "score", mu + F.coalesce("b_user", F.lit(0.0)) + F.coalesce("b_business", F.lit(0.0))
            )
            .drop("b_user", "b_business")
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        return self.score(pairs).withColumn("prediction", _clip(F.col("score"))).drop("score")

    def save(self, path: str) -> str:
        """Save as a new version under ``path`` (the business table, written
        last, marks it complete); returns the version folder."""
        out = new_version_path(path)
        self.mu.write.mode("errorifexists").parquet(f"{out}/mu")
        self.users.write.mode("errorifexists").parquet(f"{out}/users")
        self.businesses.write.mode("errorifexists").parquet(f"{out}/businesses")
        return out

    @staticmethod
    def load(spark: SparkSession, path: str) -> BiasModel:
        """The newest complete model saved under ``path``."""
        out = latest_complete(spark, path, marker="businesses")
        if out is None:
            raise FileNotFoundError(f"no saved model under {path}")
        return BiasModel(
            spark.read.parquet(f"{out}/mu"),
            spark.read.parquet(f"{out}/users"),
            spark.read.parquet(f"{out}/businesses"),
        )


def fit_bias_model(train: DataFrame, lam: float = LAMBDA, rounds: int = ROUNDS) -> BiasModel:
    """Alternate business and user offsets for a few rounds."""
    mu_df = train.agg(F.avg("stars").alias("mu"))
    mu = mu_df.scalar()
    resid = train.select("user_id", "business_id", (F.col("stars") - mu).alias("r"))
    users = None
    businesses = None
    for step in range(rounds):
        with_u = resid if users is None else resid.join(users, "user_id", "left")
        bu = F.lit(0.0) if users is None else F.coalesce("b_user", F.lit(0.0))
        businesses = with_u.groupBy("business_id").agg(
            (F.sum(F.col("r") - bu) / (F.count(F.lit(1)) + lam)).alias("b_business")
        )
        if step == rounds - 1:
            businesses = reliable_checkpoint(businesses)
        with_b = resid.join(businesses, "business_id", "left")
        users = with_b.groupBy("user_id").agg(
            (F.sum(F.col("r") - F.coalesce("b_business", F.lit(0.0))) / (F.count(F.lit(1)) + lam)).alias("b_user")
        )
    # The business offsets of the last round are materialised, so later uses
    # never replay the alternating rounds; the user offsets are a single
    # aggregation on top of them.
    return BiasModel(mu_df, users, businesses)


def rating_model(ratings: DataFrame, model_path: str | None = None) -> DataFrame:
    """Train on about 80 % of pairs, predict the held-out pairs whose user
    and business occur in training: user_id, business_id, stars, prediction."""
    pairs = rating_pairs(ratings)
    held = is_held_out()
    train = pairs.filter(~held)
    test = pairs.filter(held)
    model = fit_bias_model(train)
    if model_path is not None:
        model.save(model_path)
        model = BiasModel.load(ratings.sparkSession, model_path)
    known = (
        test.join(train.select("user_id").distinct(), "user_id", "left_semi")
        .join(train.select("business_id").distinct(), "business_id", "left_semi")
    )
    return model.predict(known).select("user_id", "business_id", "stars", "prediction")


def similar_neighbours(ratings: DataFrame, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Both directions of every similar pair: (business_id, neighbour, similarity)."""
    pairs = all_pairs_at_least(rater_edges(ratings), threshold)
    return pairs.select(
        F.col("business_id_1").alias("business_id"), F.col("business_id_2").alias("neighbour"), "similarity"
    ).unionByName(
        pairs.select(
            F.col("business_id_2").alias("business_id"), F.col("business_id_1").alias("neighbour"), "similarity"
        )
    )


def neighbourhood_predictions(train: DataFrame, model: BiasModel, neighbours: DataFrame) -> DataFrame:
    """For every (user, business) the user has not rated but has rated a neighbour of:
    baseline plus the similarity-weighted mean of the user's deviations on neighbours."""
    deviations = model.score(train).select(
        "user_id", F.col("business_id").alias("neighbour"), (F.col("stars") - F.col("score")).alias("dev")
    )
    reach = deviations.join(neighbours, "neighbour").groupBy("user_id", "business_id").agg(
        (F.sum(F.col("similarity") * F.col("dev")) / F.sum("similarity")).alias("adjust"),
        F.count(F.lit(1)).alias("n_neighbours"),
    )
    unrated = reach.join(train.select("user_id", "business_id"), ["user_id", "business_id"], "left_anti")
    return model.score(unrated).select(
        "user_id",
        "business_id",
        _clip(F.col("score") + F.col("adjust")).alias("prediction"),
        "n_neighbours",
    )


def item_similarity_predictions(ratings: DataFrame) -> DataFrame:
    pairs = rating_pairs(ratings)
    model = fit_bias_model(pairs)
    return neighbourhood_predictions(pairs, model, similar_neighbours(ratings))


def candidate_positions(per_user: DataFrame, n: int, chunk: int) -> DataFrame:
    """Rows (user_id, position) for positions 1..d+n of every user.

    Positions are produced in chunks of ``chunk``: the chunk rows of a user
    who rated a large share of all businesses are spread by a shuffle before
    each expands, so no task generates one user's whole range.
    """
    last = F.col("d") + F.lit(n)
    chunks = per_user.select(
        "user_id", "d", F.explode(F.sequence(F.lit(0), F.floor((last - 1) / chunk))).alias("chunk")
    ).repartition("user_id", "chunk")
    first = F.col("chunk") * chunk + 1
    return chunks.select(
        "user_id",
        F.explode(F.sequence(first, F.least(first + chunk - 1, last))).alias("position"),
    )


def recommend_businesses(
    ratings: DataFrame, n: int = TOP_N, hot_positions: int = HOT_POSITIONS, chunk: int = POSITION_CHUNK
) -> DataFrame:
    """For every user, the ``n`` unrated businesses with the highest predicted rating:
    user_id, rank, business_id, prediction."""
    pairs = rating_pairs(ratings)
    model = fit_bias_model(pairs)
    order = [F.col("b_business").desc(), F.col("business_id").asc()]
    ranked = global_rank(model.businesses, order, rank_col="position")
    rated = pairs.join(ranked.select("business_id", "position"), "business_id").select("user_id", "position")
    per_user = pairs.groupBy("user_id").agg(F.count(F.lit(1)).alias("d"))
    positions = candidate_positions(per_user, n, chunk)
    open_positions = positions.join(rated, ["user_id", "position"], "left_anti")
    chosen = top_k_per_group(
        open_positions.withColumn("neg", -F.col("position")), ["user_id"], "neg", "position", n
    ).select("user_id", "rank", "position")
    # Nearly every user's first candidates are the first positions, so the
    # position key is hot.  Positions up to ``hot_positions`` join a broadcast
    # slice whose size is bounded by that constant; the rest is a plain join.
    lookup = ranked.select("business_id", "position")
    head = chosen.filter(F.col("position") <= hot_positions).join(
        F.broadcast(lookup.filter(F.col("position") <= hot_positions)), "position"
    )
    tail = chosen.filter(F.col("position") > hot_positions).join(
        lookup.filter(F.col("position") > hot_positions), "position"
    )
    recs = head.unionByName(tail)
    scored = model.predict(recs.select("user_id", "business_id", "rank"))
    return scored.select("user_id", F.col("rank").cast("int").alias("rank"), "business_id", "prediction")


def rating_model_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return rating_model(ratings_table(spark, root))


def item_similarity_predictions_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return item_similarity_predictions(ratings_table(spark, root))


def recommend_businesses_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return recommend_businesses(ratings_table(spark, root))
