"""Job entry points over raw files: read, validate, compute, write.

Each function takes a session and paths, reads the interchange formats with
declared schemas (JSON Lines for reviews and businesses, a positional CSV
for ratings), runs one job and writes its result as a new version under the
output path; the newest complete version supersedes any earlier or partial
output, and nothing is deleted (see :mod:`revlens.sources.storage`).
``python -m revlens <job> ...`` runs them from a shell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import feed as feed_ops
from revlens.operators.relational import drop_header_rows, measure_desc_key_asc, project_required
from revlens.plans.cities import city_ratings
from revlens.plans.directory import load_businesses
from revlens.plans.history import load_reviews
from revlens.plans.layouts import compare_layouts, top_businesses_by_layout
from revlens.plans.quality import dedupe_reviews
from revlens.plans.recommend import BiasModel, fit_bias_model, rating_model, rating_pairs
from revlens.plans.similarity import PAIR_KEYS, load_ratings, similar_businesses
from revlens.plans.summary import review_summary
from revlens.plans.texts import TextRatingModel, fit_text_ratings, rated_texts
from revlens.sources.files import scan_businesses, scan_ratings, scan_review_feed, scan_reviews
from revlens.sources.schemas import REQUIRED_REVIEW_FIELDS, REVIEW_COLUMNS
from revlens.sources.sinks import pairs_as_json_lists, write_json_report, write_ranked_csv, write_table
from revlens.session import persisted
from revlens.streaming.changelog import committed_epochs, epoch_path, write_epoch


def review_summary_job(spark: SparkSession, reviews_path: str, report_path: str, year: int = 2018, k: int = 10) -> None:
    """One JSON object: counts and the top-k users and businesses as [id, count] lists."""
    reviews = project_required(scan_reviews(spark, reviews_path), REQUIRED_REVIEW_FIELDS)
    users, businesses = f"top{k}_user", f"top{k}_business"
    # The report reads the reviews three times; parse the JSON once.
    with persisted(reviews.select("review_id", "user_id", "business_id", "date")) as parsed:
        report = review_summary(parsed, year, k)
        write_json_report(
            report.select(
                "n_review",
                f"n_review_{year}",
                "n_user",
                pairs_as_json_lists(users).alias(users),
                "n_business",
                pairs_as_json_lists(businesses).alias(businesses),
            ),
            report_path,
        )


def city_ratings_job(spark: SparkSession, reviews_path: str, businesses_path: str, output_path: str) -> None:
    """Every city with its mean stars as CSV ``city,stars`` in rank order."""
    reviews = project_required(scan_reviews(spark, reviews_path), ["business_id", "stars"])
    businesses = scan_businesses(spark, businesses_path)
    write_ranked_csv(city_ratings(reviews, businesses), output_path, measure_desc_key_asc("stars", "city"))


def compare_layouts_job(
    spark: SparkSession, reviews_path: str, report_path: str, n_partition: int = 40, by: str = "prefix"
) -> None:
    """Partition counts and sizes as read and after placement by business id
    (its first character, or with ``by="key"`` a hash of the whole id).

    Fails if the top ten businesses differ between the two layouts.
    """
    # Cached as read, so the "default" layout is the input's own split.
    with persisted(scan_reviews(spark, reviews_path).select("business_id")) as reviews:
        first, second = top_businesses_by_layout(reviews, n_partition, by=by)
        a, b = first.collect(), second.collect()
        if a != b:
            raise AssertionError(f"top businesses differ between layouts: {a} != {b}")
        rows = compare_layouts(reviews, n_partition, by=by)

        def layout(name: str):
            return (
                rows.filter(F.col("layout") == name)
                .select(F.struct("n_partition", "n_items").alias("v"))
                .scalar()
            )

        report = spark.range(1).select(layout("default").alias("default"), layout("customized").alias("customized"))
        write_json_report(report, report_path)


def similar_businesses_job(spark: SparkSession, ratings_path: str, output_path: str, threshold: float = 0.5) -> None:
    """CSV ``business_id_1,business_id_2,similarity`` sorted by the id pair."""
    # Edges feed the signatures, the set sizes and both probes of the scoring.
    with persisted(scan_ratings(spark, ratings_path).select("user_id", "business_id")) as ratings:
        write_ranked_csv(similar_businesses(ratings, threshold), output_path, PAIR_KEYS)


def load_ratings_job(spark: SparkSession, ratings_path: str, table_path: str) -> None:
    write_table(load_ratings(scan_ratings(spark, ratings_path)), table_path)


def load_businesses_job(spark: SparkSession, businesses_path: str, table_path: str) -> None:
    """The cleaned business directory as a table."""
    write_table(load_businesses(scan_businesses(spark, businesses_path)), table_path)


def load_reviews_job(spark: SparkSession, reviews_path: str, table_path: str) -> None:
    """The current version of each review as a table."""
    write_table(load_reviews(scan_reviews(spark, reviews_path)), table_path)


def fit_text_ratings_job(spark: SparkSession, reviews_path: str, model_path: str) -> str:
    """Learn stars from all review texts and save the model."""
    return fit_text_ratings(rated_texts(scan_reviews(spark, reviews_path))).save(model_path)


def predict_text_ratings_job(spark: SparkSession, model_path: str, texts_path: str, output_path: str) -> str:
    """Predict stars for the ``text`` of JSON Lines, with the newest saved model."""
    texts = spark.read.schema("id string, text string").json(texts_path)
    return write_table(TextRatingModel.load(spark, model_path).predict(texts), output_path)


def dedupe_reviews_job(spark: SparkSession, reviews_path: str, table_path: str) -> None:
    write_table(dedupe_reviews(scan_reviews(spark, reviews_path)), table_path)


def rating_model_job(spark: SparkSession, ratings_path: str, model_path: str, predictions_path: str) -> None:
    """Train on the ratings, save the model, write held-out predictions."""
    with persisted(scan_ratings(spark, ratings_path)) as ratings:
        write_table(rating_model(ratings, model_path), predictions_path)


def fit_rating_model_job(spark: SparkSession, ratings_path: str, model_path: str) -> str:
    """Fit on every rating (no hold-out) and save a new model version for serving."""
    with persisted(scan_ratings(spark, ratings_path)) as ratings:
        return fit_bias_model(rating_pairs(ratings)).save(model_path)


def predict_ratings_job(spark: SparkSession, model_path: str, pairs_path: str, output_path: str) -> str:
    """Serve predictions from the newest saved model, without retraining.

    ``pairs_path`` is a CSV of user_id,business_id read by position.
    """
    pairs = scan_ratings(spark, pairs_path).select("user_id", "business_id")
    pairs = drop_header_rows(pairs)
    return write_table(BiasModel.load(spark, model_path).predict(pairs), output_path)


class FeedStore:
    """A review table kept as an immutable base plus versioned feed state.

    Version ``N`` holds the first arrival of every valid line among the
    batches it applied, their quarantine lines, and the list of all batch
    ids applied so far.  The batch list is written last; a version counts
    only once it is committed, so a crash mid-run leaves the previous
    version in force and the rerun redoes the same batches, writing a newer
    attempt at version ``N`` (nothing is deleted; the newest committed
    attempt wins).  The delta is the latest version per review id across
    committed versions, lines that arrived before left out.  Each run writes
    only what it applied, and every row keeps its (loaded_at, line_id) and the
    digest of its line: applying a batch twice changes nothing.  Each batch is kept with a
    fingerprint of the lines it had, and applied again when it comes with others,
    so a rerun can neither skip a line that came late nor apply one twice.
    """

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _dir(self, part: str) -> str:
        return f"{self.root}/{part}"

    def current_version(self, spark: SparkSession) -> int | None:
        versions = committed_epochs(spark, self._dir("batches"))
        return versions[-1] if versions else None

    def _path(self, spark: SparkSession, part: str, version: int) -> str:
        return epoch_path(spark, self._dir(part), version)

    def ingest(self, spark: SparkSession, feed: DataFrame) -> int | None:
        """Apply every feed batch that is new or has other lines than before; returns the new version."""
        current = self.current_version(spark)
        new_batches = feed.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_lines"), F.bit_xor(F.xxhash64("line_id")).alias("lines")
        )
        pending = feed
        if current is not None:
            applied = spark.read.parquet(self._path(spark, "batches", current))
            new_batches = new_batches.join(applied, ["batch_id", "n_lines", "lines"], "left_anti")
            pending = feed.join(new_batches.select("batch_id"), "batch_id", "left_semi")
        if new_batches.isEmpty():
            return current
        version = 0 if current is None else current + 1
        # Both writes read the classification; persisting it parses each line once.
        with persisted(feed_ops.classify_feed(pending)) as classified:
            write_epoch(feed_ops.quarantine_rows(classified), self._dir("quarantine"), version)
            write_epoch(
                feed_ops.first_arrivals(feed_ops.valid_versions(classified)), self._dir("delta"), version
            )
        batches = new_batches
        if current is not None:
            applied = spark.read.parquet(self._path(spark, "batches", current))
            batches = batches.unionByName(applied).distinct()
        write_epoch(batches, self._dir("batches"), version)
        return version

    def _committed(self, spark: SparkSession, part: str) -> list[str]:
        return [self._path(spark, part, v) for v in committed_epochs(spark, self._dir("batches"))]

    def delta(self, spark: SparkSession) -> DataFrame:
        """Winning feed version per review id over all committed versions."""
        return feed_ops.latest_versions(spark.read.parquet(*self._committed(spark, "delta")))

    def table(self, spark: SparkSession, base: DataFrame) -> DataFrame:
        if self.current_version(spark) is None:
            return base.select(*REVIEW_COLUMNS)
        return feed_ops.apply_versions(base, self.delta(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        # a batch applied again brings its lines again
        return spark.read.parquet(*self._committed(spark, "quarantine")).dropDuplicates(["line_id"])


def ingest_review_feed_job(
    spark: SparkSession, reviews_path: str, feed_path: str, store_root: str, table_path: str | None = None
) -> None:
    """Apply new feed batches to the store; optionally write the merged review table."""
    store = FeedStore(store_root)
    store.ingest(spark, scan_review_feed(spark, feed_path))
    if table_path:
        write_table(store.table(spark, scan_reviews(spark, reviews_path)), table_path)


def stream_review_feed_job(
    spark: SparkSession,
    feed_dir: str,
    reviews_path: str,
    state_dir: str,
    checkpoint: str,
    table_path: str | None = None,
) -> None:
    """Consume every feed file available in ``feed_dir`` into the streaming
    upsert state (resuming from ``checkpoint``), then optionally write the
    merged review table.  Run it on a schedule, or start the same stream with
    a processing-time trigger for a continuous job."""
    from revlens.streaming.feed import run_feed_upsert
    from revlens.streaming.sources import stream_feed

    handler = run_feed_upsert(stream_feed(spark, feed_dir), state_dir, checkpoint)
    if table_path:
        write_table(handler.table(spark, scan_reviews(spark, reviews_path)), table_path)


JOBS = {
    "review_summary": review_summary_job,
    "city_ratings": city_ratings_job,
    "compare_layouts": compare_layouts_job,
    "similar_businesses": similar_businesses_job,
    "load_ratings": load_ratings_job,
    "load_businesses": load_businesses_job,
    "load_reviews": load_reviews_job,
    "dedupe_reviews": dedupe_reviews_job,
    "rating_model": rating_model_job,
    "ingest_review_feed": ingest_review_feed_job,
    "stream_review_feed": stream_review_feed_job,
    "fit_rating_model": fit_rating_model_job,
    "predict_ratings": predict_ratings_job,
    "fit_text_ratings": fit_text_ratings_job,
    "predict_text_ratings": predict_text_ratings_job,
}
