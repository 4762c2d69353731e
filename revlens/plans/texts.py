"""What review texts say about stars: ratings by word, and a model that reads stars from text.

The model is a linear regression on the words of a text, hashed to a fixed number of
features.  Its gradients are summed over all tasks, so training takes any number of
reviews.  It is saved as one pipeline from text to prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.columns import composed
from revlens.plans.common import reviews_table
from revlens.session import checkpoint_dir, persisted
from revlens.sources.storage import latest_complete, new_version_path

# A letter with all letters and combining marks that follow it.
WORD = r"\p{L}[\p{L}\p{M}]*"
FEATURES = 1 << 18
REGULARISATION = 0.1
ROUNDS = 50
HOLDOUT_BUCKETS = 5  # one review id in five is held out


def distinct_words(text: str | Column) -> Column:
    """The words of a text, each once, composed (NFC) and in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(composed(text)), F.lit(WORD), F.lit(0)))


def word_ratings(reviews: DataFrame) -> DataFrame:
    """For each word the review rows that use it and their mean stars."""
    used = reviews.select("stars", F.explode(distinct_words("text")).alias("word"))
    return used.groupBy("word").agg(F.count(F.lit(1)).alias("n_reviews"), F.avg("stars").alias("stars"))


def rated_texts(reviews: DataFrame) -> DataFrame:
    """``review_id, stars, text, held_out``: reviews with a text, exact repeats once."""
    held_out = F.pmod(F.xxhash64(F.lit("held out"), "review_id"), F.lit(HOLDOUT_BUCKETS)) == 0
    return reviews.distinct().filter(F.col("text").rlike(r"(?U)\S")).select("review_id", "stars", "text", held_out.alias("held_out"))


@dataclass
class TextRatingModel:
    pipeline: PipelineModel

    def predict(self, texts: DataFrame) -> DataFrame:
        """Adds ``prediction``, from 1 to 5, to rows with a ``text``; null texts count as empty."""
        words = texts.withColumn("_text", F.coalesce("text", F.lit("")))
        scored = self.pipeline.transform(words)
        return scored.select(*texts.columns, F.greatest(F.least("_stars", F.lit(5.0)), F.lit(1.0)).alias("prediction"))

    def save(self, path: str) -> str:
        """Save as a new version under ``path``; returns its folder."""
        out = new_version_path(path)
        self.pipeline.write().save(f"{out}/pipeline")
        # written last, marks the version complete
        SparkSession.active().range(1).write.mode("errorifexists").parquet(f"{out}/complete")
        return out

    @staticmethod
    def load(spark: SparkSession, path: str) -> TextRatingModel:
        """The newest complete model saved under ``path``."""
        out = latest_complete(spark, path, marker="complete")
        if out is None:
            raise FileNotFoundError(f"no saved model under {path}")
        return TextRatingModel(PipelineModel.load(f"{out}/pipeline"))


def fit_text_ratings(rated: DataFrame) -> TextRatingModel:
    """Learn ``stars`` from ``text``."""
    split = SQLTransformer(statement=f"SELECT *, array_distinct(regexp_extract_all(lower(_text), r'{WORD}', 0)) AS _words FROM __THIS__")
    hashed = HashingTF(inputCol="_words", outputCol="_features", numFeatures=FEATURES, binary=True)
    regression = LinearRegression(
        featuresCol="_features", labelCol="stars", predictionCol="_stars",
        regParam=REGULARISATION, standardization=False, maxIter=ROUNDS, solver="l-bfgs",
    )
    rows = rated.select("stars", F.col("text").alias("_text"))
    with persisted(Pipeline(stages=[split, hashed]).fit(rows).transform(rows).select("stars", "_features")) as features:
        fitted = regression.fit(features)
    return TextRatingModel(PipelineModel([split, hashed, fitted]))


def text_rating_model(reviews: DataFrame, model_path: str) -> DataFrame:
    """Train on four fifths of the review ids, save the model, and predict the held-out rows with the saved copy."""
    texts = rated_texts(reviews)
    fit_text_ratings(texts.filter("NOT held_out")).save(model_path)
    model = TextRatingModel.load(reviews.sparkSession, model_path)
    return model.predict(texts.filter("held_out")).select("review_id", "stars", "prediction")


def word_ratings_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return word_ratings(reviews_table(spark, root))


def text_rating_model_from_tables(spark: SparkSession, root: str) -> DataFrame:
    return text_rating_model(reviews_table(spark, root), f"{checkpoint_dir(spark).rstrip('/')}/revlens-models/text_ratings")


WORD_RATINGS_SQL = r"""
WITH used AS (
  SELECT stars, unnest(list_distinct(regexp_extract_all(lower(nfc_normalize(text)), '\p{L}[\p{L}\p{M}]*'))) AS word
  FROM reviews)
SELECT word, count(*) AS n_reviews, avg(stars) AS stars FROM used GROUP BY word
"""
