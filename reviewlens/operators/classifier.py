"""Predict a review's star rating from its headline.

A Spark ML pipeline: headlines are split into Unicode words, hashed into a
fixed-width term-count vector (no vocabulary to collect on the driver) and
fed to a multinomial logistic regression.  Each training iteration is one
distributed pass that aggregates a gradient of fixed size (classes times
hash width), so the cost grows with the data but the driver's share does
not.  Labels are the ratings shifted to 0-4, the class indices Spark ML uses.  A fifth of the distinct labelled reviews, chosen by a
hash of the review ID (so the split does not depend on partitioning), is
held out to measure accuracy against always predicting the most common
training label.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOLDOUT_BUCKETS = 5
NUM_FEATURES = 1 << 14
MAX_ITER = 10


@dataclass
class ClassifierResult:
    """Scored reviews, the fitted model and its held-out evaluation.

    ``predictions`` and ``metrics`` read a cached table of featurised
    headlines; call :meth:`release` once they have been consumed.
    """

    predictions: DataFrame
    model: PipelineModel
    metrics: DataFrame
    features: DataFrame

    def release(self) -> None:
        """Drop the cached features; later reads recompute them from the source."""
        self.features.unpersist()


def _featurizer() -> Pipeline:
    return Pipeline(
        stages=[
            RegexTokenizer(
                inputCol="review_headline",
                outputCol="words",
                pattern="[^\\p{L}\\p{N}]+",
                toLowercase=True,
            ),
            HashingTF(inputCol="words", outputCol="features", numFeatures=NUM_FEATURES),
        ]
    )


def headline_rating_classifier(reviews: DataFrame, seed: int = 42) -> ClassifierResult:
    """Train on four fifths of the labelled reviews, evaluate on the rest, score every headline.

    ``predictions`` has one row per distinct review_id with a non-null
    headline.  ``metrics`` is one row: training and held-out sizes, held-out
    accuracy, the most common training label and its held-out accuracy.
    Headlines are tokenised and hashed once; training, evaluation and
    scoring all read the cached sparse features.
    """
    headlines = (
        reviews.where(F.col("review_headline").isNotNull())
        .select("review_id", "review_headline", "star_rating")
        .dropDuplicates(["review_id"])
    )
    featurizer = _featurizer().fit(headlines)
    features = (
        featurizer.transform(headlines)
        .select(
            "review_id",
            F.when(F.col("star_rating").between(1, 5), F.col("star_rating") - 1)
            .cast("double")
            .alias("label"),
            "features",
        )
        .persist()
    )
    labelled = features.where(F.col("label").isNotNull())
    held_out = F.pmod(F.xxhash64(F.lit(seed), F.col("review_id")), F.lit(HOLDOUT_BUCKETS)) == 0
    train = labelled.where(~held_out)
    test = labelled.where(held_out)

    classifier = LogisticRegression(
        featuresCol="features",
        labelCol="label",
        family="multinomial",
        maxIter=MAX_ITER,
        regParam=0.001,
    ).fit(train)
    model = PipelineModel(stages=[*featurizer.stages, classifier])

    # Scalar subqueries: both are single values computed next to the evaluation.
    majority = (
        train.groupBy("label").count().orderBy(F.desc("count"), "label").limit(1)
        .select("label").scalar()
    )
    n_train = train.select(F.count(F.lit(1))).scalar()
    metrics = (
        classifier.transform(test)
        .agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
            F.avg((F.col("label") == majority).cast("double")).alias("baseline_accuracy"),
        )
        .select(
            n_train.alias("n_train"),
            "n_test",
            "accuracy",
            (majority + 1).cast("int").alias("majority_label"),
            "baseline_accuracy",
        )
    )
    predictions = classifier.transform(features).select(
        "review_id", (F.col("prediction") + 1).cast("int").alias("predicted_rating")
    )
    return ClassifierResult(
        predictions=predictions, model=model, metrics=metrics, features=features
    )
