"""Impute missing catalogue values: categories from titles, and hidden like counts from other fields.

Both models take an ``is_held_out`` condition. Matching videos are scored but excluded from training, so
their known values can be used for evaluation.
"""

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (
    FeatureHasher,
    HashingTF,
    IndexToString,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.operators.cleaning import drop_null_rows

# Feature hashing bounds the dimensionality regardless of the number of words and categories.
_NUM_WORD_FEATURES = 2**16
_NUM_CATEGORY_FEATURES = 2**7

# The natural logarithm of the largest signed 64-bit counter.
_MAX_LOG_COUNT = 43.7


def id_starts_with_digit() -> Column:
    """Return a deterministic holdout condition: about a sixth of all ids start with a digit."""
    return F.col("video_id").rlike("^[0-9]")


def predict_categories(videos: DataFrame, is_held_out: Column) -> DataFrame:
    """Return a ``predicted_category`` for every video, using naive Bayes on case-folded title words."""
    normalized_title = F.lower(F.upper(F.coalesce("title", F.lit(""))))
    words = F.regexp_extract_all(normalized_title, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    tokenized = videos.select(
        "video_id", "category_id", is_held_out.alias("held_out"), words.alias("words")
    )
    featurized = HashingTF(
        inputCol="words",
        outputCol="features",
        numFeatures=_NUM_WORD_FEATURES,
        binary=True,
    ).transform(tokenized)
    training = drop_null_rows(featurized, "category_id").filter(~F.col("held_out"))

    indexer = StringIndexer(inputCol="category_id", outputCol="label").fit(training)
    if indexer.labels:
        model = NaiveBayes(smoothing=0.05, probabilityCol="", rawPredictionCol="").fit(
            indexer.transform(training)
        )
        label_decoder = IndexToString(
            inputCol="prediction", outputCol="predicted_category", labels=indexer.labels
        )
        predictions = label_decoder.transform(model.transform(featurized))
    else:
        predictions = featurized.withColumn(
            "predicted_category", F.lit(None).cast("string")
        )
    return predictions.select(
        "video_id", "category_id", "held_out", "predicted_category"
    )


def estimate_likes(videos: DataFrame, is_held_out: Column) -> DataFrame:
    """Return ``estimated_likes`` for every video with a known view count. Unknown counters must be null.

    Likes are roughly proportional to views, at a rate that depends on the category and correlates with
    the comment rate. On a log scale this is a linear model, which Spark fits in one pass.
    """
    numeric_features = {
        "log_views": F.log1p("view_count"),
        "log_comment_rate": F.coalesce(
            F.log1p("comment_count") - F.log1p("view_count"), F.lit(0.0)
        ),
        "hides_comments": F.col("comment_count").isNull().cast("double"),
    }
    examples = drop_null_rows(videos, "view_count").withColumns(
        {**numeric_features, "held_out": is_held_out, "label": F.log1p("like_count")}
    )
    examples = FeatureHasher(
        inputCols=["category_id"],
        outputCol="category",
        numFeatures=_NUM_CATEGORY_FEATURES,
    ).transform(examples)
    featurized = VectorAssembler(
        inputCols=[*numeric_features, "category"], outputCol="features"
    ).transform(examples)
    training = drop_null_rows(featurized, "like_count").filter(~F.col("held_out"))

    if training.isEmpty():
        predictions = featurized.withColumn("prediction", F.lit(0.0))
    else:
        predictions = (
            LinearRegression(solver="normal", regParam=0.001)
            .fit(training)
            .transform(featurized)
        )
    estimate = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(_MAX_LOG_COUNT))
    )
    return predictions.select(
        "video_id",
        "view_count",
        "like_count",
        "held_out",
        estimate.alias("estimated_likes"),
    )
