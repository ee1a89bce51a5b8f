"""Predict which videos will at least double their view velocity on the next day."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.clock import DAY, floor_timestamp, hours_between, utc_day
from viewtide.operators.cleaning import drop_null_rows
from viewtide.reports.trends import by_day, change_in, days_since_previous
from viewtide.workspace import materialize

MIN_SURGE_VELOCITY = 10
SURGE_FACTOR = 2


def _log_velocity(velocity: Column) -> Column:
    return F.log1p(F.greatest(velocity, F.lit(0.0)))


def _velocity_change_features(velocity: Column, baseline: Column) -> list[Column]:
    """Return the increase and decrease from a baseline velocity: both acceleration and rebounds precede surges."""
    change = F.when(
        velocity.isNotNull() & baseline.isNotNull(),
        F.tanh(_log_velocity(velocity) - _log_velocity(baseline)),
    )
    return [F.greatest(change, F.lit(0.0)), F.greatest(-change, F.lit(0.0))]


def build_surge_examples(snapshots: DataFrame) -> DataFrame:
    """Build the ``surged`` label and ``features`` for each video and day with a known current and next-day velocity.

    Daily velocity is the views gained per hour since the previous day's close. To avoid leakage, the features
    use no data from after the example's day.
    """
    snapshot = F.struct("snapshot_ts", "view_count")
    daily_views = (
        drop_null_rows(snapshots, "snapshot_ts")
        .groupBy("video_id", utc_day("snapshot_ts").alias("day"))
        .agg(F.min(snapshot).alias("opening"), F.max(snapshot).alias("close"))
        .select("video_id", "day", "opening", "close.*")
    )
    elapsed_hours = hours_between(F.lag("snapshot_ts").over(by_day()), "snapshot_ts")
    with_velocity = daily_views.withColumn(
        "pace",
        F.when(days_since_previous() == 1, change_in("view_count") / elapsed_hours),
    )

    velocity = F.col("pace")
    next_velocity = F.lead("pace").over(by_day())
    intraday_velocity = F.try_divide(
        F.col("view_count") - F.col("opening.view_count"),
        hours_between("opening.snapshot_ts", "snapshot_ts"),
    )
    trailing_avg_velocity = F.avg(velocity).over(by_day().rangeBetween(-7, -1))
    features = F.array(
        _log_velocity(velocity),
        (
            F.greatest(velocity, trailing_avg_velocity) * SURGE_FACTOR
            < MIN_SURGE_VELOCITY
        ).cast("double"),
        (velocity <= 0).cast("double"),
        *_velocity_change_features(velocity, F.lag("pace").over(by_day())),
        *_velocity_change_features(velocity, trailing_avg_velocity),
        *_velocity_change_features(intraday_velocity, velocity),
        hours_between(floor_timestamp("snapshot_ts", DAY), "snapshot_ts"),
        *((F.weekday("day") == weekday).cast("double") for weekday in range(7)),
    )
    surged = (F.col("next_pace") >= MIN_SURGE_VELOCITY) & (
        F.col("next_pace") >= SURGE_FACTOR * velocity
    )
    examples = drop_null_rows(
        with_velocity.withColumns({"next_pace": next_velocity, "features": features}),
        "pace",
        "next_pace",
    )
    return examples.select("video_id", "day", surged.alias("surged"), "features")


def score_recent_days(snapshots: DataFrame, days: int = 7) -> DataFrame:
    """Predict surge probabilities for the last ``days``, using a logistic regression fit on all earlier examples."""
    examples = materialize(build_surge_examples(snapshots))
    is_recent = F.col("day") > F.date_sub(
        F.lit(examples.agg(F.max("day")).first()[0]), days
    )
    vectors = examples.withColumn("features", array_to_vector(F.col("features")))
    training = vectors.filter(~is_recent).withColumn(
        "label", F.col("surged").cast("double")
    )
    if training.isEmpty():
        return examples.filter(is_recent).select(
            "video_id", "day", "surged", F.lit(0.0).alias("score")
        )
    model = LogisticRegression(regParam=0.001, maxIter=25, tol=1e-4).fit(training)
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(vectors.filter(is_recent)).select(
        "video_id", "day", "surged", score
    )
