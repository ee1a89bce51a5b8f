"""Forecast a video's view count at its next daily close."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.clock import hours_between
from viewtide.operators.cleaning import drop_null_rows
from viewtide.operators.quantiles import quantile_estimates
from viewtide.reports.trends import by_day, change_in
from viewtide.workspace import materialize

_FEATURE_COLUMNS = ["was_rising", "weekday"]


def _build_forecast_features(daily_closes: DataFrame) -> DataFrame:
    """Add lagged features and the actual view gain to each daily close.

    ``projected`` is the gain extrapolated from the previous view velocity. If that velocity is missing or
    negative, it is only a scale term: previous views times elapsed hours.
    """
    elapsed_hours = hours_between(F.lag("snapshot_ts").over(by_day()), "snapshot_ts")
    deltas = daily_closes.withColumns(
        {
            "previous_views": F.lag("view_count").over(by_day()),
            "gain": change_in("view_count"),
            "hours": elapsed_hours,
        }
    )
    prev_velocity = F.lag(F.col("gain") / F.col("hours")).over(by_day())
    features = {
        "was_rising": F.coalesce(prev_velocity > 0, F.lit(False)),
        "weekday": F.weekday("day"),
        "projected": F.when(prev_velocity >= 0, prev_velocity).otherwise(
            F.col("previous_views")
        )
        * F.col("hours"),
    }
    return deltas.withColumns(features)


def fit_damping_factors(examples: DataFrame) -> DataFrame:
    """Fit the median ratio of actual to projected gain for each feature combination (at most 14)."""
    ratios = examples.filter(F.col("projected") > 0).withColumn(
        "share", F.col("gain") / F.col("projected")
    )
    return ratios.groupBy(*_FEATURE_COLUMNS).agg(
        *quantile_estimates("share", carry_over=0.5)
    )


def forecast_last_day(daily_closes: DataFrame) -> DataFrame:
    """Forecast the last day's closing views from earlier days, and return predicted and actual views.

    Each video's previous velocity is extrapolated and scaled by the damping factor for that weekday.
    Using the median makes the factor robust to viral spikes and counter corrections.
    """
    examples = materialize(_build_forecast_features(daily_closes))
    is_held_out = F.col("day") == examples.agg(F.max("day")).scalar()
    model = fit_damping_factors(examples.filter(~is_held_out))
    damping_factor = F.coalesce("carry_over", F.col("was_rising").cast("double"))
    predicted = F.greatest(
        F.col("previous_views") + damping_factor * F.col("projected"), F.lit(0.0)
    )
    return (
        drop_null_rows(examples.filter(is_held_out), "previous_views")
        .join(F.broadcast(model), _FEATURE_COLUMNS, "left")
        .select(
            "video_id",
            "previous_views",
            F.col("view_count").alias("actual_views"),
            predicted.alias("predicted_views"),
        )
    )
