"""Test the next-day view forecast and surge models for held-out accuracy and data leakage."""

from datetime import timedelta
from math import isfinite, log1p
from statistics import median

import pytest

from tests.support import (
    utc_timestamp,
    to_multiset,
    collect_dicts,
    make_observation,
    run_sql,
    read_table_rows,
    write_dataset,
)
from viewtide.plans import sql
from viewtide.plans.estimates import forecast_daily_views, predict_view_surges

DAILY_CLOSES_CTE = f"""WITH {sql.POLLS_CTE},
closes AS (SELECT * FROM readings {sql.qualify_max_row("video_id, day", "snapshot_ts, view_count")})"""

HELD_OUT_CLOSES_SQL = f"""{DAILY_CLOSES_CTE}
SELECT video_id, lag(view_count) OVER (PARTITION BY video_id ORDER BY day) AS previous_views, view_count AS actual_views
FROM closes QUALIFY day = max(day) OVER () AND previous_views IS NOT NULL"""

RECENT_EXAMPLES_SQL = f"""{DAILY_CLOSES_CTE},
paces AS (
    SELECT b.video_id, b.day,
           (b.view_count - a.view_count) / ((epoch_us(b.snapshot_ts) - epoch_us(a.snapshot_ts)) / 3.6e9) AS pace
    FROM closes a JOIN closes b ON b.video_id = a.video_id AND b.day = a.day + 1)
SELECT a.video_id, a.day, b.pace >= 10 AND b.pace >= 2 * a.pace AS surged
FROM paces a JOIN paces b ON b.video_id = a.video_id AND b.day = a.day + 1
QUALIFY a.day > max(a.day) OVER () - 7"""


@pytest.fixture(scope="module")
def altered_dir(sample_dir, tmp_path_factory):
    """Write a copy of the sample observations with the last day's view counts multiplied by ten."""
    rows = read_table_rows(sample_dir, "observations")
    last_day = max(row["snapshot_ts"] for row in rows if row["snapshot_ts"]).date()
    for row in rows:
        views = (row["statistics"] or {}).get("viewCount") or ""
        if (
            row["snapshot_ts"]
            and row["snapshot_ts"].date() == last_day
            and views.isdigit()
        ):
            row["statistics"]["viewCount"] += "0"
    return write_dataset(tmp_path_factory.mktemp("altered"), observations=rows)


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return collect_dicts(predict_view_surges(spark, sample_dir))


def test_every_video_with_history_has_finite_forecast(spark, any_dir):
    forecasts = forecast_daily_views(spark, any_dir).toArrow()

    assert to_multiset(
        forecasts, "video_id", "previous_views", "actual_views"
    ) == to_multiset(run_sql(any_dir, HELD_OUT_CLOSES_SQL))
    assert all(
        isfinite(views) and views >= 0
        for views in forecasts["predicted_views"].to_pylist()
    )


def test_forecasts_halve_naive_baseline_error_without_leakage(
    spark, sample_dir, altered_dir
):
    forecasts, altered_forecasts = (
        forecast_daily_views(spark, data_dir).toArrow()
        for data_dir in (sample_dir, altered_dir)
    )

    def compute_median_log_error(prediction_column):
        return median(
            abs(log1p(row[prediction_column]) - log1p(row["actual_views"]))
            for row in forecasts.to_pylist()
        )

    assert forecasts.num_rows >= 100
    assert (
        compute_median_log_error("predicted_views")
        <= compute_median_log_error("previous_views") / 2
    )
    assert to_multiset(altered_forecasts, "actual_views") != to_multiset(
        forecasts, "actual_views"
    )
    assert to_multiset(altered_forecasts, "video_id", "predicted_views") == to_multiset(
        forecasts, "video_id", "predicted_views"
    )


def test_extrapolates_constant_view_rate_over_elapsed_hours(spark, tmp_path):
    observations = [
        make_observation(
            str(utc_timestamp("2025-03-01") + timedelta(hours=hour)), "a", 10 * hour
        )
        for hour in (0, 30, 50, 110)
    ]

    [forecast] = collect_dicts(
        forecast_daily_views(spark, write_dataset(tmp_path, observations=observations))
    )

    assert forecast["predicted_views"] == pytest.approx(1100)


def test_scores_examples_from_last_seven_days(spark, any_dir):
    predictions = predict_view_surges(spark, any_dir).toArrow()

    assert to_multiset(predictions, "video_id", "day", "surged") == to_multiset(
        run_sql(any_dir, RECENT_EXAMPLES_SQL)
    )
    assert all(0 <= score <= 1 for score in predictions["score"].to_pylist())


def test_surge_scores_meet_minimum_roc_auc(sample_scores):
    positive_scores, negative_scores = (
        [row["score"] for row in sample_scores if row["surged"] is label]
        for label in (True, False)
    )

    u_statistic = sum(
        (positive > negative) + (positive == negative) / 2
        for positive in positive_scores
        for negative in negative_scores
    )

    assert u_statistic / (len(positive_scores) * len(negative_scores)) >= 0.6


def test_next_day_data_does_not_leak_into_scores(spark, altered_dir, sample_scores):
    def index_by_video_and_day(rows, column):
        return {(row["video_id"], row["day"]): row[column] for row in rows}

    altered_scores = collect_dicts(predict_view_surges(spark, altered_dir))

    assert index_by_video_and_day(altered_scores, "surged") != index_by_video_and_day(
        sample_scores, "surged"
    )
    assert index_by_video_and_day(altered_scores, "score") == pytest.approx(
        index_by_video_and_day(sample_scores, "score"), abs=1e-6
    )


@pytest.mark.parametrize(
    "days", [5, 14], ids=["nothing to learn from", "no surge to learn from"]
)
def test_scores_are_low_without_positive_training_examples(spark, tmp_path, days):
    observations = [
        make_observation(f"2025-03-{day:02} 12:00", "a", 1000 * day)
        for day in range(1, days + 1)
    ]

    scores = [
        row["score"]
        for row in collect_dicts(
            predict_view_surges(
                spark, write_dataset(tmp_path, observations=observations)
            )
        )
    ]

    assert len(scores) == min(7, days - 2) and max(scores) < 0.01
