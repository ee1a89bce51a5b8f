"""Synthetic row builders for report tests with hand-computed expected results."""

from datetime import date

from tests.support import utc_timestamp, make_observation
from viewtide.functions.clock import MINUTE


def march_date(day):
    return date(2025, 3, day)


def march_noon(day):
    return utc_timestamp(f"{march_date(day)} 12:00")


def make_daily_observations(video_id, views_by_day, **fields):
    """Build one observation of the video at noon on each given day in March."""
    return [
        make_observation(f"{march_date(day)} 12:00", video_id, views, **fields)
        for day, views in views_by_day.items()
    ]


def gold(video_id, views, channel="North", title="Intro"):
    return video_id, title, channel, views, 1, 2, utc_timestamp("09:00")


def silver(video_id, day, views=1, channel="North"):
    return video_id, "Intro", views, 0, 0, None, march_noon(day), channel


def make_speed_row(
    window_start, video_id, views, written, title="Intro", channel="North"
):
    return (
        utc_timestamp(window_start),
        utc_timestamp(window_start) + MINUTE,
        video_id,
        title,
        channel,
        views,
        0,
        0,
        utc_timestamp(written),
    )


def search(number, term, *video_ids, day=1):
    """Build the ranked hit rows for a single search run at noon."""
    return [
        (number, march_noon(day), term, rank, {"videoId": video_id})
        for rank, video_id in enumerate(video_ids, 1)
    ]
