import numpy as np
import pytest

from tests.support import utc_timestamp, collect_dicts, make_df, read_table_rows
from viewtide.models.segments import segment_videos
from viewtide.plans.estimates import engagement_segments
from viewtide.schemas import GOLD_SCHEMA, TOTAL_COLUMNS

CENTROID_COLUMNS = ("centre_views", "centre_likes", "centre_comments")


@pytest.mark.parametrize("dataset", ["sample_dir", "odd_dir", "sparse_dir"])
def test_assigns_videos_to_nearest_centroid_and_explains_most_variance(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    totals_by_video = {
        video["video_id"]: [video[column] for column in TOTAL_COLUMNS]
        for video in read_table_rows(data_dir, "gold_videos")
    }

    rows = collect_dicts(engagement_segments(spark, data_dir))

    segments = sorted(
        {
            (row["segment"], *(row[column] for column in CENTROID_COLUMNS))
            for row in rows
        }
    )
    assert sorted(row["video_id"] for row in rows) == sorted(totals_by_video)
    points = np.log1p(
        np.array([totals_by_video[row["video_id"]] for row in rows]).clip(0)
    )
    assert [segment[0] for segment in segments] == list(
        range(min(5, len(np.unique(points, axis=0))))
    )
    squared_distances = ((points[:, None] - np.array(segments)[:, 1:]) ** 2).sum(axis=2)
    assert squared_distances.argmin(axis=1).tolist() == [row["segment"] for row in rows]
    assert (
        squared_distances.min(axis=1).sum()
        <= ((points - points.mean(axis=0)) ** 2).sum() / 2
    )


@pytest.mark.parametrize("distinct_points", [0, 1, 3, 5, 6])
def test_rare_points_form_segments_when_most_points_are_duplicates(
    spark, distinct_points
):
    views = [10**power - 1 for power in range(distinct_points)] + [
        -1
    ] * 100 * distinct_points
    videos = [
        (str(i), None, None, view_count, 0, 0, utc_timestamp("10:00"))
        for i, view_count in enumerate(views)
    ]

    rows = collect_dicts(segment_videos(make_df(spark, GOLD_SCHEMA, videos)))

    assert {row["segment"] for row in rows} == set(range(min(distinct_points, 5)))
