"""Check scalability properties by inspecting Spark's physical plans."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, get_physical_plan
from viewtide.operators.groups import join_null_safe
from viewtide.operators.search import lookup_details
from viewtide.operators.timelines import as_of_join
from viewtide.plans import audits, channels, search, serving, trends, videos
from viewtide.plans.catalog import all_plans

REPORT_MODULES = {
    module.__name__ for module in (audits, channels, search, serving, trends, videos)
}
REPORTS = [plan for plan in all_plans().values() if plan.__module__ in REPORT_MODULES]


@pytest.fixture(scope="module")
def large(spark):
    """Return a session that simulates large tables by disabling auto-broadcast and lowering AQE skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.mark.parametrize("report", REPORTS)
def test_reports_avoid_cross_joins_python_udfs_and_forced_broadcasts(
    large, odd_dir, report
):
    assert not re.findall(
        "CartesianProduct|NestedLoop|Python|BroadcastExchange",
        get_physical_plan(report(large, odd_dir)),
    )


@pytest.mark.parametrize(
    "report",
    [videos.latest_observations, serving.latest_revisions, channels.channel_totals],
)
def test_partial_aggregation_precedes_single_shuffle(large, odd_dir, report):
    _, before_shuffle = get_physical_plan(report(large, odd_dir)).split("Exchange")

    assert "partial_" in before_shuffle


@pytest.mark.parametrize(
    "report", [channels.top_videos_per_channel, trends.trending_videos]
)
def test_rankings_apply_window_group_limit_before_shuffle(large, odd_dir, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_physical_plan(report(large, odd_dir))
    )


@pytest.mark.parametrize("report", [videos.clean_observations, search.match_terms])
def test_row_level_transformations_do_not_shuffle(large, odd_dir, report):
    assert "Exchange" not in get_physical_plan(report(large, odd_dir))


def test_capped_report_avoids_global_sort(large, odd_dir):
    plan = get_physical_plan(serving.capped_speed_report(large, odd_dir))

    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


@pytest.mark.parametrize(
    "report",
    [trends.trending_videos, trends.rolling_average_views, videos.counter_drops],
)
def test_scan_uses_predicate_pushdown_and_nested_column_pruning(large, odd_dir, report):
    plan = get_physical_plan(report(large, odd_dir))

    assert re.search(r"PushedFilters: \[[^]]*IsNotNull\(id\)", plan)
    assert set(re.findall("ReadSchema: (.*)", plan)) == {
        "struct<snapshot_ts:timestamp,id:string,statistics:struct<viewCount:string>>"
    }


@pytest.mark.parametrize("report", [videos.counter_drops, search.hit_views_as_of])
def test_timeline_is_scanned_once_and_not_partitioned_by_video_id_alone(
    large, odd_dir, report
):
    plan = get_physical_plan(report(large, odd_dir))

    assert plan.count("observations.parquet") == 1
    assert "hashpartitioning(video_id" in plan and not re.search(
        r"hashpartitioning\(video_id#\d+, 32\)", plan
    )


@pytest.mark.parametrize(
    "report",
    [
        channels.executive_channel_report,
        videos.video_name_history,
        trends.views_by_video_age,
    ],
)
def test_exchange_reuse_avoids_rescanning_observations(large, odd_dir, report):
    plan = get_final_plan(report(large, odd_dir))

    assert "ReusedExchange" in plan and plan.count("FileScan") == 1


@pytest.mark.parametrize(
    "join",
    [
        lambda hits_df, lookup_df: lookup_details(
            hits_df, lookup_df.withColumnRenamed("video_id", "id")
        ),
        lambda hits_df, _: join_null_safe(
            hits_df, hits_df.groupBy("video_id").count(), ["video_id"]
        ),
        lambda hits_df, lookup_df: as_of_join(
            hits_df, lookup_df, ["video_id"], "asked", "polled"
        ),
    ],
    ids=["lookup_details", "attach", "as_of_join"],
)
def test_aqe_splits_skewed_join_partition(large, join):
    row_id = F.col("id")
    constant_ts = F.timestamp_seconds(F.col("id") * 0)
    skewed_video_id = (
        F.when(row_id % 3 == 0, 0).otherwise(row_id % 1000).alias("video_id")
    )
    hits_df = large.range(0, 30_000, numPartitions=8).select(
        skewed_video_id, F.xxhash64(row_id).alias("hit"), constant_ts.alias("asked")
    )
    lookup_df = large.range(1000).select(
        row_id.alias("video_id"), constant_ts.alias("polled")
    )

    assert "skew=true" in get_final_plan(join(hits_df, lookup_df))
