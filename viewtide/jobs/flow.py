"""End-to-end pipeline: from landing files through the batch and speed layers to both serving tables."""

from datetime import datetime

from pyspark.sql import SparkSession

from viewtide.jobs.batch import (
    build_gold,
    build_silver_from_latest,
    upsert_latest_records,
)
from viewtide.lake import Lake
from viewtide.sources.landing import LandingZone, ParquetLandingZone
from viewtide.streaming.routing import start_routing
from viewtide.streaming.runner import StreamRun
from viewtide.streaming.speed import start_unordered_speed


def run_flow(
    spark: SparkSession,
    landing: LandingZone,
    lake: Lake,
    run_time: datetime | None = None,
) -> None:
    """Route new landing files and incrementally update the speed, silver and gold tables, without reparsing old files.

    The speed layer uses one-minute windows on message arrival time, which for a folder topic is the file's landing
    time. Windows never close, so a file restored with an old timestamp still reaches both layers. A run with no
    new files leaves all totals unchanged.

    A Kafka topic must be read from its earliest offsets, since the first run publishes before it consumes. The
    pipeline tracks its own offsets, so no other speed job should write to the same table.
    """

    def make_stream_run(job_name: str) -> StreamRun:
        return StreamRun(lake.checkpoint(job_name), until_drained=True)

    start_routing(
        spark,
        landing,
        make_stream_run("routing"),
        lake.archive,
        lake.topic,
        lake.unsplit,
    )
    start_unordered_speed(
        spark, lake.topic, make_stream_run("flow-speed"), lake.speed, lake.speed_rejects
    )
    upsert_latest_records(
        spark,
        ParquetLandingZone(lake.archive.path),
        lake.newest,
        lake.checkpoint("newest"),
    )
    build_silver_from_latest(spark, lake.newest, lake.silver, run_time, lake.erased)
    build_gold(spark, lake.silver, lake.gold, lake.gold_rejects, run_time)
