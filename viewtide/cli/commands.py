"""CLI command handlers. Each handler's docstring is used as its help text."""

from argparse import Namespace
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide import schemas
from viewtide.cli.locations import open_database, open_lake, open_table
from viewtide.functions.clock import timestamp_or_now
from viewtide.functions.payloads import split_records
from viewtide.jobs import batch, history, ingest, upkeep
from viewtide.jobs.dashboards import Dashboards
from viewtide.jobs.flow import run_flow
from viewtide.jobs.live_dashboard import start_live_dashboard
from viewtide.jobs.purge import purge_videos, without_erased
from viewtide.lake import Lake
from viewtide.operators.cleaning import parse_snapshot_files
from viewtide.plans.catalog import all_plans
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.landing import LandingFolder
from viewtide.sources.silver import SilverTable
from viewtide.sources.tables import TableSpec, Table, day_partition_filter
from viewtide.streaming import blending, metrics, routing
from viewtide.streaming.catalog import LIVE_STREAMS
from viewtide.streaming.runner import StreamRun
from viewtide.streaming.speed import Clock, start_speed

# Lake tables that accumulate files on every load and are not rewritten by any other command.
APPEND_TABLES = (
    "archive",
    "unsplit",
    "history",
    "speed_rejects",
    "valid",
    "quarantine",
    "distinct_increments",
    "batch_metrics",
)
# In dependency order, upstream tables first.
_PURGED_TABLES = (
    "history",
    "closes",
    "newest",
    "silver",
    "gold",
    "gold_rejects",
    "speed",
    "speed_rejects",
)


def _open_raw_source(args: Namespace) -> LandingFolder | Table:
    return LandingFolder(args.raw) if args.raw else open_lake(args).archive


def _build_stream_run(args: Namespace, job_name: str) -> StreamRun:
    checkpoint = open_lake(args).checkpoint(job_name)
    return StreamRun(
        checkpoint,
        timedelta(seconds=args.every),
        args.until_drained,
        args.state_partitions,
    )


def _write_result(df: DataFrame, output: str | None) -> None:
    if output is None:
        df.show()
    elif output.startswith("jdbc:"):
        open_table(output, TableSpec(df.schema)).replace(df)
    else:
        df.write.parquet(output)


def harvest(spark: SparkSession, args: Namespace) -> None:
    """Search a catalog for each term and write the top hits to the landing folder as one snapshot."""
    catalog_df = spark.read.parquet(args.catalog, mergeSchema=True)
    terms_df = spark.createDataFrame(
        list(enumerate(args.terms)), schemas.SEARCH_TERM_SCHEMA
    )
    ingest.poll_catalog(
        catalog_df, terms_df, LandingFolder(args.landing), args.run_time, args.hits
    )


def land(spark: SparkSession, args: Namespace) -> None:
    """Write fetched JSON Lines records to the landing folder as one snapshot, preserving all fields."""
    responses_df = spark.read.text(args.source).withColumn(
        "snapshot_ts", timestamp_or_now(args.run_time)
    )
    ingest.land_responses(responses_df, LandingFolder(args.landing))


def route(spark: SparkSession, args: Namespace) -> None:
    """Archive new landing files and publish their records to the topic."""
    lake = open_lake(args)
    landing = LandingFolder(args.landing)
    run = _build_stream_run(args, "routing")
    if args.archive_only:
        query = routing.start_archiving(spark, landing, run, lake.archive)
    else:
        query = routing.start_routing(
            spark, landing, run, lake.archive, lake.topic, lake.unsplit
        )
    metrics.follow(query)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Replay all raw records to the topic, for example to populate a new topic."""
    files_df = (
        _open_raw_source(args)
        .read(spark)
        .withColumn("records", split_records(F.col("content")))
    )
    open_lake(args).topic.publish(routing.file_messages(files_df).drop("arrived_at"))


def raw_to_silver(spark: SparkSession, args: Namespace) -> None:
    """Append the latest raw record for each video to silver."""
    if args.preview:
        batch.preview_silver(_open_raw_source(args).read(spark)).show()
    else:
        lake = open_lake(args)
        batch.build_silver(
            spark, _open_raw_source(args), lake.silver, args.run_time, lake.erased
        )


def load_new(spark: SparkSession, args: Namespace) -> None:
    """Incrementally load unprocessed landing files into silver."""
    lake = open_lake(args)
    landing = LandingFolder(args.landing)
    batch.load_new_files(
        spark,
        landing,
        lake.silver,
        lake.checkpoint("silver"),
        args.run_time,
        lake.erased,
    )


def import_silver(spark: SparkSession, args: Namespace) -> None:
    """Import external silver data from plain Parquet, optionally partitioned by channel_title."""
    batch.import_silver(
        SilverTable(args.source).read(spark), open_lake(args).silver, args.source
    )


def silver_to_gold(spark: SparkSession, args: Namespace) -> None:
    """Rebuild gold from silver."""
    lake = open_lake(args)
    if args.upsert:
        batch.upsert_gold(spark, lake.silver, lake.gold, lake.gold_rejects)
    else:
        batch.build_gold(
            spark, lake.silver, lake.gold, lake.gold_rejects, args.run_time
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Run the daily batch: append to silver, then rebuild gold."""
    lake = open_lake(args)
    batch.refresh_batch(
        spark,
        _open_raw_source(args),
        lake.silver,
        lake.gold,
        lake.gold_rejects,
        args.run_time,
        lake.erased,
    )


def load_history(spark: SparkSession, args: Namespace) -> None:
    """Load new landing files into the poll history and daily closes tables used by the trend reports."""
    lake = open_lake(args)
    history.load_history(
        spark,
        LandingFolder(args.landing),
        lake.history,
        lake.closes,
        lake.checkpoint("history"),
    )


def speed(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the topic's counters by minute and video into the speed table."""
    lake = open_lake(args)
    run = _build_stream_run(args, "speed")
    time_semantics = Clock(args.clock)
    agg_fn = F.max if args.levels else F.sum
    metrics.follow(
        start_speed(
            spark,
            lake.topic,
            run,
            lake.speed,
            lake.speed_rejects,
            time_semantics,
            combine=agg_fn,
        )
    )


def metered_speed(spark: SparkSession, args: Namespace) -> None:
    """Run the speed job on event (poll) time and write exact metrics for each micro-batch to batch_metrics."""
    lake = open_lake(args)
    run = _build_stream_run(args, "metered-speed")
    metrics_table = lake.table("batch_metrics")
    metrics.follow(
        metrics.start_metered_speed(
            spark, lake.topic, run, lake.speed, lake.speed_rejects, metrics_table
        )
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run one of the streaming queries that feed the live dashboard."""
    lake = open_lake(args)
    stream = LIVE_STREAMS[args.stream]
    metrics.follow(
        stream.start(
            spark,
            lake.topic,
            _build_stream_run(args, args.stream),
            *map(lake.table, stream.tables)
        )
    )


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Stream the live dashboard's summary, trends, channel gains and alerts to a database."""
    run = replace(_build_stream_run(args, "dashboard"), checkpoint=args.lake)
    start_live_dashboard(
        spark, open_lake(args).topic, run, open_database(args.database)
    )
    if not run.until_drained:
        spark.streams.awaitAnyTermination()


def current_counters(spark: SparkSession, args: Namespace) -> None:
    """Upsert the latest row for each video from gold and the topic into current_counters."""
    lake = open_lake(args)
    run = _build_stream_run(args, "current-counters")
    counters_table = lake.table("current_counters")
    blending.merge_gold(lake.gold.read(spark), counters_table)
    metrics.follow(
        blending.start_current_counters(spark, lake.topic, run, counters_table)
    )


def gains_since_batch(spark: SparkSession, args: Namespace) -> None:
    """Stream counter deltas relative to gold, by video and minute, to gains_since_batch."""
    lake = open_lake(args)
    run = _build_stream_run(args, "gains-since-batch")
    gains_table = lake.table("gains_since_batch")
    metrics.follow(
        blending.start_gains_since_batch(spark, lake.topic, run, lake.gold, gains_table)
    )


def flow(spark: SparkSession, args: Namespace) -> None:
    """Route new landing files, then update both serving tables and the poll history."""
    run_flow(spark, LandingFolder(args.landing), open_lake(args), args.run_time)
    load_history(spark, args)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill speed windows from raw files by poll time. Archive reads are pruned to the requested date range."""
    lake = open_lake(args)
    files_df = (
        _open_raw_source(args).read(spark)
        if args.raw
        else lake.archive.read(spark, day_partition_filter(args.since, args.until))
    )
    records_df = without_erased(parse_snapshot_files(files_df), lake.erased)
    upkeep.backfill_speed(
        records_df, lake.speed, lake.speed_rejects, args.since, args.until
    )


def compact_silver(spark: SparkSession, args: Namespace) -> None:
    """Drop silver rows that are unchanged from the previous run."""
    upkeep.compact_silver(spark, open_lake(args).silver)


def compact_speed(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate closed windows in the speed table, keeping the latest revision of each."""
    upkeep.compact_speed(spark, open_lake(args).speed, args.since)


def repack(spark: SparkSession, args: Namespace) -> None:
    """Compact a table's small files from streaming appends into fewer, larger files."""
    upkeep.compact_files(spark, open_lake(args).table(args.table))


def fold(spark: SparkSession, args: Namespace) -> None:
    """Merge a stream's buffered changes into a table with one row per video."""
    Lake.under(args.lake).table(args.table).fold(spark)


def purge(spark: SparkSession, args: Namespace) -> None:
    """Delete videos not in the catalog from all layers and the poll history, and record them in the erased table."""
    lake = open_lake(args)
    tables = {name: lake.table(name) for name in _PURGED_TABLES}
    purge_videos(spark.read.parquet(args.catalog), tables, lake.erased)


def unused_folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that a table no longer needs, without deleting them."""
    for folder in FolderTable(
        args.table_folder, TableSpec(schemas.columns())
    ).unused_folders(spark):
        print(folder)


def table(spark: SparkSession, args: Namespace) -> None:
    """Show or export the current rows of a lake table."""
    _write_result(open_lake(args).table(args.name).read(spark), args.output)


def channel(spark: SparkSession, args: Namespace) -> None:
    """Show or export one channel's silver rows without a full table scan."""
    _write_result(
        open_lake(args).silver.read_channel(spark, args.name or None), args.output
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a dashboard report from the lake and show or export it."""
    _write_result(
        Dashboards.reports()[args.name](Dashboards(spark, open_lake(args), args.since)),
        args.output,
    )


def plan(spark: SparkSession, args: Namespace) -> None:
    """Run a named job, report or model on a dataset folder and show or export the result."""
    _write_result(all_plans()[args.name](spark, args.data_dir), args.output)
