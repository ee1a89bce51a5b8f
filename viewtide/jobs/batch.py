"""Batch layer jobs: load raw snapshot files into silver, and silver into the gold serving table."""

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.clock import as_utc, timestamp_or_now, to_micros
from viewtide.jobs.purge import without_erased
from viewtide.operators.cleaning import clean_records, parse_snapshot_files
from viewtide.operators.layers import (
    build_gold_rows,
    get_latest_records,
    build_silver_rows,
    split_by_serving_constraints,
    to_silver_schema,
    nullify_empty_channels,
)
from viewtide.schemas import (
    COUNTER_COLUMNS,
    LONG,
    NAME_COLUMNS,
    TEXT,
    TIME,
    TOTAL_COLUMNS,
    columns,
)
from viewtide.session import whole_file_read_settings
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.landing import LandingZone
from viewtide.sources.tables import TableSpec, LoadId, Table, bucket_by_video
from viewtide.streaming.pickup import start_file_ingestion
from viewtide.streaming.runner import StreamRun
from viewtide.workspace import cached, materialize

_RECORD_VALUES_SCHEMA = columns(
    snapshot_ts=TIME,
    **dict.fromkeys(COUNTER_COLUMNS, LONG),
    **dict.fromkeys(NAME_COLUMNS, TEXT),
    published_at=TIME,
)
_CLEANED_RECORD_SCHEMA = columns(columns(video_id=TEXT), _RECORD_VALUES_SCHEMA)
LATEST_RECORDS_LAYOUT = bucket_by_video(
    TableSpec(_CLEANED_RECORD_SCHEMA, precedence=tuple(_RECORD_VALUES_SCHEMA.names))
)

logger = logging.getLogger(__name__)


def _resolve_run_time(run_time: datetime | None) -> datetime:
    return as_utc(run_time) if run_time else datetime.now(timezone.utc)


def _make_run_load(run_time: datetime) -> LoadId:
    return LoadId(f"run {run_time.isoformat()}")


def _parse_latest_records(files_df: DataFrame) -> DataFrame:
    return get_latest_records(clean_records(parse_snapshot_files(files_df)))


def preview_silver(files_df: DataFrame, rows: int = 5) -> DataFrame:
    """Return the first rows, ordered by video ID, that ``build_silver`` would append, without writing them."""
    return (
        build_silver_rows(parse_snapshot_files(files_df))
        .orderBy(F.asc_nulls_last("video_id"))
        .limit(rows)
    )


def build_silver(
    spark: SparkSession,
    raw: LandingZone | Table,
    silver: Table,
    run_time: datetime | None = None,
    erased: Table | None = None,
) -> bool:
    """Append the latest record per video from ``raw`` (a landing zone or the archive table) to silver.

    ``run_time`` is the idempotency key: a retry with the same value appends nothing. Purged videos listed in
    ``erased`` are excluded. Returns False and leaves silver unchanged if there are no records.
    """
    run_time = _resolve_run_time(run_time)
    with whole_file_read_settings(spark):
        records_df = parse_snapshot_files(raw.read(spark))
        if records_df.first() is None:
            logger.warning("The raw files hold no records; silver stays as it is.")
            return False
        silver.append(
            without_erased(build_silver_rows(records_df, run_time), erased),
            _make_run_load(run_time),
        )
    return True


def load_new_files(
    spark: SparkSession,
    raw: LandingZone,
    silver: Table,
    checkpoint: str,
    run_time: datetime | None = None,
    erased: Table | None = None,
) -> None:
    """Load silver incrementally: like ``build_silver``, but skip files already loaded under this checkpoint.

    Cost scales with the new files rather than the full history. Records are staged in the checkpoint directory until
    all files are read, then appended in a single load, so a retry cannot duplicate a video within a run. Run times
    must be strictly increasing: if this run or a later one is already committed, new files are left for the next run.
    """
    run_time = _resolve_run_time(run_time)
    load_id = LoadId(
        f"new files {checkpoint.rstrip('/')}",
        to_micros(run_time - as_utc(datetime.min)),
    )
    if load_id.number <= (last_load_number := silver.last_load(spark, load_id.writer)):
        logger.warning(
            "Silver holds the run of %s or a later one; new files wait for the next run.",
            run_time,
        )
        return
    staging = FolderTable(
        f"{checkpoint}/waiting/after-{last_load_number}",
        TableSpec(_CLEANED_RECORD_SCHEMA),
    )
    run = StreamRun(checkpoint, until_drained=True)
    start_file_ingestion(
        spark,
        raw,
        run,
        lambda df, batch_load: staging.append(_parse_latest_records(df), batch_load),
    )
    if not (staged_df := staging.read(spark)).isEmpty():
        silver.append(
            to_silver_schema(
                without_erased(get_latest_records(staged_df), erased), run_time
            ),
            load_id,
        )


def upsert_latest_records(
    spark: SparkSession, raw: LandingZone, latest: Table, checkpoint: str
) -> None:
    """Upsert the latest record per video into ``latest``, reading only files that are new to this checkpoint."""
    run = StreamRun(checkpoint, until_drained=True)
    start_file_ingestion(
        spark, raw, run, lambda df, _: latest.merge(_parse_latest_records(df))
    )


def build_silver_from_latest(
    spark: SparkSession,
    latest: Table,
    silver: Table,
    run_time: datetime | None = None,
    erased: Table | None = None,
) -> None:
    """Append the same rows as ``build_silver``, reading the ``upsert_latest_records`` table instead of raw files."""
    run_time = _resolve_run_time(run_time)
    # isEmpty() would launch a task for every input split; first() stops at the first non-empty one.
    if (records_df := latest.read(spark)).first() is not None:
        silver.append(
            to_silver_schema(without_erased(records_df, erased), run_time),
            _make_run_load(run_time),
        )


def import_silver(rows: DataFrame, silver: Table, source: str = "import") -> None:
    """Import externally stored silver rows into ``silver``. Idempotent per ``source``."""
    silver.append(nullify_empty_channels(rows), LoadId(source))


def build_gold(
    spark: SparkSession,
    silver: Table,
    gold: Table,
    rejects: Table,
    run_time: datetime | None = None,
) -> bool:
    """Overwrite gold with the latest silver row per video, and ``rejects`` with those that violate gold's constraints.

    Returns False and leaves both tables unchanged if silver is empty or missing.
    """
    silver_df = silver.read(spark)
    if silver_df.first() is None:
        logger.warning("Silver holds no rows; gold stays as it is.")
        return False
    with cached(
        build_gold_rows(silver_df).withColumn(
            "updated_at", timestamp_or_now(_resolve_run_time(run_time))
        )
    ) as latest_df:
        valid_df, rejected_df = split_by_serving_constraints(latest_df)
        rejects.replace(rejected_df)
        gold.replace(valid_df)
    return True


def upsert_gold(
    spark: SparkSession, silver: Table, gold: Table, rejects: Table
) -> DataFrame:
    """Upsert the latest silver row per video into gold, and return the written rows with their ``action``.

    A new video is 'inserted'. An existing one is 'updated' if silver is newer and a name or counter differs.
    The job is idempotent and never deletes from gold.
    """
    values = F.struct(*NAME_COLUMNS, *TOTAL_COLUMNS)
    existing_df = gold.read(spark).select(
        "video_id", values.alias("stored"), F.col("updated_at").alias("stored_at")
    )
    is_update = (F.col("updated_at") > F.col("stored_at")) & (values != F.col("stored"))
    action = F.when(F.col("stored").isNull(), "inserted").when(is_update, "updated")
    with cached(build_gold_rows(silver.read(spark))) as latest_df:
        valid_df, rejected_df = split_by_serving_constraints(latest_df)
        rejects.replace(rejected_df)
        joined_df = valid_df.join(existing_df, "video_id", "left").select(
            *valid_df.columns, action.alias("action")
        )
        changes_df = materialize(joined_df.filter(F.col("action").isNotNull()))
    if not changes_df.isEmpty():
        gold.merge(changes_df)
    return changes_df


def refresh_batch(
    spark: SparkSession,
    raw: LandingZone | Table,
    silver: Table,
    gold: Table,
    rejects: Table,
    run_time: datetime | None = None,
    erased: Table | None = None,
) -> None:
    """Run the daily batch: append to silver and, only if that succeeds, rebuild gold.

    After a failure at any step, a retry with the same ``run_time`` produces the same silver and gold tables.
    """
    run_time = _resolve_run_time(run_time)
    build_silver(spark, raw, silver, run_time, erased)
    build_gold(spark, silver, gold, rejects, run_time)
