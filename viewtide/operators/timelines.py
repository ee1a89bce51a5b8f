"""Time series operators: previous-row lookups, row numbering, as-of joins and time spines.

A window partitioned by video would sort the entire history of the hottest key in one task. To avoid this
skew, these operators split each timeline into time buckets (``_span``) that are sorted independently. Only
one or two boundary rows per bucket are partitioned by key alone, to propagate values between buckets.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtide.functions.clock import DAY, floor_timestamp, timestamp_or_now, to_micros

_PERIODS_PER_BLOCK = 10_000


def _cross_bucket_window(is_boundary: Column, keys: Sequence[str]) -> WindowSpec:
    """Return a window that partitions ``is_boundary`` rows by key, and all other rows by key and bucket."""
    return Window.partitionBy(*keys, F.when(~is_boundary, F.col("_span")))


def with_previous_row(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    bucket_size: timedelta = DAY,
    where: Column | None = None,
) -> DataFrame:
    """Add a ``previous`` struct holding the key's preceding row, or null for its first row.

    ``df`` must have one row per key and non-null timestamp. ``where`` filters the result; most of the rows
    that it excludes are dropped before the second shuffle.
    """
    where = F.lit(True) if where is None else where
    row_struct = F.struct(
        time_col, *(name for name in df.columns if name not in (*keys, time_col))
    )
    bucket_window = Window.partitionBy(*keys, "_span").orderBy(time_col)
    is_boundary = F.col("previous").isNull() | F.col("_is_last")
    return (
        df.withColumn("_span", floor_timestamp(time_col, bucket_size))
        .withColumns(
            {
                "previous": F.lag(row_struct).over(bucket_window),
                "_is_last": F.lead(time_col).over(bucket_window).isNull(),
            }
        )
        .filter(is_boundary | where)
        .withColumn(
            "previous",
            F.coalesce(
                "previous",
                F.lag(row_struct).over(
                    _cross_bucket_window(is_boundary, keys).orderBy(time_col)
                ),
            ),
        )
        .filter(where)
        .drop("_span", "_is_last")
    )


def with_timeline_position(
    df: DataFrame, keys: Sequence[str], time_col: str, bucket_size: timedelta = DAY
) -> DataFrame:
    """Add ``position``, the 1-based row number per key in time order, and ``next_time``, null for the last row.

    ``df`` must have one row per key and non-null timestamp.
    """
    bucketed_df = df.withColumn("_span", floor_timestamp(time_col, bucket_size))
    key_window = Window.partitionBy(*keys).orderBy("_span")
    bucket_offsets_df = (
        bucketed_df.groupBy(*keys, "_span")
        .agg(F.count("*").alias("_rows"), F.min(time_col).alias("_first"))
        .select(
            *keys,
            "_span",
            (F.sum("_rows").over(key_window) - F.col("_rows")).alias("_rows_before"),
            F.lead("_first").over(key_window).alias("_first_after"),
        )
    )
    bucket_window = Window.partitionBy(*keys, "_span").orderBy(time_col)
    position_exprs = {
        "position": F.first("_rows_before").over(bucket_window)
        + F.row_number().over(bucket_window)
        - 1,
        "next_time": F.coalesce(
            F.lead(time_col).over(bucket_window),
            F.first("_first_after").over(bucket_window),
        ),
    }
    return (
        bucketed_df.unionByName(bucket_offsets_df, allowMissingColumns=True)
        .withColumns(position_exprs)
        .filter(F.col(time_col).isNotNull())
        .drop("_span", "_rows_before", "_first_after")
    )


def as_of_join(
    probe_df: DataFrame,
    history_df: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    history_time_col: str,
    bucket_size: timedelta = DAY,
) -> DataFrame:
    """Left join each probe row to its key's latest ``history_df`` row at or before the probe timestamp.

    Unmatched rows get nulls. ``history_df`` must have one row per key and non-null timestamp. Both inputs
    are unioned into one timeline to avoid a range join, and duplicate probes are looked up only once.
    """
    value_cols = [
        name for name in history_df.columns if name not in (*keys, history_time_col)
    ]
    history_values_df = history_df.select(
        *keys,
        F.col(history_time_col).alias(probe_time_col),
        F.struct(history_time_col, *value_cols).alias("_value"),
    )
    probe_keys_df = (
        probe_df.select(*keys, probe_time_col)
        .distinct()
        .withColumn("_asked", F.lit(True))
    )
    timeline_df = history_values_df.unionByName(
        probe_keys_df, allowMissingColumns=True
    ).withColumn("_span", floor_timestamp(probe_time_col, bucket_size))

    # History sorts before probes on equal timestamps. A bucket's last row looks up the latest value of prior buckets.
    bucket_window = Window.partitionBy(*keys, "_span")
    is_last = F.col("_is_last")
    ordered_window = bucket_window.orderBy(probe_time_col, "_asked")
    running_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    prior_buckets_window = (
        _cross_bucket_window(is_last, keys)
        .orderBy("_span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    latest_value = F.last("_value", ignorenulls=True)
    lookup_df = (
        timeline_df.withColumns(
            {
                "_value": latest_value.over(running_window),
                "_is_last": F.lead("_span").over(ordered_window).isNull(),
            }
        )
        .filter(F.col("_asked") | is_last)
        .withColumn(
            "_inherited", F.when(is_last, latest_value.over(prior_buckets_window))
        )
        .withColumn(
            "_value", F.coalesce("_value", F.max("_inherited").over(bucket_window))
        )
        .filter("_asked")
        .select(*keys, probe_time_col, "_value.*")
    )
    return probe_df.join(lookup_df, [*keys, probe_time_col], "left")


def generate_time_spine(
    df: DataFrame, time_col: str, step: timedelta, output_col: str
) -> DataFrame:
    """Generate the start of every period covering the range from the minimum to the maximum ``time_col``.

    Periods are generated in blocks, so an outlier timestamp cannot produce an oversized array.
    """
    start_micros = F.unix_micros(floor_timestamp(time_col, step))
    block_micros = to_micros(step) * _PERIODS_PER_BLOCK
    blocks_df = (
        df.agg(F.min(start_micros).alias("first"), F.max(start_micros).alias("last"))
        .select(
            F.explode(F.sequence("first", "last", F.lit(block_micros))).alias("block"),
            "last",
        )
        .repartition("block")
    )
    period_starts = F.sequence(
        "block",
        F.least(F.col("block") + block_micros - 1, "last"),
        F.lit(to_micros(step)),
    )
    return blocks_df.select(F.explode(period_starts).alias(output_col)).withColumn(
        output_col, F.timestamp_micros(output_col)
    )


def split_by_time(
    df: DataFrame, time_col: str, cutoffs: Sequence[datetime]
) -> list[DataFrame]:
    """Split ``df`` into time ranges at the ascending ``cutoffs``. A row at a cutoff goes to the later range."""
    cutoff_conditions = [
        F.lit(True),
        *(F.col(time_col) >= timestamp_or_now(cutoff) for cutoff in cutoffs),
        F.lit(False),
    ]
    return [
        df.filter(start & ~end)
        for start, end in zip(cutoff_conditions, cutoff_conditions[1:])
    ]
