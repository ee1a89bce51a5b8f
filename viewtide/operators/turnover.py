"""Period-over-period churn of a set of items."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def compute_period_churn(
    membership_df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    item_col: str,
    compared: Sequence[str] = (),
) -> DataFrame:
    """Compute item churn between consecutive observed periods of each group.

    ``membership_df`` has one row per group, period and item; a row with a null item only marks its period as
    observed. The result has the group keys, the period, ``previous_period`` and counts of the items that are
    ``present``, have ``entered``, have ``left``, have ``stayed``, and have stayed but ``changed`` in any of
    the ``compared`` columns.

    Each item's previous occurrence is found with ``lag``, and only aggregated counts are shuffled after that.
    There is no self-join, and no window partition holds more than one row per pair of periods.
    """
    item_window = Window.partitionBy(*keys, item_col).orderBy(period_col)
    item_state = F.struct(item_col, *compared)
    counts_df = (
        membership_df.withColumns(
            {
                "_last_seen": F.lag(period_col).over(item_window),
                "_differs": item_state != F.lag(item_state).over(item_window),
            }
        )
        .groupBy(*keys, period_col, "_last_seen")
        .agg(
            F.count(item_col).alias("_items"),
            F.count(F.when(F.col("_differs"), F.col(item_col))).alias("_changed"),
        )
    )

    # A period can have several count rows, and lag returns the previous period only for the first.
    period_window = Window.partitionBy(*keys).orderBy(period_col)
    preceding_period = F.nullif(
        F.lag(period_col).over(period_window), F.col(period_col)
    )
    is_retained = F.col("_last_seen") == F.col("previous_period")
    periods_df = (
        counts_df.withColumn("_preceding", preceding_period)
        .withColumn("previous_period", F.max("_preceding").over(period_window))
        .groupBy(*keys, period_col, "previous_period")
        .agg(
            F.sum("_items").alias("present"),
            F.sum(F.when(is_retained, F.col("_items")).otherwise(0)).alias("stayed"),
            F.sum(F.when(is_retained, F.col("_changed")).otherwise(0)).alias("changed"),
        )
    )
    return periods_df.withColumns(
        {
            "entered": F.col("present") - F.col("stayed"),
            "left": F.lag("present", default=0).over(period_window) - F.col("stayed"),
        }
    )
