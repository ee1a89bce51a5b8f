"""Per-group row selection, ranking and joins for data with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def get_max_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the maximum row per group by ``order_by``, with nulls lowest and strings compared by code point.

    The remaining columns break ties, so the result is deterministic. Partial aggregation means each task
    shuffles only one row per group. ``extra_aggs`` are additional aggregates to compute for each group.
    """
    tiebreak_cols = [name for name in rows.columns if name not in (*keys, *order_by)]
    max_row = F.max(F.struct(*order_by, *tiebreak_cols)).alias("_best")
    aggregated = rows.groupBy(*keys).agg(
        max_row, *(expr.alias(name) for name, expr in extra_aggs.items())
    )
    return aggregated.select(
        *(name if name in keys else f"_best.{name}" for name in rows.columns),
        *extra_aggs,
    )


def get_top_k_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``k`` rows of each group, ranked from 1 in ``rank_col``.

    Spark applies the limit before the shuffle, so each task shuffles at most ``k`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= k)


def get_top_k(
    rows: DataFrame, order_by: Sequence[Column | str], k: int, rank_col: str
) -> DataFrame:
    """Return the global top ``k`` rows without a full sort, ranked from 1 in a leading ``rank_col`` column."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return rows.orderBy(*order_by).limit(k).select(row_number.alias(rank_col), "*")


def join_null_safe(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each row to its group's row in ``lookup``, treating null join keys as equal.

    Use this instead of a window over the whole group: a window needs the group in one task, whereas
    adaptive query execution can broadcast the lookup table or split skewed join partitions.
    """
    aliases = {key: f"_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
