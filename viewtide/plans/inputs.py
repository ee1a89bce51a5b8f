"""Shared plan inputs: loaders for preprocessed dataset tables, and helpers that create scratch tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.cleaning import (
    COUNTER_TEXT_COLUMNS,
    clean_records,
    filter_valid_view_counts,
)
from viewtide.schemas import NAME_COLUMNS
from viewtide.sources.dataset import read_table
from viewtide.sources.folder_table import FolderTable
from viewtide.sources.landing import LandingFolder
from viewtide.sources.silver import ROWS_PER_FILE, SilverTable
from viewtide.sources.tables import TableSpec
from viewtide.workspace import create_scratch_folder, temporary_folder

# Default run timestamp for batch plans, fixed so that results are reproducible.
RUN_TIME = datetime(2025, 4, 3, 12, tzinfo=timezone.utc)

RECORD_TEXT_COLUMNS = (*NAME_COLUMNS, "published_text", *COUNTER_TEXT_COLUMNS)


def load_cleaned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and clean all observations."""
    return clean_records(read_table(spark, data_dir, "observations"))


def load_valid_view_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the observations that have an ID and a valid view count."""
    return filter_valid_view_counts(read_table(spark, data_dir, "observations"))


@contextmanager
def unpacked_landing(spark: SparkSession, data_dir: str) -> Iterator[LandingFolder]:
    """Write the dataset's landing files to a temporary folder under their original names and yield the folder."""
    with temporary_folder(spark) as folder:
        landing = LandingFolder(folder)
        landing.land(read_table(spark, data_dir, "landing_files"))
        yield landing


def create_silver_table(
    spark: SparkSession, rows_per_file: int = ROWS_PER_FILE
) -> SilverTable:
    """Create an empty silver table in a new scratch folder."""
    return SilverTable(
        f"{create_scratch_folder(spark)}/silver", rows_per_file=rows_per_file
    )


def create_folder_table(
    spark: SparkSession, spec: TableSpec, df: DataFrame | None = None
) -> FolderTable:
    """Create a table in a new scratch folder, populated with ``df`` if provided."""
    table = FolderTable(f"{create_scratch_folder(spark)}/table", spec)
    if df is not None:
        table.replace(df)
    return table
