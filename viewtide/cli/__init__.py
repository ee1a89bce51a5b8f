"""Command-line interface for running jobs and reports from a shell or scheduler."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from viewtide.cli.locations import connect_buckets
from viewtide.cli.options import build_parser
from viewtide.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtide").setLevel(logging.INFO)
    spark = spark or build_session(f"viewtide {args.run.__name__}")
    connect_buckets(spark, args)
    args.run(spark, args)
