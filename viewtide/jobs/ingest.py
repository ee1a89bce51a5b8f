"""Ingestion jobs: write fetched records or catalog search hits to the landing zone as snapshots."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.clock import timestamp_or_now
from viewtide.functions.payloads import decode_text, parse_json_strict
from viewtide.operators.search import HITS_PER_TERM, find_matches, get_top_hits
from viewtide.schemas import TEXT, columns
from viewtide.sources.landing import LandingFolder
from viewtide.workspace import materialize


def land_responses(responses_df: DataFrame, landing: LandingFolder) -> int:
    """Write each ``value`` that is a single JSON object, byte for byte, to the snapshot for its ``snapshot_ts``.

    Fields that no job reads yet are preserved for reprocessing. Returns the number of files.
    """
    records_df = responses_df.select(
        "snapshot_ts", decode_text(F.col("value")).alias("record")
    )
    return landing.land_texts(
        records_df.filter(
            parse_json_strict(F.col("record"), columns(id=TEXT)).isNotNull()
        )
    )


def poll_catalog(
    catalog_df: DataFrame,
    terms_df: DataFrame,
    landing: LandingFolder,
    poll_time: datetime | None = None,
    hits_per_term: int = HITS_PER_TERM,
) -> DataFrame:
    """Poll the catalog once: write each search term's most viewed matches as a snapshot, and return the hits.

    All terms are searched in a single scan of the catalog. A video returned by several terms is written once
    per term.
    """
    hits_df = materialize(
        get_top_hits(find_matches(catalog_df, terms_df), hits_per_term)
    )
    landing.land_snapshots(
        hits_df.drop("term_pos", "term", "hit_rank").withColumn(
            "snapshot_ts", timestamp_or_now(poll_time)
        )
    )
    return hits_df
