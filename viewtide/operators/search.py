"""Keyword search over the catalogue and lookup of full records for search hits."""

import json
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from viewtide.functions.parsing import counter_or_zero
from viewtide.operators.cleaning import drop_null_rows
from viewtide.operators.groups import get_top_k_per_group

HITS_PER_TERM = 5

# Maximum number of terms to match against each title directly, without a join.
MAX_INLINE_TERMS = 500
_PREFIX_LENGTH = 8


def find_matches(
    catalog_df: DataFrame, terms_df: DataFrame, max_inline_terms: int = MAX_INLINE_TERMS
) -> DataFrame:
    """Return each catalogue row once per term that its title contains, with ``term_pos`` and ``term``.

    Matching is literal and case-insensitive. A short term list is inlined in the query, so the catalogue is
    scanned once without a shuffle. A longer list is matched by an equi-join, with the same result.
    """
    terms_df = terms_df.select("term_pos", "term", F.lower("term").alias("_needle"))
    titles_df = drop_null_rows(
        catalog_df.withColumn("_title", F.lower("snippet.title")), "_title"
    )
    term_rows = terms_df.take(max_inline_terms + 1)
    if 0 < len(term_rows) <= max_inline_terms:
        matches_df = _match_inline(titles_df, term_rows)
    else:
        matches_df = _match_by_prefix(titles_df, terms_df)
    return matches_df.select("term_pos", "term", *catalog_df.columns)


def _match_inline(titles_df: DataFrame, term_rows: list[Row]) -> DataFrame:
    terms_array = F.from_json(
        F.lit(json.dumps([term.asDict() for term in term_rows])),
        "array<struct<term_pos: bigint, term: string, _needle: string>>",
    )
    return titles_df.select(
        "*",
        F.inline(
            F.filter(terms_array, lambda term: F.contains("_title", term["_needle"]))
        ),
    )


def _match_by_prefix(titles_df: DataFrame, terms_df: DataFrame) -> DataFrame:
    """Join the character n-grams of each title to term prefixes, then filter on the full term."""
    prefixes_df = terms_df.withColumn(
        "_anchor", F.substring("_needle", 1, _PREFIX_LENGTH)
    )
    prefix_lengths = prefixes_df.agg(F.collect_set(F.length("_anchor"))).first()[0] or [
        0
    ]
    ngrams = [
        F.regexp_extract_all("_title", F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        for length in prefix_lengths
    ]
    ngrams_df = titles_df.withColumn(
        "_anchor", F.explode(F.array_distinct(F.concat(*ngrams)))
    )
    return ngrams_df.join(prefixes_df, "_anchor").filter(
        F.contains("_title", "_needle")
    )


def get_top_hits(matches_df: DataFrame, k: int = HITS_PER_TERM) -> DataFrame:
    """Return the ``k`` most viewed matches per term with their ``hit_rank``, breaking ties by ascending id."""
    order_cols = [counter_or_zero(F.col("statistics.viewCount")).desc(), "id"]
    return get_top_k_per_group(matches_df, ["term_pos"], order_cols, k, "hit_rank")


def extract_hit_video_ids(hits_df: DataFrame) -> DataFrame:
    """Replace each search hit's id struct with ``video_id``, which is null for channels and playlists."""
    return hits_df.withColumn("video_id", F.col("id.videoId")).drop("id")


def get_distinct_video_hits(hits_df: DataFrame) -> DataFrame:
    """Return the hits that have a video id, deduplicated in case a response was logged more than once."""
    return drop_null_rows(extract_hit_video_ids(hits_df), "video_id").distinct()


def lookup_details(hits_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Replace each hit's ``video_id`` with the raw catalogue record. Unmatched hits are dropped.

    A video keeps one row per hit. Adaptive query execution splits the skewed join partition if one video
    tops most searches.
    """
    return hits_df.withColumnRenamed("video_id", "id").join(catalog_df, "id")


def union_results(first_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Union result sets by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        other_dfs,
        first_df,
    )
