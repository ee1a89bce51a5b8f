"""Plans that analyze search terms and their results."""

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.cleaning import flatten_records
from viewtide.operators.search import (
    find_matches,
    lookup_details,
    get_distinct_video_hits,
)
from viewtide.plans import sql
from viewtide.plans.inputs import RECORD_TEXT_COLUMNS, load_valid_view_counts
from viewtide.reports import search
from viewtide.sources.dataset import read_table

_TERM_VIDEOS_CTE = f"""{sql.HITS_CTE},
found AS (SELECT DISTINCT term_pos, video_id FROM hits WHERE video_id IS NOT NULL)"""


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each search term to the catalog videos whose title contains it, ignoring case."""
    matches = find_matches(
        read_table(spark, data_dir, "video_catalog"),
        read_table(spark, data_dir, "search_terms"),
    )
    return flatten_records(matches).select("term_pos", "term", "video_id", "title")


MATCH_TERMS_SQL = """
SELECT term_pos, term, id AS video_id, snippet.title AS title
FROM search_terms JOIN video_catalog ON contains(lower(snippet.title), lower(term))
"""


def lookup_hit_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged search hits to their catalog records, dropping hits with no matching video."""
    hits = get_distinct_video_hits(
        read_table(spark, data_dir, "search_hits").drop("searched_at")
    )
    details = lookup_details(hits, read_table(spark, data_dir, "video_catalog"))
    return flatten_records(details).select(
        "search_id", "hit_rank", "term_pos", "video_id", *RECORD_TEXT_COLUMNS
    )


LOOKUP_HIT_DETAILS_SQL = f"""
WITH {sql.HITS_CTE}, {sql.CATALOG_CTE}
SELECT search_id, hit_rank, term_pos, video_id, {sql.RECORD_TEXTS} FROM hits JOIN videos USING (video_id)
"""


def term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each search term's searches, videos, total views and videos exclusive to that term."""
    terms = read_table(spark, data_dir, "search_terms")
    hits = read_table(spark, data_dir, "search_hits")
    return search.compute_term_reach(
        terms, hits, read_table(spark, data_dir, "video_catalog")
    )


TERM_REACH_SQL = f"""
WITH {_TERM_VIDEOS_CTE}, {sql.CATALOG_CTE},
finders AS (SELECT video_id, count(*) AS terms FROM found GROUP BY ALL)
SELECT t.term_pos, term, (SELECT count(DISTINCT search_id) FROM hits WHERE term_pos = t.term_pos) AS search_count,
       count(f.video_id) AS video_count, count(*) FILTER (terms = 1) AS exclusive_count,
       count(f.video_id) - count(v.video_id) AS unknown_count, coalesce(sum(view_count), 0)::BIGINT AS total_views
FROM search_terms t
LEFT JOIN found f ON f.term_pos = t.term_pos
LEFT JOIN finders n ON n.video_id = f.video_id
LEFT JOIN videos v ON v.video_id = f.video_id
GROUP BY t.term_pos, term
"""


def term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of search terms whose results overlap and therefore produce duplicate records."""
    return search.compute_term_overlap(read_table(spark, data_dir, "search_hits"))


TERM_OVERLAP_SQL = f"""
WITH {_TERM_VIDEOS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY term_pos) AS size FROM found)
SELECT a.term_pos AS term_a, b.term_pos AS term_b, count(*) AS shared_count,
       count(*) / (a.size + b.size - count(*)) AS overlap
FROM sized a JOIN sized b ON a.video_id = b.video_id AND a.term_pos < b.term_pos
GROUP BY a.term_pos, b.term_pos, a.size, b.size
"""


def search_result_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the videos that entered and left each term's results since the previous day it was searched."""
    return search.compute_daily_churn(read_table(spark, data_dir, "search_hits"))


SEARCH_RESULT_CHURN_SQL = f"""
WITH {sql.HITS_CTE},
days AS (
    SELECT term_pos, searched_at::DATE AS day, list_distinct(list(video_id)) AS ids FROM hits GROUP BY ALL),
paired AS (
    SELECT *, lag(day) OVER timeline AS previous_day, lag(ids, 1, []) OVER timeline AS previous_ids
    FROM days WINDOW timeline AS (PARTITION BY term_pos ORDER BY day))
SELECT term_pos, day, previous_day, len(ids) AS video_count,
       len(ids) - len(list_intersect(ids, previous_ids)) AS entered_count,
       len(previous_ids) - len(list_intersect(ids, previous_ids)) AS left_count
FROM paired
"""


def hit_views_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each search hit to its video's latest view count as of the search time."""
    return search.get_views_at_search_time(
        read_table(spark, data_dir, "search_hits"),
        load_valid_view_counts(spark, data_dir),
    )


HIT_VIEWS_AS_OF_SQL = f"""
WITH {sql.HITS_CTE}, {sql.POLLS_CTE},
known AS (SELECT video_id, snapshot_ts, max(view_count) AS view_count FROM readings GROUP BY ALL)
SELECT search_id, hit_rank, h.video_id, searched_at, snapshot_ts, view_count
FROM (SELECT * FROM hits WHERE video_id IS NOT NULL) h
ASOF LEFT JOIN known k ON h.video_id = k.video_id AND searched_at >= snapshot_ts
"""
