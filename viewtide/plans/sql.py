"""Common table expressions shared by the plans' SQL queries. All timestamps are timezone-naive UTC."""

MINUTE = "INTERVAL 1 MINUTE"
SERVABLE_PREDICATE = "video_id IS NOT NULL AND length(video_id) <= 50 AND coalesce(length(channel_title), 0) <= 255"
RECORD_TEXTS = (
    "title, channel_title, published_text, view_text, like_text, comment_text"
)
COUNTER_SUMS = """sum(view_count)::BIGINT AS total_views, sum(like_count)::BIGINT AS total_likes,
       sum(comment_count)::BIGINT AS total_comments"""
COUNTERS_AS_TOTALS = "view_count AS total_views, like_count AS total_likes, comment_count AS total_comments"
TIEBREAK_COLUMNS = "view_count, like_count, comment_count, title, channel_title"


def cast_to_naive_utc(*columns: str) -> str:
    """Build a select list that casts the given timestamp columns to timezone-naive UTC."""
    return ", ".join(
        f"make_timestamp(epoch_us({column})) AS {column}" for column in columns
    )


def qualify_max_row(partition_by: str, order_by: str) -> str:
    """Build a QUALIFY clause that keeps each partition's top row, sorting descending with nulls last."""
    descending = ", ".join(
        f"{column} DESC NULLS LAST" for column in order_by.split(", ")
    )
    return f"QUALIFY row_number() OVER (PARTITION BY {partition_by} ORDER BY {descending}) = 1"


def parse_counter(column: str) -> str:
    """Build an expression that parses a counter string as BIGINT, returning null if it is invalid."""
    return rf"try_cast(regexp_extract({column}, '^\s*([+-]?[0-9]+)(\.[0-9]*)?\s*$', 1) AS BIGINT)"


_STRUCT_FIELDS = """id AS video_id, snippet.title AS title, snippet.channelTitle AS channel_title,
    snippet.categoryId AS category_id, snippet.publishedAt AS published_text,
    statistics.viewCount AS view_text, statistics.likeCount AS like_text,
    statistics.commentCount AS comment_text"""

_JSON_FIELDS = """record ->> '$.id' AS video_id, record ->> '$.snippet.title' AS title,
    record ->> '$.snippet.channelTitle' AS channel_title, record ->> '$.snippet.categoryId' AS category_id,
    record ->> '$.snippet.publishedAt' AS published_text, record ->> '$.statistics.viewCount' AS view_text,
    record ->> '$.statistics.likeCount' AS like_text, record ->> '$.statistics.commentCount' AS comment_text"""

_TYPED_FIELDS = rf"""coalesce({parse_counter("view_text")}, 0) AS view_count,
    coalesce({parse_counter("like_text")}, 0) AS like_count,
    coalesce({parse_counter("comment_text")}, 0) AS comment_count,
    coalesce({parse_counter("view_text")} >= 0, false) AS has_views,
    CASE WHEN regexp_full_match(published_text, '\d{{4}}-\d\d-\d\d(T\d\d:\d\d(:\d\d(\.\d+)?)?)?')
         THEN try_cast(published_text AS TIMESTAMP)
         WHEN regexp_full_match(published_text, '\d{{4}}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-][\d:]+)')
         THEN make_timestamp(epoch_us(try_cast(published_text AS TIMESTAMPTZ))) END AS published_at"""

# polls: all cleaned observations. dated: polls with an ID and timestamp. readings: dated rows with a valid view count.
POLLS_CTE = f"""polls AS (
    SELECT *, snapshot_ts::DATE AS day, {_TYPED_FIELDS}
    FROM (SELECT poll_id, {cast_to_naive_utc("snapshot_ts", "landed_at")}, {_STRUCT_FIELDS} FROM observations)),
dated AS (SELECT * FROM polls WHERE video_id IS NOT NULL AND snapshot_ts IS NOT NULL),
readings AS (SELECT * FROM dated WHERE has_views)"""

# files: all landing files. elements: the exploded JSON arrays of valid files. records: the cleaned elements.
FILES_CTE = rf"""files AS (
    SELECT file_name, {cast_to_naive_utc("landed_at")}, content, file_name LIKE '%.json' AS is_finished,
           make_timestamp(try_cast(regexp_extract(file_name, '_(\d{{10}})\.json$', 1) AS BIGINT) * 1000000)
               AS snapshot_ts,
           coalesce(json_type(try_cast(content AS JSON)) = 'ARRAY', false) AS is_array
    FROM landing_files),
elements AS (
    SELECT file_name, landed_at, snapshot_ts, unnest(items) AS record,
           (generate_subscripts(items, 1) - 1)::INTEGER AS record_pos
    FROM (SELECT *, json_extract(try_cast(content AS JSON), '$[*]') AS items
          FROM files WHERE is_finished AND is_array)),
records AS (SELECT *, {_TYPED_FIELDS} FROM (SELECT *, {_JSON_FIELDS} FROM elements))"""

# parsed: all cleaned messages, with poll time and a late-arrival flag. counted: the JSON objects with an ID.
MESSAGES_CTE = f"""decoded AS (
    SELECT msg_offset, {cast_to_naive_utc("arrived_at", "event_time")}, value, try_cast(try(decode(value)) AS JSON) AS record
    FROM messages),
parsed AS (
    SELECT *, {_TYPED_FIELDS}, date_trunc('minute', arrived_at) AS arrival_minute,
           arrived_at >= date_trunc('minute', polled_at) + INTERVAL 11 MINUTE AS is_late
    FROM (SELECT *, {_JSON_FIELDS},
                 CASE WHEN event_time <= arrived_at THEN event_time ELSE arrived_at END AS polled_at
          FROM decoded)),
counted AS (SELECT * FROM parsed WHERE video_id IS NOT NULL)"""

SILVER_CTE = f"""silver AS (SELECT * REPLACE ({cast_to_naive_utc("published_at", "ingestion_timestamp")}) FROM silver_videos)"""

GOLD_CTE = f"""gold AS (SELECT * REPLACE ({cast_to_naive_utc("updated_at")}) FROM gold_videos)"""

SPEED_GROUP_KEYS = "window_start, window_end, video_id, title, channel_title"

# revisions: all speed table rows. latest: the latest revision per group.
SPEED_CTE = f"""revisions AS (SELECT * REPLACE ({cast_to_naive_utc("window_start", "window_end", "updated_at")}) FROM speed_log),
latest AS (
    SELECT * FROM revisions
    {qualify_max_row(SPEED_GROUP_KEYS, "updated_at, total_views, total_likes, total_comments")})"""

CATALOG_CTE = f"""videos AS (SELECT *, {_TYPED_FIELDS} FROM (SELECT {_STRUCT_FIELDS} FROM video_catalog))"""

HITS_CTE = f"""hits AS (
    SELECT DISTINCT search_id, {cast_to_naive_utc("searched_at")}, term_pos, hit_rank, id.videoId AS video_id
    FROM search_hits)"""

TRENDING_FROM_MAX_VIEWS = """SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY view_gain DESC, video_id)::INTEGER AS trend_rank,
       video_id, view_count, view_gain
FROM (SELECT *, view_count - lag(view_count) OVER (PARTITION BY video_id ORDER BY window_start) AS view_gain
      FROM levels)
WHERE view_gain IS NOT NULL
QUALIFY trend_rank <= 10"""
