"""Generate a small dataset consisting mostly of edge cases. All data, including the corrupted text, is synthetic.

Low-cardinality values and coarse timestamp intervals make ties, duplicates and exact boundary values common.
"""

import json
from datetime import timedelta
from random import Random

from tests.support import utc_timestamp

VIDEO_IDS = [
    "hot",
    "a",
    "A",
    "a ",
    "",
    "é",
    "😀",
    "ｚ",
    "7up",
    "x" * 50,
    "y" * 51,
    "😀" * 50,
]
TITLES = [
    None,
    "",
    " ",
    "Intro",
    "intro",
    'Intro\n"two"\\',
    "100% k.r (x) a_b",
    "ÜBER Жук 😀",
    "ｚ",
    "long " * 600,
]
CHANNELS = [
    None,
    "",
    "0042",
    "42",
    "North",
    "north",
    "North ",
    "a/b=c%:",
    "😀",
    "ｚ",
    "c" * 255,
    "d" * 256,
]
CATEGORIES = [None, "", "1", "10", "2"]
EDGE_CASE_COUNTERS = [
    None,
    "",
    " 42 ",
    "+42",
    "0042",
    "42.7",
    "-1",
    "-0.5",
    "n/a",
    "1,042",
    "4e3",
    "４２",
    "9" * 20,
]
PUBLISHED_AT_VALUES = [
    None,
    "",
    "soon",
    "2025-02-30T10:00:00Z",
    "2025-03-01",
    "2025-02-20T12:00:00Z",
    "2025-03-02T01:00:00+02:00",
    "2025-03-04T23:59:59.5",
]
SEARCH_TERMS = [
    "intro",
    "INTRO",
    "intro",
    "%",
    "k.r",
    "(x)",
    "a_b",
    "über жук",
    " ",
    "",
    "absent",
]
FILE_NAMES = [
    "manual.json",
    "_first.json",
    ".second.json",
    "a b:c[1]*.json",
    "dir/é%41.json",
    "v_123.json",
    "note.txt",
]
MALFORMED_FILES = [
    "",
    " \n",
    "[]",
    "[ ]",
    "quota exceeded",
    '{"id": "a"}',
    '[{"id": "a"}, {"id"',
    '[{"id": "a"}] []',
]
MALFORMED_MESSAGES = [
    None,
    b"",
    b" \n",
    b"{}",
    b"null",
    b"{bad",
    b'[{"id": "a"}]',
    b'{"id": "a"} more',
    b'{"id": "a", "statistics": {"viewCount":',
    b'{"id": "\xff"}',
    b'{"id": "a", "statistics": "hidden"}',
    b'{"snippet": [1], "id": "a", "statistics": {"viewCount": 7}}',
]


def generate_edge_case_tables(seed):
    """Return generated rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        "observations": _add_duplicates(
            rng, [_random_observation(rng) for _ in range(600)]
        ),
        "landing_files": _random_landing_files(rng),
        "messages": _random_messages(rng),
        "silver_videos": _add_duplicates(
            rng, [_random_silver_row(rng) for _ in range(120)]
        ),
        "gold_videos": [
            _random_gold_row(rng, video_id)
            for video_id in [*VIDEO_IDS[:8], "only in gold"]
        ],
        "speed_log": _add_duplicates(rng, [_random_speed_row(rng) for _ in range(200)]),
        "video_catalog": [
            {**_random_record(rng, 5), "id": video_id}
            for video_id in [*VIDEO_IDS[1:], *map(str, range(40))]
        ],
        "search_terms": list(enumerate(SEARCH_TERMS)),
        "search_hits": _add_duplicates(
            rng,
            [
                hit
                for search_id in range(60)
                for hit in _random_search_hits(rng, search_id)
            ],
        ),
    }


def generate_sparse_tables():
    """Return one row per table, with every nullable column set to null."""
    timestamp = utc_timestamp("10:00")
    return {
        "observations": [{"poll_id": 1, "landed_at": timestamp}],
        "landing_files": [("", timestamp, "")],
        "messages": [{"msg_offset": 1, "arrived_at": timestamp}],
        "silver_videos": [(None, None, 0, 0, 0, None, timestamp, None)],
        "gold_videos": [("", None, None, 0, 0, 0, timestamp)],
        "speed_log": [(timestamp, timestamp, "", None, None, 0, 0, 0, timestamp)],
        "video_catalog": [{"id": ""}],
        "search_terms": [(0, "")],
        "search_hits": [(1, timestamp, 5, 1, None)],
    }


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    return rng.sample(rows, len(rows))


def _random_timestamp(rng, start, interval, num_intervals):
    jitter = timedelta(microseconds=rng.choice([-1, 0, 0, 0, 1]))
    return utc_timestamp(start) + interval * rng.randrange(num_intervals) + jitter


def _maybe_null(rng, value):
    return None if rng.random() < 0.06 else value


def _random_video_id(rng):
    return "hot" if rng.random() < 0.3 else rng.choice(VIDEO_IDS)


def _random_record(rng, base_views):
    def make_counter(value):
        return rng.choice(EDGE_CASE_COUNTERS) if rng.random() < 0.15 else str(value)

    video_id = _random_video_id(rng)
    # Most videos use only two adjacent channel names, so the names form chains rather than a fully connected graph.
    channel = CHANNELS[(VIDEO_IDS.index(video_id) + rng.randrange(2)) % len(CHANNELS)]
    snippet = {
        "title": rng.choice(TITLES) if rng.random() < 0.5 else "Intro",
        "channelTitle": channel,
        "publishedAt": rng.choice(PUBLISHED_AT_VALUES),
        "categoryId": rng.choice(CATEGORIES),
    }
    statistics = {
        "viewCount": make_counter(base_views + rng.choice([0, 0, 1, 100])),
        "likeCount": make_counter(rng.randrange(3)),
        "commentCount": make_counter(rng.randrange(2)),
    }
    fields = {"id": video_id, "snippet": snippet, "statistics": statistics}
    return {name: _maybe_null(rng, value) for name, value in fields.items()}


def _random_observation(rng):
    polled_at = _random_timestamp(rng, "2025-03-01", timedelta(hours=12), 50)
    views = 100 * polled_at.day + (2**33 if polled_at.day > 15 else 0)
    return {
        "poll_id": rng.randrange(40),
        "snapshot_ts": _maybe_null(rng, polled_at),
        "landed_at": polled_at + timedelta(hours=rng.choice([0, 0, 1, 2, 300])),
        **_random_record(rng, views),
    }


def _random_landing_files(rng):
    def generate_valid_json():
        nonconforming_records = [
            {"id": "a", "snippet": "gone"},
            {"contentDetails": {"duration": "PT1M", "hd": True}},
            {},
            None,
            7,
        ]
        records = [_random_record(rng, 10) for _ in range(rng.randint(1, 6))]
        records += rng.sample(nonconforming_records, rng.randrange(2))
        return json.dumps(records, indent=2, ensure_ascii=rng.random() < 0.5)

    poll_epoch_seconds = int(utc_timestamp("2025-04-01").timestamp())
    file_names = FILE_NAMES + [
        f"videos_{i}_{poll_epoch_seconds + 3600 * (i % 3)}.json" for i in range(30)
    ]
    file_names.insert(0, f"videos_0_{poll_epoch_seconds}.json.tmp")
    valid_contents = [
        generate_valid_json() for _ in range(len(file_names) - len(MALFORMED_FILES) - 3)
    ]
    contents = valid_contents + valid_contents[:3] + MALFORMED_FILES
    return [
        (name, _random_timestamp(rng, "2025-04-01", timedelta(hours=12), 7), text)
        for name, text in zip(file_names, contents)
    ]


def _random_messages(rng):
    def generate_message():
        polled_at = _random_timestamp(rng, "10:05", timedelta(seconds=30), 80)
        valid_payload = json.dumps(
            _random_record(rng, 50 * (polled_at.minute // 10) ** 2), ensure_ascii=False
        ).encode()
        return polled_at, (
            rng.choice(MALFORMED_MESSAGES) if rng.random() < 0.15 else valid_payload
        )

    def sample_arrival_delay():
        return timedelta(
            seconds=rng.choice([0, 0, 5, 5, 30, 570, 600, 630, 660, -1, -300])
        )

    deliveries = _add_duplicates(rng, [generate_message() for _ in range(400)])
    return [
        (
            3 * offset,
            polled_at + sample_arrival_delay(),
            _maybe_null(rng, polled_at),
            value,
        )
        for offset, (polled_at, value) in enumerate(deliveries)
    ]


def _random_counters(rng):
    return (
        rng.choice([-1, 0, 5, 5, 2**33]),
        rng.choice([0, 0, 0, 1]),
        rng.choice([0, 0, 0, 1]),
    )


def _random_title_and_channel(rng):
    return (
        (rng.choice(TITLES), rng.choice(CHANNELS))
        if rng.random() < 0.4
        else ("Intro", "North")
    )


def _random_silver_row(rng):
    (title, channel), run_at = _random_title_and_channel(rng), utc_timestamp(
        "2025-02-19 12:00"
    ) + timedelta(days=rng.choice([0, 1, 2, 4, 5]))
    published_at = _maybe_null(rng, utc_timestamp("2024-01-01"))
    return (
        _maybe_null(rng, _random_video_id(rng)),
        title,
        *_random_counters(rng),
        published_at,
        run_at,
        channel,
    )


def _random_gold_row(rng, video_id):
    written_at = rng.choice(
        ["2025-02-21 12:00", "2025-02-24 12:00", "10:44:30", "2025-05-01"]
    )
    return (
        video_id,
        *_random_title_and_channel(rng),
        *_random_counters(rng),
        utc_timestamp(written_at),
    )


def _random_speed_row(rng):
    window_start = utc_timestamp("2025-04-02 23:50") + timedelta(
        minutes=rng.choice([0, 1, 5, 9, 10, 11, 12, 20])
    )
    window_end = window_start + timedelta(minutes=1)
    written_at = window_end + timedelta(
        microseconds=rng.choice(
            [-1, 0, 15_000_999] + [60_000_000] * (window_start.minute % 2 == 0)
        )
    )
    return (
        window_start,
        window_end,
        _random_video_id(rng),
        *_random_title_and_channel(rng),
        *_random_counters(rng),
        written_at,
    )


def _random_search_hits(rng, search_id):
    searched_at = _random_timestamp(rng, "2025-02-28", timedelta(hours=12), 20)
    term_id = rng.randrange(len(SEARCH_TERMS) - 5)

    def generate_resource_id():
        return _maybe_null(
            rng, {"kind": "video", "videoId": _maybe_null(rng, _random_video_id(rng))}
        )

    return [
        (search_id, searched_at, term_id, rank, generate_resource_id())
        for rank in range(1, rng.randint(2, 4))
    ]
