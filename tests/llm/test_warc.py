import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.llm.corpus import (
    collect_sorted_by_id,
    generate_prose,
    add_conflicting_columns,
)
from viewtide.llm.warc import page_id_of, read_archives, write_archives
from viewtide.llm.warc_records import WarcReader, CorruptArchiveError, serialize_record

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic test data, including the URL that attempts header injection.
PAGES = [
    (5, "https://example.org/a", "<p>copy</p>"),
    (3, "https://example.org/b", "<p>copy</p>"),
    (9, "https://example.org/é\r\nWARC-Type: metadata", "<p>copy</p>"),
    (-1, None, None),
    (2, "", ""),
    (4, "https://example.org/c", "WARC/1.1\r\nContent-Length: 3\r\n\r\n東京\r\n\r\n"),
    (6, "https://example.org/long", generate_prose(1, 300_000)),
]


def read_sorted_records(spark, archive_dir, split_bytes=1 << 20):
    records_df = read_archives(spark, str(archive_dir), split_bytes)
    id_columns = [
        page_id_of(F.col(column)).alias(alias)
        for column, alias in (("record_id", "page"), ("refers_to", "original"))
    ]
    return collect_sorted_by_id(records_df.select(*id_columns, "*"))


def read_blocks_by_split(data, split_bytes):
    reader = WarcReader(pa.BufferReader(data), "test")
    split_offsets = range(0, len(data), split_bytes)
    return [
        record.block
        for start in split_offsets
        for record in reader.records(start, min(start + split_bytes, len(data)))
    ]


def test_pages_round_trip_with_duplicates_as_revisits_of_lowest_id(spark, tmp_path):
    archive_dir = tmp_path / "a crawl"
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}

    assert (
        write_archives(
            add_conflicting_columns(
                spark.createDataFrame(PAGES, PAGE_SCHEMA), "payload", "content"
            ),
            str(archive_dir),
        )
        == 7
    )
    rows = read_sorted_records(spark, archive_dir)

    assert {
        row["page"]: row["original"] for row in rows if row["record_type"] == "revisit"
    } == {2: -1, 5: 3, 9: 3}
    assert [row["page"] for row in rows if row["record_type"] == "response"] == [
        -1,
        3,
        4,
        6,
    ]
    for row in rows:
        payload = payloads[row["page"]]
        assert row["payload"] == (payload if row["original"] is None else b"")
        assert row["payload_bytes"] == len(payload)
        assert (
            row["payload_digest"]
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
    assert rows[0]["url"] == "about:blank"
    assert read_sorted_records(spark, archive_dir, split_bytes=50_000) == rows
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in archive_dir.glob("*.warc.gz")
    )


def test_writes_small_payloads_null_ids_and_duplicated_originals_as_responses(
    spark, tmp_path
):
    pages = [
        (1, "u", "ab"),
        (2, "u", "ab"),
        (3, "u", "abc"),
        (3, "u", "abc"),
        (4, "u", "abc"),
        (None, "u", "abc"),
    ]

    write_archives(
        spark.createDataFrame(pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=3
    )

    actual = [
        (row["page"], row["original"]) for row in read_sorted_records(spark, tmp_path)
    ]
    assert actual == [(1, None), (2, None), (3, None), (3, None), (4, 3), (None, None)]


def test_task_retry_after_partial_write_does_not_duplicate_records(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "10")

    @F.udf
    def get_url_with_transient_failure(page_id):
        if page_id % 500 == 499 and not TaskContext.get().attemptNumber():
            raise OSError("lost on purpose")
        return "https://example.org/"

    pages_df = session.range(0, 1000, 1, 2).selectExpr(
        "id AS page_id", "string(id) AS html"
    )

    assert (
        write_archives(
            pages_df.withColumn("url", get_url_with_transient_failure("page_id")),
            str(tmp_path),
        )
        == 1000
    )
    assert [row["page"] for row in read_sorted_records(spark, tmp_path)] == list(
        range(1000)
    )


def test_reads_third_party_archive_by_file_path_or_recursive_lookup(spark, tmp_path):
    archive_path = tmp_path / "2025" / "100%41.warc.gz"
    archive_path.parent.mkdir()
    archive_path.write_bytes(
        gzip.compress(
            b"WARC/1.0\r\nwarc-type: warcinfo\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
        )
    )

    for path in (archive_path, tmp_path):
        assert read_archives(spark, str(path)).select(
            "record_type", "payload"
        ).collect() == [("warcinfo", b"hi")]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert (
        write_archives(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
        == 0
    )
    assert read_sorted_records(spark, tmp_path / "new") == []


@pytest.mark.parametrize("size", [97, 1000, 16_384, 70_001, 10**7])
def test_every_record_belongs_to_exactly_one_split(size):
    rng = random.Random(size)
    blocks = [
        rng.randbytes(rng.choice([0, 10, 3000, 40_000])) + b"\x1f\x8b\x08" * 3
        for _ in range(30)
    ]

    assert (
        read_blocks_by_split(
            b"".join(
                serialize_record({"WARC-Type": "resource"}, block) for block in blocks
            ),
            size,
        )
        == blocks
    )


@pytest.mark.parametrize("size", [50, 5000])
def test_archive_embedded_in_payload_is_not_parsed_as_records(size):
    inner_archive = b"".join(
        serialize_record({"WARC-Type": "resource"}, random.Random(seed).randbytes(9000))
        for seed in range(20)
    )
    outer_record = gzip.compress(
        b"WARC/1.0\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(inner_archive), inner_archive),
        compresslevel=0,
    )

    assert inner_archive[:20_000] in outer_record
    assert read_blocks_by_split(
        outer_record + serialize_record({}, b"between") + outer_record, size
    ) == [inner_archive, b"between", inner_archive]


@pytest.mark.parametrize("size", [40, 10**6])
def test_corrupt_archive_raises_error(size):
    records = [serialize_record({}, b"record %d" % i) for i in range(9)]

    # Both files are corrupted on purpose.
    for data in (
        b"".join(records)[:-5],
        b"".join([*records[:4], records[4][:30], *records[5:]]),
    ):
        with pytest.raises(CorruptArchiveError):
            read_blocks_by_split(data, size)
