"""Read and write web pages as ``.warc.gz`` archives, with one gzip member per record.

Reads are splittable: each task scans a byte range for the gzip magic bytes, validates a candidate by decoding it, and
reads the records that start in its range. Files of any size can therefore be read in parallel without an index.
"""

import base64
import hashlib
import uuid
from datetime import UTC, datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtide.llm.batches import Batches, slice_text_batches
from viewtide.llm.frames import prefilter_by_key
from viewtide.llm.warc_records import (
    WarcReader,
    WarcRecord,
    serialize_record,
    parse_headers_and_body,
)
from viewtide.session import get_parallelism
from viewtide.sources.filesystem import FileSystem, escape_glob
from viewtide.sources.named_files import get_arrow_filesystem
from viewtide.workspace import materialize

_RECORD_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, refers_to string, "
    "headers map<string,string>, payload binary, payload_bytes long, payload_digest string"
)
# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    crawled_at: datetime | None = None,
) -> int:
    """Append one record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``path`` and return the count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes a response record
    and the others become revisit records without a payload. Null html is written as an empty payload and a null url
    as ``about:blank``. A page without an id is always a response, and duplicate rows produce duplicate records.

    Each task writes one temporary file and renames it on completion, so task retries do not duplicate records.
    """
    spark = pages.sparkSession
    filesystem, folder = get_arrow_filesystem(spark, path)
    crawl_id = uuid.uuid4().hex
    warc_date = (
        (crawled_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in slice_text_batches(batches, "payload")
        )
        if (first_row := next(rows, None)) is None:
            return
        temp_path = f"{folder}/_unfinished-{uuid.uuid4().hex}"
        record_count = 0
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as output:
            for page in chain([first_row], rows):
                output.write(_build_page_record(page, crawl_id, warc_date))
                record_count += 1
        filesystem.move(
            temp_path,
            f"{folder}/{crawl_id}-{TaskContext.get().partitionId():06d}.warc.gz",
        )
        yield pa.record_batch({"records": [record_count]})

    FileSystem(spark, path).make_folder(path)
    partition_counts = _with_revisit_originals(pages, min_revisit_bytes).mapInArrow(
        write_partition, "records long"
    )
    return partition_counts.agg(F.sum("records")).first()[0] or 0


def read_archives(
    spark: SparkSession, path: str, split_bytes: int = 32 << 20
) -> DataFrame:
    """Read all records from the ``.warc.gz`` files at or under ``path``. ``split_bytes`` does not affect the result.

    ``payload`` is the record block without its HTTP header. ``payload_bytes`` and ``payload_digest`` (base32 SHA-1)
    are computed from it, except for revisit records, which use the values they declare for the original. A corrupt
    file fails the read.
    """
    filesystem, folder = get_arrow_filesystem(spark, path)
    root_uri = FileSystem(spark, path).qualified(path)
    spark_schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)

    def read_splits(batches: Batches) -> Batches:
        for split in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_path = split["path"]
            rows = []
            buffered_bytes = 0
            with filesystem.open_input_file(
                folder + file_path.removeprefix(root_uri)
            ) as file:
                for record in WarcReader(file, file_path).records(
                    split["start"], split["stop"]
                ):
                    rows.append(_record_to_row(file_path, record))
                    buffered_bytes += len(record.block) + record.stop - record.start
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        escape_glob(path),
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    starts = F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    splits = files.where("length > 0").select(
        "path", "length", F.explode(starts).alias("start")
    )
    splits = splits.select(
        "path", "start", F.least(F.col("start") + split_bytes, "length").alias("stop")
    )
    num_partitions = max(get_parallelism(spark), splits.count() // 4)
    return splits.repartition(num_partitions, "path", "start").mapInArrow(
        read_splits, spark_schema
    )


def page_id_of(record_id: Column) -> Column:
    """Extract the page id from a record id written by ``write_archives``; return null for any other id."""
    return F.regexp_extract(record_id, r"^<urn:viewtide:\w+:(-?[0-9]+)>$", 1).try_cast(
        "long"
    )


def _with_revisit_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add the id of the ``original`` that each page duplicates, if any. Only candidates are shuffled, by page id."""
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    hashed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    eligible = hashed.where(
        F.col("page_id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    digests = materialize(eligible.select("page_id", "content"))
    originals = digests.groupBy("content").agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    )
    originals = materialize(originals.where("copies > 1").drop("copies"))
    revisits = materialize(
        digests.join(originals, "content").where("page_id != original").distinct()
    )
    candidates, non_candidates = prefilter_by_key(hashed, revisits, "page_id")
    joined = candidates.join(revisits, ["page_id", "content"], "left")
    return joined.unionByName(non_candidates, allowMissingColumns=True).drop("content")


def _compute_payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_page_record(page: dict, crawl_id: str, warc_date: str) -> bytes:
    payload = page["payload"]
    is_revisit = page["original"] is not None
    id_suffix = uuid.uuid4() if page["page_id"] is None else page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<urn:viewtide:{crawl_id}:{id_suffix}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{_compute_payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:viewtide:{crawl_id}:{page['original']}>",
        }
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return serialize_record(
        headers, http_header.encode() + (b"" if is_revisit else payload)
    )


def _record_to_row(file_path: str, record: WarcRecord) -> dict:
    headers = record.headers
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        parse_headers_and_body(record.block) if is_http else ({}, record.block)
    )
    size = len(payload)
    digest = _compute_payload_digest(payload)
    if headers.get("warc-type") == "revisit":
        content_length = http_headers.get("content-length", "")
        size = int(content_length) if content_length.isdecimal() else None
        digest = headers.get("warc-payload-digest", "").partition("sha1:")[2] or None
    return {
        "file": file_path,
        "offset": record.start,
        "record_type": headers.get("warc-type"),
        "record_id": headers.get("warc-record-id"),
        "url": headers.get("warc-target-uri"),
        "refers_to": headers.get("warc-refers-to"),
        "headers": list(headers.items()),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
    }
