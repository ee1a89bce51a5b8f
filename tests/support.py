"""Helpers for building test inputs and collecting results. All records are synthetic."""

import json
import re
from collections import Counter
from datetime import datetime, timezone
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from viewtide.schemas import MESSAGE_SCHEMA, TEXT, columns
from viewtide.sources.dataset import TABLE_SCHEMAS, table_path


def utc_timestamp(text):
    """Parse an ISO date or datetime as UTC. A time without a date defaults to 2025-04-03."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-04-03 {text}"
    ).replace(tzinfo=timezone.utc)


def make_record(
    video_id,
    views=None,
    likes=None,
    comments=None,
    title="Intro",
    channel="North",
    **snippet,
):
    """Build a raw record. Counters are converted to strings to match the video API."""
    counters = {"viewCount": views, "likeCount": likes, "commentCount": comments}
    return {
        "id": video_id,
        "snippet": {"title": title, "channelTitle": channel, **snippet},
        "statistics": {
            name: str(value) for name, value in counters.items() if value is not None
        },
    }


def make_observation(polled_at, *args, **kwargs):
    """Build a poll history row whose landing time equals its poll time."""
    return {
        "poll_id": 1,
        "snapshot_ts": utc_timestamp(polled_at),
        "landed_at": utc_timestamp(polled_at),
        **make_record(*args, **kwargs),
    }


def make_message(arrived_at, payload, polled_at=None):
    """Build a message from a record or raw bytes. The poll time defaults to the arrival time."""
    value = json.dumps(payload).encode() if isinstance(payload, dict) else payload
    return {
        "arrived_at": utc_timestamp(arrived_at),
        "event_time": utc_timestamp(polled_at or arrived_at),
        "value": value,
    }


def publish_messages(spark, topic, *messages):
    topic.publish(make_df(spark, MESSAGE_SCHEMA, messages))


def land(landing, name, content):
    """Write a file to a landing folder, simulating a poller. ``content`` is a list of records or raw bytes."""
    path = Path(landing.path, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(
        content
        if isinstance(content, bytes)
        else json.dumps(content, indent=4).encode()
    )
    return path


def make_snapshot_name(polled_at, sequence_number=1):
    return f"videos_{sequence_number}_{int(utc_timestamp(polled_at).timestamp())}.json"


def make_arrow_table(schema, rows):
    """Build an Arrow table from tuples or dicts. Missing dict keys become null."""
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema))


def make_df(spark, schema, rows):
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate_expression(spark, column_fn, values, data_type=TEXT):
    """Apply ``column_fn`` to a column of ``values`` and return the results as a list."""
    df = make_df(spark, columns(value=data_type), [(value,) for value in values])
    return (
        df.select(column_fn(F.col("value")).alias("result"))
        .toArrow()["result"]
        .to_pylist()
    )


def write_dataset(data_dir, **tables):
    """Write a dataset folder and return its path. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def read_table_rows(data_dir, name):
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def run_sql(data_dir, query):
    """Run a DuckDB query against a dataset folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(query).to_arrow_table()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def to_multiset(data, *column_names):
    """Convert a DataFrame or Arrow table to a multiset of tuples of the given columns (default: all)."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return Counter(
        zip(
            *(
                map(_normalize_value, table[name].to_pylist())
                for name in column_names or table.column_names
            )
        )
    )


def expected_multiset(*rows):
    """Build the expected result of ``to_multiset``. Non-tuple values are treated as single-column rows."""
    return Counter(
        tuple(map(_normalize_value, row if isinstance(row, tuple) else (row,)))
        for row in rows
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Execute the query and return its final adaptive (AQE) physical plan, including subqueries."""
    df.collect()
    return re.sub(
        r"(?m)^([ :]*)\+- == Initial Plan ==\n(\1 .*\n)*", "", get_physical_plan(df)
    )


class SimulatedFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def raise_simulated_failure(*_args, **_kwargs):
    raise SimulatedFailure


def fail_after(target, method_name):
    """Patch a table or topic to raise ``SimulatedFailure`` after the given method runs. Use as a context manager."""
    original = getattr(type(target), method_name)

    def call_then_fail(instance, *args):
        original(instance, *args)
        if instance is target:
            raise SimulatedFailure

    return mock.patch.object(type(target), method_name, call_then_fail)


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.10g}")
    if isinstance(value, datetime) and value.tzinfo is None:
        return value.replace(tzinfo=timezone.utc)
    return value
