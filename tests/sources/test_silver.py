from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.odd_dataset import CHANNELS
from tests.support import to_multiset, expected_multiset, make_df
from viewtide.schemas import SILVER_SCHEMA
from viewtide.sources.silver import SilverTable
from viewtide.sources.tables import LoadId


def make_silver_df_for_channels(spark, channels):
    return make_df(
        spark,
        SILVER_SCHEMA,
        [{"video_id": "a", "channel_title": name} for name in channels],
    )


@pytest.fixture(scope="module")
def silver(spark, tmp_path_factory):
    """Return a table with two runs of all edge-case channel names, the second using finer hash partitions."""
    path = str(tmp_path_factory.mktemp("silver"))
    for hash_digits in (1, 2):
        SilverTable(path, hash_digits=hash_digits).append(
            make_silver_df_for_channels(spark, CHANNELS), LoadId("run", hash_digits)
        )
    return SilverTable(path)


def test_channel_names_round_trip(spark, silver):
    assert to_multiset(silver.read(spark), "channel_title") == expected_multiset(
        *CHANNELS, *CHANNELS
    )


@pytest.mark.parametrize(
    "name",
    [None, "42", "North ", "a/b=c%:", "😀", "d" * 256],
    ids=lambda name: ascii(name)[:12],
)
def test_read_channel_scans_one_file_per_run(spark, silver, name):
    channel_df = silver.read_channel(spark, name)

    assert to_multiset(channel_df, "channel_title") == expected_multiset(name, name)
    assert len(channel_df.inputFiles()) == 2


def test_bucket_files_are_clustered_by_channel_for_data_skipping(spark, tmp_path):
    session = spark.newSession()
    table = SilverTable(str(tmp_path / "silver"), hash_digits=1)
    session.conf.set("spark.sql.shuffle.partitions", "12")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    videos_df = session.range(0, 64_000, 1, 4).selectExpr(
        "string(id) video_id", "string(id % 3200) channel_title"
    )
    table.append(videos_df.filter("left(sha1(channel_title), 1) = left(sha1('42'), 1)"))

    channel_df = table.read_channel(session, "42")

    channels_per_file = [
        pq.read_table(urlparse(file_uri).path)["channel_title"].to_pylist()
        for file_uri in channel_df.inputFiles()
    ]
    assert channel_df.count() == 20 and len(channels_per_file) == 12
    assert (
        sum(min(channels) <= "42" <= max(channels) for channels in channels_per_file)
        <= 2
    )


def test_write_respects_rows_per_file_and_compression(spark, tmp_path):
    table = SilverTable(str(tmp_path), rows_per_file=4, compression="gzip")

    table.replace(make_silver_df_for_channels(spark, ["North"] * 10))

    file_metadata = [
        pq.read_metadata(urlparse(file_uri).path)
        for file_uri in table.read(spark).inputFiles()
    ]
    assert sorted(metadata.num_rows for metadata in file_metadata) == [2, 4, 4]
    assert {
        metadata.row_group(0).column(0).compression for metadata in file_metadata
    } == {"GZIP"}


def test_numeric_channel_names_stay_distinct_when_partitioned_by_channel_title(
    spark, tmp_path
):
    path = str(tmp_path / "by name")
    make_silver_df_for_channels(spark, ["0042", "42"]).write.partitionBy(
        "channel_title"
    ).parquet(path)

    assert to_multiset(
        SilverTable(path).read_channel(spark, "0042"), "channel_title"
    ) == expected_multiset("0042")
