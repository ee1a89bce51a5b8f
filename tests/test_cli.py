"""End-to-end tests for the CLI commands."""

import json
import os
from dataclasses import replace

import pytest

from tests.support import utc_timestamp, land, make_record, make_snapshot_name
from viewtide.cli import main
from viewtide.cli.locations import open_table, open_topic
from viewtide.plans.catalog import all_plans
from viewtide.schemas import RAW_RECORD_SCHEMA, SILVER_SCHEMA
from viewtide.sources.tables import GOLD, SPEED
from viewtide.sources.topics import KafkaTopic


@pytest.fixture(scope="module")
def viewtide(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def land_three_polls(landing):
    for polled_at, views in {"10:00:00": 100, "10:00:30": 110, "10:05:00": 900}.items():
        path = land(
            landing,
            make_snapshot_name(polled_at),
            [make_record("a", views, 3, 1, categoryId="10")],
        )
        os.utime(path, (utc_timestamp(polled_at).timestamp(),) * 2)
    return landing


@pytest.fixture
def polled(landing):
    return land_three_polls(landing)


def test_plan_help_describes_each_plan(viewtide, capsys):
    with pytest.raises(SystemExit):
        viewtide("plan", "--help")

    help_text = capsys.readouterr().out
    assert all(
        f"{name}\n    {plan.__doc__.splitlines()[0]}" in help_text
        for name, plan in all_plans().items()
    )


def test_parses_jdbc_and_kafka_locations(monkeypatch):
    # Dummy credentials for this test.
    monkeypatch.setenv("VIEWTIDE_DB_USER", "reader")
    monkeypatch.setenv("VIEWTIDE_DB_PASSWORD", "not a password")

    table = open_table("jdbc:postgresql://db.example/videos#serving.gold", GOLD)

    assert (table.name, table.database.login) == (
        "serving.gold",
        {"user": "reader", "password": "not a password"},
    )
    assert open_topic("kafka://one:9092,two:9092/records") == KafkaTopic(
        "one:9092,two:9092", "records"
    )
    assert open_topic("kafka://one:9092/records?minPartitions=64").options == {
        "minPartitions": "64"
    }


def test_rejects_locations_without_table_or_topic_name():
    with pytest.raises(ValueError, match="<table>"):
        open_table("jdbc:postgresql://db.example/videos", GOLD)
    with pytest.raises(ValueError, match="<topic>"):
        open_topic("kafka://one:9092")
