"""Argument parser and option definitions for the CLI commands."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable, Mapping
from datetime import datetime
from inspect import getdoc

from viewtide.cli import commands
from viewtide.jobs.dashboards import Dashboards
from viewtide.lake import Lake
from viewtide.operators.search import HITS_PER_TERM
from viewtide.plans.catalog import all_plans
from viewtide.sources.silver import ROWS_PER_FILE
from viewtide.sources.tables import VIDEO_BUCKETS
from viewtide.streaming.catalog import BUFFERED_TABLES, LIVE_STREAMS
from viewtide.streaming.runner import TRIGGER_INTERVAL
from viewtide.streaming.speed import Clock

_DESCRIPTION = """Batch and streaming analytics over polled video counters. Jobs keep their tables in sub-folders of
--lake. A serving table can instead be another folder, or a database table given as <jdbc url>#<table>; the topic
can be a folder or kafka://<servers>/<topic>[?<connector options>]. Secrets come from the environment:
VIEWTIDE_DB_USER, VIEWTIDE_DB_PASSWORD, AWS_ACCESS_KEY_ID and AWS_SECRET_ACCESS_KEY. Times without a zone are UTC."""

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    """Build the CLI parser. The selected command's handler is stored in ``args.run``."""
    parser = ArgumentParser(prog="viewtide", description=_DESCRIPTION)
    parser.add_argument(
        "--bucket",
        action="append",
        default=[],
        help="a bucket that s3a:// paths name; repeatable",
    )
    parser.add_argument("--endpoint", help="the address of the buckets' object store")
    parser.add_argument(
        "--virtual-hosts",
        action="store_true",
        help="address buckets by host name, not by path",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(
        handler: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        command = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
        )
        command.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(command)
        return command

    for add_commands in (
        _ingest_commands,
        _batch_commands,
        _stream_commands,
        _upkeep_commands,
        _result_commands,
    ):
        add_commands(add)
    return parser


def _ingest_commands(add: AddCommand) -> None:
    harvest = add(commands.harvest, _landing, _run_time)
    harvest.add_argument(
        "--catalog", required=True, help="Parquet with one raw record per video"
    )
    harvest.add_argument(
        "--hits", type=int, default=HITS_PER_TERM, help="hits to keep per term"
    )
    harvest.add_argument("terms", nargs="+")
    add(commands.land, _landing, _run_time).add_argument(
        "source", help="text files with one record per line"
    )
    route = add(commands.route, _lake, _landing, _stream)
    route.add_argument(
        "--archive-only", action="store_true", help="publish no messages"
    )
    add(commands.publish, _lake, _raw)
    add(commands.flow, _lake, _landing, _run_time).set_defaults(
        starting_offsets="earliest"
    )


def _batch_commands(add: AddCommand) -> None:
    to_silver = add(commands.raw_to_silver, _lake, _raw, _run_time)
    to_silver.add_argument("--preview", action="store_true", help="only show five rows")
    add(commands.load_new, _lake, _landing, _run_time)
    add(commands.import_silver, _lake).add_argument(
        "source", help="the folder of the other tool's silver"
    )
    to_gold = add(commands.silver_to_gold, _lake, _run_time)
    to_gold.add_argument(
        "--upsert",
        action="store_true",
        help="merge newer rows in, rather than replace all",
    )
    add(commands.refresh, _lake, _raw, _run_time)
    add(commands.load_history, _lake, _landing)


def _stream_commands(add: AddCommand) -> None:
    speed = add(commands.speed, _lake, _stream)
    clock_choices = [semantics.value for semantics in Clock]
    speed.add_argument(
        "--clock",
        choices=clock_choices,
        default=Clock.WALL.value,
        help="which time decides the window",
    )
    speed.add_argument(
        "--levels",
        action="store_true",
        help="store each window's highest counters, not their sums",
    )
    add(commands.metered_speed, _lake, _stream)
    add(commands.live, _lake, _stream).add_argument("stream", choices=LIVE_STREAMS)
    add(commands.dashboard, _lake, _stream).add_argument(
        "database", help="a JDBC address"
    )
    add(commands.current_counters, _lake, _stream)
    add(commands.gains_since_batch, _lake, _stream)


def _upkeep_commands(add: AddCommand) -> None:
    backfill = add(commands.backfill, _lake, _raw, _since)
    backfill.add_argument(
        "--until",
        type=datetime.fromisoformat,
        help="leave windows from this time on alone",
    )
    add(commands.compact_silver, _lake)
    add(commands.compact_speed, _lake, _since)
    add(commands.repack, _lake).add_argument("table", choices=commands.APPEND_TABLES)
    add(commands.fold, _lake).add_argument("table", choices=BUFFERED_TABLES)
    add(commands.purge, _lake).add_argument(
        "--catalog", required=True, help="Parquet with the id of every video"
    )
    add(commands.unused_folders).add_argument("table_folder")


def _result_commands(add: AddCommand) -> None:
    table = add(commands.table, _lake, _output)
    table.add_argument(
        "name", choices=Lake.table_names(), metavar="name", help="one of: %(choices)s"
    )
    add(commands.channel, _lake, _output).add_argument(
        "name", help="empty for the videos without a channel"
    )
    _add_name_argument(
        add(commands.report, _lake, _since, _output), Dashboards.reports()
    )
    plan = add(commands.plan, _output)
    _add_name_argument(plan, all_plans())
    plan.add_argument("data_dir", help="a folder with one Parquet table per name")


def _add_name_argument(
    command: ArgumentParser, functions: Mapping[str, Callable]
) -> None:
    """Add a ``name`` argument that selects one of ``functions``, and list their summaries in the help epilog."""
    command.add_argument(
        "name", choices=functions, metavar="name", help="one of those below"
    )
    command.formatter_class = RawDescriptionHelpFormatter
    command.epilog = "\n".join(
        f"{name}\n    {getdoc(fn).splitlines()[0]}" for name, fn in functions.items()
    )


def _lake(command: ArgumentParser) -> None:
    command.add_argument(
        "--lake", required=True, help="the folder of the tables and checkpoints"
    )
    for name in ("silver", "gold", "speed", "topic"):
        command.add_argument(f"--{name}", help=f"another place than <lake>/{name}")
    command.add_argument(
        "--live-database",
        help="the JDBC address of the live dashboard's tables, if not in the lake",
    )
    command.add_argument(
        "--gold-buckets",
        type=int,
        default=VIDEO_BUCKETS,
        help="folders of gold; fixed once written",
    )
    command.add_argument(
        "--starting-offsets",
        default="latest",
        help="where a new stream starts in a Kafka topic",
    )
    command.add_argument(
        "--hash-digits",
        type=int,
        default=1,
        help="a silver run has 16 to this power folders",
    )
    command.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="the most rows in a silver file",
    )
    command.add_argument(
        "--no-batch-id",
        action="store_true",
        help="the speed table has no batch_id column",
    )


def _raw(command: ArgumentParser) -> None:
    command.add_argument(
        "--raw", help="a folder of snapshot files to read instead of the lake's archive"
    )


def _landing(command: ArgumentParser) -> None:
    command.add_argument(
        "--landing", required=True, help="the folder where snapshot files land"
    )


def _run_time(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="give a retry the same one (default: now)",
    )


def _stream(command: ArgumentParser) -> None:
    command.add_argument(
        "--every",
        type=float,
        default=TRIGGER_INTERVAL.seconds,
        help="seconds between micro-batches",
    )
    command.add_argument(
        "--until-drained",
        action="store_true",
        help="end once the source has nothing more",
    )
    command.add_argument(
        "--state-partitions",
        type=int,
        help="tasks that share the state; fixed by the first run",
    )


def _since(command: ArgumentParser) -> None:
    command.add_argument(
        "--since",
        type=datetime.fromisoformat,
        help="only the days or windows from this time on",
    )


def _output(command: ArgumentParser) -> None:
    command.add_argument(
        "--output",
        help="a new folder for plain Parquet, or a database table to fill anew",
    )
