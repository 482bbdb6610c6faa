"""Route streams of JSON person records, and look after what the routing has written."""

from __future__ import annotations

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from routeflow.clocks import RECORD, WALL, DeploymentClock
from routeflow.functions.times import DAY, MINUTE
from routeflow.operators.routing import EVEN, ODD
from routeflow.operators.rules import EveryMatchingTag, FirstMatchingRule
from routeflow.plans import corrections, registry, rejects, window_upkeep
from routeflow.plans.reports import REPORTS
from routeflow.schemas import (
    MESSAGES_SCHEMA,
    OFFSET_COMMITS_SCHEMA,
    QUARANTINE_SCHEMA,
    REGISTRY_SCHEMA,
    ROUTED_MESSAGES_SCHEMA,
    RULES_SCHEMA,
)
from routeflow.settings import DEFAULT_SETTINGS, FILTER, SPLIT, RouteSettings
from routeflow.sinks.tables import Arrivals, Quarantine
from routeflow.sinks.topics import KafkaTopicSink, FolderTopicSink, Topics
from routeflow.sinks.window_files import BranchFiles, WindowFiles
from routeflow.sources.tables import read_parquet
from routeflow.sources.text_files import stream_text_files
from routeflow.sources.topics import (
    EARLIEST,
    LATEST,
    build_kafka_starting_offsets,
    read_kafka_topic,
    read_folder_topic,
)
from routeflow.streaming.backfill import ArchiveBackfill
from routeflow.streaming.closed_windows import ClosedWindowRouter, WallClockRouter
from routeflow.streaming.counts import OutcomeCounter
from routeflow.streaming.current_state import RegistryUpdater
from routeflow.streaming.event_time import EventTimeRouter
from routeflow.streaming.job import StreamJob
from routeflow.streaming.landing import Deduplication, RawLanding
from routeflow.streaming.quarantine import BirthDateRecoveryJob
from routeflow.streaming.router import RouteOutputs, Router
from routeflow.streaming.tagged_outputs import TagRouter
from routeflow.streaming.takeover import TakeoverRouter, get_starting_offsets

Command = Callable[[SparkSession, Namespace], None]

_OPTION_DEPENDENCIES = [
    ("topic", "servers"),
    ("commits", "group"),
    ("even-folder", "odd-folder"),
    ("odd-folder", "even-folder"),
]


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        _validate_args(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("routeflow").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"routeflow {args.command}")
    args.run(builder.config("spark.ui.enabled", args.ui).getOrCreate(), args)


def route(spark: SparkSession, args: Namespace) -> None:
    """Send person messages to an even and an odd branch, each a topic and windowed text files."""
    clock = DeploymentClock(spark, args.output)
    wall_clock = bool(args.topic) and clock.choose(args.clock, args.job) == WALL
    arrivals = Arrivals(spark, clock.arrivals(args.job)) if wall_clock else None
    quarantine = Quarantine(spark, f"{args.output}/quarantine")
    outputs = RouteOutputs(
        _create_topics(spark, args),
        _create_branch_files(spark, args),
        quarantine,
        arrivals,
    )
    shared = (spark, args.output, _settings(args), outputs)
    start = args.start or (LATEST if args.topic else EARLIEST)
    if args.commits:
        commits = read_parquet(spark, args.commits, OFFSET_COMMITS_SCHEMA)
        job = TakeoverRouter(*shared, commits=commits, group_id=args.group)
        start = EARLIEST
        if args.topic:
            offsets = get_starting_offsets(commits, args.group)
            start = build_kafka_starting_offsets(args.topic, offsets, args.partitions)
    elif args.allowed_lateness is not None:
        job = EventTimeRouter(*shared, allowed_lateness=args.allowed_lateness)
    elif args.closed_windows and wall_clock:
        job = WallClockRouter(*shared)
    elif args.closed_windows:
        job = ClosedWindowRouter(*shared, in_order=not args.once)
    else:
        job = Router(*shared)
    _run_streaming_job(job, args, start, wall_clock)


def tag(spark: SparkSession, args: Namespace) -> None:
    """Send person messages to any number of outputs, as a table of rules decides."""
    rules = read_parquet(spark, args.rules, RULES_SCHEMA)
    tagging = (
        EveryMatchingTag(rules)
        if args.fan_out
        else FirstMatchingRule(rules, args.default)
    )
    _run_streaming_job(TagRouter(spark, args.output, tagging), args)


def land(spark: SparkSession, args: Namespace) -> None:
    """Keep the input unparsed in a table, each log position once, so that it can be replayed."""
    _run_streaming_job(RawLanding(spark, args.output, in_order=not args.once), args)


def deduplicate(spark: SparkSession, args: Namespace) -> None:
    """Write each message once, without producer retries and re-read rows."""
    _run_streaming_job(Deduplication(spark, args.output, in_order=not args.once), args)


def count(spark: SparkSession, args: Namespace) -> None:
    """Keep a table of how many messages per minute were even, odd and rejected."""
    _run_streaming_job(OutcomeCounter(spark, args.output), args)


def upsert(spark: SparkSession, args: Namespace) -> None:
    """Merge the messages into a stored copy of the person registry."""
    persons = read_parquet(spark, args.registry, REGISTRY_SCHEMA)
    _run_streaming_job(RegistryUpdater(spark, args.output, persons), args)


def rescue(spark: SparkSession, args: Namespace) -> None:
    """Route messages that lack only a usable birth date, with the date from the registry."""
    persons = read_parquet(spark, args.registry, REGISTRY_SCHEMA)
    _run_streaming_job(
        BirthDateRecoveryJob(spark, f"{args.output}/rescued", persons), args
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Fill the window files from a folder of archived JSON-lines dumps."""
    job = ArchiveBackfill(
        spark, args.output, _settings(args), _create_branch_files(spark, args)
    )
    job.run(stream_text_files(spark, args.archive))


def replay(spark: SparkSession, args: Namespace) -> None:
    """Route a stretch of time again from stored messages, replacing exactly its windows."""
    path = DeploymentClock(spark, args.output).arrivals(args.job) or args.messages
    messages = read_parquet(spark, path or f"{args.output}/landed", MESSAGES_SCHEMA)
    files = _create_branch_files(spark, args)
    window_upkeep.replay_windows(
        messages, files, args.since, args.until, _settings(args)
    )


def mend(spark: SparkSession, args: Namespace) -> None:
    """Put the ages and branches in the window files right, and set broken lines aside."""
    window_upkeep.correct_windows(
        _create_window_files(spark, args), f"{args.output}/broken_lines"
    )


def compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the files of each closed window into one."""
    window_upkeep.compact_windows(_create_window_files(spark, args), args.before)


def erase(spark: SparkSession, args: Namespace) -> None:
    """Remove from the window files everyone for whom the stored messages hold a deletion."""
    uids = window_upkeep.get_deleted_uids(
        read_parquet(spark, args.messages, MESSAGES_SCHEMA)
    )
    window_upkeep.erase_persons(_create_window_files(spark, args), uids, args.into)


def load(spark: SparkSession, args: Namespace) -> None:
    """Read the window files back into a typed table, setting torn lines aside."""
    window_upkeep.load_windows(_create_window_files(spark, args), args.into)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Make safe repairs to the quarantined messages, and route those that become valid."""
    rejects.repair(
        read_parquet(spark, f"{args.output}/quarantine", QUARANTINE_SCHEMA), args.into
    )


def birthdays(spark: SparkSession, args: Namespace) -> None:
    """Move people whose birthday has changed their branch from one topic to the other."""
    today = args.today or datetime.now(UTC).date()
    persons = read_parquet(spark, args.registry, REGISTRY_SCHEMA)
    topics = _create_topics(spark, args)
    settings = _settings(args)
    registry.publish_birthday_moves(
        persons, args.last_run or today - DAY, today, topics, settings
    )


def correct(spark: SparkSession, args: Namespace) -> None:
    """Withdraw and republish the faulty live records that a capture of the output topics shows."""
    records = read_parquet(spark, args.records, ROUTED_MESSAGES_SCHEMA)
    corrections.publish_corrections(
        records, _create_topics(spark, args), _settings(args)
    )


def report(spark: SparkSession, args: Namespace) -> None:
    """Compute a report or audit over a folder of stored tables."""
    result = REPORTS[args.name](spark, args.tables)
    if args.into:
        result.write.parquet(args.into)
    else:
        result.show(args.rows, truncate=False)


def _run_streaming_job(
    job: StreamJob, args: Namespace, start: str = EARLIEST, wall_clock: bool = False
) -> None:
    every = None if args.once else args.every
    path = args.input
    if args.topic and not wall_clock:
        clock = DeploymentClock(job.spark, args.output)
        path = clock.arrivals() if clock.choose() == WALL else None
    if path:
        query = job.start(read_folder_topic(job.spark, path), every, start)
    else:
        source = (args.servers, args.topic, start, args.broker_options, wall_clock)
        query = job.start(read_kafka_topic(job.spark, *source), every)
    job.wait(query)


def _create_topics(spark: SparkSession, args: Namespace) -> Topics:
    if args.servers:
        return KafkaTopicSink(args.servers, args.broker_options)
    return FolderTopicSink(spark, f"{args.output}/topics")


def _create_window_files(spark: SparkSession, args: Namespace) -> WindowFiles:
    return WindowFiles(spark, getattr(args, "files", None) or f"{args.output}/files")


def _create_branch_files(
    spark: SparkSession, args: Namespace
) -> WindowFiles | BranchFiles:
    if args.even_folder:
        return BranchFiles(spark, {EVEN: args.even_folder, ODD: args.odd_folder})
    return _create_window_files(spark, args)


def _settings(args: Namespace) -> RouteSettings:
    given = vars(args).keys() & vars(DEFAULT_SETTINGS).keys()
    return RouteSettings(**{name: getattr(args, name) for name in given})


def _validate_args(args: Namespace) -> None:
    """Refuse what cannot work before a session is started."""
    _settings(args)
    given = {name.replace("_", "-") for name, value in vars(args).items() if value}
    needs = _OPTION_DEPENDENCIES + [("commits", "partitions")] * ("topic" in given)
    for option, needed in needs:
        if option in given and needed not in given:
            raise ValueError(f"--{option} needs --{needed}")


def seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def moment(text: str) -> datetime:
    """An ISO time, in UTC unless it says otherwise."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _broker_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("broker").add_argument
    add(
        "--servers",
        help="Kafka bootstrap servers; without them, topics are Parquet folders",
    )
    add(
        "--broker-options",
        type=json.loads,
        default={},
        help="for the connector, as a JSON object",
    )


def _stream_options(parser: ArgumentParser) -> None:
    _broker_options(parser)
    group = parser.add_argument_group("input")
    source = group.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="the Kafka topic to read")
    source.add_argument(
        "--input", help="a Parquet file or growing folder of messages to read"
    )
    group.add_argument(
        "--every", type=seconds, default=MINUTE, help="seconds between batches"
    )
    group.add_argument(
        "--once", action="store_true", help="stop on catching up with the input"
    )


def _topic_options(parser: ArgumentParser) -> None:
    parser.add_argument("--even-topic", default=DEFAULT_SETTINGS.even_topic)
    parser.add_argument("--odd-topic", default=DEFAULT_SETTINGS.odd_topic)


def _file_options(parser: ArgumentParser) -> None:
    add = parser.add_argument_group("routing").add_argument
    add(
        "--job", choices=(FILTER, SPLIT), default=SPLIT, help="two filters or one split"
    )
    add(
        "--zone",
        default=DEFAULT_SETTINGS.zone,
        help="the time zone whose date decides ages",
    )
    add(
        "--window",
        type=seconds,
        default=DEFAULT_SETTINGS.window,
        help="seconds per file window",
    )
    add(
        "--files-per-window",
        type=int,
        help="per batch; by default files are cut by size",
    )
    add(
        "--even-folder",
        help="a folder of its own for the even files, instead of <output>/files",
    )
    add("--odd-folder", help="the same for the odd files")


def _root_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--files", help="a branch's own folder, instead of <output>/files"
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="routeflow", description=__doc__)
    parser.add_argument(
        "--ui", action="store_true", help="serve Spark's web page while running"
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Command, *option_groups: Callable[[ArgumentParser], None]
    ) -> ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        if run is not report:
            sub.add_argument("--output", required=True, help="the deployment's folder")
        for add_options in option_groups:
            add_options(sub)
        return sub

    sub = command(route, _stream_options, _topic_options, _file_options)
    sub.add_argument(
        "--start", choices=(EARLIEST, LATEST), help="by default latest on a broker"
    )
    sub.add_argument(
        "--clock", choices=(WALL, RECORD), help="the time at which messages arrive"
    )
    mode = sub.add_mutually_exclusive_group().add_argument
    mode(
        "--closed-windows",
        action="store_true",
        help="publish each window once, as one file",
    )
    mode(
        "--allowed-lateness",
        type=seconds,
        help="window by sending time, with this much grace",
    )
    mode("--commits", help="a table of committed offsets, to take over from --group")
    sub.add_argument("--group", help="the consumer group to take over from")
    sub.add_argument(
        "--partitions", type=int, help="of --topic, so that a takeover can seek"
    )

    sub = command(tag, _stream_options)
    sub.add_argument("--rules", required=True)
    sub.add_argument(
        "--default", default=ODD, help="the tag of records that match no rule"
    )
    sub.add_argument(
        "--fan-out", action="store_true", help="use all matching rules, not the first"
    )

    for run in (land, deduplicate, count):
        command(run, _stream_options)
    for run in (upsert, rescue):
        command(run, _stream_options).add_argument("--registry", required=True)
    command(correct, _broker_options, _topic_options).add_argument(
        "--records", required=True
    )
    command(backfill, _file_options).add_argument("--archive", required=True)

    sub = command(replay, _file_options)
    sub.add_argument(
        "--messages", help="by default what land wrote; unused on the wall clock"
    )
    sub.add_argument("--since", type=moment, required=True)
    sub.add_argument("--until", type=moment, required=True)

    command(mend)
    sub = command(compact, _root_option)
    sub.add_argument(
        "--before", type=moment, required=True, help="leave later windows alone"
    )

    sub = command(erase, _root_option)
    sub.add_argument(
        "--messages", required=True, help="a table of messages, as land writes it"
    )
    sub.add_argument(
        "--into", required=True, help="a new folder for the report and the old files"
    )

    for sub in (command(load, _root_option), command(repair)):
        sub.add_argument("--into", required=True, help="a new folder for the tables")

    sub = command(birthdays, _broker_options, _topic_options)
    sub.add_argument("--registry", required=True)
    sub.add_argument(
        "--last-run", type=date.fromisoformat, help="by default the day before"
    )
    sub.add_argument("--today", type=date.fromisoformat, help="by default today in UTC")

    sub = command(report)
    sub.add_argument("name", choices=REPORTS)
    sub.add_argument("--tables", required=True, help="a folder of <table>.parquet")
    sub.add_argument("--into", help="a new folder for the whole result")
    sub.add_argument(
        "--rows", type=int, default=50, help="how many to show without --into"
    )
    return parser
