import json
from collections import Counter
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from routeflow.cli import main
from routeflow.schemas import (
    OFFSET_COMMITS_SCHEMA,
    REGISTRY_SCHEMA,
    ROUTED_MESSAGES_SCHEMA,
    RULES_SCHEMA,
)
from routeflow.sinks.tables import Quarantine
from routeflow.sinks.topics import FolderTopicSink
from routeflow.sinks.window_files import WindowFiles
from routeflow.sources.tables import table_path
from routeflow.storage import escape_glob
from routeflow.streaming.counts import OutcomeCounter
from routeflow.streaming.current_state import RegistryUpdater
from routeflow.streaming.landing import Deduplication, RawLanding
from tests import fake_broker, model
from tests.support import (
    LEAP_DOB,
    ODD_DOB,
    make_arrow_table,
    at,
    collect_multiset,
    read_lines_by_window,
    make_message,
    person,
    read_visible_files,
    write_files,
)


@pytest.fixture
def routeflow(spark, folder):
    return lambda command, *options: main(
        [command, "--output", folder, *map(str, options)]
    )


@pytest.fixture
def broker(spark, tmp_path, monkeypatch):
    """Replace the Kafka connector with the fake broker and return its directory."""

    def patch_format(original_format):
        return lambda self, name: original_format(
            self, "fake_broker" if name == "kafka" else name
        )

    for api in (DataStreamReader, DataFrameWriter):
        monkeypatch.setattr(api, "format", patch_format(api.format))
    cloudpickle.register_pickle_by_value(fake_broker)
    spark.dataSource.register(fake_broker.FakeBroker)
    (tmp_path / "broker").mkdir()
    return tmp_path / "broker"


def write_input_table(path, rows, schema):
    pq.write_table(make_arrow_table(rows, schema), path)
    return path


def test_route_defaults_to_latest_offset_and_processing_time(
    spark, folder, routeflow, broker
):
    backlog = [["key", person("backlog")]]
    new_records = [
        ["key", person("a")],
        [None, person(None, ODD_DOB)],
        ["deleted", None],
    ]
    start_minute = datetime.now(UTC).replace(second=0, microsecond=0)
    for records in (backlog, backlog + new_records):
        write_files(broker, {"people.json": json.dumps(records)})
        routeflow("route", "--servers", broker, "--topic", "people", "--once")

    lines_df = WindowFiles(spark, f"{folder}/files").read()
    [((window_start,), n_lines)] = collect_multiset(lines_df, "window_start").items()
    assert n_lines == 2 and start_minute <= window_start <= datetime.now(UTC)
    expected = model.routed(
        make_message(0, value, window_start) for _, value in new_records
    )
    assert Counter(fake_broker.published(broker)) == Counter(
        record[1:] for record in expected
    )
    rejects_df = Quarantine(spark, f"{folder}/quarantine").read()
    assert collect_multiset(rejects_df, "msg_offset", "msg_key", "reason") == {
        (3, "deleted", "malformed"): 1
    }


def test_takeover_seeks_to_committed_offset(routeflow, broker, tmp_path):
    write_files(
        broker, {"people.json": json.dumps([[None, person(uid)] for uid in "abc"])}
    )
    commits_path = write_input_table(
        tmp_path / "commits", [("old", 0, 2, at())], OFFSET_COMMITS_SCHEMA
    )
    takeover_args = ("--commits", commits_path, "--group", "old", "--partitions", 1)
    routeflow(
        "route", "--servers", broker, "--topic", "people", "--once", *takeover_args
    )
    assert [key for _, key, _ in fake_broker.published(broker)] == ["c"]


def test_land_preserves_kafka_record_timestamp(spark, folder, routeflow, broker):
    write_files(broker, {"people.json": json.dumps([["key", "anything"]])})
    routeflow("land", "--servers", broker, "--topic", "people", "--once")
    landed_rows = collect_multiset(
        RawLanding(spark, folder).table.read(), "arrived_at", "producer", "msg_value"
    )
    assert landed_rows == {(fake_broker.RECORD_TIME, "web", "anything"): 1}


@pytest.mark.parametrize(
    "commands", [("route", "land"), ("land", "route")], ids=["wall", "record"]
)
def test_jobs_share_clock_mode_so_replay_is_idempotent(
    spark, folder, routeflow, broker, commands
):
    write_files(
        broker, {"people.json": json.dumps([[None, person(uid)] for uid in "abc"])}
    )
    for command in (*commands, "count"):
        start_args = ("--start", "earliest") * (command == "route")
        routeflow(
            command, "--servers", broker, "--topic", "people", "--once", *start_args
        )
    original_lines = read_lines_by_window(f"{folder}/files")
    lines_df = WindowFiles(spark, f"{folder}/files").read()
    [((window_start,), n_lines)] = collect_multiset(lines_df, "window_start").items()
    assert n_lines == 3 and (window_start == fake_broker.RECORD_TIME) == (
        commands[0] == "land"
    )
    assert collect_multiset(
        OutcomeCounter(spark, folder).table.read(), "window_start"
    ) == {(window_start,): 1}

    for day in (fake_broker.RECORD_TIME.date(), datetime.now(UTC).date()):
        range_args = ("--since", day, "--until", day + timedelta(days=1))
        routeflow("replay", "--messages", f"{folder}/landed", *range_args)
        assert read_lines_by_window(f"{folder}/files") == original_lines


def test_deployment_rejects_conflicting_clock_mode(routeflow, broker):
    write_files(broker, {"people.json": "[]"})
    source_args = ("--servers", broker, "--topic", "people", "--once")
    routeflow("route", *source_args, "--clock", "record")
    with pytest.raises(ValueError, match="already goes by the record clock"):
        routeflow("route", *source_args, "--clock", "wall")


def test_branches_support_separate_output_folders(routeflow, inbox, tmp_path):
    even_message = make_message(0, person())
    odd_message = make_message(1, person(dob=ODD_DOB))
    inbox.deliver(even_message, odd_message)
    folder_args = (
        "--even-folder",
        tmp_path / "here",
        "--odd-folder",
        tmp_path / "there",
    )
    routeflow("route", "--input", inbox.path, "--once", *folder_args)
    range_args = ("--since", "2025-03-01", "--until", "2025-03-02")
    routeflow("replay", "--messages", inbox.path, *range_args, *folder_args)
    assert read_lines_by_window(tmp_path / "here") == model.window_lines([even_message])
    assert read_lines_by_window(tmp_path / "there") == model.window_lines([odd_message])


def test_birthday_moves_are_published_to_configured_topics(routeflow, broker, tmp_path):
    registry_path = write_input_table(
        tmp_path / "registry", [{"uid": "a", "dob": LEAP_DOB}], REGISTRY_SCHEMA
    )
    topic_args = ("--servers", broker, "--even-topic", "e", "--odd-topic", "o")
    routeflow(
        "birthdays", "--registry", registry_path, "--today", "2025-03-01", *topic_args
    )
    moves = {
        (topic, key, value is None)
        for topic, key, value in fake_broker.published(broker)
    }
    assert moves == {("e", "a", True), ("o", "a", False)}


def test_maintenance_commands_end_to_end(spark, folder, routeflow, inbox, tmp_path):
    retained = [make_message(0, person("a")), make_message(1, person("b"))]
    erased_or_rejected = [
        make_message(2, person("c")),
        make_message(3, None, msg_key="c"),
    ]
    erased_or_rejected.append(make_message(4, person("d", "2000-01-01")))
    files_path = f"{folder}/files"
    landed_path = f"{folder}/landed"
    for batch in (retained, erased_or_rejected):
        inbox.deliver(*batch)
        routeflow("route", "--input", inbox.path, "--once")
    assert len(read_visible_files(files_path)) == 2

    routeflow("compact", "--before", "2025-03-01T00:01")
    assert len(read_visible_files(files_path)) == 1
    routeflow("land", "--input", inbox.path, "--once")
    routeflow(
        "replay",
        "--messages",
        landed_path,
        "--since",
        "2025-03-01",
        "--until",
        "2025-03-02",
    )
    assert read_lines_by_window(files_path) == model.window_lines(
        retained + erased_or_rejected
    )
    routeflow("erase", "--messages", landed_path, "--into", tmp_path / "erased")
    assert read_lines_by_window(files_path) == model.window_lines(retained)

    routeflow("load", "--into", tmp_path / "loaded")
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/loaded/records"), "uid"
    ) == {("a",): 1, ("b",): 1}
    routeflow("repair", "--into", tmp_path / "retry")
    repaired_df = spark.read.parquet(f"{tmp_path}/retry/repaired")
    assert collect_multiset(repaired_df, "branch", "out_key") == {("odd", "d"): 1}
    assert collect_multiset(
        spark.read.parquet(f"{tmp_path}/retry/quarantine"), "msg_offset"
    ) == {(3,): 1}


def test_auxiliary_jobs_share_deployment_folder(
    spark, folder, routeflow, inbox, tmp_path
):
    inbox.deliver(*[make_message(0, person("a"))] * 2)
    source_args = ("--input", inbox.path, "--once")
    routeflow("count", *source_args)
    routeflow("deduplicate", *source_args)
    routeflow(
        "upsert",
        *source_args,
        "--registry",
        write_input_table(tmp_path / "known", [{"uid": "b"}], REGISTRY_SCHEMA),
    )
    write_files(tmp_path / "archive", {"dump.jsonl": person("c")})
    routeflow("backfill", "--archive", tmp_path / "archive", "--job", "filter")

    assert collect_multiset(
        OutcomeCounter(spark, folder).table.read(), "n_in", "n_even"
    ) == {(2, 2): 1}
    assert Deduplication(spark, folder).table.read().count() == 1
    registry_df = RegistryUpdater(spark, folder).read()
    assert collect_multiset(registry_df, "uid", "age") == {("a", 24): 1, ("b", None): 1}
    assert [path.split("/")[0] for path in read_visible_files(f"{folder}/files")] == [
        "filter"
    ]
    assert not list(tmp_path.rglob("backfilled_lines"))


@pytest.mark.parametrize(
    ("options", "tags"), [([], ["all"]), (["--fan-out"], ["all", "adult"])]
)
def test_tag_routes_records_by_rules(
    spark, folder, routeflow, inbox, tmp_path, options, tags
):
    rules = [(1, 1, "all", None, None, None), (2, 2, "adult", 18, None, None)]
    inbox.deliver(make_message(0, person()))
    rules_path = write_input_table(tmp_path / "rules", rules, RULES_SCHEMA)
    routeflow("tag", "--input", inbox.path, "--once", "--rules", rules_path, *options)
    assert collect_multiset(
        spark.read.parquet(escape_glob(f"{folder}/tagged")), "output"
    ) == Counter(zip(tags))


def test_rescue_fills_missing_birth_date_from_registry(
    spark, folder, routeflow, inbox, tmp_path
):
    inbox.deliver(make_message(0, person("a", dob=None)))
    registry_path = write_input_table(
        tmp_path / "registry", [{"uid": "a", "dob": ODD_DOB}], REGISTRY_SCHEMA
    )
    routeflow("rescue", "--input", inbox.path, "--once", "--registry", registry_path)
    rescued_df = FolderTopicSink(spark, f"{folder}/rescued/topics").read()
    assert collect_multiset(rescued_df, "topic", "out_key") == {("odd", "a"): 1}


def test_topic_correction_is_idempotent(routeflow, broker, awkward_tables, tmp_path):
    snapshot_path = table_path(awkward_tables, "routed_messages")
    routeflow("correct", "--servers", broker, "--records", snapshot_path)
    corrections = fake_broker.published(broker)
    assert corrections

    records = pq.read_table(snapshot_path).to_pylist()
    records += [
        (topic, 9, n, at(60), *rest) for n, (topic, *rest) in enumerate(corrections)
    ]
    corrected_snapshot_path = write_input_table(
        tmp_path / "again", records, ROUTED_MESSAGES_SCHEMA
    )
    routeflow("correct", "--servers", broker, "--records", corrected_snapshot_path)
    assert len(fake_broker.published(broker)) == len(corrections)


def test_report_is_printed_or_written_to_parquet(
    spark, awkward_tables, tmp_path, capsys
):
    report_args = ["report", "audit_topic_offsets", "--tables", awkward_tables]
    main(report_args)
    assert "longest_gap" in capsys.readouterr().out
    main([*report_args, "--into", str(tmp_path / "report")])
    assert spark.read.parquet(str(tmp_path / "report")).count() == 4


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (["--input", "in", "--zone", "Europe/Nowhere"], "unknown time zone"),
        (["--input", "in", "--window", "0"], "must be positive"),
        (["--input", "in", "--commits", "table"], "needs --group"),
        (["--topic", "people"], "needs --servers"),
    ],
)
def test_invalid_options_fail_before_writing_output(
    tmp_path, capsys, options, complaint
):
    with pytest.raises(SystemExit):
        main(["route", "--output", str(tmp_path / "out"), *options])
    assert complaint in capsys.readouterr().err
    assert not (tmp_path / "out").exists()
