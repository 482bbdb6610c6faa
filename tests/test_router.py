"""Test routing jobs across multiple micro-batches, including restarts and crash recovery."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from routeflow.schemas import OFFSET_COMMITS_SCHEMA
from routeflow.settings import RouteSettings
from routeflow.sources.topics import LATEST, messages_from_records
from routeflow.storage import FileSystem
from routeflow.streaming.closed_windows import ClosedWindowRouter
from routeflow.streaming.event_time import EventTimeRouter
from routeflow.streaming.router import Router
from routeflow.streaming.takeover import TakeoverRouter
from tests import corpus, model
from tests.support import (
    LEAP_DOB,
    ODD_DOB,
    at,
    collect_multiset,
    crash_after_writing,
    make_df,
    read_lines_by_window,
    lose_executor_data,
    make_message,
    person,
    read_visible_files,
)

MESSAGES = [
    make_message(offset, value, at(seconds=offset % 150 - 60), msg_key="ignored")
    for offset, value in enumerate(corpus.VALUES + [person("leap", LEAP_DOB)] * 100)
] * 2


def assert_outputs_match(outputs, folder, messages, job="split"):
    assert read_lines_by_window(f"{folder}/files") == model.window_lines(messages, job)
    assert collect_multiset(
        outputs.topics.read(), "topic", "out_key", "out_value"
    ) == Counter(record[1:] for record in model.routed(messages))
    validation_results = (
        (row["msg_value"], model.get_reject_reason(row["msg_value"]))
        for row in messages
    )
    assert collect_multiset(
        outputs.quarantine.read(), "msg_value", "reason"
    ) == Counter(result for result in validation_results if result[1])


@pytest.mark.parametrize("job", ["filter", "split"])
def test_output_is_exactly_once_across_restarts_and_crashes(spark, folder, inbox, job):
    def make_router():
        return Router(spark, folder, RouteSettings(job=job))

    make_router().run(inbox.deliver(*MESSAGES[0::3]))
    crash_after_writing(make_router(), inbox.deliver(*MESSAGES[1::3]))
    outputs = make_router().run(inbox.deliver(*MESSAGES[2::3])).outputs
    assert_outputs_match(outputs, folder, MESSAGES, job)

    files_before = read_visible_files(f"{folder}/files")
    make_router().run(inbox.stream())
    assert read_visible_files(f"{folder}/files") == files_before


def test_replayed_batch_keeps_original_processing_time(spark, folder, inbox):
    arrival_times = []

    class SpyRouter(Router):
        def write_outputs(self, decoded, batch):
            arrival_times.append(collect_multiset(decoded, "arrived_at"))

    kafka_df = inbox.deliver(make_message(0, person())).selectExpr(
        "partition_no AS partition",
        "msg_offset AS offset",
        "arrived_at AS timestamp",
        "binary(msg_key) AS key",
        "binary(msg_value) AS value",
        "cast(NULL AS array<struct<key string, value binary>>) AS headers",
    )
    crash_after_writing(SpyRouter(spark, folder), messages_from_records(kafka_df))
    SpyRouter(spark, folder).run(messages_from_records(kafka_df))
    assert arrival_times[0] == arrival_times[1] != {(at(),): 1}


def test_recovers_from_crash_between_sink_writes(spark, folder, inbox):
    class FailingRouter(Router):
        def write_files(self, decoded, batch):
            raise OSError("planned failure")

    with pytest.raises(StreamingQueryException, match="planned failure"):
        FailingRouter(spark, folder).run(inbox.deliver(*MESSAGES))
    assert_outputs_match(
        Router(spark, folder).run(inbox.stream()).outputs, folder, MESSAGES
    )


def test_failed_task_attempts_leave_no_partial_output(spark, folder, inbox):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("planned loss of a task")

    stream = inbox.deliver(*MESSAGES)
    router = Router(spark, folder).run(
        stream.mapInArrow(fail_first_attempt, stream.schema)
    )
    assert_outputs_match(router.outputs, folder, MESSAGES)


def test_recomputes_batch_after_executor_loss_between_sink_writes(spark, folder, inbox):
    class ExecutorLossRouter(Router):
        def write_files(self, decoded, batch):
            lose_executor_data(spark)
            super().write_files(decoded, batch)

    router = ExecutorLossRouter(spark, folder).run(
        inbox.deliver(*MESSAGES).repartition(3)
    )
    assert_outputs_match(router.outputs, folder, MESSAGES)


def test_started_job_runs_until_stopped(spark, folder, inbox):
    conf_before = spark.conf.getAll
    router = Router(spark, folder)
    query = router.start(inbox.stream(), every=timedelta(milliseconds=50))
    try:
        for batch in (MESSAGES[0::2], MESSAGES[1::2]):
            inbox.deliver(*batch)
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_outputs_match(router.outputs, folder, MESSAGES)
    assert sum(progress.numInputRows for progress in query.recentProgress) == len(
        MESSAGES
    )
    assert spark.conf.getAll == conf_before


def test_filter_and_split_jobs_can_share_topics_and_folder(spark, folder, inbox):
    messages = [make_message(0, person())]
    stream = inbox.deliver(*messages)
    for job in ("filter", "split"):
        outputs = Router(spark, folder, RouteSettings(job=job)).run(stream).outputs
    assert collect_multiset(outputs.topics.read(), "topic") == {("even",): 2}
    expected = model.window_lines(messages, "filter") | model.window_lines(
        messages, "split"
    )
    assert read_lines_by_window(f"{folder}/files") == expected


def test_settings_apply_to_topic_and_file_sinks(spark, folder, inbox):
    settings = RouteSettings(
        zone="Europe/Paris",
        window=timedelta(minutes=5),
        odd_topic="people.odd",
        mapping=lambda record: record.withField("uid", F.upper(record["uid"])),
    )
    stream = inbox.deliver(make_message(0, person("a", LEAP_DOB), at(-7)))
    topics = Router(spark, folder, settings).run(stream).outputs.topics
    line = '{"uid":"A","name":null,"address":null,"dob":"29-02-2000","age":25}'
    assert collect_multiset(topics.read(), "topic", "out_key", "out_value") == {
        ("people.odd", "A", line): 1
    }
    assert read_lines_by_window(f"{folder}/files") == {
        "split/odd/20250228T2350": [line]
    }


@pytest.mark.parametrize("backlog", [[], MESSAGES], ids=["no backlog", "backlog"])
def test_starting_at_latest_skips_backlog_only_on_first_run(
    spark, folder, inbox, backlog
):
    Router(spark, folder).run(
        inbox.deliver(*backlog) if backlog else inbox.stream(), LATEST
    )
    new_messages = [make_message(1000, person("new")), make_message(1001, "torn")]
    router = Router(spark, folder).run(inbox.deliver(*new_messages), LATEST)
    assert_outputs_match(router.outputs, folder, new_messages)


@pytest.mark.parametrize("step", [(Router, "_skip"), (FileSystem, "create_text")])
def test_crash_while_skipping_backlog_does_not_lose_new_records(
    spark, folder, inbox, step
):
    def crash(*args):
        raise InterruptedError("planned crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="planned crash"
    ):
        patch.setattr(*step, crash)
        Router(spark, folder).run(inbox.deliver(*MESSAGES), LATEST)
    new_messages = [make_message(1000, person("new"))]
    router = Router(spark, folder).run(inbox.deliver(*new_messages), LATEST)
    assert_outputs_match(router.outputs, folder, new_messages)


def test_takeover_resumes_from_latest_commit_and_saves_offsets(spark, folder, inbox):
    commits = [("old", 0, 3, at(-2)), ("old", 0, 2, at(-1)), ("old", 0, 1, at(-1))]
    commits = make_df(
        spark,
        [*commits, ("other", 1, 9, at()), ("old", 2, 7, at())],
        OFFSET_COMMITS_SCHEMA,
    )
    messages = [
        make_message(n, person(f"{p}:{n}"), partition_no=p)
        for p in (0, 1, 2)
        for n in range(3)
    ]
    messages.append(make_message(3, "torn"))
    router = TakeoverRouter(spark, folder, commits=commits, group_id="old")
    router.run(inbox.deliver(*messages))
    assert_outputs_match(router.outputs, folder, messages[1:6] + messages[-1:])
    assert collect_multiset(
        router.offsets.read(), "partition_no", "next_offset"
    ) == Counter([(0, 4), (1, 3), (2, 7)])


def test_window_is_published_once_after_it_closes(spark, folder, inbox):
    def make_router():
        return ClosedWindowRouter(spark, folder)

    first_minute = [make_message(n, person(str(n)), at(0, 10 * n)) for n in range(4)]
    second_minute = [make_message(4, person("odd", ODD_DOB), at(1))]
    files_path = f"{folder}/files"

    make_router().run(inbox.deliver(*first_minute[:2]))
    crash_after_writing(make_router(), inbox.deliver(first_minute[2]))
    make_router().run(inbox.stream())
    assert read_visible_files(files_path) == {}

    crash_after_writing(make_router(), inbox.deliver(first_minute[3], *second_minute))
    published_files = read_visible_files(files_path)
    assert len(published_files) == 1
    assert read_lines_by_window(files_path) == model.window_lines(first_minute)

    late_message = make_message(5, person("late"), at(0, 59))
    malformed_message = make_message(6, "torn", at(2))
    late_table = make_router().run(inbox.deliver(late_message, malformed_message)).late
    assert published_files.items() < read_visible_files(files_path).items()
    assert read_lines_by_window(files_path) == model.window_lines(
        first_minute + second_minute
    )
    assert collect_multiset(late_table.read(), "window_start") == {(at(0),): 1}


def test_lateness_uses_per_record_event_and_arrival_times(spark, folder, inbox):
    timestamps_by_uid = {
        "in time": (at(0, 5), at(1, 29.9)),
        "late": (at(0, 5), at(1, 30)),
        "undated": (None, at(7)),
        "ahead": (at(600), at(0)),
    }
    messages = [
        make_message(offset, person(uid), arrived_at, sent_at=sent_at)
        for offset, (uid, (sent_at, arrived_at)) in enumerate(timestamps_by_uid.items())
    ]
    router = EventTimeRouter(spark, folder, allowed_lateness=timedelta(seconds=30))
    router.run(inbox.deliver(*messages[2:])).run(inbox.deliver(*messages[:2]))
    uid = F.get_json_object("line_text", "$.uid")
    assert collect_multiset(
        router.outputs.files.read(), uid, "window_start"
    ) == Counter([("in time", at(0)), ("undated", at(7)), ("ahead", at(600))])
    assert collect_multiset(router.late.read(), "msg_offset", "window_start") == {
        (1, at(0)): 1
    }
