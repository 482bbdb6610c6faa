"""Test idle behavior, metrics and user-defined routing functions in streaming jobs."""

import logging
from collections import Counter
from contextlib import contextmanager
from datetime import timedelta
from pathlib import Path

import pytest

from routeflow.streaming.closed_windows import WallClockRouter
from routeflow.streaming.function_outputs import FunctionRouter
from routeflow.streaming.router import Router
from tests import model
from tests.support import (
    ODD_DOB,
    at,
    collect_multiset,
    crash_after_writing,
    read_lines_by_window,
    make_message,
    person,
    read_visible_files,
)


@contextmanager
def running(job, stream):
    query = job.start(stream, every=timedelta(milliseconds=50))
    try:
        yield query
    finally:
        query.stop()
        job.wait(query)


def test_wall_clock_closes_window_on_idle_stream_after_restart(spark, folder, inbox):
    def advance_clock(timestamp):
        clock_times.append(timestamp)
        while router.closed_until != timestamp:
            assert not query.awaitTermination(0.05)

    clock_times = [at(0, 10)]
    files_path = f"{folder}/files"
    messages = [
        make_message(0, person("a"), at(0, 1)),
        make_message(1, person("b"), at(0, 20)),
    ]
    router = WallClockRouter(spark, folder, clock=lambda: clock_times[-1]).run(
        inbox.deliver(messages[0])
    )
    assert router.outputs.topics.read().count() == 1

    router = WallClockRouter(spark, folder, clock=lambda: clock_times[-1])
    with running(router, inbox.deliver(messages[1])) as query:
        advance_clock(at(0, 59.9))
        assert read_visible_files(files_path) == {}
        advance_clock(at(1))
        published_files = read_visible_files(files_path)
        advance_clock(at(9))
    assert (
        read_visible_files(files_path) == published_files and len(published_files) == 1
    )
    assert read_lines_by_window(files_path) == model.window_lines(messages)


def test_error_between_batches_terminates_job_and_propagates(spark, folder, inbox):
    class FailingRouter(WallClockRouter):
        def caught_up(self):
            raise OSError("planned failure")

    router = FailingRouter(spark, folder)
    with pytest.raises(OSError, match="planned failure"):
        router.wait(router.start(inbox.stream(), every=timedelta(milliseconds=50)))


def test_counters_update_while_running_without_double_counting(
    spark, folder, inbox, caplog
):
    caplog.set_level(logging.INFO, "routeflow")
    stream = inbox.deliver(
        make_message(0, person()),
        make_message(1, None),
        make_message(2, person(dob="never")),
    )
    crash_after_writing(Router(spark, folder), stream)
    router = Router(spark, folder)
    with running(router, inbox.deliver(make_message(3, person(dob=ODD_DOB)))) as query:
        query.processAllAvailable()
        assert +Counter(router.counters.totals) == Counter(
            ["even", "odd", "malformed", "bad_dob"]
        )
    assert [
        entry[1:] for entry in caplog.record_tuples if entry[0].startswith("routeflow")
    ] == [
        (
            logging.WARNING,
            "batch 0: read 3, routed 1 even and 0 odd, dropped {'malformed': 1, 'bad_dob': 1}",
        ),
        (logging.INFO, "batch 1: read 1, routed 0 even and 1 odd, dropped none"),
    ]


def test_function_router_writes_tagged_outputs_and_failures(spark, folder, inbox):
    def route_record(record):
        if record["uid"] != "silent":
            yield "copy", record
            yield {"astray": "nowhere"}.get(record["uid"], "loud"), {
                "uid": record["uid"].upper()
            }

    def make_router():
        return FunctionRouter(spark, folder, route_record, tags=["copy", "loud"])

    values = [person("a"), person("silent"), person(None), person("astray"), "torn"]
    crash_after_writing(
        make_router(),
        inbox.deliver(*(make_message(*pair) for pair in enumerate(values))),
    )
    job = make_router().run(inbox.stream())
    assert collect_multiset(
        job.outputs.read(), "msg_offset", "output", "emit_no", "out_key"
    ) == Counter([(0, "copy", 1, "a"), (0, "loud", 2, "A")])
    errors = collect_multiset(
        job.failures.read().selectExpr("msg_value", "substring_index(error, ':', 1)")
    )
    assert errors == Counter([(values[2], "AttributeError"), (values[3], "ValueError")])
    assert collect_multiset(job.quarantine.read(), "msg_value") == {("torn",): 1}


def test_routing_function_runs_once_per_record_without_caching_batch(
    spark, folder, inbox
):
    sc = spark.sparkContext
    call_count = sc.accumulator(0)
    cached_rdd_counts = []

    def route_record(record):
        call_count.add(1)
        return [("copy", record)] * int(record["uid"])

    job = FunctionRouter(spark, folder, route_record, tags=["copy"])
    original_append = job.failures.append
    initial_rdd_ids = set(sc._jsc.getPersistentRDDs())

    def append_spy(df, label):
        cached_rdd_counts.append(
            len(set(sc._jsc.getPersistentRDDs()) - initial_rdd_ids)
        )
        original_append(df, label)

    job.failures.append = append_spy
    values = [person("500"), person("no number"), None]
    job.run(inbox.deliver(*(make_message(*pair) for pair in enumerate(values))))
    assert cached_rdd_counts == [0] and call_count.value == 2
    assert not list(Path(folder, "_staging").iterdir())
    tables = job.outputs, job.failures, job.quarantine
    assert [table.read().count() for table in tables] == [500, 1, 1]
