import itertools
import random
from collections import Counter
from contextlib import ExitStack
from datetime import UTC, datetime
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from routeflow.session import configured
from routeflow.sinks.pending import PendingRowBuffer
from routeflow.sinks.publishing import OutputFolder
from routeflow.sinks.tables import AppendOnlyTable, UpsertTable
from routeflow.sinks.window_files import WindowFiles
from routeflow.sources.window_files import WindowFolder
from routeflow.storage import (
    CHECKPOINT_DIR_KEY,
    FileSystem,
    materialize,
    get_shared_folder,
)
from tests.support import at, collect_multiset, make_df, read_visible_files, write_files

_LINES_SCHEMA = "job string, branch string, window_start timestamp, line_text string"
# Derive window_start from id, since the optimizer would drop a literal from the partitioning.
_SINGLE_WINDOW_EXPRS = (
    "'split' AS job",
    "'odd' AS branch",
    "timestamp_seconds(id % 1) AS window_start",
)


@pytest.fixture
def fail_move(monkeypatch):
    """Simulate a process crash by failing the FileSystem.move call at a given zero-based index."""

    def inject_failure(call_index):
        move, calls = FileSystem.move, itertools.count()

        def failing_move(self, source, target):
            if next(calls) == call_index:
                raise InterruptedError
            return move(self, source, target)

        monkeypatch.setattr(FileSystem, "move", failing_move)

    return inject_failure


@pytest.mark.parametrize("failing_move", range(5))
def test_interrupted_add_once_resumes_without_duplicates(
    spark, folder, fail_move, failing_move
):
    output = OutputFolder(spark, folder)
    attempts = itertools.count()
    write_files(folder, {"a/old": "old", "b/old": "old"})

    def write(path):
        attempt = next(attempts)
        write_files(
            path, {f"{name}-{attempt}": name for name in ("a/1", "a/2", "b/1", "b/2")}
        )

    fail_move(failing_move)
    with pytest.raises(InterruptedError):
        output.add_once("label", write, depth=1)
    for _ in range(2):
        output.add_once("label", write, depth=1)
        assert sorted(read_visible_files(folder).values()) == [
            "a/1",
            "a/2",
            "b/1",
            "b/2",
            "old",
            "old",
        ]


@pytest.mark.parametrize("failing_move", range(6))
def test_interrupted_replace_is_atomic_after_recovery(
    spark, folder, fail_move, failing_move
):
    original_files = {"a/1": "old", "b/1": "withdrawn", "c/1": "untouched"}
    write_files(folder, original_files)
    output = OutputFolder(spark, folder)
    staged = output.stage(
        lambda path: write_files(path, {"a/2": "new", "d/2": "added"})
    )

    fail_move(failing_move)
    with pytest.raises(InterruptedError):
        output.replace({"a": f"{staged}/a", "b": None, "d": f"{staged}/d"})
    OutputFolder(spark, folder).finish_replacing()

    if failing_move == 0:
        assert read_visible_files(folder) == original_files
    else:
        assert read_visible_files(folder) == {
            "a/2": "new",
            "c/1": "untouched",
            "d/2": "added",
        }
        assert {"old", "withdrawn"} <= set(
            read_visible_files(f"{folder}/_replaced").values()
        )


def test_new_folder_is_published_with_single_rename(spark, folder, fail_move):
    files = {f"new/{i}": "text" for i in range(30)}
    fail_move(2)
    OutputFolder(spark, folder).add_once(
        "label", lambda path: write_files(path, files), depth=1
    )
    assert read_visible_files(folder) == files


@pytest.mark.parametrize("noticed", [True, False])
def test_concurrent_folder_creation_loses_no_files(spark, folder, monkeypatch, noticed):
    def racing_move(self, source, target, move=FileSystem.move):
        if target.endswith("/window"):
            write_files(folder, {"window/theirs": "text"})
            # If the target is created after the existence check, rename nests the source inside it.
            target += "" if noticed else "/window"
        return move(self, source, target)

    monkeypatch.setattr(FileSystem, "move", racing_move)
    write = partial(write_files, contents={"window/mine": "text"})
    OutputFolder(spark, folder).add_once("label", write, depth=1)
    assert sorted(read_visible_files(folder)) == ["window/mine", "window/theirs"]


def test_hidden_entries_do_not_accumulate_across_batches(spark, folder):
    output = OutputFolder(spark, folder)
    hidden_counts = set()
    for batch_id in range(50):
        files = {f"window{batch_id // 2}/{batch_id}": "text"}
        output.add_once(
            f"stream/{batch_id}", partial(write_files, contents=files), depth=1
        )
        hidden_counts.add(len(list(Path(folder).glob("_*/**/*"))))
    assert len(hidden_counts) == 1 and len(read_visible_files(folder)) == 50


def test_job_deletes_only_files_it_created(spark, folder):
    write_files(folder, {"earlier/1": "theirs", "_staging/other/1": "theirs"})
    output = OutputFolder(spark, folder)
    output.add("own", partial(write_files, contents={"1": "mine"}))
    output.discard("_staging/other")
    output.retire(["own", "earlier"])
    assert read_visible_files(folder) == {}
    assert [path.read_text() for path in Path(folder).rglob("1")] == ["theirs"] * 2


def test_interrupted_settle_is_retried_without_newly_appended_rows(spark, folder):
    def open_buffer_and_append(label, *rows):
        buffer = PendingRowBuffer(spark, folder, "n int")
        buffer.append(make_df(spark, rows, "n int, slot int"), label)
        return buffer

    def process_batch(df, settlement):
        calls.append(
            (
                settlement.label,
                sorted(n for (n,) in collect_multiset(df)),
                settlement.highest_before,
            )
        )
        if len(calls) == 1:
            raise InterruptedError

    calls = []
    with pytest.raises(InterruptedError):
        open_buffer_and_append("a", (1, -1), (2, 5), (3, 6)).settle(
            process_batch, below=6
        )
    buffer = open_buffer_and_append("b", (4, 5))
    for _ in range(2):
        buffer.settle(process_batch, below=6)
    assert calls[0] == calls[1] and [call[1:] for call in calls[1:]] == [
        ([1, 2], None),
        ([4], 5),
    ]
    assert buffer.slots() == [6]


def test_each_expected_window_is_written_by_separate_task(spark, folder):
    lines_df = make_df(
        spark,
        [("split", "odd", at(minute), "x") for minute in range(10)],
        _LINES_SCHEMA,
    )
    windows = [
        WindowFolder("split", "odd", f"20250301T000{minute}") for minute in range(10)
    ]
    WindowFiles(spark, folder).append(
        lines_df, "label", files_per_window=1, expected=windows
    )
    assert len({path.split("-")[1] for path in read_visible_files(folder)}) == 10


def test_table_append_is_idempotent_per_label(spark, folder):
    table = AppendOnlyTable(spark, folder, "n int, part string", partition_by="part")
    assert not collect_multiset(table.read())
    batches = [
        ("a", [(1, "x"), (2, "y")]),
        ("a", [(9, "x")]),
        ("b", [(1, "x")]),
        ("c", []),
    ]
    for label, rows in batches:
        table.append(make_df(spark, rows, "n int, part string"), label)
    assert collect_multiset(table.read()) == {(1, "x"): 2, (2, "y"): 1}
    assert collect_multiset(table.read(partitions=["y"])) == {(2, "y"): 1}


def test_single_task_can_write_many_partitions(spark, folder):
    df = spark.range(0, 500, 1, 1).selectExpr("id AS n", "id * 7 % 50 AS part")
    table = AppendOnlyTable(spark, folder, "n bigint, part bigint", partition_by="part")
    table.append(df, "label")
    assert collect_multiset(table.read()) == collect_multiset(df)


def test_upsert_keeps_latest_row_without_rewriting_large_base(spark, folder):
    schema = "key bigint, version bigint"
    rng = random.Random(0)
    table = UpsertTable(spark, folder, schema, keys=["key"], order=["version"])
    table.seed(spark.range(50_000).selectExpr("id AS key", "50L AS version"))
    base_files = set(table.read().inputFiles())
    expected = dict.fromkeys(range(50_000), 50)
    for _ in range(6):
        changes = [(rng.randrange(-5, 5), rng.randrange(100)) for _ in range(10)]
        table.merge(make_df(spark, changes, schema))
        for key, version in changes:
            expected[key] = max(version, expected.get(key, 0))
    assert collect_multiset(table.read()) == Counter(expected.items())
    assert base_files < set(table.read().inputFiles())


def test_upsert_removes_compacted_parts_without_breaking_recent_readers(spark, folder):
    table = UpsertTable(
        spark, folder, "key int, version int", keys=["key"], order=["version"]
    )
    table.kept_merges, snapshots = 1, []
    for version in range(5):
        table.merge(make_df(spark, [(1, version)], "key int, version int"))
        snapshots.append(table.read())
    assert [collect_multiset(snapshot) for snapshot in snapshots[-2:]] == [
        {(1, 3): 1},
        {(1, 4): 1},
    ]
    assert len(OutputFolder(spark, folder).find()) == 3
    assert not Path(folder, "_replaced").exists()


def test_window_folders_are_named_by_start_time_and_round_trip(spark, folder):
    folder_names = {
        at(-55): "20250228T2305",
        at(0, 30): "20250301T000030",
        at(0, 0.25): "20250301T000000250000",
        datetime(1, 1, 1, tzinfo=UTC): "00010101T0000",
    }
    lines = [("split", "even", start, "é") for start in folder_names]
    sink = WindowFiles(spark, folder)
    sink.append(make_df(spark, lines, _LINES_SCHEMA), "label")
    written = {
        (p.rpartition("/")[0], p[-4:], text)
        for p, text in read_visible_files(folder).items()
    }
    assert written == {
        (f"split/even/{name}", ".txt", "é\n") for name in folder_names.values()
    }
    assert collect_multiset(
        sink.read(), "job", "branch", "window_start", "line_text"
    ) == Counter(lines)


@pytest.mark.parametrize(("files_per_window", "n_files"), [(None, 8), (1, 1), (3, 3)])
def test_large_window_is_split_across_tasks(spark, folder, files_per_window, n_files):
    duplicates_df = spark.range(0, 80_000, 1, 8).selectExpr(
        *_SINGLE_WINDOW_EXPRS, "'the same line' AS line_text"
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        WindowFiles(spark, folder).append(duplicates_df, "label", files_per_window)
    line_counts = [
        content.count("\n") for content in read_visible_files(folder).values()
    ]
    assert sum(line_counts) == 80_000
    assert len(line_counts) == n_files
    assert max(line_counts) < 2 * 80_000 / len(line_counts)


def test_part_files_are_merged_when_filesystem_supports_concat(
    spark, folder, monkeypatch
):
    part_counts = []

    def concat(self, first, others):
        """Emulate HDFS concat on local files."""
        part_counts.append(1 + len(others))
        with open(first, "ab") as merged_file:
            for part_path in map(Path, others):
                merged_file.write(part_path.read_bytes())
                part_path.unlink()

    monkeypatch.setattr(FileSystem, "can_join_files", lambda self: True)
    monkeypatch.setattr(FileSystem, "_concat", concat)
    sink = WindowFiles(spark, folder)
    texts = [str(i) for i in range(40_000)]
    lines_df = spark.range(0, len(texts), 1, 4).selectExpr(
        *_SINGLE_WINDOW_EXPRS,
        "'a.txt' AS file_path",
        "-id AS line_no",
        "string(id) AS line_text",
    )
    with configured(spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"}):
        sink.append(lines_df, "label", files_per_window=1)
        [(path, content)] = read_visible_files(folder).items()
        assert sorted(content.split(), key=int) == texts
        sink.replace_files([path], lines_df)
    assert read_visible_files(folder) == {
        "split/odd/19700101T0000/a.txt": "\n".join(texts[::-1]) + "\n"
    }
    assert part_counts == [4, 4]


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_overlapping_config_overrides_restore_session_conf(spark):
    first, second = (
        configured(spark, {"spark.routeflow.example": 1}) for _ in range(2)
    )
    with ExitStack() as outer_stack, first:
        outer_stack.enter_context(second)
    assert spark.conf.get("spark.routeflow.example", None) is None
