"""Maintenance jobs for window files: replay, correction, compaction, erasure and loading.

Jobs that modify files first recover any interrupted replacement, and swap out the old files only
after the new ones are fully written. Run one job at a time, and only on windows that no stream is
still appending to.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.functions.times import (
    date_in_zone,
    epoch_micros,
    timestamp_literal,
    to_micros,
)
from routeflow.operators.lookup import Lookup
from routeflow.operators.messages import (
    as_window_lines,
    branch_records,
    decode_messages,
)
from routeflow.operators.persons import (
    TEXT_FIELDS,
    parse_persons,
    person_json,
    with_age,
)
from routeflow.operators.records import (
    filter_accepted,
    read_text_field,
    filter_rejected,
)
from routeflow.schemas import PERSON_SCHEMA
from routeflow.settings import DEFAULT_SETTINGS, RouteSettings
from routeflow.sinks.tables import AppendOnlyTable
from routeflow.sinks.window_files import BranchFiles, WindowFiles
from routeflow.sources.text_files import preserve_leading_bom, numbered
from routeflow.storage import materialize, write_and_read_back

_WINDOW_COLUMNS = ["job", "branch", "window_start"]
_LINE_KEY_COLUMNS = ["file_path", "line_no"]
_INVALID_LINES_SCHEMA = (
    "file_path string, line_no bigint, reason string, line_text string"
)

COMPACTED_FILE_NAME = "compacted.txt"


def replay_windows(
    messages: DataFrame,
    sink: WindowFiles | BranchFiles,
    start: datetime,
    end: datetime,
    settings: RouteSettings = DEFAULT_SETTINGS,
) -> None:
    """Reprocess messages that arrived in ``[start, end)`` and overwrite those windows for the job.

    Both branches are replaced, so a record whose branch has changed is removed from the old one.
    ``arrived_at`` in ``messages`` must be the timestamp originally used to assign their windows.
    """
    start_micros = epoch_micros(start)
    end_micros = epoch_micros(end)
    if (
        start_micros >= end_micros
        or start_micros % to_micros(settings.window)
        or end_micros % to_micros(settings.window)
    ):
        raise ValueError(
            f"{start} to {end} is not a run of whole windows of {settings.window}"
        )
    sink.finish_replacing()
    old_windows = [
        window
        for window in sink.windows()
        if window.job == settings.job
        and start_micros <= window.start_micros < end_micros
    ]
    arrived_at = F.col("arrived_at")
    replayed = messages.where(
        (arrived_at >= timestamp_literal(start)) & (arrived_at < timestamp_literal(end))
    )
    records = branch_records(decode_messages(replayed, settings), settings)
    sink.replace_windows(
        old_windows, as_window_lines(records, settings), settings.files_per_window
    )


def correct_windows(sink: WindowFiles, quarantine_dir: str) -> DataFrame:
    """Correct stored lines whose source messages are unavailable, using each window's UTC date.

    Valid lines are reserialized with a recomputed age and branch. Empty lines are dropped, and
    invalid lines are moved to the quarantine table in ``quarantine_dir``, which is returned. All
    branches of a job's window are replaced together, and only if a line changes, moves or is
    removed.
    """
    sink.finish_replacing()
    windows = sink.windows()
    stored_lines = sink.read(windows).withColumnRenamed("branch", "filed_in")
    quarantine = AppendOnlyTable(
        stored_lines.sparkSession, quarantine_dir, _INVALID_LINES_SCHEMA
    )
    validated = with_age(
        parse_persons(stored_lines, "line_text"), date_in_zone("window_start")
    )
    validated = validated.withColumn(
        "right_text", F.when(F.isnull("reason"), person_json())
    ).selectExpr(
        *("file_path", "block_start", *_WINDOW_COLUMNS, "reason"),
        "coalesce(right_text, line_text) AS line_text",
        "line_text <=> right_text AND branch <=> filed_in AS is_right",
    )
    with numbered(validated) as lines:
        # Safe to collect: at most one row per window listed above.
        start_micros = F.unix_micros("window_start").alias("start")
        affected_windows = Lookup(
            lines.where("NOT is_right").select("job", start_micros).distinct()
        )
        if affected_keys := set(affected_windows.table.collect()):
            # Derive the label from a content hash so a rerun does not quarantine the lines twice.
            invalid_lines = filter_rejected(lines).where("line_text != ''")
            digest = invalid_lines.agg(
                F.bit_xor(F.xxhash64(*_LINE_KEY_COLUMNS, "line_text"))
            ).first()[0]
            quarantine.append(invalid_lines, f"lines-{digest}")

            valid_lines = filter_accepted(lines).select("*", start_micros)
            old_windows = [
                w for w in windows if (w.job, w.start_micros) in affected_keys
            ]
            sink.replace_windows(
                old_windows, affected_windows.join(valid_lines, ["job", "start"])
            )
    return quarantine.read()


def compact_windows(sink: WindowFiles, before: datetime | None = None) -> DataFrame:
    """Compact each window into one file, optionally only windows that start ``before`` a cutoff.

    Empty lines are dropped, as are windows with no remaining lines. Windows that are already
    compact are not rewritten. Returns one row per resulting file, with the original file count in
    ``files_before`` and the file's measured ``n_lines`` and ``n_bytes``.
    """
    sink.finish_replacing()
    windows = [
        window
        for window in sink.windows()
        if before is None or window.start_micros < epoch_micros(before)
    ]
    initial_stats = materialize(
        _compute_window_stats(sink.read(windows)), "window-sizes"
    )

    # Safe to collect: at most one row per directory listed above. Empty files only show up in a
    # directory listing, which is skipped for previously compacted windows.
    stats_by_path = {
        row.folder: row for row in initial_stats.drop(*_WINDOW_COLUMNS).collect()
    }
    windows_to_compact = [
        window
        for window in windows
        if not (row := stats_by_path.get(window.path))
        or not (row.is_compacted or row.is_tidy and len(sink.file_names(window)) == 1)
    ]
    lines = sink.read(windows_to_compact).where("line_text != ''")
    sink.replace_windows(windows_to_compact, lines, single_name=COMPACTED_FILE_NAME)

    rewritten_windows = set(windows_to_compact).intersection(sink.windows())
    rewritten_stats = materialize(
        _compute_window_stats(sink.read(sorted(rewritten_windows))), "window-sizes"
    )
    unchanged_stats = initial_stats.where("is_compacted OR is_tidy").join(
        rewritten_stats, "folder", "left_anti"
    )
    file_counts = initial_stats.selectExpr("folder", "n_files AS files_before")
    final_stats = rewritten_stats.unionByName(unchanged_stats).join(
        file_counts, "folder"
    )
    return final_stats.select(*_WINDOW_COLUMNS, "files_before", "n_lines", "n_bytes")


def _compute_window_stats(lines: DataFrame) -> DataFrame:
    """Aggregate file and line statistics per window directory.

    ``is_tidy`` is true if no line is empty and the LF-terminated lines exactly fill one file.
    """
    text = F.col("line_text")
    matches_file_size = F.sum(F.octet_length(text) + 1) == F.max("file_bytes")
    return lines.groupBy(
        F.substring_index("file_path", "/", 3).alias("folder"), *_WINDOW_COLUMNS
    ).agg(
        F.count_distinct("file_path").alias("n_files"),
        F.count("*").alias("n_lines"),
        F.max("file_bytes").alias("n_bytes"),
        F.every(F.col("file_path").endswith(f"/{COMPACTED_FILE_NAME}")).alias(
            "is_compacted"
        ),
        (F.every(text != "") & matches_file_size).alias("is_tidy"),
    )


def get_deleted_uids(messages: DataFrame) -> DataFrame:
    """Return the ``uid`` of every tombstone (a message with a key and a null value)."""
    tombstones = messages.where("msg_value IS NULL AND msg_key IS NOT NULL")
    return tombstones.selectExpr("msg_key AS uid")


def erase_persons(
    sink: WindowFiles, uids: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Remove every line that begins with a JSON object whose uid is in ``uids``.

    Only affected files are rewritten, preserving their names and line order. Writes two tables to
    ``output_dir`` and returns them: ``erased_lines`` with the original line numbers, and
    ``erased_per_file`` with the counts.

    Finally, all superseded files, including those from earlier replays and compactions, are moved
    from the sink root to ``superseded`` in ``output_dir``, which must be on the same file system.
    The library never deletes user data: purge that directory to make the erasure permanent.
    """
    if not sink.can_move_to(output_dir):
        raise ValueError(f"{output_dir} is not on the file system of the window files")
    sink.finish_replacing()
    uids_to_erase = Lookup(uids.selectExpr("uid", "true AS is_erased").distinct())
    with numbered(
        read_text_field(sink.read(), PERSON_SCHEMA, "uid", "line_text")
    ) as lines:
        erased_lines = uids_to_erase.join(
            lines.select("uid", *_LINE_KEY_COLUMNS), ["uid"]
        )
        erased_lines = write_and_read_back(
            erased_lines.select(*_LINE_KEY_COLUMNS), f"{output_dir}/erased_lines"
        )
        erased_per_file = erased_lines.groupBy("file_path").agg(
            F.count("*").alias("n_erased")
        )
        erased_per_file = write_and_read_back(
            erased_per_file, f"{output_dir}/erased_per_file"
        )

        affected_files = Lookup(erased_per_file.select("file_path"))
        flagged_lines = uids_to_erase.join(
            affected_files.join(lines, ["file_path"]), ["uid"], "left"
        )
        # Safe to fetch to the driver: at most one row per file already listed for the read.
        paths = (row.file_path for row in affected_files.table.toLocalIterator())
        sink.replace_files(
            paths, preserve_leading_bom(flagged_lines.where("is_erased IS NULL"))
        )
    sink.hand_over_replaced(f"{output_dir}/superseded")
    return erased_lines, erased_per_file


def load_windows(sink: WindowFiles, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse window files into ``records``, partitioned by job and branch, and a ``quarantine``.

    Records keep their stored age. Empty lines are skipped. Both tables include each row's source
    file and line number, and are written to ``output_dir`` and returned.
    """
    parsed = parse_persons(sink.read(), "line_text").select(
        "file_path",
        "block_start",
        *_WINDOW_COLUMNS,
        *TEXT_FIELDS,
        F.zeroifnull("stated_age").alias("age"),
        "reason",
        F.when(F.isnotnull("reason"), F.col("line_text")).alias("line_text"),
    )
    with numbered(parsed) as lines:
        records = filter_accepted(lines).select(
            *_LINE_KEY_COLUMNS, *_WINDOW_COLUMNS, *TEXT_FIELDS, "age"
        )
        invalid_lines = filter_rejected(lines).where("line_text != ''")
        return (
            write_and_read_back(
                records, f"{output_dir}/records", partition_by=["job", "branch"]
            ),
            write_and_read_back(
                invalid_lines.select(
                    *_LINE_KEY_COLUMNS, *_WINDOW_COLUMNS, "reason", "line_text"
                ),
                f"{output_dir}/quarantine",
            ),
        )
