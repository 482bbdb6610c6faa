"""Test that streaming tables reach the same state regardless of input order, batching and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from routeflow.operators.rules import EveryMatchingTag
from routeflow.schemas import POSITION_COLUMNS, TABLE_SCHEMAS
from routeflow.session import configured
from routeflow.sinks.pending import PendingRowBuffer
from routeflow.sources.tables import read_table, table_path
from routeflow.sources.topics import TASKS_PER_BATCH_KEY
from routeflow.streaming import (
    closed_windows,
    counts,
    current_state,
    landing,
    quarantine,
    tagged_outputs,
)
from tests.support import (
    FolderTopicProducer,
    assert_matches_sql,
    at,
    collect_multiset,
    crash_after_writing,
    make_message,
)


@pytest.fixture
def run_roughly(spark, tmp_path, awkward_tables):
    """Run a job on a table's randomly ordered rows in three batches, crashing in the second."""

    def run(make_job, table="person_messages"):
        rows = pq.read_table(table_path(awkward_tables, table)).to_pylist()
        random.Random(0).shuffle(rows)
        producer = FolderTopicProducer(spark, tmp_path / "inbox", TABLE_SCHEMAS[table])
        make_job().run(producer.deliver(*rows[0::3]))
        crash_after_writing(make_job(), producer.deliver(*rows[1::3]))
        return make_job().run(producer.deliver(*rows[2::3]))

    return run


@pytest.mark.parametrize("in_order", [True, False])
def test_landing_deduplicates_by_partition_and_offset(
    spark, folder, run_roughly, awkward_tables, in_order
):
    table = run_roughly(lambda: landing.RawLanding(spark, folder, in_order)).table
    landed_df = table.read().drop("minute", "hour")
    assert_matches_sql(landed_df, landing.LANDED_MESSAGES_SQL, awkward_tables)
    assert table.partitions() == ["2025022823", "2025030100"]


@pytest.mark.usefixtures("either_join")
def test_deduplicates_messages_across_batches(
    spark, folder, run_roughly, awkward_tables
):
    table = run_roughly(lambda: landing.Deduplication(spark, folder)).table
    deduplicated_df = table.read().select("producer", "sent_at", "msg_key", "msg_value")
    assert_matches_sql(deduplicated_df, landing.DISTINCT_MESSAGES_SQL, awkward_tables)


@pytest.mark.parametrize("job", [landing.RawLanding, landing.Deduplication])
def test_detects_duplicate_months_later_without_scanning_other_partitions(
    spark, folder, inbox, job
):
    first, other_hour, months_later = (
        make_message(offset, "same", at(minutes), sent_at=at(minutes))
        for offset, minutes in enumerate([0, 60, 60 * 2000])
    )
    table = job(spark, folder).run(inbox.deliver(other_hour)).table
    [unrelated_file] = Path(folder).glob("*/hour=*/*/*.parquet")
    original_bytes = unrelated_file.read_bytes()
    unrelated_file.write_bytes(b"made-up damage that fails any reader")
    job(spark, folder).run(inbox.deliver(first)).run(inbox.deliver(months_later, first))
    unrelated_file.write_bytes(original_bytes)
    assert collect_multiset(table.read(), "sent_at") == {
        (at(0),): 1,
        (at(60),): 1,
        (at(60 * 2000),): 1,
    }


def test_stale_update_never_overwrites_newer_record(
    spark, folder, run_roughly, awkward_tables
):
    registry_df = read_table(spark, awkward_tables, "person_registry")
    job = run_roughly(lambda: current_state.RegistryUpdater(spark, folder, registry_df))
    assert_matches_sql(job.read(), current_state.UPDATED_REGISTRY_SQL, awkward_tables)


def test_branch_members_are_latest_records_per_key(
    spark, folder, run_roughly, awkward_tables
):
    job = run_roughly(
        lambda: current_state.BranchMembers(spark, folder), "routed_messages"
    )
    assert_matches_sql(job.read(), current_state.LIVE_TOPIC_KEYS_SQL, awkward_tables)


def test_counts_include_late_rows_without_double_counting_batches(
    spark, folder, run_roughly, awkward_tables
):
    job = run_roughly(lambda: counts.OutcomeCounter(spark, folder))
    assert_matches_sql(job.table.read(), counts.OUTCOMES_PER_MINUTE_SQL, awkward_tables)


def test_each_reject_is_quarantined_once(spark, folder, run_roughly, awkward_tables):
    job = run_roughly(lambda: quarantine.RejectCollector(spark, folder))
    assert_matches_sql(
        job.quarantine.read(), quarantine.REJECTED_MESSAGES_SQL, awkward_tables
    )


@pytest.mark.usefixtures("either_join")
def test_birth_dates_are_backfilled_once(spark, folder, run_roughly, awkward_tables):
    registry_df = read_table(spark, awkward_tables, "person_registry")
    job = run_roughly(
        lambda: quarantine.BirthDateRecoveryJob(spark, folder, registry_df)
    )
    assert_matches_sql(job.outcomes(), quarantine.RECOVERY_OUTCOMES_SQL, awkward_tables)


def test_each_tag_is_written_to_separate_partition(
    spark, folder, run_roughly, awkward_tables
):
    tagger = EveryMatchingTag(read_table(spark, awkward_tables, "route_rules"))
    outputs = run_roughly(
        lambda: tagged_outputs.TagRouter(spark, folder, tagger)
    ).outputs
    tagged_df = outputs.read().select(*POSITION_COLUMNS, "tag", "out_key", "out_value")
    assert_matches_sql(tagged_df, tagged_outputs.ALL_MATCHING_TAGS_SQL, awkward_tables)
    assert len(outputs.partitions()) == tagged_df.select("tag").distinct().count() == 4


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (closed_windows.route_closed_windows, closed_windows.CLOSED_WINDOW_SIZES_SQL),
        (landing.land_raw_messages, landing.LANDED_MESSAGES_SQL),
        (landing.drop_duplicate_messages, landing.DISTINCT_MESSAGES_SQL),
    ],
    ids=["closed windows", "landing", "deduplication"],
)
def test_unordered_input_is_processed_in_bounded_batches(
    spark, tmp_path, awkward_tables, monkeypatch, job, statement
):
    rows = pq.read_table(table_path(awkward_tables, "person_messages")).to_pylist()
    random.Random(1).shuffle(rows)
    producer = FolderTopicProducer(spark, tmp_path / "person_messages.parquet")
    batch_labels = []
    original_append = PendingRowBuffer.append
    for start in range(4):
        producer.deliver(*rows[start::4])

    def record_and_append(buffer, df, label):
        batch_labels.append(label)
        original_append(buffer, df, label)

    monkeypatch.setattr(PendingRowBuffer, "append", record_and_append)
    max_file_bytes = max(path.stat().st_size for path in producer.path.iterdir())
    with configured(
        spark,
        {TASKS_PER_BATCH_KEY: 1, "spark.sql.files.maxPartitionBytes": max_file_bytes},
    ):
        result_df = job(spark, str(tmp_path))
    assert len(batch_labels) >= 3
    assert_matches_sql(result_df, statement, awkward_tables)
