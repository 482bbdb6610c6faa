"""Test reports and audits on small inputs against hand-computed results."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from routeflow.plans import (
    branch_load,
    corrections,
    data_quality,
    decoding,
    offsets,
    output_audits,
    producers,
    rejects,
)
from routeflow.schemas import TABLE_SCHEMAS
from routeflow.sinks.topics import FolderTopicSink
from routeflow.sources.tables import table_path
from routeflow.streaming import current_state, router
from tests.support import (
    EVEN_DOB,
    LEAP_DOB,
    ODD_DOB,
    make_arrow_table,
    at,
    collect_multiset,
    make_message,
    person,
)


@pytest.fixture
def rows_of(spark, tmp_path):
    """Run a job on tables given as lists of rows and return its output as a multiset."""

    def run(job, person_messages=(), **tables):
        for name, rows in (tables | {"person_messages": person_messages}).items():
            pq.write_table(
                make_arrow_table(rows, TABLE_SCHEMAS[name]), table_path(tmp_path, name)
            )
        return collect_multiset(job(spark, str(tmp_path)))

    return run


def make_input_messages(*values, **columns):
    return [
        make_message(offset, value, **columns) for offset, value in enumerate(values)
    ]


def make_published_records(*records):
    """Build records one second apart from (topic, key, value) tuples."""
    return [(topic, 0, n, at(0, n), *rest) for n, (topic, *rest) in enumerate(records)]


def make_file_lines(path, *texts, job="split", branch="even"):
    return [
        (path, line_no, job, branch, at(), text)
        for line_no, text in enumerate(texts, 1)
    ]


def make_person_json(uid, dob=EVEN_DOB, age=24):
    return f'{{"uid":"{uid}","name":null,"address":null,"dob":"{dob}","age":{age}}}'


def test_consumer_lag_counts_existing_offsets_from_latest_commit(rows_of):
    messages = [
        make_message(n, None, at(n)) for n in (1, 4, 4, 9)
    ] + make_input_messages(None, partition_no=1)
    commits = [
        ("g", 0, 10, at(0)),
        ("g", 0, 5, at(1)),
        ("g", 0, 2, at(1)),
        ("g", 7, 0, at()),
    ]
    commits += [("done", 0, 10, at()), ("done", 1, 1, at())]
    assert rows_of(offsets.consumer_lag, messages, offset_commits=commits) == Counter(
        [("g", 0, 2, 2, at(4)), ("g", 1, None, 1, at()), ("done", 0, 10, 0, None)]
        + [("done", 1, 1, 0, None)]
    )


def test_offset_audit_distinguishes_duplicates_from_gaps(rows_of):
    messages = [
        make_message(n, None) for n in (3, 4, 4, 4, 6, 200)
    ] + make_input_messages(None, partition_no=1)
    assert rows_of(offsets.audit_topic_offsets, messages) == Counter(
        [(0, 3, 200, 4, 2, 2, 194, 193), (1, 0, 0, 1, 0, 0, 0, 0)]
    )


def test_rewind_is_later_commit_with_lower_offset(rows_of):
    commits = [
        ("g", 0, 5, at(0)),
        ("g", 0, 9, at(1)),
        ("g", 0, 12, at(2)),
        ("g", 0, 7, at(2)),
    ]
    commits += [("g", 0, 7, at(3)), ("h", 0, 1, at(4))]
    assert rows_of(offsets.commit_rewinds, offset_commits=commits) == {
        ("g", 0, at(2), 9, 7): 1
    }


def test_reports_producer_gaps_of_at_least_three_minutes_including_leading_and_trailing(
    rows_of,
):
    arrivals = [(None, 0), ("a", 3), ("a", 6), ("a", 11), (None, 14)]
    messages = [
        make_message(0, None, at(minute, 59), producer=name)
        for name, minute in arrivals
    ]
    assert rows_of(producers.producer_silences, messages) == Counter(
        [("a", at(0), at(3), 3), ("a", at(7), at(11), 4), ("a", at(12), at(15), 3)]
    )


def test_lateness_is_measured_from_window_end(rows_of):
    arrivals = [at(0, 59), at(1), at(1, 10), at(61)]
    messages = [make_message(0, person(), time, sent_at=at(0, 30)) for time in arrivals]
    late_counts = {0: 3, 10: 2, 60: 1, 600: 1, 3600: 1, 86_400: 0}
    assert rows_of(producers.late_records_by_allowance, messages) == Counter(
        (None, 4, seconds, n, n / 4) for seconds, n in late_counts.items()
    )


def test_distinguishes_producer_retries_from_redeliveries_by_offset(rows_of):
    with_sent_at = [
        make_message(offset, "same", sent_at=at(), producer="p")
        for offset in (1, 1, 1, 2)
    ]
    without_sent_at = [make_message(offset, "same", producer="p") for offset in (3, 4)]
    assert rows_of(
        producers.duplicates_by_producer, with_sent_at + without_sent_at
    ) == {("p", 3, 1, 2): 1}


def test_each_valid_record_has_exactly_one_rekeying_category(rows_of):
    keys_and_uids = [
        ("a", "a"),
        ("", "a"),
        ("A", "a"),
        *[(None, "")] * 3,
        *[("a", None)] * 4,
    ]
    messages = [make_message(0, person(uid), msg_key=key) for key, uid in keys_and_uids]
    assert rows_of(
        producers.rekeying_by_producer, messages + make_input_messages("{")
    ) == {(None, 1, 2, 3, 4): 1}


def test_hot_keys_are_ranked_per_branch_with_null_uids_in_total(rows_of):
    messages = make_input_messages(
        *map(person, ["z", "z", "a", "B", None]), person("z", ODD_DOB), "{"
    )
    assert rows_of(branch_load.hot_output_keys, messages) == Counter(
        [("even", 1, "z", 2, 0.4), ("even", 2, "B", 1, 0.2), ("even", 3, "a", 1, 0.2)]
        + [("odd", 1, "z", 1, 1.0)]
    )


def test_age_distribution_counts_records_and_distinct_people(rows_of):
    messages = make_input_messages(
        *map(person, ["a", "a", "", None]), person("a", "01-01-2029"), "{"
    )
    assert rows_of(branch_load.age_distribution, messages) == Counter(
        [(24, "even", 4, 2, 0.8), (-3, "odd", 1, 1, 0.2)]
    )


def test_age_drift_includes_only_records_with_stated_age(rows_of):
    ages = [24, 24.9, " 22 ", 0, 25, -(2**31), None, "", "null"]
    messages = make_input_messages(*(person(age=age) for age in ages), person())
    assert rows_of(data_quality.stated_age_drift, messages) == {
        (None, 6, 4, 1, 2**31 + 24): 1
    }


def test_suspicious_birth_date_reports_first_failed_check(rows_of):
    dobs = [
        "02-03-2025",
        "31-02-1904",
        "29-02-2001",
        "29-02-2000",
        "02-03-1904",
        "01-03-2025",
    ]
    messages = make_input_messages(*(person("p", dob) for dob in dobs))
    assert rows_of(data_quality.doubtful_birth_dates, messages * 2) == Counter(
        [(0, 0, "p", dobs[0], 0, "future"), (0, 1, "p", dobs[1], 121, "too_old")]
        + [(0, 2, "p", dobs[2], 24, "no_such_day")]
    )


def test_day_month_order_is_inferred_from_unambiguous_dates(rows_of):
    dobs = [
        "13-01-2000",
        "01-13-2000",
        "12-31-0000",
        "01-02-2000",
        "02-02-2000",
        "13-13-2000",
    ]
    messages = make_input_messages(
        *(person("p", dob) for dob in dobs), producer="us"
    ) + make_input_messages(person())
    assert rows_of(data_quality.detect_swapped_day_month, messages) == Counter(
        [("us", 1, 2, 1, "month_first"), (None, 0, 0, 0, "unknown")]
    )


def test_reject_rates_are_relative_to_producer_message_total(rows_of):
    values = [None, person(), "{", person(dob="x", extra=1)]
    messages = [
        make_message(n, value, at(n), producer="p") for n, value in enumerate(values)
    ]
    assert rows_of(
        rejects.reject_reasons_by_producer, messages + make_input_messages(person())
    ) == Counter(
        [
            ("p", "malformed", 2, 0.5, at(0), at(2)),
            ("p", "unknown_field", 1, 0.25, at(3), at(3)),
        ]
    )


def test_alternate_schema_is_routed_by_its_own_field(rows_of):
    events = enumerate(
        ['{"k":-7.9}', '{"k":1,"k":" 4 "}x', "{}", '{"K":1}', '{"k":3e9}', "[]"]
    )
    assert rows_of(decoding.route_other_schema, events=events) == Counter(
        [(0, "odd", '{"k":-7}'), (1, "even", '{"k":4}'), (2, "even", '{"k":0}')]
        + [(3, "unknown_field", None), (4, "bad_value", None), (5, "malformed", None)]
    )


def test_line_routed_differently_by_filter_and_split_is_reported_in_both_branches(
    rows_of,
):
    lines = make_file_lines("f", "same", "twice", "twice", "moved", "", job="filter")
    lines += make_file_lines("s", "same", "twice", None) + make_file_lines(
        "o", "moved", branch="odd"
    )
    assert rows_of(
        output_audits.compare_filter_and_split, window_lines=lines
    ) == Counter(
        [("even", "twice", 2, 1), ("even", "moved", 1, 0), ("odd", "moved", 0, 1)]
    )


def test_topics_are_reconciled_with_files_from_both_jobs(rows_of):
    records = make_published_records(
        *(("even", None, text) for text in ["both", "both", "few", "lost", None])
    )
    lines = make_file_lines("s", "both", "few", "few", "extra") + make_file_lines(
        "f", "both", job="filter"
    )
    tables = {"routed_messages": records * 2, "window_lines": lines}
    assert rows_of(output_audits.reconcile_topics_with_files, **tables) == Counter(
        [
            ("even", "few", 1, 2, "count_differs"),
            ("even", "lost", 1, 0, "missing_in_files"),
        ]
        + [("even", "extra", 0, 1, "missing_in_topic")]
    )


def test_routed_message_audit_reports_first_failed_check(rows_of):
    records = make_published_records(
        *[
            ("even", "a", "{"),
            ("odd", "b", person("a")),
            ("odd", "b", make_person_json("a")),
        ],
        *[
            ("even", "A", make_person_json("a")),
            ("even", None, person(None, age="24")),
            ("odd", "a", None),
        ],
    )
    assert rows_of(
        output_audits.audit_routed_messages, routed_messages=records * 2
    ) == Counter(
        [("even", 0, 0, "invalid", None), ("odd", 0, 1, "wrong_age", 24)]
        + [("odd", 0, 2, "wrong_branch", 24), ("even", 0, 3, "wrong_key", 24)]
    )


def test_line_audit_flags_unreadable_lines_and_ignores_empty_lines(rows_of):
    lines = make_file_lines(
        "f",
        make_person_json("a"),
        "",
        None,
        make_person_json("a", LEAP_DOB),
        make_person_json("a", ODD_DOB, 25),
    )
    assert rows_of(output_audits.audit_window_lines, window_lines=lines) == Counter(
        [
            ("f", 3, "invalid", None),
            ("f", 4, "wrong_age", 25),
            ("f", 5, "wrong_branch", 25),
        ]
    )


def test_files_with_same_lines_in_same_window_are_duplicates(rows_of):
    lines = (
        make_file_lines("a", "x", "y")
        + make_file_lines("b", "y", "", "x")
        + make_file_lines("c", "x", "x")
    )
    lines += make_file_lines("d", "x", "y", branch="odd")
    duplicates = rows_of(output_audits.repeated_window_files, window_lines=lines)
    assert duplicates == {("b", "split", "even", at(), 2, "a"): 1}


def test_branch_members_are_keys_whose_latest_record_is_not_a_tombstone(rows_of):
    records = make_published_records(
        *[
            ("even", "both", "1"),
            ("odd", "both", "2"),
            ("odd", None, "3"),
            ("even", "", "4"),
        ],
        *[("even", "", None), ("odd", "", None), ("odd", "", "back")],
    )
    assert rows_of(
        current_state.current_branch_members, routed_messages=records
    ) == Counter(
        [("even", "both", "1", at(), True), ("odd", "both", "2", at(0, 1), True)]
        + [("odd", "", "back", at(0, 6), False)]
    )


def test_corrections_restore_people_without_reverting_deletes(rows_of):
    records = make_published_records(
        *[("even", "torn", make_person_json("torn")), ("even", "torn", '{"uid":"to')],
        *[
            ("even", "host", make_person_json("host")),
            ("even", "host", make_person_json("guest")),
        ],
        ("even", "respelled", person("respelled", age=24)),
        ("odd", "misplaced", make_person_json("misplaced", age=25)),
        *[
            ("even", "twice", make_person_json("twice")),
            ("odd", "twice", make_person_json("twice")),
        ],
        *[("odd", "deleted", make_person_json("deleted")), ("odd", "deleted", None)],
        ("odd", "noise", "never valid"),
    )
    restored = [
        ("even", uid, make_person_json(uid))
        for uid in ("torn", "host", "guest", "misplaced")
    ]
    tombstones = [("odd", key, None) for key in ("misplaced", "twice", "noise")]
    actual = rows_of(corrections.correct_routed_topics, routed_messages=records)
    assert actual == Counter(restored + tombstones)


def test_topic_output_matches_file_output_with_custom_settings(
    spark, rows_of, folder, monkeypatch
):
    monkeypatch.setattr(router, "scratch_folder", lambda spark, label: folder)
    messages = [
        make_message(n, person("a", LEAP_DOB), at(minute))
        for n, minute in enumerate([-61, -7])
    ]
    before_birthday = make_person_json("a", LEAP_DOB, 24)
    after_birthday = make_person_json("a", LEAP_DOB, 25)
    assert rows_of(router.route_with_settings, messages) == Counter(
        [("people_even", at(-65), at(-60), "a", before_birthday)]
        + [("people_odd", at(-10), at(-5), "a", after_birthday)]
    )
    assert collect_multiset(
        FolderTopicSink(spark, f"{folder}/topics").read()
    ) == Counter(
        [
            (0, 0, "people_even", "a", before_birthday),
            (0, 1, "people_odd", "a", after_birthday),
        ]
    )
