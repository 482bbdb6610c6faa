"""Compare every job that has an exact result against the reference SQL defined in its module."""

import pytest

from routeflow.plans import (
    addresses,
    aliases,
    branch_load,
    corrections,
    data_quality,
    decoding,
    history,
    offsets,
    output_audits,
    producers,
    registry,
    rejects,
    steps,
)
from routeflow.streaming import (
    closed_windows,
    counts,
    current_state,
    event_time,
    function_outputs,
    landing,
    quarantine,
    router,
    tagged_outputs,
    takeover,
)
from tests.support import assert_matches_sql

SQL_BY_QUERY = {
    addresses.flat_map_records: addresses.ADDRESS_PIECES_SQL,
    aliases.link_person_aliases: aliases.ALIAS_GROUPS_SQL,
    branch_load.age_distribution: branch_load.AGE_COUNTS_SQL,
    branch_load.hot_output_keys: branch_load.HOTTEST_KEYS_SQL,
    closed_windows.route_closed_windows: closed_windows.CLOSED_WINDOW_SIZES_SQL,
    corrections.correct_routed_topics: corrections.TOPIC_CORRECTIONS_SQL,
    counts.window_outcome_counts: counts.OUTCOMES_PER_MINUTE_SQL,
    current_state.current_branch_members: current_state.LIVE_TOPIC_KEYS_SQL,
    current_state.upsert_person_registry: current_state.UPDATED_REGISTRY_SQL,
    data_quality.detect_swapped_day_month: data_quality.DATE_FORMATS_SQL,
    data_quality.doubtful_birth_dates: data_quality.IMPLAUSIBLE_BIRTH_DATES_SQL,
    data_quality.profile_message_fields: data_quality.FIELD_PROFILE_SQL,
    data_quality.stated_age_drift: data_quality.AGE_MISMATCHES_SQL,
    decoding.decode_person_records: decoding.PERSON_RECORDS_SQL,
    decoding.route_other_schema: decoding.EVENT_OUTCOMES_SQL,
    decoding.validate_messages: decoding.VALIDATION_RESULTS_SQL,
    event_time.route_by_event_time: event_time.EVENT_TIME_ASSIGNMENTS_SQL,
    function_outputs.route_by_function: function_outputs.BRANCHES_AND_ADDRESS_PARTS_SQL,
    history.branch_switches: history.BRANCH_SWITCHES_SQL,
    history.person_change_history: history.PERSON_VERSIONS_SQL,
    landing.drop_duplicate_messages: landing.DISTINCT_MESSAGES_SQL,
    landing.land_raw_messages: landing.LANDED_MESSAGES_SQL,
    offsets.audit_topic_offsets: offsets.OFFSET_COVERAGE_SQL,
    offsets.commit_rewinds: offsets.OFFSET_REWINDS_SQL,
    offsets.consumer_lag: offsets.CONSUMER_LAG_SQL,
    output_audits.audit_routed_messages: output_audits.RECORD_ERRORS_SQL,
    output_audits.audit_window_lines: output_audits.LINE_ERRORS_SQL,
    output_audits.compare_filter_and_split: output_audits.JOB_DIFFERENCES_SQL,
    output_audits.reconcile_topics_with_files: output_audits.SINK_DIFFERENCES_SQL,
    output_audits.repeated_window_files: output_audits.DUPLICATE_FILES_SQL,
    producers.duplicates_by_producer: producers.DUPLICATE_COUNTS_SQL,
    producers.late_records_by_allowance: producers.LATE_COUNTS_SQL,
    producers.producer_silences: producers.INACTIVITY_GAPS_SQL,
    producers.rekeying_by_producer: producers.KEY_CHANGES_SQL,
    quarantine.fill_dob_from_registry: quarantine.RECOVERY_OUTCOMES_SQL,
    quarantine.quarantine_rejects: quarantine.REJECTED_MESSAGES_SQL,
    registry.derive_ages: registry.REGISTRY_AGES_SQL,
    registry.reroute_after_birthdays: registry.BIRTHDAY_MOVES_SQL,
    registry.serialize_person_json: registry.REGISTRY_MESSAGES_SQL,
    rejects.reject_reasons_by_producer: rejects.REASONS_BY_PRODUCER_SQL,
    rejects.repair_rejects: rejects.REPAIR_OUTCOMES_SQL,
    router.route_by_filters: router.TOPIC_AND_FILE_CONTENTS_SQL,
    router.route_by_split: router.TOPIC_AND_FILE_CONTENTS_SQL,
    router.route_masked_records: router.MASKED_RECORDS_SQL,
    router.route_with_settings: router.PARIS_SITE_RECORDS_SQL,
    steps.even_by_filter: steps.EVEN_PERSONS_SQL,
    steps.even_by_split: steps.EVEN_PERSONS_SQL,
    steps.keys_and_values: steps.KEYS_AND_VALUES_SQL,
    steps.odd_by_filter: steps.ODD_PERSONS_SQL,
    steps.odd_by_split: steps.ODD_PERSONS_SQL,
    steps.outgoing_lines: steps.OUTGOING_LINES_SQL,
    steps.outgoing_records: steps.OUTGOING_RECORDS_SQL,
    steps.parsed_fields: steps.PARSED_FIELDS_SQL,
    tagged_outputs.fan_out_by_rules: tagged_outputs.ALL_MATCHING_TAGS_SQL,
    tagged_outputs.split_by_rules: tagged_outputs.FIRST_MATCHING_RULES_SQL,
    takeover.route_from_commits: takeover.RECORDS_AFTER_COMMITS_SQL,
}


@pytest.mark.parametrize("tables", ["sample_tables", "awkward_tables", "empty_tables"])
@pytest.mark.parametrize("job", SQL_BY_QUERY, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, tables):
    data_dir = request.getfixturevalue(tables)
    assert_matches_sql(job(spark, data_dir), SQL_BY_QUERY[job], data_dir)
