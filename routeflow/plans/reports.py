"""Reports and audits, keyed by name. Each takes a SparkSession and a data directory."""

from routeflow.plans import (
    alerts,
    aliases,
    branch_load,
    data_quality,
    decoding,
    history,
    offsets,
    output_audits,
    producers,
    rejects,
)

REPORTS = {
    report.__name__: report
    for report in (
        alerts.learn_reject_alerts,
        aliases.link_person_aliases,
        branch_load.age_distribution,
        branch_load.hot_output_keys,
        data_quality.detect_swapped_day_month,
        data_quality.doubtful_birth_dates,
        data_quality.profile_message_fields,
        data_quality.stated_age_drift,
        decoding.validate_messages,
        history.branch_switches,
        history.person_change_history,
        offsets.audit_topic_offsets,
        offsets.commit_rewinds,
        offsets.consumer_lag,
        output_audits.audit_routed_messages,
        output_audits.audit_window_lines,
        output_audits.compare_filter_and_split,
        output_audits.reconcile_topics_with_files,
        output_audits.repeated_window_files,
        producers.approx_delay_quantiles,
        producers.duplicates_by_producer,
        producers.late_records_by_allowance,
        producers.producer_silences,
        producers.rekeying_by_producer,
        rejects.reject_reasons_by_producer,
        rejects.sample_rejects,
    )
}
