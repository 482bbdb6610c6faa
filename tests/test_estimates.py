"""Check the error bounds of approximate results against brute-force computations."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from routeflow.functions.times import to_micros
from routeflow.plans.alerts import RejectRateModel, learn_reject_alerts
from routeflow.plans.producers import approx_delay_quantiles, estimate_delay_quantiles
from routeflow.plans.rejects import reject_sample, sample_rejects
from routeflow.sources.tables import table_path
from routeflow.streaming.counts import PersonCounter, approx_distinct_persons
from tests import model
from tests.support import (
    MIDNIGHT,
    at,
    collect_multiset,
    crash_after_writing,
    collect_dicts,
    make_df,
    make_message,
    person,
)


@pytest.fixture(params=["sample_tables", "awkward_tables", "empty_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def messages(data_dir):
    return pq.read_table(table_path(data_dir, "person_messages")).to_pylist()


def floor_to_minutes(timestamp, minutes):
    return timestamp.replace(
        minute=timestamp.minute // minutes * minutes, second=0, microsecond=0
    )


def test_approx_distinct_persons_is_within_five_percent(spark, data_dir, messages):
    uids_by_group = defaultdict(list)
    for row, branch, uid, _ in model.routed(messages):
        uids_by_group[branch, floor_to_minutes(row["arrived_at"], 10)].append(uid)
    for row in collect_dicts(approx_distinct_persons(spark, data_dir)):
        uids = uids_by_group.pop((row["branch"], row["window_start"]))
        n_persons = len(set(uids) - {None})
        assert row["n_records"] == len(uids)
        assert abs(row["approx_persons"] - n_persons) <= 0.05 * n_persons
    assert not uids_by_group


def test_sketches_survive_crash_and_merge_across_batches(spark, folder, inbox):
    persons = [make_message(n, person(str(n))) for n in range(30_000)]
    crash_after_writing(PersonCounter(spark, folder), inbox.deliver(*persons[:20_000]))
    job = PersonCounter(spark, folder).run(inbox.deliver(*persons[10_000:]))
    [row] = collect_dicts(job.table.read())
    assert row["n_records"] == 40_000
    assert row["approx_persons"] == pytest.approx(30_000, rel=0.03)


def test_delay_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, messages
):
    delays_by_producer = defaultdict(list)
    for row in messages:
        if row["sent_at"]:
            delays_by_producer[row["producer"]].append(
                to_micros(row["arrived_at"] - row["sent_at"])
            )
    for row in collect_dicts(approx_delay_quantiles(spark, data_dir)):
        delays = sorted(delays_by_producer.pop(row["producer"]))
        assert row["n_rows"] == len(delays)
        assert row["p50_us"] <= row["p95_us"] <= row["p99_us"]
        for column, quantile in (("p50_us", 0.5), ("p95_us", 0.95), ("p99_us", 0.99)):
            min_rank = bisect_left(delays, row[column]) + 1
            max_rank = bisect_right(delays, row[column])
            tolerance = 0.005 * len(delays) + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * len(delays) <= max_rank + tolerance
            )
    assert not delays_by_producer


def test_delay_quantiles_stay_within_rank_error_after_merging_many_sketches(spark):
    n_rows = 3_000_000
    messages_df = spark.range(0, n_rows, 1, 300).selectExpr(
        "'busy' AS producer",
        "timestamp_micros(id) AS arrived_at",
        "timestamp_micros(0) AS sent_at",
    )
    [(_, actual_count, *quantiles)] = collect_multiset(
        estimate_delay_quantiles(messages_df)
    )
    assert actual_count == n_rows
    assert [delay / n_rows for delay in quantiles] == pytest.approx(
        [0.5, 0.95, 0.99], abs=0.003
    )


def test_reject_sample_has_up_to_twenty_distinct_records_per_group(
    spark, data_dir, messages
):
    groups = defaultdict(dict)
    for row in messages:
        if reason := model.get_reject_reason(row["msg_value"]):
            groups[row["producer"], reason][
                row["partition_no"], row["msg_offset"]
            ] = row
    samples = collect_dicts(sample_rejects(spark, data_dir))
    assert len(
        {(sample["partition_no"], sample["msg_offset"]) for sample in samples}
    ) == len(samples)
    assert Counter((sample["producer"], sample["reason"]) for sample in samples) == {
        key: min(20, len(group)) for key, group in groups.items()
    }
    for sample in samples:
        group = groups[sample["producer"], sample["reason"]]
        assert sample["group_size"] == len(group)
        assert (
            sample["msg_value"]
            == group[sample["partition_no"], sample["msg_offset"]]["msg_value"]
        )


def test_reject_sample_is_unbiased_and_deterministic_with_duplicates(spark):
    rows = [make_message(n, "torn", producer=str(n // 200)) for n in range(10_000)]
    rows_with_duplicates = (
        rows[::-1] + [row for row in rows if row["msg_offset"] % 200 < 100] * 3
    )
    sampled_offsets = collect_multiset(
        reject_sample(make_df(spark, rows)), "msg_offset"
    )
    assert sampled_offsets == collect_multiset(
        reject_sample(make_df(spark, rows_with_duplicates)), "msg_offset"
    )
    first_half_fraction = sum(
        offset % 200 < 100 for (offset,) in sampled_offsets
    ) / len(sampled_offsets)
    assert abs(first_half_fraction - 0.5) < 2 / math.sqrt(len(sampled_offsets))


def test_alerts_distinguish_reject_rate_spikes_from_baseline(spark, data_dir, messages):
    history = defaultdict(list)
    windows = defaultdict(list)
    for row in messages:
        is_rejected = model.get_reject_reason(row["msg_value"]) is not None
        if row["arrived_at"] < MIDNIGHT:
            history[row["producer"]].append(is_rejected)
        else:
            windows[row["producer"], floor_to_minutes(row["arrived_at"], 5)].append(
                is_rejected
            )
    for row in collect_dicts(learn_reject_alerts(spark, data_dir)):
        window_flags = windows.pop((row["producer"], row["window_start"]))
        history_flags = history[row["producer"]]
        assert (row["n_rows"], row["n_rejected"]) == (
            len(window_flags),
            sum(window_flags),
        )
        assert 0 <= row["expected_share"] <= 1 and row["is_alert"] is not None
        if len(history_flags) >= 200:
            baseline_rate = sum(history_flags) / len(history_flags)
            reject_rate = sum(window_flags) / len(window_flags)
            assert row["expected_share"] == pytest.approx(baseline_rate, abs=0.02)
            assert (
                row["is_alert"]
                or len(window_flags) < 30
                or reject_rate <= baseline_rate + 0.3
            )
            assert not row["is_alert"] or reject_rate > baseline_rate + 0.01
    assert not windows


def test_saved_model_detects_spikes_in_unseen_windows(spark, folder):
    rng = random.Random(0)
    baseline_rates = {"clean": 0.0, None: 0.1, "noisy": 0.5}

    def generate_messages(producer, reject_rate, minute):
        values = (
            "torn" if rng.random() < reject_rate else person() for _ in range(300)
        )
        return [
            make_message(0, value, at(minute), producer=producer) for value in values
        ]

    training_rows = [
        row
        for name, rate in baseline_rates.items()
        for row in generate_messages(name, rate, -1) * 2
    ]
    RejectRateModel.learn(make_df(spark, training_rows), folder)
    scoring_rows = [
        row
        for name, rate in {**baseline_rates, "newcomer": 0.2}.items()
        for minute in range(0, 25, 5)
        for row in generate_messages(name, rate + 0.3 * (minute == 10), minute)
    ]
    alerts_df = (
        RejectRateModel(spark, folder)
        .score(make_df(spark, scoring_rows))
        .where("is_alert")
    )
    assert collect_multiset(alerts_df, "producer", "window_start") == Counter(
        (name, at(10)) for name in [*baseline_rates, "newcomer"]
    )
