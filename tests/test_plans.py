"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from routeflow.operators.persons import decode_persons
from routeflow.plans import (
    branch_load,
    data_quality,
    offsets,
    output_audits,
    rejects,
    steps,
)
from routeflow.schemas import OFFSET_COMMITS_SCHEMA
from routeflow.session import configured
from routeflow.sources.tables import read_messages, read_table
from routeflow.streaming.takeover import TakeoverRouter
from tests.support import at, make_df, make_message, person, get_executed_plan

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
_MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with configured(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        yield


@pytest.mark.parametrize(
    "job", [steps.even_by_filter, steps.odd_by_split, steps.outgoing_records]
)
def test_routing_plan_has_no_shuffle_or_python_udf(spark, sample_tables, job):
    assert not re.search(
        "Exchange|Python|Arrow", get_executed_plan(job(spark, sample_tables))
    )


@pytest.mark.parametrize(
    "job",
    [
        steps.outgoing_records,
        branch_load.hot_output_keys,
        data_quality.doubtful_birth_dates,
        data_quality.stated_age_drift,
        output_audits.audit_routed_messages,
    ],
)
def test_messages_are_parsed_once_and_codegen_fits_jit_limit(
    spark, sample_tables, job, capsys
):
    with configured(spark, {"spark.sql.adaptive.enabled": "false"}):
        result_df = job(spark, sample_tables)
        # The second from_json is the fallback parse for ambiguous messages.
        assert get_executed_plan(result_df).count("from_json(") == 2
        result_df.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < _MAX_COMPILED_METHOD_BYTES


def test_parser_allows_predicate_pushdown_and_column_pruning(spark, sample_tables):
    persons_df = decode_persons(read_messages(spark, sample_tables))
    plan = get_executed_plan(persons_df.where("partition_no = 3").select("uid"))
    assert "EqualTo(partition_no,3)" in plan
    assert "ReadSchema: struct<partition_no:bigint,msg_value:string>" in plan


def test_offset_audit_reads_only_partition_and_offset_columns(spark, sample_tables):
    plan = get_executed_plan(offsets.audit_topic_offsets(spark, sample_tables))
    assert "ReadSchema: struct<partition_no:bigint,msg_offset:bigint>" in plan


@pytest.mark.parametrize("report", [branch_load.hottest_keys, rejects.reject_sample])
def test_top_n_reports_use_partial_window_group_limit(spark, sample_tables, report):
    result_df = report(read_table(spark, sample_tables, "person_messages"))
    assert re.search("WindowGroupLimit .* Partial", get_executed_plan(result_df))


def test_takeover_pushes_down_starting_offset_filters(spark, folder, inbox, capsys):
    commits_df = make_df(
        spark, [("old", n, 70 + n, at()) for n in range(3)], OFFSET_COMMITS_SCHEMA
    )
    router = TakeoverRouter(spark, folder, commits=commits_df, group_id="old")
    query = router.start(inbox.deliver(make_message(99, person())))
    router.wait(query)
    query.explain()
    pushed_filters = capsys.readouterr().out.partition("PushedFilters")[2]
    assert all(
        f"GreaterThanOrEqual(msg_offset,{70 + n})" in pushed_filters for n in range(3)
    )
