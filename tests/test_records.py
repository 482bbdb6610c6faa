import json
from collections import Counter

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeflow.functions.json_objects import field_types, strip_string_values
from routeflow.operators.persons import (
    decode_persons,
    make_pii_masker,
    parse_persons,
    with_age,
    with_output,
)
from routeflow.operators.records import parse_records, record_to_json
from routeflow.session import configured
from tests import corpus, model
from tests.support import (
    MIDNIGHT,
    collect_multiset,
    collect_dicts,
    make_df,
    make_message,
    person,
)


def make_messages_df(spark, values):
    return make_df(
        spark, [make_message(offset, value) for offset, value in enumerate(values)]
    )


def assert_agrees_with_model(spark, values):
    parsed_df = with_output(with_age(parse_persons(make_messages_df(spark, values))))
    rows = collect_dicts(
        parsed_df.withColumn(
            "types", field_types(strip_string_values(F.col("msg_value")))
        )
    )
    assert len(rows) == len(values)
    for row in rows:
        payload = row["msg_value"]
        assert row["reason"] == model.get_reject_reason(payload), payload
        if record := model.record(payload, MIDNIGHT.date()):
            assert row["out_value"] == model.serialize_person(record), payload
            assert (row["out_key"], row["branch"]) == (
                record["uid"],
                model.branch(record),
            ), payload
        types = [
            (field["field_name"], field["json_type"]) for field in row["types"] or []
        ]
        fields = model.parse_json_object(payload) or {}
        assert types == [
            (name, model.json_type(value)) for name, value in fields.items()
        ], payload


@pytest.mark.parametrize("reason", corpus.VALUES_BY_REASON)
def test_assigns_first_matching_reject_reason(spark, reason):
    values = corpus.VALUES_BY_REASON[reason]
    actual = collect_multiset(
        parse_persons(make_messages_df(spark, values)), "msg_value", "reason"
    )
    assert actual == Counter((value, reason) for value in values)


@pytest.mark.parametrize("ansi", [True, False])
def test_parsing_preserves_original_field_text(spark, ansi):
    with configured(spark, {"spark.sql.ansi.enabled": ansi}):
        assert_agrees_with_model(spark, corpus.VALUES)


_SPACE = st.sampled_from(["", "", "", " ", "\n\t"])
_STRING = st.builds(
    lambda text, escape: json.dumps(text, ensure_ascii=escape),
    st.text('a1 .-"\\/{}[]:,tfn\n\x00\x1fé😀', max_size=6),
    st.booleans(),
)
_NUMBER = st.from_regex(
    r"-?(0|[1-9][0-9]{0,10})(\.[0-9]{1,3})?([eE][+-]?[0-9])?", fullmatch=True
)
_SCALAR = (
    _STRING
    | _NUMBER
    | _NUMBER.map(json.dumps)
    | st.sampled_from(["true", "false", "null"])
)
_VALUE = (
    _SCALAR | _SCALAR | _SCALAR.map("[{}]".format) | _SCALAR.map('{{"uid":{}}}'.format)
)
_NAME = st.sampled_from(
    ['"uid"', '"name"', '"address"', '"age"', '"age"', r'"\u0061ge"', '"x"']
)
_FIELD = st.tuples(_SPACE, _NAME, _SPACE, st.just(":"), _SPACE, _VALUE, _SPACE).map(
    "".join
)


@st.composite
def damaged_messages(draw):
    """Generate a payload plus variants with one character deleted or inserted at each position."""
    fields = draw(
        st.permutations([*draw(st.lists(_FIELD, max_size=3)), '"dob":"31-02-1999"'])
    )
    payload = "{" + ",".join(fields) + "}"
    extra_char = draw(st.sampled_from('"\\{}[]:, 0-.et\n'))
    positions = range(len(payload))
    deletions = [payload[:pos] + payload[pos + 1 :] for pos in positions]
    return [
        payload,
        *deletions,
        *(payload[:pos] + extra_char + payload[pos:] for pos in positions),
    ]


def test_fuzzed_messages_match_model(spark):
    values = set()

    @settings(
        max_examples=400,
        derandomize=True,
        database=None,
        deadline=None,
        phases=[Phase.generate],
        suppress_health_check=list(HealthCheck),
    )
    @given(damaged_messages())
    def collect_examples(payloads):
        values.update(payloads)

    collect_examples()
    assert_agrees_with_model(spark, sorted(values))


def test_large_messages_are_parsed_without_truncation(spark):
    # Stress the regexes with long runs of escapes, many fields and unterminated strings.
    values = [
        person(uid=1.5, address='\\"\n' * 300_000),
        '{"uid":1.50,' + '"name":"x",' * 50_000 + '"dob":"01-01-2000"}',
        person(extra=[[number, "x"] for number in range(50_000)]),
        '{"uid":1.50} "' + '\\"' * 300_000,
        person(address="x" * 21_000_000),
    ]
    assert_agrees_with_model(spark, values)


def test_parses_and_serializes_custom_flat_schema(spark):
    schema = StructType.fromDDL("`a.b` string, n bigint, x double, ok boolean")
    expected = {
        '{"a.b":1.0,"n":9007199254740993,"x":1.5,"ok":true}': (
            '{"a.b":"1.0","n":9007199254740993,"x":1.5,"ok":true}'
        ),
        '{"n":" -3 ","x":"1e2","ok":" false"}': '{"a.b":null,"n":-3,"x":100.0,"ok":false}',
        '{"n":9223372036854775807}': '{"a.b":null,"n":9223372036854775807,"x":0.0,"ok":false}',
        "{}": '{"a.b":null,"n":0,"x":0.0,"ok":false}',
        '{"n":9223372036854775808}': "bad_value",
        '{"x":"1d"}': "bad_value",
        '{"ok":1}': "bad_value",
        '{"a.b":[]}': "nested_value",
    }
    parsed_df = parse_records(make_messages_df(spark, expected), schema)
    reason_or_json = F.coalesce("reason", record_to_json(F.col("record"), schema))
    assert collect_multiset(parsed_df, "msg_value", reason_or_json) == Counter(
        expected.items()
    )


def test_rejects_nested_schema(spark):
    with pytest.raises(ValueError, match="array<int>"):
        parse_records(
            make_messages_df(spark, []), StructType.fromDDL("numbers array<int>")
        )


def test_pii_masking_changes_message_but_not_branch(spark):
    values = [person("abc", name="Ada", address="1 Row"), person(None)]
    masked_df = with_output(
        decode_persons(make_messages_df(spark, values)), make_pii_masker(salt="")
    )
    digest = "ba7816bf8f01cfea414140de5dae2223b00361a396177a9cb410ff61f20015ad"
    json_suffix = '"name":null,"address":null,"dob":"01-01-2001","age":24}'
    assert collect_multiset(masked_df, "branch", "out_key", "out_value") == {
        ("even", digest, f'{{"uid":"{digest}",{json_suffix}'): 1,
        ("even", None, f'{{"uid":null,{json_suffix}'): 1,
    }
