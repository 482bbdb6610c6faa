"""Parse JSON messages into typed records and serialize them back, for any flat schema.

A message is accepted unless one of these applies; the first match is its reject ``reason``:

``malformed``      it is null or does not begin with a complete, strict JSON object
``unknown_field``  it has a field that is not in the schema (case-sensitive)
``nested_value``   a string field contains an object or an array
``bad_value``      a non-string field contains a value that cannot be cast to its type

Trailing text after the object is ignored, and duplicate fields resolve to the last value. String
fields accept numbers and booleans verbatim. Other fields also accept quoted values, and integer
fields truncate fractional numbers.

Nearly all messages are parsed only once. Only those with a duplicate field or an ambiguous value
are reparsed and validated against each rule.
"""

from __future__ import annotations

import operator
from functools import cache, partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from routeflow.functions import json_objects
from routeflow.functions.evaluation import evaluate_once, let


class _FieldType(NamedTuple):
    default: object
    plain_spelling: str | None = None


# Supported types: the default written for nulls, and a regex for text that is known to be valid.
_FIELD_TYPES = {
    StringType(): _FieldType(None),
    IntegerType(): _FieldType(0, r"\A-?[0-9]{1,9}\z"),
    LongType(): _FieldType(0, r"\A-?[0-9]{1,18}\z"),
    DoubleType(): _FieldType(0.0, r"\A-?[0-9]++(?:\.[0-9]++)?\z"),
    BooleanType(): _FieldType(False, r"\A(?:true|false)\z"),
}
_INTEGER_BITS = {IntegerType(): 32, LongType(): 64}

_PARSED, _READING = "_parsed", "_reading"

_PADDED = r"\A[\x00-\x20]*+(?:{})[\x00-\x20]*+\z"
_NO_VALUE = _PADDED.format("null|")
_INTEGER = _PADDED.format(r"[+-]?[0-9]++")
_DECIMAL = _PADDED.format(r"[+-]?[0-9]++(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?")
_BOOLEAN = _PADDED.format("true|false")


def parse_records(
    messages: DataFrame, schema: StructType, value: str = "msg_value"
) -> DataFrame:
    """Parse each message once and add ``record``, ``reason`` and ``has_nested`` columns.

    ``record`` is a struct of the schema's fields, each null if missing or unparseable; it is also
    populated for rejected messages. ``reason`` is null for an accepted message. ``has_nested``
    flags a nested value in a string field, even when another reject reason takes precedence.
    """
    parse_expr, output_columns = _build_parse_expressions(schema, value)
    parsed = messages.withColumn(_PARSED, json_objects.parse_object(F.col(value)))
    return (
        evaluate_once(parsed, _READING, parse_expr)
        .withColumns(output_columns)
        .drop(_PARSED, _READING)
    )


def read_text_field(
    messages: DataFrame, schema: StructType, field_name: str, value: str = "msg_value"
) -> DataFrame:
    """Add a string field as a column for every well-formed message, even if it fails validation."""
    parsed = parse_records(messages, schema, value)
    return parsed.select(
        *messages.columns, F.col("record")[field_name].alias(field_name)
    )


def filter_accepted(parsed: DataFrame) -> DataFrame:
    """Return the rows with no reject reason."""
    return parsed.where("reason IS NULL")


def filter_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rows with a reject reason."""
    return parsed.where("reason IS NOT NULL")


def record_to_json(record: Column, schema: StructType) -> Column:
    """Serialize a struct to one JSON line in schema order. Null strings stay; null numbers are 0."""
    fields = [
        F.coalesce(
            record[field.name], F.lit(_field_type(field.dataType).default)
        ).alias(field.name)
        for field in schema
    ]
    return F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})


@cache
def _build_parse_expressions(
    schema: StructType, value: str
) -> tuple[Column, dict[str, Column]]:
    """Build the parse expression and the output columns derived from it.

    Cached because building them takes longer than evaluating them on a small micro-batch.
    """
    parse_result = F.col(_READING)
    fields = (
        F.get(parse_result, index).cast(field.dataType).alias(field.name)
        for index, field in enumerate(schema)
    )
    return _parse_fields(schema, F.col(value)), {
        "record": F.struct(*fields),
        "reason": F.get(parse_result, len(schema)),
        "has_nested": F.get(parse_result, len(schema) + 1).isNotNull(),
    }


def _parse_fields(schema: StructType, json_text: Column) -> Column:
    """Return an array of each field's text, the reject reason, and a nested-value flag if set."""
    parsed = F.col(_PARSED)
    values = [parsed[name] for name in schema.names]
    has_extra_fields = F.size(parsed) > sum(
        (parsed[name].isNotNull() | F.map_contains_key(parsed, name)).cast("int")
        for name in schema.names
    )
    has_duplicate_keys = has_extra_fields & (
        F.size(F.array_distinct(F.map_keys(parsed))) < F.size(parsed)
    )
    needs_reparse = _any_of([has_duplicate_keys, *map(_needs_reparse, schema, values)])
    validated = let(
        json_objects.parse_tagged_fields(json_text), partial(_validate_fields, schema)
    )
    reason = F.when(parsed.isNull(), "malformed").when(
        has_extra_fields, "unknown_field"
    )
    return F.when(needs_reparse, validated).otherwise(F.array(*values, reason))


def _needs_reparse(field: StructField, value: Column) -> Column:
    valid_pattern = _field_type(field.dataType).plain_spelling
    return (
        ~value.rlike(valid_pattern)
        if valid_pattern
        else json_objects.may_be_altered(value)
    )


def _validate_fields(schema: StructType, fields: Column) -> Column:
    """Validate a well-formed message's ``parse_tagged_fields`` output against the schema.

    Returns an array with the same layout as ``_parse_fields``.
    """

    def apply_rules(last_values: Column) -> Column:
        values = []
        nested_checks = []
        bad_value_checks = []
        for index, field in enumerate(schema):
            value = last_values[index]
            text = json_objects.untag_value(value)
            is_nested = value.startswith("{") | value.startswith("[")
            if field.dataType == StringType():
                values.append(text)
                nested_checks.append(is_nested)
            else:
                typed_value = _cast_field(
                    field.dataType, text, is_quoted=value.startswith('"')
                )
                values.append(typed_value.cast("string"))
                bad_value_checks.append(
                    is_nested | (typed_value.isNull() & ~text.rlike(_NO_VALUE))
                )
        nested_reason = F.when(_any_of(nested_checks), "nested_value")
        reason = F.coalesce(
            F.when(
                F.exists(fields.key, lambda name: ~name.isin(schema.names)),
                "unknown_field",
            ),
            nested_reason,
            F.when(_any_of(bad_value_checks), "bad_value"),
        )
        return F.array(*values, reason, nested_reason)

    names = F.array(*map(F.lit, schema.names))
    return let(
        F.transform(names, partial(json_objects.last_field, fields)).value, apply_rules
    )


def _cast_field(data_type: DataType, text: Column, is_quoted: Column) -> Column:
    if data_type not in _INTEGER_BITS:
        pattern = _BOOLEAN if data_type == BooleanType() else _DECIMAL
        return F.when(text.rlike(pattern), text.try_cast(data_type))
    limit = 2 ** (_INTEGER_BITS[data_type] - 1)
    number = text.try_cast("double")
    return F.when(text.rlike(_INTEGER), text.try_cast(data_type)).when(
        ~is_quoted & number.between(-limit, limit - 1), number.try_cast(data_type)
    )


def _any_of(conditions: list[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def _field_type(data_type: DataType) -> _FieldType:
    if data_type not in _FIELD_TYPES:
        supported = ", ".join(dtype.simpleString() for dtype in _FIELD_TYPES)
        raise ValueError(
            f"a field must be one of {supported}, not {data_type.simpleString()}"
        )
    return _FIELD_TYPES[data_type]
