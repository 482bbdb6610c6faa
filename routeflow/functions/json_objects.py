"""Strict parsing of the JSON object at the start of a string.

``from_json`` with a string map schema extracts every field in one pass, but loses the original
representation: ``"[1]"`` and ``[1]`` are indistinguishable, and ``1.50`` becomes ``1.5``. Where
that matters, ``parse_tagged_fields`` returns *tagged* values, which keep their first character
from the raw JSON as a type tag. It is several times as expensive as ``parse_object``.

All patterns are possessive, so matching time is linear in the input length.
"""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeflow.functions.evaluation import let

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
}

_STRING_CONTENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_LITERAL = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false)"
_UP_TO_SCALAR = rf'(?:[^"0-9tf-]++|"{_STRING_CONTENT}"\s*+:)*+'
_NEXT_SCALAR = rf'\G({_UP_TO_SCALAR})(?:"({_STRING_CONTENT})"|({_LITERAL})(?!\s*+:))'

# A quote that follows a letter can only close a string, so the quote after the colon opens one.
_STRING_VALUE = rf':(?<=\w":) *+"{_STRING_CONTENT}'

# The parser's output format for numbers with a fraction or an exponent.
_PRINTED_DOUBLE = r"\A-?[0-9]++\.[0-9E-]++\z"


def parse_object(text: Column) -> Column:
    """Parse a JSON object into a string map, keeping duplicate keys. Return null if invalid."""
    # Skip obviously truncated or non-JSON text to avoid the cost of a parser exception.
    has_closing_brace = text.endswith("}") | text.contains("}")
    return F.from_json(
        F.when(has_closing_brace, text), "map<string, string>", _STRICT_JSON_OPTIONS
    )


def may_be_altered(value: Column) -> Column:
    """Return false only if a ``parse_object`` value is guaranteed to be an unmodified scalar."""
    may_be_nested = value.startswith("{") | value.startswith("[")
    may_be_reformatted = value.isin("0", '"Infinity"', '"-Infinity"') | (
        value.contains(".") & value.rlike(_PRINTED_DOUBLE)
    )
    return may_be_nested | may_be_reformatted


def parse_tagged_fields(text: Column) -> Column:
    """Return each field's ``key`` and tagged ``value``, or null if there is no valid object.

    Duplicate keys are kept. Before parsing, each scalar is rewritten as the string
    ``literal"content``: ``1.50`` becomes ``1.50"`` and ``"abc"`` becomes ``"abc``. Malformed input
    stays malformed.
    """
    return F.map_entries(
        parse_object(F.regexp_replace(text, _NEXT_SCALAR, r'$1"$3\\"$2"'))
    )


def last_field(fields: Column, name: Column) -> Column:
    """Return the last ``parse_tagged_fields`` entry whose key is ``name``."""
    return F.try_element_at(
        F.filter(fields, lambda field: field.key == name), F.lit(-1)
    )


def untag_value(value: Column) -> Column:
    """Return a tagged string's content or the raw text of a number or boolean; otherwise null."""
    content = F.substr(value, F.lit(2))
    literal = F.substring_index(value, '"', 1)
    return F.when(value.startswith('"'), content).when(value.endswith('"'), literal)


def strip_string_values(text: Column) -> Column:
    """Empty most string values in ``text``, preserving ``field_types`` and any syntax errors."""
    return F.regexp_replace(text, _STRING_VALUE, ':"')


def field_types(text: Column) -> Column:
    """Return each ``field_name`` and its last value's ``json_type``; null if not a valid object."""

    def describe_field(field: Column) -> Column:
        return F.struct(
            field.key.alias("field_name"), _json_type(field.value).alias("json_type")
        )

    def describe_fields(fields: Column) -> Column:
        names = F.array_distinct(fields.key)
        deduplicated = F.transform(names, partial(last_field, fields))
        has_duplicates = F.size(names) < F.size(fields)
        return F.transform(
            F.when(has_duplicates, deduplicated).otherwise(fields), describe_field
        )

    return let(parse_tagged_fields(text), describe_fields)


def _json_type(value: Column) -> Column:
    first_char = F.substring(value, 1, 1)
    return (
        F.when(value.isNull(), "null")
        .when(first_char == '"', "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
