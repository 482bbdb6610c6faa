"""Pure-Python, row-at-a-time reference for the person message rules, used to verify Spark output."""

import calendar
import json
import re
from datetime import date
from decimal import Decimal

TEXT_FIELDS = ("uid", "name", "address", "dob")
_PADDING = "".join(map(chr, range(0x21)))


class JsonNumber(str):
    """A JSON number that preserves its original text."""


def _reject_constant(constant):
    raise ValueError(constant)


_DECODER = json.JSONDecoder(
    parse_int=JsonNumber, parse_float=JsonNumber, parse_constant=_reject_constant
)


def parse_json_object(text):
    try:
        value, _ = _DECODER.raw_decode((text or "").lstrip(" \t\r\n"))
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def json_type(value):
    type_names = {
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


def as_text(value):
    return json.dumps(value) if isinstance(value, bool) else value


def is_valid_age(value):
    if type(value) is str:
        value = value.strip(_PADDING)
        if not re.fullmatch(r"[+-]?[0-9]+", value):
            return value in ("", "null")
    elif type(value) is not JsonNumber:
        return value is None
    return -(2**31) <= Decimal(value) <= 2**31 - 1


def birth_date(text):
    if not re.fullmatch(r"[0-9]{2}-[0-9]{2}-[0-9]{4}", text or ""):
        return None
    day, month, year = map(int, text.split("-"))
    if not (1 <= day <= 31 and 1 <= month <= 12 and year >= 1):
        return None
    return date(year, month, min(day, calendar.monthrange(year, month)[1]))


def compute_age(dob, as_of):
    if dob > as_of:
        return -compute_age(as_of, dob)
    return as_of.year - dob.year - ((as_of.month, as_of.day) < (dob.month, dob.day))


def get_reject_reason(text):
    fields = parse_json_object(text)
    if fields is None:
        return "malformed"
    if fields.keys() - {*TEXT_FIELDS, "age"}:
        return "unknown_field"
    if any(isinstance(fields.get(name), dict | list) for name in TEXT_FIELDS):
        return "nested_value"
    if not is_valid_age(fields.get("age")):
        return "bad_age"
    return None if birth_date(as_text(fields.get("dob"))) else "bad_dob"


def record(text, as_of):
    """Parse a message into a person record with the age on ``as_of``, or return None if invalid."""
    if get_reject_reason(text):
        return None
    fields = {name: as_text(parse_json_object(text).get(name)) for name in TEXT_FIELDS}
    return {**fields, "age": compute_age(birth_date(fields["dob"]), as_of)}


def branch(person):
    return "odd" if person["age"] % 2 else "even"


def serialize_person(person):
    text = json.dumps(person, ensure_ascii=False, separators=(",", ":"))
    return re.sub(
        r"\\(?:u(....)|.)", lambda m: rf"\u{m[1].upper()}" if m[1] else m[0], text
    )


def routed(messages):
    """Yield ``(message, branch, key, JSON line)`` for each valid message."""
    for message in messages:
        if person := record(message["msg_value"], message["arrived_at"].date()):
            yield message, branch(person), person["uid"], serialize_person(person)


def window_lines(messages, job_name="split"):
    """Return the sorted lines expected in each one-minute window directory."""
    lines_by_window = {}
    for message, branch_name, _, line in routed(messages):
        lines_by_window.setdefault(
            f"{job_name}/{branch_name}/{message['arrived_at']:%Y%m%dT%H%M}", []
        ).append(line)
    return {window: sorted(lines) for window, lines in lines_by_window.items()}
