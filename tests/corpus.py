"""Synthetic edge-case message payloads, keyed by expected rejection reason (``None`` if valid)."""

_DOB_FIELD = '"dob":"01-01-2000"'


def _payloads_with_fields(*fields):
    return [f"{{{field},{_DOB_FIELD}}}" for field in fields]


def _payloads_with_ages(*literals):
    return _payloads_with_fields(*(f'"age":{literal}' for literal in literals))


def _payloads_with_dobs(*dobs):
    return [f'{{"uid":"a","dob":"{dob}"}}' for dob in dobs]


VALUES_BY_REASON = {
    None: [
        f"{{{_DOB_FIELD}}}",
        f' \t\r\n{{ "dob" :\n"01-01-2000" , "uid" : "b" }} trailing {{"x"',
        *_payloads_with_fields(
            '"uid":"a"', '"uid":""', '"uid":null', '"uid":1,"name":true,"address":false'
        ),
        *_payloads_with_fields(
            '"uid":1.50',
            '"uid":1e2',
            '"uid":-0',
            '"uid":0',
            '"uid":1E400',
            '"uid":-1e-400',
        ),
        *_payloads_with_fields(
            '"uid":123456789012345678901234567890', '"uid":0.10000000000000000000001'
        ),
        *_payloads_with_fields('"uid":' + "9" * 1200),
        *_payloads_with_fields(
            '"uid":"1","uid":"2"', '"uid":"1","uid":null', '"name":{"a":1},"name":"x"'
        ),
        *_payloads_with_fields(
            '"name":"{x}"', '"name":"[1]"', '"name":"1.5"', r'"name":"\"Infinity\""'
        ),
        *_payloads_with_fields(
            r'"\u0075id":"\u0061"', r'"name":"a\"b\\c\/d\b\f\n\r\t\u001f\u007f\u0000"'
        ),
        *_payloads_with_fields(
            r'"name":"\ud83d\ude00"',
            '"name":"😀 ü \u2028 \x7f \x85 \ufeff"',
            r'"name":"\\"',
        ),
        *_payloads_with_fields(
            r'"name":"\":{","uid":2.0', '"address":"' + "long, " * 2000 + '"'
        ),
        *_payloads_with_ages(
            "7",
            "-7",
            "7.9",
            "-0.5",
            "1e2",
            "null",
            "2147483647",
            "-2147483648",
            '1,"age":2',
        ),
        *_payloads_with_ages(
            '"7"',
            '" 7 "',
            r'"\t7\n"',
            '"+7"',
            '"007"',
            '""',
            '" "',
            '"null"',
            '" null "',
        ),
        *_payloads_with_dobs(
            "31-02-2000", "31-04-2001", "29-02-1900", "01-01-0001", "31-12-9999"
        ),
        *_payloads_with_dobs(
            "10-10-1582", "01-03-2028", "28-02-2026", "29-02-2000", "01-03-1999"
        ),
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "42",
            '"text"',
            "not json",
            "[]",
            f"[{{{_DOB_FIELD}}}]",
            "{",
            "}",
        ),
        *(
            f"{{{_DOB_FIELD}",
            f"{{{_DOB_FIELD},}}",
            f"\ufeff{{{_DOB_FIELD}}}",
            f"\x0b{{{_DOB_FIELD}}}",
            f"x{{{_DOB_FIELD}}}",
        ),
        *(
            f"null {{{_DOB_FIELD}}}",
            f'"" {{{_DOB_FIELD}}}',
            "{'dob':'01-01-2000'}",
            '{dob:"01-01-2000"}',
        ),
        *_payloads_with_fields(
            '"name":"raw\ttab"', '"name":"raw\nbreak"', r'"name":"\x"', r'"name":"\u12"'
        ),
        *_payloads_with_fields(
            '/* note */"uid":"a"',
            '"uid"',
            '"uid":',
            '"uid":"a":"b"',
            '1:"a"',
            '"name":[1',
        ),
        *_payloads_with_ages(
            "NaN", "Infinity", "-Infinity", "007", "+7", "7.", ".7", "0x7"
        ),
        *_payloads_with_ages("tru", "7 7", "[1,]"),
    ],
    "unknown_field": [
        *_payloads_with_fields(
            '"extra":1', '"UID":"a"', '"uid ":"a"', '"":null', '"extra":{"uid":"a"}'
        ),
        *_payloads_with_fields(
            '"uid":"a","extra":null', '"extra":1,"name":[]', '"extra":1.0,"age":"old"'
        ),
        '{"uid":"b","mail":"x","dob":" 2000-02-01T00:00 "}',
    ],
    "nested_value": [
        *_payloads_with_fields(
            '"name":{"a":1}', '"name":[1]', '"uid":["a"]', '"name":"x","name":{}'
        ),
        *_payloads_with_fields('"address":[[{"a":"}"}]],"age":"old"'),
        '{"dob":["01-01-2000"]}',
    ],
    "bad_age": [
        *_payloads_with_ages(
            '"7.9"', '"abc"', '"1e2"', '"NULL"', '"٧"', '"- 7"', "true", "[1]", "{}"
        ),
        *_payloads_with_ages(
            "2147483648", "-2147483649", '"2147483648"', "99999999999", "1e10", "1e400"
        ),
        '{"age":"old"}',
    ],
    "bad_dob": [
        *(
            "{}",
            '{"uid":"a"}',
            '{"uid":"b","dob":null}',
            '{"dob":1012000}',
            '{"dob":true}',
        ),
        *_payloads_with_dobs(
            "", "32-01-2000", "00-01-2000", "01-13-2000", "01-00-2000", "01-01-0000"
        ),
        *_payloads_with_dobs(
            "1-1-2000",
            "01-01-99",
            "2000-01-01",
            "01/01/2000",
            "1.2/2000",
            "01-01-+12345",
        ),
        *_payloads_with_dobs(
            " 01-01-2000", "01-01-2000 ", r"01-01-2000\n", "٠١-٠١-٢٠٠٠", "12-25-1990"
        ),
    ],
}

VALUES = [value for values in VALUES_BY_REASON.values() for value in values]
