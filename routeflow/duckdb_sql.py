"""DuckDB SQL reference implementation of the rules for person messages.

Each job with an exact result defines a reference query built from these fragments, and the tests
compare the two outputs. The jobs never run this SQL. Times are naive timestamps in UTC.
"""

_WHITESPACE = r"[ \t\r\n]*"
_STRING = r'"(?:[^"\\]|\\.)*"'
_FLAT = rf'{_STRING}|[^"\[\]{{}}]'
_MAX_DEPTH = 12
_NESTED = (
    rf"[\[{{](?:{_FLAT}|" * _MAX_DEPTH
    + rf"[\[{{](?:{_FLAT})*[\]}}]"
    + r")*[\]}]" * _MAX_DEPTH
)
_OBJECT = rf"^{_WHITESPACE}(\{{(?:{_FLAT}|{_NESTED})*\}})"
_MEMBER = rf"({_STRING}){_WHITESPACE}:{_WHITESPACE}({_STRING}|{_NESTED}|[^,}} \t\r\n]+)"
# Syntax outside strings that DuckDB's JSON validator accepts but strict JSON does not.
_LENIENT_SYNTAX = rf"(?i),{_WHITESPACE}[\]}}]|nan|inf"


def to_utc(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))"


def minute(timestamp: str) -> str:
    return f"date_trunc('minute', {to_utc(timestamp)})"


def birth_date(text: str) -> str:
    month_start = f"make_date(({text})[7:10]::INT, ({text})[4:5]::INT, 1)"
    return f"""CASE
        WHEN regexp_full_match({text}, '(0[1-9]|[12][0-9]|3[01])-(0[1-9]|1[0-2])-[0-9]{{4}}')
            AND ({text})[7:10] != '0000'
        THEN least({month_start} + (({text})[1:2]::INT - 1), last_day({month_start})) END"""


def age(born: str = "birth_date", day: str = to_utc("arrived_at")) -> str:
    return (
        f"((strftime({day}, '%Y%m%d')::INT - strftime({born}, '%Y%m%d')::INT) // 10000)"
    )


def branch(age_expr: str = "age") -> str:
    return f"CASE WHEN {age_expr} % 2 = 0 THEN 'even' WHEN {age_expr} % 2 != 0 THEN 'odd' END"


def person_json(**overrides: str) -> str:
    fields = (
        f"'{n}', {overrides.get(n, n)}"
        for n in ("uid", "name", "address", "dob", "age")
    )
    return f"json_object({', '.join(fields)})::VARCHAR"


def parse_json_objects(table: str, value: str) -> str:
    """Add ``is_object`` and the top-level field ``names`` and raw values (``spellings``)."""
    return f"""(
    SELECT * EXCLUDE (body),
        [json_extract_string(quoted, '$') FOR quoted IN regexp_extract_all(body, '{_MEMBER}', 1)]
            AS names,
        regexp_extract_all(body, '{_MEMBER}', 2) AS spellings
    FROM (
        SELECT * EXCLUDE (head),
            coalesce(json_valid(head), false)
                AND NOT regexp_matches(regexp_replace(head, '{_STRING}', '""', 'g'), '{_LENIENT_SYNTAX}')
                AS is_object,
            if(is_object, head[2:], '') AS body
        FROM (SELECT *, regexp_extract({value}, '{_OBJECT}', 1) AS head FROM {table})))"""


def raw_field_value(name: str) -> str:
    """Return SQL for the raw value of a field's last occurrence, or ``null`` if it is missing."""
    position = f"list_position(list_reverse(names), '{name}')"
    return f"coalesce(list_reverse(spellings)[{position}], 'null')"


def as_text(raw_value: str) -> str:
    return f"""CASE WHEN {raw_value}[1] = '"' THEN json_extract_string({raw_value}, '$')
        WHEN {raw_value}[1] NOT IN ('{{', '[', 'n') THEN {raw_value} END"""


def as_integer(raw_value: str) -> str:
    digits = (
        rf"regexp_extract({as_text(raw_value)}, '^[\x00- ]*([+-]?[0-9]+)[\x00- ]*$', 1)"
    )
    return f"""CASE WHEN {raw_value}[1] = '"' THEN try_cast({digits} AS INT)
        WHEN try_cast({raw_value} AS DOUBLE) BETWEEN -2147483648 AND 2147483647
        THEN trunc({raw_value}::DOUBLE)::INT END"""


def is_bad_integer(raw_value: str) -> str:
    is_blank = rf"regexp_full_match({as_text(raw_value)}, '[\x00- ]*(null)?[\x00- ]*')"
    return f"({raw_value} != 'null' AND {as_integer(raw_value)} IS NULL AND {is_blank} IS NOT TRUE)"


def validate_messages(
    table: str = "person_messages",
    value: str = "msg_value",
    day: str = to_utc("arrived_at"),
) -> str:
    """Add the reject ``reason``, person fields, and age, ``age_branch`` and JSON as of ``day``."""
    text_fields = ("uid", "name", "address", "dob")
    return f"""(
    WITH spelled AS MATERIALIZED (
        SELECT *, {", ".join(f"{raw_field_value(name)} AS raw_{name}" for name in (*text_fields, "age"))}
        FROM {parse_json_objects(table, value)}),
    fields AS MATERIALIZED (
        SELECT *, {", ".join(f"{as_text(f'raw_{name}')} AS {name}" for name in text_fields)},
            {as_integer("raw_age")} AS stated_age,
            {" OR ".join(f"raw_{name}[1] IN ('{{', '[')" for name in text_fields)} AS has_nested
        FROM spelled),
    dated AS MATERIALIZED (SELECT *, {birth_date("dob")} AS birth_date FROM fields)
    SELECT *,
        CASE WHEN NOT is_object THEN 'malformed'
            WHEN NOT list_has_all({[*text_fields, "age"]}, names) THEN 'unknown_field'
            WHEN has_nested THEN 'nested_value'
            WHEN {is_bad_integer("raw_age")} THEN 'bad_age'
            WHEN birth_date IS NULL THEN 'bad_dob' END AS reason,
        {age(day=day)} AS age, {branch()} AS age_branch, {person_json()} AS out_value
    FROM dated)"""


VALIDATED_MESSAGES = validate_messages()
VALID_RECORDS = (
    f"(SELECT *, age_branch AS branch FROM {VALIDATED_MESSAGES} WHERE reason IS NULL)"
)

CURRENT_COMMITS = """(
    SELECT * FROM offset_commits
    QUALIFY row_number() OVER (
        PARTITION BY group_id, partition_no ORDER BY committed_at DESC, next_offset) = 1)"""
