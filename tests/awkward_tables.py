"""Small synthetic tables that cover edge cases while satisfying their data contracts.

They include nulls in nullable columns, duplicates, ties, extreme offsets and timestamps, names that
are invalid in file paths, and a hot key that accounts for a third of all messages.
"""

import random
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq

from routeflow.schemas import TABLE_SCHEMAS
from tests import corpus, model
from tests.support import EVEN_DOB, LEAP_DOB, ODD_DOB, make_arrow_table, at, person

UIDS = ["", " ", "a", "A", "a ", "b", "1.50", "null", "ü", "\uffff", "😀", *"cdefghij"]
DOBS = [EVEN_DOB, ODD_DOB, LEAP_DOB, "31-02-1890", "01-03-2030", "02-13-2000", None]
TIMES = [
    at(minutes, seconds)
    for minutes in (-45, -30, -1, 0, 4, 29, 30)
    for seconds in (0, 59.9)
]
EXTREME_TIMES = [
    datetime(year, 12, 31, 23, 59, 30, tzinfo=UTC) for year in (1, 1500, 1969, 9999)
]


def write_edge_case_tables(data_dir, seed=0):
    rng = random.Random(seed)
    tables = {
        "person_messages": _generate_messages(rng),
        "offset_commits": _generate_commits(rng),
        "person_registry": _generate_registry(rng),
        "archive_files": _generate_archive(rng),
        "routed_messages": _generate_routed_messages(rng),
        "window_lines": _generate_lines(rng),
        "route_rules": _RULES,
        "events": _generate_events(),
    }
    for name, rows in tables.items():
        pq.write_table(
            make_arrow_table(rows, TABLE_SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_empty_tables(data_dir):
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(make_arrow_table([], schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def _generate_messages(rng):
    uids = [rng.choice(UIDS) for _ in range(250)] + ["hot"] * 200
    payloads = corpus.VALUES + [
        person(uid, rng.choice(DOBS), name=rng.choice([None, "", "x", "x"]))
        for uid in uids
    ]
    rng.shuffle(payloads)
    next_offsets = {-1: -70, 0: 0, 1: 2**16 - 90, 2**40: 2**62}
    rows = []
    for payload in payloads:
        arrived_at = rng.choice(TIMES)
        message = {
            "sent_at": rng.choice([None, arrived_at, *TIMES[4:10], *EXTREME_TIMES]),
            "producer": rng.choice([None, "", "web", "Web", "web "]),
            "msg_key": rng.choice([None] * 40 + ["session"] * 200 + UIDS),
            "msg_value": None if rng.random() < 0.02 else payload,
        }
        if message["msg_value"] is None:
            message["msg_key"] = rng.choice([None, *UIDS])
        for attempt in range(rng.choice([1] * 9 + [2])):
            partition = rng.choice(list(next_offsets))
            next_offsets[partition] += rng.choice(
                [1] * 30 + [2, 63, 64, 65, 2**25, 2**45]
            )
            position = {
                "partition_no": partition,
                "msg_offset": next_offsets[partition],
            }
            row = {
                **message,
                **position,
                "arrived_at": arrived_at + timedelta(seconds=attempt),
            }
            rows += [row] * rng.choice([1] * 9 + [3])
    return rows


def _generate_commits(rng):
    group_ids = ["filter-job", "Filter-job", "", "split-job"]
    offsets = [-100, 0, 5, 2**16, 2**25, 2**46, 2**62 + 2**45, 2**63 - 1]
    column_choices = (group_ids, [0, 1, 7, 2**40], offsets, TIMES[:3])
    rows = [tuple(map(rng.choice, column_choices)) for _ in range(60)]
    return [*rows, *rows[:5], ("elsewhere", 7, 1, at())]


def _generate_registry(rng):
    addresses = [None, "", " , ,", "a,a", " \ta\n , b\xa0,,c ", 'q"\\/\x1f\x7f😀']
    timestamps = [None, *TIMES, at(30, 59.9), *EXTREME_TIMES]
    return [
        (uid, rng.choice([None, "n"]), rng.choice(addresses), rng.choice(DOBS))
        + (rng.choice([None, 0, -5]), rng.choice(timestamps))
        for uid in [*UIDS[:-3], "hot", *(f"quiet{n}" for n in range(30))]
    ]


def _generate_archive(rng):
    def join_lines(lines):
        return "".join(f"{line or ''}{rng.choice(line_endings)}" for line in lines)

    line_endings = ["\n", "\r\n", "\r", "\n\n", "\n\r"]
    valid_line = person("a", LEAP_DOB)
    contents = [
        None,
        "",
        "\n",
        "\ufeff",
        " ",
        valid_line,
        valid_line,
        f"{valid_line}\r",
        f"\ufeff{valid_line}\n",
    ]
    contents += [
        f"\ufeff\ufeff{valid_line}\n\ufeff{valid_line}",
        join_lines(corpus.VALUES),
    ]
    file_names = [
        "",
        "_hidden",
        "a b/%41+[*].jsonl",
        *(f"dump{n}" for n in range(len(contents) - 3)),
    ]
    return [(file_names.pop(), rng.choice(TIMES), text) for text in contents]


def _generate_output_value(rng):
    record = {"uid": rng.choice([None, *UIDS[:8]]), "name": None, "address": "x"}
    record |= {"dob": rng.choice([EVEN_DOB, LEAP_DOB]), "age": rng.choice([24, 25])}
    return rng.choice(
        [None, "", rng.choice(corpus.VALUES), *[model.serialize_person(record)] * 5]
    )


def _generate_routed_messages(rng):
    rows = []
    for offset in range(300):
        payload = _generate_output_value(rng)
        payload_uid = (model.record(payload, at().date()) or {}).get("uid")
        key = rng.choice([None, rng.choice(UIDS), *[payload_uid] * 4])
        topic = rng.choice(["even", "odd"] * 4 + ["Even", ""])
        row = (topic, offset % 2, offset // 2, rng.choice(TIMES), key, payload)
        rows += [row] * rng.randint(1, 2)
    return rows


def _generate_lines(rng):
    rows = []
    for file_index in range(20):
        job = rng.choice(["filter", "split"] * 3 + ["", "a/b"])
        window_key = (
            job,
            rng.choice(["even", "odd"] * 3 + ["_x y"]),
            rng.choice(TIMES[4:8]),
        )
        line_numbers = rng.sample(range(1, 40), rng.randint(1, 25))
        rows += [
            (f"file {file_index}", n, *window_key, _generate_output_value(rng))
            for n in line_numbers
        ]
    blank_rows = [
        ("blank", 1, "split", "odd", at(9), None),
        ("blank", 2, "split", "odd", at(9), ""),
    ]
    bom_rows = [("marked", 1, "split", "odd", at(10), "\ufeff" + person("a"))]
    corpus_rows = [
        ("edges", n + 1, "filter", "even", at(), v) for n, v in enumerate(corpus.VALUES)
    ]
    duplicate_rows = [
        ("again", 40 - row[1], *row[2:]) for row in rows if row[0] == "file 0"
    ]
    return rows + duplicate_rows + blank_rows + bom_rows + corpus_rows


def _generate_events():
    values = [
        "7",
        "-7",
        "8.9",
        '" 3 "',
        '""',
        "null",
        '"x"',
        "true",
        "[1]",
        "3e9",
        '1,"k":2',
    ]
    props = [
        None,
        "",
        "{}",
        '{"K":1}',
        '{"k":1',
        '{"k":1}x',
        *(f'{{"k":{v}}}' for v in values),
    ]
    return [(index // 2, text) for index, text in enumerate(props)]


_RULES = [
    (1, 5, "adult", 18, 24, None),
    (2, 5, "Adult", 24, 2**31 - 1, "even"),
    (3, -1, "", -(2**31), -1, "odd"),
    (4, 9, "adult", 20, 30, "even"),
    (5, 0, "never", 50, 40, None),
    (6, 0, "never", None, None, "Even"),
    (7, 7, "a/b=c %", 100, None, None),
]
