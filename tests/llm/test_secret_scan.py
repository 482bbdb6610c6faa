"""Tests for secret detection and masking. All keys and passwords in this file are fake."""

import hashlib
import re
from functools import cache

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from routeflow.llm.guess_cost import PART_BITS, GuessCostEstimator, compute_run_costs
from routeflow.llm.secret_scan import (
    document_secrets,
    find_secrets,
    learn_dictionary,
    mask_secrets,
    scan_secrets,
)
from tests.llm.support import (
    collect_by_doc_id,
    collect_column,
    make_documents_table,
    make_documents_df,
    check_operator_on_edge_cases,
    generate_text,
    read_sample_rows,
)

_WORDS = ["horse", "battery", "required", "summer"]
_GUESSER = GuessCostEstimator(_WORDS)
_ASSIGNMENT_PATTERN = r"""(?ai:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
_REFERENCE_PATTERNS = [
    ("assign", _ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
_PASSWORD_FRAGMENTS = ["horse", "H0rse", "1987", "0101", "asd", "f", "aa", "%", "İ"]
_SECRET_FRAGMENTS = [
    "TOKEN",
    "to\N{KELVIN SIGN}en",
    "api_key",
    *'=: "é',
    "AKIA",
    "0a1b2c3d4e5f",
    "Z9" * 4,
]

_CONTEXT_CASES = {
    "PWD = 'x7!Kq#92vL$m'": [("credential", "x7!Kq#92vL$m")],
    "passphrase: Summer1987!": [("weak_password", "Summer1987!")],
    "see db://admin:qwerty123@host/path": [("weak_password", "qwerty123")],
    "run --token Zk29dnQ81mXw now": [("credential", "Zk29dnQ81mXw")],
    "Authorization: Bearer e9Xk.2mQz.7wLp": [("credential", "e9Xk.2mQz.7wLp")],
    "🙂 my password is letmein.": [("weak_password", "letmein")],
    "Das Passwort lautet g8#Tz0!qPw": [("credential", "g8#Tz0!qPw")],
    "password=k3Jd9x!r2Vq": [("assign", "k3Jd9x"), ("credential", "k3Jd9x!r2Vq")],
    "A password is mandatory. The token was unforgettable!": [],
    "pwd: required, pwd=********, pwd=${DB_PASS}, pwd: <yours>, pwd = get_it(user)": [],
}


def reference_spans(text, whole_matches=False):
    spans = [
        (
            match.start(0 if whole_matches else group),
            pattern_index,
            kind,
            match.end(group),
        )
        for pattern_index, (kind, pattern, group, min_length) in enumerate(
            _REFERENCE_PATTERNS
        )
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


@pytest.mark.parametrize(
    "value, expected",
    [
        ("H0rseBattery", [("word", "H0rse"), ("word", "Battery")]),
        ("p@ssw0rd24.12.1987", [("common", "p@ssw0rd"), ("date", "24.12.1987")]),
        ("horsehorsehorse", [("word", "horse"), ("repeat", "horsehorse")]),
        ("sdfghjkX9%", [("walk", "sdfghjk"), ("brute", "X9%")]),
        ("abcdefghijklmn", [("sequence", "abcdefghijklmn")]),
        ("", []),
    ],
)
def test_segments_values_into_guessable_parts(value, expected):
    assert [
        (p.kind, value[p.start : p.end]) for p in _GUESSER.cheapest_parts(value)
    ] == expected


@settings(deadline=None, max_examples=200)
@given(st.lists(st.sampled_from(_PASSWORD_FRAGMENTS), max_size=5))
def test_segmentation_has_minimum_cost(fragments):
    value = "".join(fragments)
    fixed_parts = list(_GUESSER.fixed_parts(value))
    run_costs = compute_run_costs(value)

    @cache
    def min_cost_from(start):
        parts = [
            (part.end, part.bits) for part in fixed_parts if part.start == start
        ] + [
            (end, run.first_bits[start] + sum(run.later_bits[start + 1 : end]))
            for run in run_costs
            for end in range(start + 1, len(value) + 1)
        ]
        return min(
            (PART_BITS + bits + min_cost_from(end) for end, bits in parts), default=0
        )

    parts = _GUESSER.cheapest_parts(value)
    assert "".join(value[part.start : part.end] for part in parts) == value
    assert sum(part.bits for part in parts) == pytest.approx(min_cost_from(0))


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(_SECRET_FRAGMENTS)))
def test_detects_and_masks_reference_pattern_matches(fragments):
    text = "".join(fragments)
    secrets = find_secrets(text, _GUESSER)
    assert [
        s[:3] for s in secrets if s.kind in ("assign", "access", "hex")
    ] == reference_spans(text)
    assert reference_spans(mask_secrets(text, secrets)) == []


def test_guess_cost_distinguishes_credentials_from_prose_and_placeholders(spark):
    scanned_df = scan_secrets(make_documents_df(spark, list(_CONTEXT_CASES)), _WORDS)
    for row in collect_by_doc_id(scanned_df).values():
        detected = [
            (s["kind"], row["text"][s["start"] : s["end"]]) for s in row["secrets"]
        ]
        assert detected == _CONTEXT_CASES[row["text"]]
        masked = (
            row["text"].replace(detected[-1][1], "[SECRET]")
            if detected
            else row["text"]
        )
        assert row["masked_text"] == masked and not find_secrets(masked, _GUESSER)


def test_handles_edge_case_rows_and_very_long_secret(spark):
    rows = check_operator_on_edge_cases(spark, scan_secrets)
    assert all(
        row["secrets"] == [] and row["masked_text"] == row["text"] for row in rows
    )
    prefix = generate_text(1, 50_000) + " secret="
    docs = make_documents_df(spark, [prefix + generate_text(2, 4000).replace(" ", "/")])
    assert collect_column(scan_secrets(docs), "masked_text") == [prefix + "[SECRET]"]


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_documents_df(spark, ["Pear, pear! a a a plum", None, "apple fig"])
    assert learn_dictionary(docs, n_words=3) == ["pear", "apple", "fig"]
    assert learn_dictionary(make_documents_df(spark, [])) == []


def test_reports_whole_matches_and_masks_only_values(spark, tmp_path):
    spans_by_text = {
        "🙂 API_KEY = 'abc123'": "assign:2:19",
        "token=" + "0f" * 12: "assign:0:30,hex:6:30",
        "AKIA" + "Z" * 16 + "TOKEN: abc123": "access:0:25,assign:20:33",
        "secret=aaaaa": "",
    }
    pq.write_table(
        make_documents_table(list(spans_by_text)), tmp_path / "documents.parquet"
    )
    rows_by_id = collect_by_doc_id(document_secrets(spark, str(tmp_path)))
    for doc_id, spans in enumerate(spans_by_text.values()):
        assert rows_by_id[doc_id]["spans"] == spans
        assert (
            rows_by_id[doc_id]["base_sha256"]
            == hashlib.sha256(spans.encode()).hexdigest()
        )
    masked = collect_column(
        scan_secrets(make_documents_df(spark, list(spans_by_text))), "masked_text"
    )
    assert masked[:2] == ["🙂 API_KEY = '[SECRET]'", "token=[SECRET]"]


def test_sample_spans_match_reference_patterns(spark, sample_tables):
    rows_by_id = collect_by_doc_id(document_secrets(spark, sample_tables))
    assert sum(row["n_assign"] for row in rows_by_id.values()) > 0
    for doc in read_sample_rows(sample_tables, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], reference_spans(
            doc["text"], whole_matches=True
        )
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row["spans"].split(","))
        assert all(
            row[f"n_{kind}"] == [s[0] for s in spans].count(kind)
            for kind, *_ in _REFERENCE_PATTERNS
        )
