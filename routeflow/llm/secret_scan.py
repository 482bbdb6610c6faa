"""Secret detection and masking.

Three kinds of secret are detected by regex alone. Other values in a credential context are scored
by estimated guess cost, which distinguishes passwords from prose and placeholders.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.batches import sanitized_text, with_arrow_columns
from routeflow.llm.guess_cost import MAX_WORD, GuessCostEstimator, PasswordSegment
from routeflow.llm.tables import read_corpus_table

MASK = "[SECRET]"
# Guess cost at or above which a value is classified as a credential, whatever its composition.
STRONG_BITS = 30.0

# Secrets detected by regex alone, as kind -> (pattern, minimum length of the captured value).
_SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
KINDS = (*_SECRET_PATTERNS, "credential", "weak_password")

# Credential keywords, and the contexts in which credential values appear.
_SECRET_KEYWORDS = "pass(?:word|wd|phrase|code|wort)|pwd|mot de passe|contraseña|secret|token|[a-z]_key|api-?key"
_VALUE = r"""(?:"([^"\n]{4,})"|'([^'\n]{4,})'|([^\s"']{3,}[^\s"'.,;:)]))"""
_CREDENTIAL_PATTERNS = (
    re.compile(
        rf"""(?i)(?:{_SECRET_KEYWORDS})["']?[ \t]*(?::=|=>|[:=])[ \t]*{_VALUE}"""
    ),
    re.compile(rf"(?i)--(?:{_SECRET_KEYWORDS}) +{_VALUE}"),
    re.compile(r"://[^\s/:@]+:([^\s/@]{4,})@"),
    re.compile(r"(?i)authorization: *(?:bearer|basic) +([\w.~+/=-]{8,})"),
)
_PROSE_PATTERN = re.compile(
    rf"(?i)(?:{_SECRET_KEYWORDS}) (?:is|was|ist|lautet|est|es):? +{_VALUE}"
)
_PREFILTER_PATTERN = (
    rf"(?i:{_SECRET_KEYWORDS}|authorization:)|://[^\s/:@]+:|AKIA|[0-9a-f]{{24}}"
)
# Placeholders that are not real values: variables, function calls, template fields and masks.
_PLACEHOLDER_PATTERN = re.compile(
    r"[\[<{(].*|\$[{(].*|\$[A-Z_]+|%\(?\w+[%)].*|[\w.]+[(\[].*|(?i:null|none|true|false)"
)

_FINDINGS_SCHEMA = (
    "secrets array<struct<"
    "kind: string, start: int, end: int, guess_bits: double, match_start: int>>, "
    "masked_text string"
)


class Secret(NamedTuple):
    """A detected secret whose value spans ``start`` to ``end``. For ``assign``, ``match_start``
    is the offset of the preceding keyword. For all other kinds it equals ``start``.
    """

    kind: str
    start: int
    end: int
    guess_bits: float | None
    match_start: int


def find_secrets(text: str, estimator: GuessCostEstimator) -> list[Secret]:
    """Return the secrets in ``text`` with code point offsets, sorted by start, then ``KINDS``."""
    matches_by_span: dict[tuple[int, int], list[tuple[str, int]]] = {}
    for kind, (pattern, min_length) in _SECRET_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[1]) >= min_length:
                matches_by_span.setdefault(match.span(1), []).append(
                    (kind, match.start())
                )

    bits_by_span = {}
    for context in (*_CREDENTIAL_PATTERNS, _PROSE_PATTERN):
        for match in context.finditer(text):
            span, value = match.span(match.lastindex), match[match.lastindex]
            if span not in bits_by_span and not _PLACEHOLDER_PATTERN.fullmatch(value):
                segments = estimator.cheapest_parts(value)
                bits_by_span[span] = sum(segment.bits for segment in segments)
                if kind := _classify_secret(
                    segments,
                    reads_as_prose=context is _PROSE_PATTERN and _is_word(value),
                ):
                    matches_by_span.setdefault(span, [(kind, span[0])])

    secrets = (
        Secret(kind, *span, bits_by_span.get(span), match_start)
        for span, matches in matches_by_span.items()
        for kind, match_start in matches
    )
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def _is_word(value: str) -> bool:
    return value.rstrip("!?").replace("-", "").isalpha() and value[1:].islower()


def _classify_secret(
    segments: list[PasswordSegment], reads_as_prose: bool
) -> str | None:
    """Classify a value by guess cost. A plain word or one repeated character is not a secret."""
    kinds = [segment.kind for segment in segments]
    if kinds == ["word"] or kinds[1:] == ["repeat"] and segments[0].end == 1:
        return None
    if reads_as_prose:
        return "weak_password" if kinds == ["common"] else None
    if sum(segment.bits for segment in segments) >= STRONG_BITS:
        return "credential"
    return None if kinds == ["brute"] else "weak_password"


def mask_secrets(text: str, secrets: Iterable[Secret]) -> str:
    """Replace each group of overlapping secrets with a single mask."""
    parts, cursor = [], 0
    for secret in secrets:
        if secret.start >= cursor:
            parts += text[cursor : secret.start], MASK
        cursor = max(cursor, secret.end)
    return "".join([*parts, text[cursor:]])


def learn_dictionary(docs: DataFrame, n_words: int = 50_000) -> list[str]:
    """Return the top ``n_words`` words for the estimator, by frequency, then lexicographically."""
    words = F.regexp_extract_all(
        F.lower(sanitized_text()), F.lit(r"\p{IsAlphabetic}{3,}"), 0
    )
    words = docs.select(F.explode(words).alias("word")).where(
        F.length("word") <= MAX_WORD
    )
    words = words.groupBy("word").count()
    return (
        words.orderBy(F.desc("count"), "word")
        .limit(n_words)
        .toArrow()["word"]
        .to_pylist()
    )


def scan_secrets(docs: DataFrame, dictionary: Iterable[str] = ()) -> DataFrame:
    """Add ``secrets`` (the result of ``find_secrets``) and ``masked_text`` columns.

    ``guess_bits`` is null for secrets detected by regex alone. Null or empty text has no secrets
    and is passed through to ``masked_text`` unchanged.
    """
    estimator = docs.sparkSession.sparkContext.broadcast(GuessCostEstimator(dictionary))

    def scan_batch(texts: pa.Array) -> tuple:
        secrets = [[]] * len(texts)
        masked = [None] * len(texts)
        for row in np.flatnonzero(pc.match_substring_regex(texts, _PREFILTER_PATTERN)):
            text = texts[row].as_py()
            if findings := find_secrets(text, estimator.value):
                secrets[row], masked[row] = findings, mask_secrets(text, findings)
        return secrets, masked

    scanned = with_arrow_columns(docs, scan_batch, _FINDINGS_SCHEMA, sanitized_text())
    return scanned.withColumn("masked_text", F.coalesce("masked_text", "text"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-detected kinds.

    Spans are formatted as ``kind:start:end`` and cover the full match, so an ``assign`` span
    includes the keyword. They are sorted by start offset, then in ``KINDS`` order.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_match(secret: Column) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), secret["kind"]).alias("rank")
        return F.struct(
            secret["match_start"].alias("start"), rank, secret["end"], secret["kind"]
        )

    def format_spans(secrets: Column) -> Column:
        matches = F.sort_array(F.transform(secrets, to_match))
        spans = F.transform(
            matches, lambda m: F.concat_ws(":", m["kind"], m["start"], m["end"])
        )
        return F.array_join(spans, ",")

    docs = read_corpus_table(spark, data_dir, "documents")
    return scan_secrets(docs, learn_dictionary(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _SECRET_PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*_SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        F.array_min("secrets.guess_bits").alias("least_guess_bits"),
    )
