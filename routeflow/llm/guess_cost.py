"""Estimate password strength from the minimum-cost segmentation into guessable patterns.

Costs are in bits (log2 of the number of guesses). Based on Wheeler, "zxcvbn: low-budget
password strength estimation" (2016), but costs accumulate per character, so the optimal
segmentation is found exactly and in linear time.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

# Passwords that attackers try first, in descending order of frequency.
COMMON_PASSWORDS = (
    "123456 password qwerty abc123 letmein iloveyou admin welcome monkey dragon master sunshine "
    "princess football baseball shadow superman trustno1 hunter2 changeme secret root"
).split()

MAX_WORD = 24
MAX_PERIOD = 12
# Per-segment penalty: the attacker must also guess which kind of segment comes next.
PART_BITS = 2.0

# QWERTY rows as (unshifted keys, shifted keys, horizontal offset).
_KEYBOARD_ROWS = (
    ("`1234567890-=", "~!@#$%^&*()_+", 0.0),
    ("qwertyuiop[]\\", "QWERTYUIOP{}|", 1.5),
    ("asdfghjkl;'", 'ASDFGHJKL:"', 2.0),
    ("zxcvbnm,./", "ZXCVBNM<>?", 2.5),
)
_KEY_POSITIONS = {
    key: (y, x + offset)
    for y, (*variants, offset) in enumerate(_KEYBOARD_ROWS)
    for row in variants
    for x, key in enumerate(row)
}
# Maps leetspeak digits and symbols back to the letters they replace.
_LEET_TRANSLATION = str.maketrans("0134578@$!", "oieastbasi")

_DAY = r"(?:0[1-9]|[12]\d|3[01])"
_MONTH = r"(?:0[1-9]|1[0-2])"
_YEAR = r"(?:19|20)\d\d"
_DATE_ORDERS = (
    (_DAY, _MONTH, "{year}"),
    (_MONTH, _DAY, "{year}"),
    ("{year}", _MONTH, _DAY),
)
_DATE_PATTERNS = [(re.compile(f"(?=({_YEAR}))", re.ASCII), math.log2(200))] + [
    (
        re.compile(f"(?=({sep.join(order).format(year=year)}))", re.ASCII),
        math.log2(n_dates),
    )
    for order in _DATE_ORDERS
    for year, n_years in ((_YEAR, 200), (r"\d\d", 100))
    for sep, n_dates in (("", 366 * n_years), ("[-./]", 3 * 366 * n_years))
]


class PasswordSegment(NamedTuple):
    """A password substring and its guess cost.

    ``kind`` is common (a well-known password), word, date, repeat, walk, sequence or brute.
    """

    kind: str
    start: int
    end: int
    bits: float


class RunCosts(NamedTuple):
    """Per-position costs of starting and of extending a variable-length segment of one kind."""

    kind: str
    first_bits: list[float]
    later_bits: list[float]


class GuessCostEstimator:
    """Estimates guess costs using common passwords and ``words``, ordered most frequent first."""

    def __init__(self, words: Iterable[str] = ()):
        ranked_words = dict.fromkeys([*COMMON_PASSWORDS, *words])
        self._ranks = {word: rank for rank, word in enumerate(ranked_words, 1)}

    def cheapest_parts(self, value: str) -> list[PasswordSegment]:
        """Return the minimum-cost segmentation. Each segment's bits include ``PART_BITS``."""
        segments_by_end: list[list[PasswordSegment]] = [
            [] for _ in range(len(value) + 1)
        ]
        for segment in self.fixed_parts(value):
            segments_by_end[segment.end].append(segment)

        # For each run, track the minimum cost of a prefix ending in that run, and the run's start.
        run_costs = compute_run_costs(value)
        min_costs = [0.0]
        last_segments = [None]
        open_runs = [(math.inf, 0)] * len(run_costs)
        for pos in range(len(value)):
            candidates = [
                (
                    min_costs[segment.start] + PART_BITS + segment.bits,
                    segment.start,
                    segment.kind,
                )
                for segment in segments_by_end[pos + 1]
            ]
            for i, run in enumerate(run_costs):
                cost, start = open_runs[i]
                new_run = min_costs[pos] + PART_BITS + run.first_bits[pos], pos
                open_runs[i] = min((cost + run.later_bits[pos], start), new_run)
                candidates.append((*open_runs[i], run.kind))
            cost, start, kind = min(candidates)
            min_costs.append(cost)
            last_segments.append(
                PasswordSegment(kind, start, pos + 1, cost - min_costs[start])
            )

        segments, end = [], len(value)
        while end:
            segments.append(last_segments[end])
            end = segments[-1].start
        return segments[::-1]

    def fixed_parts(self, value: str) -> Iterator[PasswordSegment]:
        """Yield all date and dictionary matches, including case and leetspeak variants."""
        for pattern, bits in _DATE_PATTERNS:
            yield from (
                PasswordSegment("date", *match.span(1), bits)
                for match in pattern.finditer(value)
            )
        lower = "".join(character.lower()[0] for character in value)
        for normalized in dict.fromkeys([lower, lower.translate(_LEET_TRANSLATION)]):
            for start in range(len(value)):
                for end in range(start + 3, min(start + MAX_WORD, len(value)) + 1):
                    if rank := self._ranks.get(normalized[start:end]):
                        variant_bits = _variant_bits(
                            value[start:end], normalized[start:end]
                        )
                        kind = "common" if rank <= len(COMMON_PASSWORDS) else "word"
                        yield PasswordSegment(
                            kind, start, end, math.log2(rank) + variant_bits
                        )


def compute_run_costs(value: str) -> list[RunCosts]:
    """Compute costs for brute force, keyboard walks, sequences (abc) and short-period repeats."""
    brute_bits = [math.log2(_alphabet_size(value))] * len(value)
    result = [
        RunCosts("brute", brute_bits, brute_bits),
        RunCosts(
            "walk",
            [math.log2(len(_KEY_POSITIONS))] * len(value),
            _step_bits(value, _keyboard_move),
        ),
        RunCosts(
            "sequence",
            [bits + 1 for bits in brute_bits],
            _step_bits(value, _alphabet_move),
        ),
    ]
    for period in range(1, min(MAX_PERIOD + 1, len(value))):
        repeat_mask = [
            i >= period and value[i] == value[i - period] for i in range(len(value))
        ]
        later_bits = [0.125 if is_repeat else math.inf for is_repeat in repeat_mask]
        result.append(
            RunCosts(
                "repeat",
                [bits + math.log2(MAX_PERIOD) for bits in later_bits],
                later_bits,
            )
        )
    return result


def _step_bits(value: str, get_move: Callable[[str, str], object]) -> list[float]:
    """Return the cost of extending a walk or sequence at each position.

    Keeping the same direction is nearly free; changing it means guessing among a few directions.
    """
    moves = [None, None, *map(get_move, value, value[1:])]
    return [
        math.inf if not curr else 0.25 if curr == prev else 3.0
        for prev, curr in pairwise(moves)
    ]


def _keyboard_move(here: str, there: str) -> tuple[float, float] | None:
    if here not in _KEY_POSITIONS or there not in _KEY_POSITIONS:
        return None
    dy, dx = (
        b - a for a, b in zip(_KEY_POSITIONS[here], _KEY_POSITIONS[there], strict=True)
    )
    return (dy, dx) if 0 < max(abs(dy), abs(dx)) <= 1 else None


def _alphabet_move(here: str, there: str) -> int | None:
    step = ord(there) - ord(here)
    return step if abs(step) == 1 else None


def _variant_bits(variant: str, word: str) -> float:
    if variant in (word.upper(), word.capitalize()) and variant != word:
        return 1.0
    return 1.5 * sum(a != b for a, b in zip(variant, word, strict=True))


def _alphabet_size(value: str) -> int:
    """Return the combined size of the character classes used in ``value``."""
    chars = set(value)
    if (
        chars <= set(string.hexdigits)
        and (value.islower() or value.isupper())
        and len(value) >= 12
    ):
        return 16
    classes = (
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.digits,
        string.punctuation,
    )
    size = sum(len(char_class) for char_class in classes if chars & set(char_class))
    return size + 100 * (not chars <= set("".join(classes))) or 1
