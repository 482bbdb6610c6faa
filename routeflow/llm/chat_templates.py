"""Chat templates and template-agnostic detection of turn spans in the rendered output."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the rendered output, with and without its markers."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class Rendering(NamedTuple):
    text: str
    turns: list[TurnSpan]
    rewrites_history: bool


# Any deterministic function that renders turns to a string.
Template = Callable[[Sequence[Turn]], str]

_MARKED_TURN = re.compile(r"### (.*?):\n(.*?)</turn>\n", re.DOTALL)


def marked_turns(turns: Sequence[Turn]) -> str:
    """Render the default template. Escaping prevents marker injection and is fully reversible."""
    return "".join(
        f"### {escape(role).replace('\n', '\\\n')}:\n{escape(text)}</turn>\n"
        for role, text in turns
    )


def parse_marked_turns(output: str) -> list[Turn]:
    return [
        Turn(unescape(role), unescape(text))
        for role, text in _MARKED_TURN.findall(output)
    ]


def escape(text: str) -> str:
    """Escape the default template's markers with backslashes."""
    text = text.replace("\\", "\\\\").replace("</turn>", r"<\/turn>")
    return (
        re.sub("###+", lambda match: r"\#" * len(match[0]), text)
        if "###" in text
        else text
    )


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def render_conversation(template: Template, turns: Sequence[Turn]) -> Rendering:
    """Render a conversation and locate each turn by diffing the output of successive prefixes.

    A turn starts where an output first differs from the previous one, which allows for templates
    that append a footer. If the difference falls before the end of the previous turn's text, the
    template rewrites history and earlier offsets are invalid. Each turn's text is then located
    again in the final output.
    """
    output, starts, text_spans, rewrites_history = "", [], [], False
    for i in range(len(turns)):
        previous, output = output, template(turns[: i + 1])
        starts.append(_common_prefix_length(previous, output))
        rewrites_history = rewrites_history or (
            i > 0 and starts[-1] < text_spans[-1][1]
        )
        text_spans.append(_locate_text(template, turns[: i + 1], i, output))
    if rewrites_history:
        text_spans = [
            _locate_text(template, turns, index, output) for index in range(len(turns))
        ]
        starts = [0, *(end for _, end in text_spans[:-1])]

    spans, end = [], len(output)
    for turn, start, text_span in reversed(
        list(zip(turns, starts, text_spans, strict=True))
    ):
        text_start = min(text_span[0], end)
        text_end = min(text_span[1], end)
        spans.append(
            TurnSpan(turn.role, min(start, text_start), end, text_start, text_end)
        )
        end = spans[-1].start
    return Rendering(output, spans[::-1], rewrites_history)


def _locate_text(
    template: Template, turns: Sequence[Turn], index: int, output: str
) -> tuple[int, int]:
    """Return the start and end offsets of a turn's text in ``output``.

    Re-renders with two placeholder texts and excludes the prefix and suffix that do not change.
    """
    before = turns[:index]
    role = turns[index].role
    after = turns[index + 1 :]
    probes = [template([*before, Turn(role, text), *after]) for text in ("a", "b")]
    start = min(_common_prefix_length(output, probe) for probe in probes)
    reversed_tail = output[start:][::-1]
    suffix_len = min(
        _common_prefix_length(reversed_tail, probe[start:][::-1]) for probe in probes
    )
    return start, len(output) - suffix_len


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low
