"""Format conversations as training text with per-turn spans and a loss mask."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeflow.llm.batches import SLICE_BYTES, map_batches, iter_slices, sanitized_text
from routeflow.llm.chat_templates import (
    Template,
    Turn,
    marked_turns,
    parse_marked_turns,
    render_conversation,
    unescape,
)
from routeflow.operators.lookup import Lookup

_FORMATTED_SCHEMA = (
    "conv_id bigint, part struct<block: bigint, step: bigint>, text string, "
    "turns array<struct<role: string, start: int, end: int, text_start: int, text_end: int>>, "
    "loss_spans array<struct<start: int, end: int>>, rewrites_history boolean"
)
_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)


def format_conversations(
    df: DataFrame,
    template: Template = marked_turns,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = 512,
) -> DataFrame:
    """Render the rows (``conv_id``, ``turn``, ``role``, ``text``) of each conversation.

    Returns ``conv_id``, the formatted ``text``, its ``turns``, the ``loss_spans`` covering the text
    of ``loss_roles``, and whether the template ``rewrites_history``. Offsets are in code points.

    Rendering every prefix takes quadratic time, and very long conversations cause task skew.
    Conversations with more than ``max_turns`` rows are therefore split across tasks by turn number
    and returned as independently rendered rows, sequenced by ``part``, with ``is_whole`` false.

    Every row is a turn, including duplicates. Turns are sorted by turn number (nulls last), then by
    role and text. A null role or text is treated as empty, and rows with a null id form a single
    conversation. Other columns are ignored, and empty input produces empty output.
    """

    def format_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for (conv_id, block), rows in groupby(_iter_rows(batches), itemgetter(0, 1)):
            for step, turns in enumerate(
                batched((Turn(*row[2:]) for row in rows), max_turns)
            ):
                text, spans, rewrites_history = render_conversation(template, turns)
                loss_spans = [
                    (s.text_start, s.text_end) for s in spans if s.role in loss_roles
                ]
                yield conv_id, (block, step), text, spans, loss_spans, rewrites_history

    def format_blocks(blocks: DataFrame, is_whole: bool) -> DataFrame:
        key_cols = ["conv_id", "block"]
        sort_cols = [F.asc_nulls_last("turn"), "role", "text"]
        sorted_turns = blocks.select(*key_cols, "turn", "role", "text").repartition(
            *key_cols
        )
        sorted_turns = sorted_turns.sortWithinPartitions(*key_cols, *sort_cols).drop(
            "turn"
        )
        parts = map_batches(
            sorted_turns,
            lambda batches: _batch_rows(format_parts(batches)),
            _FORMATTED_SCHEMA,
        )
        return parts.withColumn("is_whole", F.lit(is_whole))

    turns = df.select(
        *(F.col(name).cast("long") for name in ("conv_id", "turn")),
        *(sanitized_text(name).alias(name) for name in ("role", "text")),
    ).withColumns(
        {"id_or_zero": F.zeroifnull("conv_id"), "lacks_id": F.isnull("conv_id")}
    )
    conv_stats = turns.groupBy("id_or_zero", "lacks_id").agg(
        F.ceil(F.count("*") / max_turns).alias("n_blocks"),
        F.min("turn").cast("double").alias("low"),
        (F.max("turn").cast("double") + 1).alias("high"),
    )
    turns = Lookup(conv_stats.where("n_blocks > 1")).join(
        turns, ["id_or_zero", "lacks_id"], "left"
    )
    turns = turns.withColumn("block", F.expr("width_bucket(turn, low, high, n_blocks)"))
    turns = turns.withColumn("block", F.coalesce("block", "n_blocks", F.lit(1)))
    unsplit = format_blocks(turns.where("n_blocks IS NULL"), is_whole=True)
    return unsplit.union(
        format_blocks(turns.where("n_blocks IS NOT NULL"), is_whole=False)
    )


def compute_round_trip_digests(formatted: DataFrame) -> DataFrame:
    """Parse default-template output and compute digests for validating it against the source.

    Returns, per conversation, ``n_turns``, a digest of every newline-terminated role and text, the
    length and digest of the unescaped text under the loss mask, and ``formatted_chars``. Hashing
    is sequential, so the parts of a split conversation are streamed through one task in order.
    """

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for conv_id, parts in groupby(_iter_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, text, loss_spans in parts:
                turns = parse_marked_turns(text)
                loss_text = "".join(
                    unescape(text[s["start"] : s["end"]]) for s in loss_spans
                )
                turns_hash.update(
                    "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
                )
                loss_hash.update(loss_text.encode())
                n_turns += len(turns)
                loss_chars += len(loss_text)
                n_chars += len(text)
            yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    split_parts = formatted.where("NOT is_whole").repartition("conv_id")
    parts = formatted.where("is_whole").union(
        split_parts.sortWithinPartitions("conv_id", "part")
    )
    parts = parts.select("conv_id", "text", "loss_spans")
    return map_batches(
        parts, lambda batches: _batch_rows(compute_digests(batches)), _DIGESTS_SCHEMA
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for chunk in iter_slices(batch["text"]):
            yield from zip(
                *(column.to_pylist() for column in batch[chunk].columns), strict=True
            )


def _batch_rows(rows: Iterable[tuple]) -> Iterator[list]:
    """Buffer rows into columnar batches of about ``SLICE_BYTES``."""
    buffer, size = [], 0
    for row in rows:
        buffer.append(row)
        size += sum(len(value) if isinstance(value, str) else 8 for value in row)
        if size >= SLICE_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, size = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))
