"""A disk-backed buffer that partitions rows by slot and flushes each slot's rows together."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from functools import partial
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from routeflow.session import ADAPTIVE_COALESCE_CONF, configured
from routeflow.sinks.publishing import OutputFolder
from routeflow.sources.topics import get_bytes_per_batch
from routeflow.storage import load, write_parquet


class FlushBatch(NamedTuple):
    """A batch of whole slots. After a crash it is replayed with the same label and rows.

    ``highest_before`` is the highest slot in any earlier flush, or None for the first flush.
    """

    label: str
    parts: list[str]
    highest_before: int | None

    @property
    def slots(self) -> list[int]:
        return sorted(set(map(_parse_slot, self.parts)))

    @property
    def highest(self) -> int:
        return max(
            slot for slot in (*self.slots, self.highest_before) if slot is not None
        )


class PendingRowBuffer:
    """Buffers batches that arrive in any order and assigns each row to exactly one flush batch."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark, self._schema = spark, schema
        self._folder = OutputFolder(spark, path)

    def append(self, df: DataFrame, label: str) -> None:
        """Append rows that have an integer ``slot`` column. Idempotent per ``label``."""

        def to_part_name(partition_dir: str) -> str:
            return f"{partition_dir.removeprefix('slot=')}_{label.replace('/', '_')}"

        write_fn = partial(
            write_parquet, df.hint("rebalance", "slot"), partition_by=["slot"]
        )
        with configured(df.sparkSession, ADAPTIVE_COALESCE_CONF):
            self._folder.add_once(label, write_fn, 1, to_part_name, temporary=True)

    def slots(self) -> list[int]:
        """Return the slots with pending rows, in ascending order."""
        return sorted(set(map(_parse_slot, self._folder.find())))

    def settle(
        self,
        process_batch: Callable[[DataFrame, FlushBatch], None],
        below: float = float("inf"),
    ) -> None:
        """Flush slots less than ``below`` to ``process_batch``, in ascending order.

        Slots are grouped into batches of roughly the configured size. Each batch is checkpointed
        before it is processed, and an interrupted batch is retried first.
        """
        batch_id, checkpoint = self._folder.last_note("_settlements")
        last_batch, pending_parts = checkpoint and FlushBatch(
            *json.loads(checkpoint)
        ), set(self._folder.find())
        if last_batch and (
            unfinished_parts := pending_parts.intersection(last_batch.parts)
        ):
            self._make(last_batch, sorted(unfinished_parts), process_batch)
            pending_parts -= unfinished_parts

        series_id = (
            last_batch.label.partition("/")[0] if last_batch else uuid.uuid4().hex
        )
        for parts in self._batches(
            [part for part in pending_parts if _parse_slot(part) < below]
        ):
            batch_id += 1
            last_batch = FlushBatch(
                f"{series_id}/{batch_id}", parts, last_batch and last_batch.highest
            )
            self._folder.save_note(f"_settlements/{batch_id}", json.dumps(last_batch))
            self._make(last_batch, parts, process_batch)

    def _make(
        self, batch: FlushBatch, parts: list[str], process_batch: Callable
    ) -> None:
        reader = self._spark.read.format("parquet").schema(self._schema)
        process_batch(
            load(self._spark, reader, [self._folder / part for part in parts]), batch
        )
        self._folder.retire(parts)

    def _batches(self, parts: list[str]) -> list[list[str]]:
        batches, remaining_bytes = [], 0
        for _, slot_parts in groupby(sorted(parts, key=_parse_slot), _parse_slot):
            if remaining_bytes <= 0:
                batches.append([])
                remaining_bytes = get_bytes_per_batch(self._spark)
            for part in slot_parts:
                batches[-1].append(part)
                remaining_bytes -= self._folder.size(part)
        return batches


def _parse_slot(part: str) -> int:
    return int(part.partition("_")[0])
