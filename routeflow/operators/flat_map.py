"""Apply a Python function to each record, for logic that column expressions cannot express."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StringType, StructType

# Takes a record as a dict and returns output rows as dicts keyed by column name.
RecordFunction = Callable[[dict[str, Any]], Iterable[Mapping[str, Any]]]


def apply_per_record(
    records: DataFrame,
    function: RecordFunction,
    schema: StructType,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Apply ``function`` to each record. Unpack the result with ``emitted_rows`` and ``failures``.

    A record fails if the function raises or returns a row that does not match ``schema``. All of
    its output is discarded, including rows yielded before the error; other records are unaffected.
    The columns in ``keep`` are passed through to the result.
    """
    result_schema = (
        StructType([records.schema[name] for name in keep])
        .add("rows", ArrayType(schema))
        .add("error", StringType())
        .add("record", records.schema.toNullable())
    )
    arrow_schema = to_arrow_schema(result_schema)
    rows_type = arrow_schema.field("rows").type

    # These are closures so that executors can run them without having this package installed.
    def try_call(func: Callable, argument: Any) -> tuple[Any, str | None]:
        try:
            return func(argument), None
        except Exception as error:
            return (
                None,
                f"{type(error).__name__}: {error}".encode(errors="replace").decode(),
            )

    def process_record(record: dict[str, Any]) -> list:
        return list(function(record))

    def to_arrow(rows_by_record: Sequence[list | None]) -> pa.Array:
        return pa.array(rows_by_record, rows_type)

    def process_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        results = [try_call(process_record, record) for record in batch.to_pylist()]
        rows = [rows for rows, _ in results]
        errors = [error for _, error in results]
        converted, conversion_error = try_call(to_arrow, rows)
        if conversion_error:
            # Per-record conversion is slow, so use it only to identify the invalid records.
            for index, record_rows in enumerate(rows):
                if error := try_call(to_arrow, [record_rows])[1]:
                    rows[index], errors[index] = None, error
            converted = to_arrow(rows)
        errors = pa.array(errors, pa.string())
        names = batch.schema.names
        failed = pa.StructArray.from_arrays(batch.columns, names, mask=errors.is_null())
        return pa.record_batch(
            [*batch.select(keep), converted, errors, failed], schema=arrow_schema
        )

    return records.mapInArrow(
        lambda batches: map(process_batch, batches), result_schema
    )


def emitted_rows(results: DataFrame) -> DataFrame:
    """Return the output rows from an ``apply_per_record`` result."""
    return results.select(F.inline("rows"))


def failures(results: DataFrame) -> DataFrame:
    """Return each failed ``record`` with its ``error``."""
    return results.where("error IS NOT NULL").select("record", "error")
