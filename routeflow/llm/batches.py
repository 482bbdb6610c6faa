"""Helpers for running vectorized Arrow code on executors in size-bounded batches."""

from __future__ import annotations

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import routeflow
from routeflow.functions.evaluation import evaluate_once
from routeflow.storage import FileSystem, scratch_folder

# Bounds worker memory: vectorized code uses tens of bytes per byte of input text.
SLICE_BYTES = 2**20

_contexts_with_package = weakref.WeakSet()


def sanitized_text(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with "" and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))


def temp_column_name() -> str:
    """Return a unique column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields, replacing columns of the same name."""
    temp_col = temp_column_name()
    df = evaluate_once(df, temp_col, struct_col)
    return (
        df.drop(*df.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], schema: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF.

    ``func`` takes one Arrow array per input and returns one array or list of the same length per
    output column. Only ``inputs`` are serialized to Python, and there is no shuffle.
    """
    distribute_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_slices(batch.field(0)):
                yield to_record_batch(
                    func(*batch[chunk].flatten()), arrow_schema
                ).to_struct_array()

    input_struct = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    return with_struct_fields(
        df, F.arrow_udf(process_batches, StructType.fromDDL(schema))(input_struct)
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition.

    ``func`` may yield any number of output batches, each as a sequence of columns.
    """
    distribute_package(df.sparkSession)
    arrow_schema = ddl_to_arrow_schema(schema)
    return df.mapInArrow(
        lambda batches: (to_record_batch(c, arrow_schema) for c in func(batches)),
        schema,
    )


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``SLICE_BYTES`` over a string or list array. Values are never split."""
    is_list = pa.types.is_list(values.type)
    lengths = pc.list_value_length(values) if is_list else pc.binary_length(values)
    sizes = lengths.fill_null(0).to_numpy().astype(np.int64) * (4 if is_list else 1)
    _, starts = np.unique((np.cumsum(sizes) - sizes) // SLICE_BYTES, return_index=True)
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=arrow_schema)


def distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors so they can import it without having it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(routeflow.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    path = scratch_folder(spark, "library") + ".zip"
    FileSystem(spark, path).create_file(path, buffer.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)
