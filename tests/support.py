"""Helpers for building test inputs and inspecting results."""

import json
from collections import Counter
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from routeflow.schemas import MESSAGES_SCHEMA, TABLE_SCHEMAS
from routeflow.sources.topics import read_folder_topic

MIDNIGHT = datetime(2025, 3, 1, tzinfo=UTC)
EVEN_DOB, ODD_DOB = "01-01-2001", "01-01-2000"
# Gives an even age before MIDNIGHT and an odd age from then on.
LEAP_DOB = "29-02-2000"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(minutes=0, seconds=0):
    return MIDNIGHT + timedelta(minutes=minutes, seconds=seconds)


def person(uid="p", dob=EVEN_DOB, **fields):
    return json.dumps({"uid": uid, "dob": dob, **fields})


def make_message(offset, value, arrived_at=MIDNIGHT, **columns):
    position = {"partition_no": 0, "msg_offset": offset}
    return {**position, "arrived_at": arrived_at, "msg_value": value, **columns}


def make_arrow_table(rows, schema):
    """Build an Arrow table from dicts or tuples. Columns missing from a dict are null."""
    fields = (field.split() for field in schema.split(","))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[type_name]) for name, type_name in fields]
    )
    rows = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r, strict=True))
        for r in rows
    ]
    return pa.Table.from_pylist(rows, arrow_schema)


def make_df(spark, rows, schema=MESSAGES_SCHEMA):
    """Build a multi-partition DataFrame that, like real input, the optimizer cannot fold away."""
    return spark.createDataFrame(make_arrow_table(rows, schema), schema).repartition(3)


def collect_dicts(df):
    """Collect rows as dicts with UTC timestamps, regardless of the session or system time zone."""
    return df.toArrow().to_pylist()


def collect_multiset(df, *columns):
    """Collect rows into a Counter of tuples, ignoring order but preserving duplicates."""
    selected_df = df.select(*columns or "*")
    renamed_df = selected_df.toDF(*map(str, range(len(selected_df.columns))))
    return Counter(tuple(row.values()) for row in collect_dicts(renamed_df))


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def read_visible_files(root):
    """Return file contents by path relative to ``root``, skipping hidden (``.`` or ``_``) paths."""
    paths = (path.relative_to(root) for path in Path(root).rglob("*") if path.is_file())
    visible_paths = (
        path for path in paths if not any(part[0] in "._" for part in path.parts)
    )
    return {
        str(path): (Path(root) / path).read_bytes().decode() for path in visible_paths
    }


def read_lines_by_window(root):
    """Return the sorted lines of each window directory, read without Spark."""
    lines_by_window = {}
    for path, content in read_visible_files(root).items():
        lines_by_window.setdefault(path.rpartition("/")[0], []).extend(
            content.split("\n")[:-1]
        )
    return {window: sorted(lines) for window, lines in lines_by_window.items()}


def write_files(root, contents):
    for name, content in contents.items():
        path = Path(root) / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())


class FolderTopicProducer:
    """Producer for a directory-backed topic. Each ``deliver`` call adds one Parquet file."""

    def __init__(self, spark, path, schema=MESSAGES_SCHEMA):
        self.spark = spark
        self.path = path
        self.schema = schema
        path.mkdir()

    def deliver(self, *rows):
        file_index = len(list(self.path.iterdir()))
        temp_path = self.path / f".{file_index}"
        pq.write_table(make_arrow_table(rows, self.schema), temp_path)
        temp_path.rename(self.path / f"{file_index}.parquet")
        return self.stream()

    def stream(self):
        return read_folder_topic(self.spark, str(self.path), self.schema)


def crash_after_writing(job, stream):
    """Run ``job`` and inject a failure between a batch's write and its checkpoint commit."""
    original_write = job.write

    def write_and_fail(batch_df, batch):
        original_write(batch_df, batch)
        raise RuntimeError("planned crash")

    job.write = write_and_fail
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.run(stream)


def lose_executor_data(spark):
    """Simulate the loss of all executors by dropping every cached block and shuffle output."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs().keySet()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def assert_matches_sql(df, sql, data_dir):
    """Assert that ``df`` has the same columns, types and rows as running ``sql`` in DuckDB."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = _to_comparable(connection.sql(sql).to_arrow_table())
    actual = _to_comparable(df.toArrow())
    assert actual[0] == expected[0]
    assert (actual[1] - expected[1], expected[1] - actual[1]) == ({}, {})


def _to_comparable(table):
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    values = (
        [round(v, 12) if isinstance(v, float) else v for v in c.to_pylist()]
        for c in columns
    )
    schema = [(field.name, field.type.id) for field in table.schema]
    return schema, Counter(zip(*values, strict=True))
