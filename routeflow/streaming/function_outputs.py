"""Route each record to zero or more outputs with a user-defined Python function."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeflow import duckdb_sql as sql
from routeflow.functions.paths import safe_folder_name
from routeflow.operators.flat_map import RecordFunction, apply_per_record, failures
from routeflow.operators.persons import parse_persons, with_age, with_output
from routeflow.operators.records import filter_accepted, filter_rejected
from routeflow.operators.routing import EVEN, ODD
from routeflow.plans.addresses import address_splitter
from routeflow.schemas import ARRIVAL_ORDER, PERSON_SCHEMA, POSITION_COLUMNS
from routeflow.sinks.tables import AppendOnlyTable, Quarantine
from routeflow.sources.tables import stream_messages
from routeflow.storage import scratch_folder, spooled
from routeflow.streaming.job import MicroBatch, StreamJob

Person = dict[str, Any]
# Takes a dict of uid, name, address, dob, age and branch, and returns (tag, person) pairs.
TaggingFunction = Callable[[Person], Iterable[tuple[str, Person]]]

ADDRESS_PART_TAG = "address_part"

_EMITTED_RECORD_SCHEMA = StructType().add("tag", "string").add("person", PERSON_SCHEMA)
_LINEAGE_SCHEMA = "partition_no bigint, msg_offset bigint"
_OUTPUTS_SCHEMA = f"{_LINEAGE_SCHEMA}, tag string, emit_no int, out_key string, out_value string, output string"
_FAILURES_SCHEMA = f"{_LINEAGE_SCHEMA}, uid string, msg_value string, error string"


class FunctionRouter(StreamJob):
    """Applies ``tagging_fn`` to each valid record and writes the results partitioned by tag.

    If the function raises, or emits an invalid person or a tag not in ``tags``, all of its output
    for that record is discarded and the message is written to ``failures`` with the error.
    Invalid messages are written to ``quarantine``. Neither case stops the stream.

    The output can be much larger than the input, so batches are not cached. Results are staged on
    disk until all outputs are written, and quarantining requires a second pass over the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tagging_fn: TaggingFunction,
        tags: Collection[str],
    ):
        super().__init__(spark, f"{base_dir}/checkpoint/function")
        self._function = _with_output_validation(tagging_fn, frozenset(tags))
        self._staging = f"{base_dir}/_staging"
        self.outputs = AppendOnlyTable(
            spark, f"{base_dir}/emitted", _OUTPUTS_SCHEMA, partition_by="output"
        )
        self.failures = AppendOnlyTable(spark, f"{base_dir}/failed", _FAILURES_SCHEMA)
        self.quarantine = Quarantine(spark, f"{base_dir}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = (
            *ARRIVAL_ORDER,
            "msg_key",
            "msg_value",
            "reason",
            *PERSON_SCHEMA.names,
            "branch",
        )
        return with_age(parse_persons(stream)).select(*columns)

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        valid_df = filter_accepted(rows).select(
            *POSITION_COLUMNS, "msg_value", *PERSON_SCHEMA.names, "branch"
        )
        results_df = apply_per_record(
            valid_df, self._function, _EMITTED_RECORD_SCHEMA, keep=POSITION_COLUMNS
        )
        with spooled(results_df, self._staging) as staged_df:
            emitted_df = staged_df.select(*POSITION_COLUMNS, F.posexplode("rows"))
            emitted_df = emitted_df.selectExpr(
                *POSITION_COLUMNS, "col.tag", "pos + 1 AS emit_no", "col.person.*"
            )
            emitted_df = with_output(emitted_df).withColumn(
                "output", safe_folder_name(F.col("tag"))
            )
            self.outputs.append(emitted_df, batch.label)
            self.failures.append(
                failures(staged_df).select("record.*", "error"), batch.label
            )
        self.quarantine.append(filter_rejected(rows), batch.label)


def _with_output_validation(
    tagging_fn: TaggingFunction, tags: frozenset[str]
) -> RecordFunction:
    input_fields = (*PERSON_SCHEMA.names, "branch")

    def emit_validated(record: dict[str, Any]) -> Iterator[dict]:
        for tag, person in tagging_fn({name: record[name] for name in input_fields}):
            if tag not in tags:
                raise ValueError(f"{tag!r} is not one of the outputs")
            yield {"tag": tag, "person": dict(person)}

    return emit_validated


def make_branch_and_address_tagger() -> TaggingFunction:
    """Build a tagger that emits each person to their branch, plus one record per address part.

    Records with a negative age produce no output.
    """
    split_address = address_splitter()

    def tag_person(person: Person) -> Iterator[tuple[str, Person]]:
        if person["age"] >= 0:
            yield person["branch"], person
            for part in split_address(person):
                yield ADDRESS_PART_TAG, person | {"address": part["piece"]}

    return tag_person


def route_by_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the captured topic by branch and address part; return all outputs and failures."""
    base_dir = scratch_folder(spark, "function")
    tags = (EVEN, ODD, ADDRESS_PART_TAG)
    router = FunctionRouter(spark, base_dir, make_branch_and_address_tagger(), tags)
    router.run(stream_messages(spark, data_dir))
    failed_df = router.failures.read().selectExpr(
        *POSITION_COLUMNS, "'failed' AS tag", "uid AS out_key", "msg_value AS out_value"
    )
    return (
        router.outputs.read()
        .drop("output")
        .unionByName(failed_df, allowMissingColumns=True)
    )


BRANCHES_AND_ADDRESS_PARTS_SQL = f"""
WITH born AS MATERIALIZED (
    SELECT *, [trim(p, ' ') FOR p IN string_split(address, ',') IF trim(p, ' ') != ''] AS pieces
    FROM {sql.VALID_RECORDS} WHERE age >= 0)
SELECT partition_no, msg_offset, if(address IS NULL, 'failed', branch) AS tag,
    if(address IS NULL, NULL, 1) AS emit_no, uid AS out_key,
    if(address IS NULL, msg_value, out_value) AS out_value
FROM born
UNION ALL
SELECT partition_no, msg_offset, 'address_part', (piece_no + 1)::INT, uid,
    {sql.person_json(address="piece")}
FROM (SELECT *, generate_subscripts(pieces, 1) AS piece_no, unnest(pieces) AS piece FROM born)
"""
