"""Route records to any number of outputs based on a rules table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow import duckdb_sql as sql
from routeflow.functions.paths import safe_folder_name
from routeflow.operators.persons import decode_persons, with_output
from routeflow.operators.routing import ODD
from routeflow.operators.rules import EveryMatchingTag, FirstMatchingRule
from routeflow.schemas import POSITION_COLUMNS
from routeflow.sinks.tables import AppendOnlyTable
from routeflow.sources.tables import read_table, stream_messages
from routeflow.storage import scratch_folder
from routeflow.streaming.job import MicroBatch, StreamJob

_TAGGED_RECORDS_SCHEMA = (
    "partition_no bigint, msg_offset bigint, tag string, rule_id bigint, out_key string, "
    "out_value string, output string"
)


class TagRouter(StreamJob):
    """Writes a stream's valid records partitioned by tag, in a single pass.

    ``tagger`` adds the ``tag`` and ``rule_id`` columns; see the classes in ``operators.rules``.
    """

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        tagger: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, f"{base_dir}/checkpoint/tags")
        self._tagging = tagger
        self.outputs = AppendOnlyTable(
            spark, f"{base_dir}/tagged", _TAGGED_RECORDS_SCHEMA, "output"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_output(decode_persons(stream)).select(
            *POSITION_COLUMNS, "age", "out_key", "out_value"
        )

    def write(self, rows: DataFrame, batch: MicroBatch) -> None:
        tagged_df = self._tagging(rows).withColumn(
            "output", safe_folder_name(F.col("tag"))
        )
        self.outputs.append(tagged_df, batch.label)


def split_by_rules(
    spark: SparkSession, data_dir: str, default_tag: str = ODD
) -> DataFrame:
    """Route each record in the captured topic to the output of its first matching rule."""
    tagger = FirstMatchingRule(read_table(spark, data_dir, "route_rules"), default_tag)
    router = TagRouter(spark, scratch_folder(spark, "rule-split"), tagger)
    tagged_df = router.run(stream_messages(spark, data_dir)).outputs.read()
    return tagged_df.select(*POSITION_COLUMNS, "tag", "rule_id", "out_value")


def fan_out_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fan out each record in the captured topic to every consumer with a matching rule."""
    tagger = EveryMatchingTag(read_table(spark, data_dir, "route_rules"))
    router = TagRouter(spark, scratch_folder(spark, "fan-out"), tagger)
    tagged_df = router.run(stream_messages(spark, data_dir)).outputs.read()
    return tagged_df.select(*POSITION_COLUMNS, "tag", "out_key", "out_value")


_RULE_MATCHES_SQL = """
(age >= min_age) IS NOT FALSE AND (age <= max_age) IS NOT FALSE AND (parity = branch) IS NOT FALSE
"""

FIRST_MATCHING_RULES_SQL = f"""
SELECT partition_no, msg_offset, coalesce(tag, 'odd') AS tag, rule_id, out_value
FROM (SELECT *, row_number() OVER () AS row_id FROM {sql.VALID_RECORDS})
LEFT JOIN route_rules ON {_RULE_MATCHES_SQL}
QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY priority, rule_id) = 1
"""

ALL_MATCHING_TAGS_SQL = f"""
SELECT DISTINCT ON (row_id, tag) partition_no, msg_offset, tag, uid AS out_key, out_value
FROM (SELECT *, row_number() OVER () AS row_id FROM {sql.VALID_RECORDS})
JOIN route_rules ON {_RULE_MATCHES_SQL}
"""
