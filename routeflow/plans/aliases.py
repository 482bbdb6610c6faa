"""Identity resolution: group the uids that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routeflow import duckdb_sql as sql
from routeflow.operators.components import connected_components
from routeflow.operators.lookup import Lookup
from routeflow.operators.persons import decode_persons
from routeflow.sources.tables import read_messages
from routeflow.storage import materialize


def resolve_alias_groups(messages: DataFrame) -> DataFrame:
    """Map each known uid to its person's canonical (smallest) uid and uid count.

    A uid is known if it is non-empty and appears in a valid message. A message keyed by a different
    known uid, such as the one it replaced, links the two uids. Links are transitive.
    """
    persons = decode_persons(messages).where("uid != ''")
    uid_key_pairs = persons.selectExpr(
        "uid", "nullif(msg_key, uid) AS other_key"
    ).distinct()
    uid_key_pairs = materialize(uid_key_pairs, "sightings")
    known_uids = Lookup(uid_key_pairs.selectExpr("uid AS a").distinct())
    candidate_edges = uid_key_pairs.where("other_key IS NOT NULL").selectExpr(
        "other_key AS a", "uid AS b"
    )
    components = connected_components(known_uids.join(candidate_edges, ["a"]))
    return (
        known_uids.table.toDF("node")
        .join(components, "node", "left")
        .selectExpr(
            "node AS uid",
            "coalesce(first_node, node) AS person_uid",
            "coalesce(n_nodes, 1) AS n_uids",
        )
    )


def link_person_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the uids in the captured topic by person."""
    return resolve_alias_groups(read_messages(spark, data_dir))


ALIAS_GROUPS_SQL = f"""
WITH RECURSIVE seen AS MATERIALIZED (
    SELECT DISTINCT uid, msg_key FROM {sql.VALID_RECORDS} WHERE uid != ''),
links AS MATERIALIZED (
    SELECT unnest([uid, msg_key]) AS here, unnest([msg_key, uid]) AS there
    FROM seen WHERE msg_key IN (SELECT uid FROM seen)),
reached(uid, here) AS (
    SELECT uid, uid FROM seen UNION SELECT uid, there FROM reached JOIN links USING (here))
SELECT uid, min(here) AS person_uid, count(*) AS n_uids FROM reached GROUP BY uid
"""
