"""Split addresses into components with a per-record Python function."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeflow.operators.flat_map import (
    RecordFunction,
    apply_per_record,
    emitted_rows,
    failures,
)
from routeflow.sources.tables import read_table
from routeflow.storage import scratch_folder, spooled, write_and_read_back

ADDRESS_PIECES = (
    StructType().add("uid", "string").add("piece_no", "integer").add("piece", "string")
)


def flat_map_to_tables(
    records: DataFrame, func: RecordFunction, schema: StructType, folder: str
) -> tuple[DataFrame, DataFrame]:
    """Apply ``func`` per record, writing its output to ``rows`` and failed records to ``failures``."""
    with spooled(
        apply_per_record(records, func, schema), f"{folder}/_staging"
    ) as results:
        rows = write_and_read_back(emitted_rows(results), f"{folder}/rows")
        return rows, write_and_read_back(failures(results), f"{folder}/failures")


def address_splitter(separator: str = ",") -> RecordFunction:
    """Return a function that yields the non-empty components of an address, trimmed of spaces."""

    def split_address(person: dict) -> Iterator[dict]:
        if person["address"] is None:
            raise ValueError("the person has no address")
        pieces = (piece.strip(" ") for piece in person["address"].split(separator))
        for piece_no, piece in enumerate(filter(None, pieces), start=1):
            yield {"uid": person["uid"], "piece_no": piece_no, "piece": piece}

    return split_address


def flat_map_records(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Split each stored address into numbered components. Null addresses are written as failures."""
    persons = read_table(spark, data_dir, "person_registry").select("uid", "address")
    folder = folder or scratch_folder(spark, "addresses")
    pieces, _ = flat_map_to_tables(persons, address_splitter(), ADDRESS_PIECES, folder)
    return pieces


ADDRESS_PIECES_SQL = """
SELECT uid, generate_subscripts(pieces, 1)::INT AS piece_no, unnest(pieces) AS piece
FROM (
    SELECT uid, [trim(p, ' ') FOR p IN string_split(address, ',') IF trim(p, ' ') != ''] AS pieces
    FROM person_registry)
"""
