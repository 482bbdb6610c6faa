from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from routeflow.operators.flat_map import apply_per_record, emitted_rows, failures
from routeflow.plans.addresses import (
    ADDRESS_PIECES,
    address_splitter,
    flat_map_to_tables,
)
from tests.support import collect_multiset, make_df


def test_record_failure_is_isolated_and_emits_no_rows(spark):
    def generate_numbers(record):
        for number in range(record["n"]):
            if number == 3:
                raise LookupError("too far")
            yield {"number": "text" if record["n"] == 3 else number}

    records_df = make_df(
        spark, [(0,), (1,), (2,), (3,), (4,), (None,)], "n int"
    ).coalesce(1)
    results_df = apply_per_record(
        records_df, generate_numbers, StructType().add("number", "integer")
    )
    assert collect_multiset(emitted_rows(results_df)) == {(0,): 2, (1,): 1}
    assert collect_multiset(
        failures(results_df), "record.n", F.substring_index("error", ":", 1)
    ) == Counter([(3, "ArrowInvalid"), (4, "LookupError"), (None, "TypeError")])


def test_flat_map_writes_output_and_failure_tables(spark, folder):
    addresses = [("a", " x ,,\ty\xa0, x"), ("b", " , "), ("c", None)]
    persons_df = make_df(spark, addresses, "uid string, address string")
    parts_df, failures_df = flat_map_to_tables(
        persons_df, address_splitter(), ADDRESS_PIECES, folder
    )
    assert collect_multiset(parts_df) == Counter(
        [("a", 1, "x"), ("a", 2, "\ty\xa0"), ("a", 3, "x")]
    )
    assert collect_multiset(failures_df, "record.uid", "error") == {
        ("c", "ValueError: the person has no address"): 1
    }
