"""Helpers for building small test corpora, and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import collect_dicts

# Syllables used to generate words in three synthetic languages.
SYLLABLES = {
    "aa": "ka lo mi na ru te so wa".split(),
    "bb": "str en ung ich ber sch eit ä".split(),
    "cc": "eau oi qu é ment le ou ç".split(),
}


def generate_text(seed, n_words, lang="aa"):
    """Generate seeded random text from words of one to four syllables; short words recur often."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 34 ?!",
    "nul\0inside     İß ǅ ▁ 𝒳 🙂 日本語のテキスト é",
    "z" * 30_000,
    generate_text("very long", 60_000),
]


def make_documents_df(spark, texts, langs=None, ids=None):
    """Build a multi-partition documents DataFrame, with IDs from 0 unless ``ids`` is given."""
    return spark.createDataFrame(make_documents_table(texts, langs, ids)).repartition(3)


def make_documents_table(texts, langs=None, ids=None):
    return pa.table(
        {
            "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
            "text": pa.array(texts, pa.string()),
            "lang": pa.array(langs or [None] * len(texts), pa.string()),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": pa.array(
                [text and len(text) or None for text in texts], pa.int64()
            ),
        }
    )


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id bigint, label int")


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in collect_dicts(df)}


def collect_column(df, column):
    """Return the values of ``column``, ordered by ``doc_id``."""
    return [row[column] for _, row in sorted(collect_by_doc_id(df).items())]


def read_sample_rows(data_dir, table_name):
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def assert_selected_columns_match_sql(df, query, data_dir):
    """Assert that ``df`` matches DuckDB's types and rows for the columns that ``query`` selects."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        expected = connection.sql(query).to_arrow_table()
    actual = df.select(*expected.column_names).toArrow()
    sort_key = expected.column_names[0]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_key).to_pylist() == expected.sort_by(sort_key).to_pylist()
    )


def check_operator_on_edge_cases(spark, operator):
    """Check the contract of column-adding operators and return the rows for ``EDGE_CASE_TEXTS``."""
    n = len(EDGE_CASE_TEXTS)
    docs = make_documents_df(
        spark, [*EDGE_CASE_TEXTS, "x", "x"], ids=[*range(n), 3, None]
    )
    empty_result = operator(docs.where("doc_id < 0"))
    assert empty_result.count() == 0

    added_columns = [name for name in empty_result.columns if name not in docs.columns]
    passthrough_columns = dict.fromkeys(
        ["_0", "a.b c", "count", "label", "row", "words"], "mine"
    )
    conflicting_columns = {name.upper(): "stale" for name in added_columns}
    result = operator(
        docs.withColumns(
            {
                k: F.lit(v)
                for k, v in (passthrough_columns | conflicting_columns).items()
            }
        )
    )
    assert sorted(result.columns) == sorted(
        [*docs.columns, *passthrough_columns, *added_columns]
    )

    rows = sorted(
        collect_dicts(result), key=lambda row: (row["doc_id"] is None, row["doc_id"])
    )
    assert all(row.items() >= passthrough_columns.items() for row in rows)
    assert rows.pop() == rows[3] | {"doc_id": None}
    assert rows.pop(3) == rows[3]
    assert [row["text"] for row in rows] == EDGE_CASE_TEXTS
    return rows
