import pyarrow as pa
import pyarrow.parquet as pq
import sentencepiece

import corpus_pipeline
from routeflow.llm.piece_model import tokenizer_path
from routeflow.llm.tables import DOCUMENT_COLUMNS
from tests.llm.support import make_documents_table, make_documents_df, generate_text
from tests.support import collect_dicts

_BENCHMARK_ITEM = generate_text("item", 30, "bb")


def write_corpus(output_dir, docs, quality_labels):
    ids = pa.array(quality_labels.keys(), pa.int64())
    tables = {
        "documents": docs.append_column("score", docs["text"]).append_column(
            "n_hit", docs["text"]
        ),
        "labels": pa.table(
            {"doc_id": ids, "quality": pa.array(quality_labels.values(), pa.int32())}
        ),
        "benchmark": pa.table({"item_id": [1], "text": [_BENCHMARK_ITEM]}),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean_texts = {n: generate_text(n, 100) for n in range(60)} | {
        60: generate_text(60, 30_000),
        61: None,
        62: "",
    }
    low_quality_texts = {
        n: generate_text(n, 100).replace(" ", "$$$ ") for n in range(100, 130)
    }
    prefix = generate_text("before", 50)
    suffix = generate_text("after", 50)
    dirty_texts = {
        200: clean_texts[1],
        201: clean_texts[2] + " lo",
        202: f"{prefix} ({_BENCHMARK_ITEM.rstrip('.')}) {suffix}",
        203: _BENCHMARK_ITEM,
        # Dummy password, not a real credential.
        204: f"{generate_text(204, 300)} password=k3Jd9xR2vq",
    }
    rows = [
        *(clean_texts | low_quality_texts | dirty_texts).items(),
        (3, clean_texts[3]),
    ]
    docs = make_documents_table(
        [text for _, text in rows], ids=[doc_id for doc_id, _ in rows]
    )
    quality_labels = dict.fromkeys([*clean_texts, 203], 1) | dict.fromkeys(
        range(100, 120), 0
    )

    result = collect_dicts(
        corpus_pipeline.run(spark, write_corpus(tmp_path, docs, quality_labels))
    )
    expected = clean_texts | {
        202: f"{prefix} () {suffix}",
        204: f"{generate_text(204, 300)} password=[SECRET]",
    }
    assert sorted((row["doc_id"], row["text"]) for row in result) == sorted(
        expected.items()
    )
    reference_tokenizer = sentencepiece.SentencePieceProcessor(str(tokenizer_path()))
    for row in result:
        assert (
            row["token_ids"] == reference_tokenizer.encode(row["text"] or "")
            and row["round_trips"]
        )
        assert (row["n_chars"] or 0) == len(row["text"] or "")


def test_every_stage_handles_empty_input(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, make_documents_table([]), {})
    docs = make_documents_df(spark, [])
    results = [stage(spark, docs, corpus_dir) for _, stage in corpus_pipeline.STAGES]
    assert all(result.count() == 0 for result in results)
    assert all(
        result.dtypes == docs.select(*DOCUMENT_COLUMNS).dtypes
        for result in results[:-1]
    )
