"""From raw documents to token ids: filter, deduplicate, decontaminate, mask secrets and encode.

    python corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last return only the five document columns. Null text is treated as empty but remains
null in the output. The second stage removes duplicate rows. Empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.llm.decontamination import decontaminate
from routeflow.llm.jaccard_join import drop_near_duplicates
from routeflow.llm.piece_model import tokenizer_path
from routeflow.llm.quality_classifier import train_and_score
from routeflow.llm.secret_scan import learn_dictionary, scan_secrets
from routeflow.llm.sentence_pieces import encode_pieces
from routeflow.llm.tables import DOCUMENT_COLUMNS, read_corpus_table
from routeflow.storage import materialize, write_parquet

# Drop a document entirely if more than this fraction of its words overlaps the benchmark.
MAX_CONTAMINATION = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on the corpus's quality labels."""
    scored_df = train_and_score(spark, docs, sf_dir)
    return scored_df.where("predicted = 1").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (Jaccard >= 0.8 on five-word shingles), keeping the smallest id."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that exceed ``MAX_CONTAMINATION``."""
    checked_df = decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    filtered_df = checked_df.where(
        F.col("n_hit") <= MAX_CONTAMINATION * F.col("n_words")
    )
    return _with_text_column(filtered_df, "clean_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask keys, tokens and passwords."""
    return _with_text_column(scan_secrets(docs, learn_dictionary(docs)), "masked_text")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add token ids, their byte ranges and a flag for whether decoding reproduces the text."""
    return encode_pieces(docs, tokenizer_path(), round_trip=True).selectExpr(
        *DOCUMENT_COLUMNS,
        "bigint(size(token_ids)) AS n_tokens",
        "token_ids",
        "token_starts",
        "token_ends",
        "decoded = coalesce(text, '') AS round_trips",
    )


def _with_text_column(docs: DataFrame, name: str) -> DataFrame:
    """Replace ``text`` with column ``name``, recomputing ``n_chars`` where the text changed."""
    n_chars = F.when(F.col(name) != F.col("text"), F.length(name)).otherwise(
        F.col("n_chars")
    )
    return docs.withColumns({"n_chars": n_chars, "text": F.col(name)}).select(
        *DOCUMENT_COLUMNS
    )


STAGES = [
    ("quality_classifier", keep_good),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("sentence_pieces", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing intermediate results to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for name, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("corpus", help="the folder of documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    session = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    write_parquet(run(session, arguments.corpus), arguments.output)
