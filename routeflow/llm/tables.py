"""Helpers for reading corpus tables and splitting them into training and evaluation folds.

A corpus is a folder of ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routeflow.sources.tables import table_path
from routeflow.storage import escape_glob, materialize

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold``, one of ``n_folds`` deterministic folds."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds == fold


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, held_out: Column
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``), excluding held-out rows."""
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return labels.select("doc_id", F.col(label_col).alias("label"))


def average_labels_per_doc(labels: DataFrame) -> DataFrame:
    """Return the mean ``label``, from 0 to 1, for each ``doc_id``, ignoring nulls."""
    valid_labels = labels.select("doc_id", F.col("label").cast("double")).dropna()
    return valid_labels.groupBy("doc_id").agg(F.avg("label").alias("label"))


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` ids from ``docs`` and return their rows with ``label`` added.

    Ids are sampled by hash, so the result is independent of partitioning. Only ids are shuffled;
    the texts are filtered with a broadcast join.
    """
    matched_labels = average_labels_per_doc(labels).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    return docs.drop("label").join(
        F.broadcast(materialize(sampled_labels, "sample")), "doc_id"
    )
