"""Readers for the ``<name>.parquet`` tables in a data directory, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from routeflow.schemas import TABLE_SCHEMAS
from routeflow.sources.topics import read_folder_topic
from routeflow.storage import escape_glob


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read only the columns in ``schema``, dropping any other discovered partition columns."""
    struct_type = StructType.fromDDL(schema)
    return (
        spark.read.schema(struct_type)
        .parquet(escape_glob(path))
        .select(*struct_type.names)
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a captured topic as a streaming DataFrame."""
    return read_folder_topic(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured input topic as a batch DataFrame."""
    return read_table(spark, data_dir, "person_messages")


def stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured input topic as a streaming DataFrame."""
    return stream_table(spark, data_dir, "person_messages")
