"""Readers for the input directory, which has one ``<name>.parquet`` file or folder per input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.files import HadoopFileSystem
from smeltery.schemas import INPUTS, require_columns
from smeltery.session import apply_defaults


def input_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def has_input(spark: SparkSession, input_dir: str, name: str) -> bool:
    return HadoopFileSystem(spark, input_dir).exists(input_path(input_dir, name))


def read_raw_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input using the schema inferred from its files."""
    apply_defaults(spark)
    return spark.read.parquet(input_path(input_dir, name))


def read_input(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read an input with its declared schema, raising ``SchemaError`` if a column is missing."""
    schema = INPUTS[name]
    path = input_path(input_dir, name)
    require_columns(read_raw_input(spark, input_dir, name), schema.names, path)
    return spark.read.schema(schema).parquet(path)


def read_sheet_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read historical spreadsheet rows as bronze, using ``ingested_at`` for ``uploaded_at``."""
    history_df = read_input(spark, input_dir, "sheet_orders")
    return history_df.withColumn("uploaded_at", F.col("ingested_at"))
