"""Read raw files under a directory, including those that Spark's file sources skip."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from smeltery.files import HadoopFileSystem
from smeltery.schemas import BIGINT, BINARY, STRING, TIMESTAMP, columns
from smeltery.session import create_literal_df

_BINARY_FILE_SCHEMA = columns(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BINARY
)


def read_visible_files(
    reader: DataFrameReader | DataStreamReader, folder: str, extension: str
) -> DataFrame:
    """Read files by case-insensitive extension using ``spark.read`` or ``spark.readStream``."""
    glob_pattern = "*." + "".join(
        f"[{char.lower()}{char.upper()}]" for char in extension
    )
    options = {"pathGlobFilter": glob_pattern, "recursiveFileLookup": "true"}
    return (
        reader.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .options(**options)
        .load(folder)
    )


def list_skipped_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """List files with the given extension that Spark skips because they are empty or hidden.

    Spark cannot read files whose name or folder starts with ``_`` or ``.``; their content is null.
    """
    all_files = HadoopFileSystem(spark, folder).walk(folder)
    matching_files = [
        file for file in all_files if file[0].lower().endswith(f".{extension}")
    ]
    listing_df = create_literal_df(
        spark, matching_files, "path string, length bigint, millis bigint"
    )
    visible_df = read_visible_files(spark.read, folder, extension).select("path")
    return listing_df.join(visible_df, "path", "left_anti").select(
        "path",
        F.timestamp_millis("millis").alias("modificationTime"),
        "length",
        F.when(F.col("length") == 0, F.lit(b"")).alias("content"),
    )


def read_all_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Return every file with the given extension, so that each is either loaded or reported."""
    visible_df = read_visible_files(spark.read, folder, extension)
    return visible_df.unionByName(list_skipped_files(spark, folder, extension))
