"""Run an incremental job on a stream, or replay a stored table as a stream."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from smeltery.files import HadoopFileSystem
from smeltery.session import new_scratch_path, repartition_to_cores
from smeltery.sources.inputs import input_path, read_input

BatchHandler = Callable[[str, DataFrame], None]


def read_landing_stream(
    reader: DataStreamReader, path: str, schema: StructType
) -> DataFrame:
    """Stream the Parquet files that land under ``path``, including its subfolders."""
    return reader.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def follow(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls ``handler(batch_name, batch_df)`` for each micro-batch.

    The query stops after processing all available data, unless a trigger ``interval`` such as
    ``1 minute`` is set. On restart, Spark retries the unfinished micro-batch under the same batch
    name, which the tables use to keep writes idempotent. State is stored in those tables without a
    watermark, so late data is never dropped.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, so prefix the query ID to keep batch names unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(f"{query_id}-{batch_id}", batch_df)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", checkpoint
    )
    return writer.trigger(**trigger).start()


def replay(
    spark: SparkSession,
    input_dir: str,
    name: str,
    handler: BatchHandler,
    num_batches: int = 3,
) -> None:
    """Replay all rows of an input through a streaming job, for example to backfill its tables.

    An input with at least ``num_batches`` files is streamed in place, a subset per trigger.
    Otherwise it is first split into batches in stored order. After each batch lands, the stream
    resumes from its checkpoint, processes the available data and stops, like a scheduled run.
    """
    df = read_input(spark, input_dir, name)
    root = new_scratch_path(spark, "replay")
    if (file_count := len(df.inputFiles())) >= num_batches:
        reader = spark.readStream.option(
            "maxFilesPerTrigger", file_count // num_batches
        )
        stream_df = read_landing_stream(reader, input_path(input_dir, name), df.schema)
        follow(stream_df, handler, f"{root}/checkpoint").awaitTermination()
        return

    row_fraction = F.col("_metadata.row_index") * file_count / max(df.count(), 1)
    batched_df = df.withColumn(
        "delivery", F.least(F.floor(row_fraction * num_batches), F.lit(num_batches - 1))
    )
    repartition_to_cores(batched_df).write.partitionBy("delivery").parquet(
        f"{root}/waiting"
    )
    fs = HadoopFileSystem(spark, root)
    fs.make_folder(f"{root}/landed")
    stream_df = read_landing_stream(spark.readStream, f"{root}/landed", df.schema)
    for batch_dir in fs.names(f"{root}/waiting"):
        fs.rename(f"{root}/waiting/{batch_dir}", f"{root}/landed/{batch_dir}")
        follow(stream_df, handler, f"{root}/checkpoint").awaitTermination()
