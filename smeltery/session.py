"""SparkSession configuration and shared scratch storage for intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

NARROW_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, extra_conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured SparkSession. ``master`` defaults to the spark-submit value."""
    builder = SparkSession.builder.appName("smeltery").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            # Recording a call site for every column expression makes plans slow to build.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            # The jobs run many small plans, so cache generated code and share it across sessions.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.sql.artifact.isolation.enabled": "false",
            **(extra_conf or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the project's default Spark configs without overriding values already set."""
    listing_parallelism = max(get_core_count(spark), 16)
    defaults = {
        # INT96 timestamps have no statistics, which prevents row group pruning on time filters.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        # Partition discovery would otherwise launch one task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        # Stop AQE from coalescing a small partitioned write into one task that writes every file.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # A duplicate JSON key would otherwise make the whole page fail to parse.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks that can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_size_in_bytes(scan_df: DataFrame) -> int:
    """Return the total size of a scan's input files from its plan statistics."""
    return int(scan_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def generate_unique_name() -> str:
    """Generate a random name that is safe to use in paths and SQL identifiers."""
    return uuid.uuid4().hex[:16]


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    Only a local session, whose executor shares its machine, may go without that setting.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch_root()
    return f"{root.rstrip('/')}/smeltery/{label}-{generate_unique_name()}"


@cache
def _local_scratch_root() -> str:
    return f"file:{tempfile.mkdtemp(prefix='smeltery-')}"


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to scratch storage as Parquet and read it back.

    The result has no lineage, survives executor loss, and has a known size, so Spark
    broadcasts it only if it is actually small.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan to the core count if it has too few input splits to use every core.

    Useful before expensive decoding, or before writing a table that many steps will read. Large
    inputs already have more splits than cores, so they are not shuffled.
    """
    num_cores = get_core_count(df.sparkSession)
    return df.repartition(num_cores) if df.rdd.getNumPartitions() < num_cores else df


def limit_partitions(df: DataFrame, max_rows: int) -> DataFrame:
    """Coalesce narrow rows based on core count and ``max_rows`` to limit tasks and output files.

    Useful when iterating over a table much smaller than the input that shuffles are sized for.
    """
    return df.coalesce(
        max(get_core_count(df.sparkSession), max_rows // NARROW_ROWS_PER_TASK)
    )


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so small jobs don't leave the cluster idle.

    Waits for all actions to finish before raising the first error, if any.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
