"""Apply vectorized functions to a DataFrame in blocks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.llm.arrays import mark_run_starts, slices_by_size
from smeltery.session import get_shuffle_partitions, generate_unique_name

# Sized so that the arrays derived from one block of text fit in the CPU cache.
BLOCK_BYTES = 2**20
ARROW_BATCH_BYTES = 2**24

Arrays = Sequence[np.ndarray | pa.Array | list]


def with_block_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., Arrays],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` by applying ``func`` to the input columns.

    ``func`` is called per block with one Arrow array per input. The size of the first input
    determines how many rows fit in a block.
    """
    output_schema = _prepare_arrow_batching(df.sparkSession, schema)

    @F.arrow_udf(output_schema)
    def block_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from compute_in_blocks(
                batch.flatten(), func, output_schema, block_bytes
            )
        _release_memory()

    result_col = f"_{generate_unique_name()}"
    input_cols = [
        _to_column(column).alias(f"input_{i}") for i, column in enumerate(inputs)
    ]
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    nondeterministic_udf = block_udf.asNondeterministic()
    return (
        df.withColumn(result_col, nondeterministic_udf(F.struct(*input_cols)))
        .withColumns({name: F.col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )


def compute_in_blocks(
    columns: Sequence[pa.Array],
    func: Callable[..., Arrays],
    schema: StructType,
    block_bytes: int,
) -> Iterator[pa.StructArray]:
    """Yield the result of ``func`` for each block of ``columns``. Runs inside a task."""
    arrow_schema = to_arrow_schema(schema)
    for block in _iter_blocks(columns, block_bytes):
        yield _to_record_batch(func(*block), arrow_schema).to_struct_array()


def map_blocks(
    df: DataFrame,
    func: Callable[..., Arrays],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Map each block to zero or more output rows. Blocks are sized by the first column."""

    def process_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
        for batch in batches:
            for block in _iter_blocks(batch.columns, block_bytes):
                yield func(*block)

    return map_batches(df, process_blocks, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterator[Arrays]],
    schema: str,
) -> DataFrame:
    """Map the record batches of each partition to zero or more output rows."""
    output_schema = _prepare_arrow_batching(df.sparkSession, schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            if len(columns[0]):
                yield _to_record_batch(columns, arrow_schema)
        _release_memory()

    return df.mapInArrow(process_partition, output_schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterator[Arrays]],
    schema: str,
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, passing the group offsets with each batch.

    Keys must be numeric and non-null, and the caller must ensure that group sizes are bounded.
    """

    def process_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[Arrays]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            group_starts = np.flatnonzero(
                mark_run_starts(*(batch[key].to_numpy() for key in keys))
            )
            pending = [batch.slice(group_starts[-1])]
            if group_starts[-1]:
                yield from func(batch.slice(0, group_starts[-1]), group_starts)
        for batch in pending:
            yield from func(batch, np.array([0, batch.num_rows]))

    # An explicit partition count stops Spark from coalescing small but expensive partitions.
    partitioned_df = df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
    return map_batches(
        partitioned_df.sortWithinPartitions(*keys, *order_by), process_groups, schema
    )


def _prepare_arrow_batching(spark: SparkSession, schema: str) -> StructType:
    """Set the Arrow batch size limit if the session has none, and return the parsed schema."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, str(ARROW_BATCH_BYTES))
    return StructType.fromDDL(schema)


def _release_memory() -> None:
    """Release unused Arrow memory, which reused Python workers would otherwise retain."""
    pa.default_memory_pool().release_unused()


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column


def _iter_blocks(
    columns: Sequence[pa.Array], block_bytes: int
) -> Iterator[list[pa.Array]]:
    length_func = (
        pc.list_value_length
        if pa.types.is_nested(columns[0].type)
        else pc.binary_length
    )
    for row_slice in slices_by_size(
        length_func(columns[0]).fill_null(0).to_numpy(), block_bytes
    ):
        yield [column[row_slice] for column in columns]


def _to_record_batch(columns: Arrays, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)
