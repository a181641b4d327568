"""Table maintenance: data file statistics and small-file compaction."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.session import materialize
from smeltery.tables.batched import BatchedTable

TARGET_FILE_BYTES = 256 * 1024 * 1024
# Duplicate rows compress to almost nothing. Without a minimum size they would all go to one task.
_MIN_BYTES_PER_ROW = 4


def get_data_file_stats(
    df: DataFrame, *agg_exprs: Column, by: str | Column | None = None
) -> DataFrame:
    """Return ``file_path``, ``file_bytes``, ``row_count`` and ``agg_exprs`` per non-empty file.

    ``by`` adds a column that has one value per file, such as the partition column.
    """
    file_cols = (
        F.col("_metadata.file_path").alias("data_file"),
        F.col("_metadata.file_size").alias("file_bytes"),
    )
    keys = file_cols if by is None else (by, *file_cols)
    stats_df = df.groupBy(*keys).agg(F.count("*").alias("row_count"), *agg_exprs)
    return stats_df.withColumnRenamed("data_file", "file_path")


def compact_files(table: BatchedTable, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Compact the partitions that have at least twice as many files as their size requires.

    A partition's files are concatenated and split into equal-sized output files. This keeps rows
    from the same load co-located, so filters on the load time can still skip files. Readers switch
    to the new files atomically, so a failure at any point neither loses nor duplicates rows.

    Returns whether any files were compacted.
    """
    paths = table.live_paths()
    source_df = table.read_folders(paths)
    partition_col = (
        F.col(table.partition_by) if table.partition_by else F.lit("all")
    ).alias("_part")
    plan_df = materialize(
        _plan_compaction(
            get_data_file_stats(source_df, by=partition_col), target_bytes
        ),
        "compaction",
    )
    num_output_files = plan_df.agg(F.max("_pieces_so_far")).first()[0]
    if num_output_files is None:
        return False

    position_cols = {
        "_file": F.col("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    output_file_id = F.col("_first_piece") + F.floor(
        F.col("_start") + F.col("_row") * F.col("_per_row")
    )
    rewrite_df = source_df.withColumns(position_cols).join(plan_df, "_file")
    table.rewrite(
        rewrite_df.repartitionById(num_output_files, output_file_id.cast("int")), paths
    )
    return True


def _plan_compaction(file_stats_df: DataFrame, target_bytes: int) -> DataFrame:
    """Compute the start offset and per-row size of each file to rewrite, in units of output files.

    The window functions process only one row per file.
    """
    size = F.greatest("file_bytes", F.col("row_count") * _MIN_BYTES_PER_ROW)
    partition_window = Window.partitionBy("_part")
    partition_bytes = F.sum(size).over(partition_window)
    target_file_count = F.ceil(partition_bytes / target_bytes)
    byte_offset = F.sum(size).over(partition_window.orderBy("file_path")) - size
    candidates_df = file_stats_df.select(
        "_part",
        F.col("file_path").alias("_file"),
        target_file_count.alias("_wanted"),
        F.count("*").over(partition_window).alias("_files"),
        (byte_offset / partition_bytes * target_file_count).alias("_start"),
        (size / partition_bytes * target_file_count / F.col("row_count")).alias(
            "_per_row"
        ),
    ).where(F.col("_files") >= 2 * F.col("_wanted"))
    target_count_on_first_file = F.when(F.col("_start") == 0, F.col("_wanted"))
    cumulative_count = F.sum(target_count_on_first_file).over(Window.orderBy("_part"))
    return candidates_df.withColumns(
        {
            "_pieces_so_far": cumulative_count,
            "_first_piece": cumulative_count - F.col("_wanted"),
        }
    )
