"""Read text files with line numbers, for formats in which line order matters."""

from pyspark.sql import DataFrame, SparkSession

from tractmark.functions.basics import aliased_columns, with_columns
from tractmark.operators.joins import broadcast_if_small
from tractmark.sources.scratch import stage


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as numbered lines, with the file modification time as ``exported_at``.

    Large files are split into blocks that are read in parallel. A line's number is its position
    within its block plus the line count of all preceding blocks.
    """
    metadata_columns = aliased_columns(
        file_name="_metadata.file_path",
        exported_at="_metadata.file_modification_time",
        block="_metadata.file_block_start",
        serial="monotonically_increasing_id()",
    )
    lines_df = stage(spark.read.text(path).select(*metadata_columns, "value"))
    cumulative_count = "sum(n) OVER (PARTITION BY file_name ORDER BY block)"
    block_offsets_df = (
        lines_df.groupBy("file_name", "block")
        .agg(*aliased_columns(n="count(*)", last_serial="max(serial)"))
        .transform(with_columns, shift=f"{cumulative_count} - last_serial")
    )
    return lines_df.join(
        broadcast_if_small(block_offsets_df), ["file_name", "block"]
    ).selectExpr(
        "file_name", "serial + shift AS line_no", "exported_at", "value AS line"
    )
