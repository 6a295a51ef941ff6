"""Loads a directory of delivered text files into the line table used for ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators.joins import lookup_join
from skyledger.operators.numbering import with_row_index
from skyledger.sources.csv_files import file_order_key
from skyledger.sources.tables import write_table


def collect_lines(
    spark: SparkSession, input_path: str, output_path: str, *, first_file_id: int = 1
) -> DataFrame:
    """Load delivered files into an `upload_lines` or `partner_lines` table, overwriting it.

    Files are numbered from `first_file_id` by modification time, then by path. Empty lines and
    carriage returns are preserved so that a quarantined line can be traced to its source file.
    """
    raw_df = spark.read.text(input_path, lineSep="\n").select(
        F.col("_metadata.file_modification_time").alias("delivered"),
        file_order_key().alias("order"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line"),
    )
    lines_df = with_row_index(raw_df, ["delivered", "order"]).withColumn(
        "path", F.col("order.file")
    )
    file_offsets_df = lines_df.groupBy("path").agg(F.min("position").alias("start"))
    indexed_df = lookup_join(
        lines_df,
        with_row_index(file_offsets_df, ["start"], "turn"),
        ["path"],
        "position",
    )
    output_df = indexed_df.select(
        (F.col("turn") + first_file_id).alias("file_id"),
        # File names are percent-encoded. Escape plus signs so they are not decoded as spaces.
        F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        (F.col("position") - F.col("start") + 1).alias("line_no"),
        "line",
    )
    return write_table(output_df, output_path)
