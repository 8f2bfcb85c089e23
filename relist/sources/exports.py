"""Reader for the text files of a key-value store export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relist.sources.folders import materialize

# line_id = file index (sorted by path) * LINES_PER_FILE + line index within the file.
LINES_PER_FILE = 10**11


def read_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read all plain or compressed files in a folder as rows of line_id, file_name and body.

    IDs increase in export order regardless of how Spark splits the files. They are derived from
    cumulative line counts per split, which avoids sorting the lines themselves.
    """
    raw_df = spark.read.text(folder, recursiveFileLookup=True)
    # Materialize because a second scan could split the files differently and assign different IDs.
    lines_df = materialize(
        raw_df.selectExpr(
            "value AS body",
            "_metadata.file_path AS file",
            "_metadata.file_name AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS read_as",
        )
    ).rows
    splits_df = lines_df.groupBy("file", "split").agg(
        F.expr("min(read_as) AS first_read_as"), F.expr("count(*) AS lines")
    )
    # These windows process only one row per split, comparable in size to Spark's own file listing.
    file_index = F.dense_rank().over(Window.orderBy("file")) - 1
    prior_lines = F.sum("lines").over(
        Window.partitionBy("file").orderBy("split")
    ) - F.col("lines")
    offsets_df = splits_df.withColumn(
        "shift", file_index * LINES_PER_FILE + prior_lines - F.col("first_read_as")
    )
    joined_df = lines_df.join(offsets_df, ["file", "split"])
    return joined_df.selectExpr("read_as + shift AS line_id", "file_name", "body")
