"""Streaming reads of landed tables: files are taken in arrival order, progress lives in the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_stream(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the Parquet files in `folder` matching `pattern`, with their stored schema.

    When `pattern` names a folder, as for a table written by Spark, its part files are streamed.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/{pattern}")
    if "*" not in pattern and path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path).isDirectory():
        folder, pattern = f"{folder.rstrip('/')}/{pattern}", "*.parquet"
    schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
