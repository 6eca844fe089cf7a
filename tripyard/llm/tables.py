"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripyard.session import fresh_dir

WHILE_WRITING = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.maxPlanStringLength": "20000",  # the driver keeps the plan's description of every job
}
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # of the tables that `stored` wrote


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """df written once to a new shared folder and read back.

    This cuts the lineage, so what follows neither repeats the work nor depends
    on the executors that did it. The shuffle files behind df are freed at once.
    """
    spark = df.sparkSession
    folder, before = fresh_dir(spark, purpose), {k: spark.conf.get(k) for k in WHILE_WRITING}
    try:
        for k, v in WHILE_WRITING.items():
            spark.conf.set(k, v)
        df.write.parquet(folder)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    table = spark.read.schema(df.schema).parquet(folder)
    _folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Remove the files of tables that `stored` returned and that nothing reads any more."""
    for table in tables:
        spark, folder = table.sparkSession, _folders.pop(table)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def passes(table: DataFrame, key: str, number: int) -> list[DataFrame]:
    """The rows of a table in `number` parts; rows with the same key are in one part."""
    return [table.where(F.pmod(F.xxhash64(key), F.lit(number)) == i) for i in range(number)]


def total(df: DataFrame, *aggregates) -> tuple:
    """The one row of a global aggregate, on the driver."""
    return tuple(df.agg(*aggregates).first())
