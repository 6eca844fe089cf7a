"""Tables kept as successive snapshot folders, so a failed write never hides the last good one.

Plain Parquet has no MERGE and overwriting a folder that is being read destroys
it. A job therefore writes each new state of a table to a new folder
`<root>/v<version>_<attempt>` and readers take the newest folder whose write
committed (the `_SUCCESS` marker Spark writes last). A write that dies midway
leaves only Spark's hidden temporary files, which readers never see.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_NAME = re.compile(r"^v(\d{12})_[0-9a-f]{32}$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def committed(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    """(version, folder) of every committed snapshot under root, oldest first; attempts of one version by time."""
    p, fs = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _NAME.match(name)
        done = st.getPath().suffix("/_SUCCESS")
        if m and st.isDirectory() and fs.exists(done):
            out.append((int(m.group(1)), fs.getFileStatus(done).getModificationTime(), f"{root.rstrip('/')}/{name}"))
    return [(version, folder) for version, _, folder in sorted(out)]


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the `column=value` folders directly under a path."""
    p, fs = _fs(spark, path)
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory() and "=" in st.getPath().getName()]


def new_folder(root: str, version: int) -> str:
    """A folder for one attempt at writing a version."""
    return f"{root.rstrip('/')}/v{version:012d}_{uuid.uuid4().hex}"


def latest(spark: SparkSession, root: str) -> tuple[int, str] | None:
    snaps = committed(spark, root)
    return snaps[-1] if snaps else None


def next_version(spark: SparkSession, root: str) -> int:
    last = latest(spark, root)
    return 1 if last is None else last[0] + 1


def write(df: DataFrame, root: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write df as snapshot `version` under root; returns the new folder.

    A partitioned write is rebalanced on its partition columns first: adaptive
    execution splits a large partition value over several tasks and packs small
    ones together, so each value gets a few evenly sized files instead of one
    file per task per value.
    """
    folder = new_folder(root, version)
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(folder, compression="zstd")  # ids and hashes are hex digits, which the default codec leaves as they are
    return folder


def read(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame | None:
    """The newest committed snapshot, or None when there is none."""
    last = latest(spark, root)
    if last is None:
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(last[1])
