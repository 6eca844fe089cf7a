"""Session settings the jobs rely on, and the shared folder they write to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: wall-clock times are never shifted by a zone, and
# adaptive execution re-plans joins and partition counts from runtime sizes.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply SESSION_SETTINGS to a running session."""
    for k, v in SESSION_SETTINGS.items():
        spark.conf.set(k, v)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "tripyard") -> SparkSession:
    """A local session for development and tests (no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in SESSION_SETTINGS.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (spark.checkpoint.dir), where jobs keep their tables.

    Raises when the session names none: a machine-local folder would not survive
    the loss of an executor on a cluster.
    """
    conf = spark.sparkContext.getConf()
    d = conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared folder for one run of one job."""
    return f"{shared_dir(spark)}/tripyard/{purpose}/{uuid.uuid4().hex}"


def ship_package(spark: SparkSession) -> None:
    """Make `tripyard` importable in Python workers: zip it into the shared folder and add it.

    Clusters usually ship it with `--py-files`; this covers sessions that did not.
    """
    import io
    import os
    import zipfile

    import tripyard

    if spark.conf.get("tripyard.shipped", "false") == "true":
        return
    base = os.path.dirname(os.path.dirname(os.path.abspath(tripyard.__file__)))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(os.path.join(base, "tripyard")):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, base))
    path = f"{fresh_dir(spark, 'package')}/tripyard.zip"
    write_bytes(spark, path, buf.getvalue())
    spark.sparkContext.addPyFile(path)
    spark.conf.set("tripyard.shipped", "true")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write a small file through the cluster file system (works for any shared folder URI)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
