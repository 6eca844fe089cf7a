"""Raw landing: every fetched record kept unchanged as one JSON line, in a folder per load run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.sinks import snapshots

FILE_LINES = 250_000  # compressed files are read whole by one task, so large ones are divided


def record_line(extra_col: str = "extra_fields") -> Column:
    """One JSON object: the record's non-NULL source fields as text plus its extra-fields entries.

    Line breaks can only stand between the tokens of the extra fields; they become spaces.
    """
    base = F.to_json(F.struct(*[F.col(f) for f in schemas.SOURCE_FIELDS]))
    extra = F.translate(F.col(extra_col), "\r\n", "  ")
    has_extra = F.coalesce(F.size(F.json_object_keys(extra)), F.lit(0)) > 0
    inner = F.regexp_replace(F.regexp_replace(extra, r"^\s*\{", ""), r"\}\s*$", "")
    joined = F.concat(F.regexp_replace(base, r"\}$", ""), F.lit(","), inner, F.lit("}"))
    return F.when(has_extra & (base == "{}"), extra).when(has_extra, joined).otherwise(base)


def land(lines: DataFrame, root: str, within: Sequence[str] = (), balanced: bool = False) -> str:
    """Write column `value` as compressed text, one line per row, under a `run_id=<run>` folder per run.

    `within` names further columns that divide a run's folder. Every call writes a new
    folder, so nothing landed before is touched; for each run readers take the last
    complete call that landed it. A run that is landed again is thereby replaced, and
    other runs stay. Lines that already lie in few, even partitions (`balanced`) are
    written from there, without a shuffle. Returns the folder.
    """
    spark = lines.sparkSession
    out = lines.select("run_id", *within, "value")
    if not balanced:
        out = out.hint("rebalance", "run_id")  # so each run's folder gets a few evenly sized files
    folder = snapshots.new_folder(root, snapshots.next_version(spark, root))
    out.write.partitionBy("run_id", *within).option("maxRecordsPerFile", FILE_LINES).text(folder, compression="gzip", lineSep="\n")
    return folder


def _newest(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each run as last landed."""
    return {name: f"{folder}/{name}" for _, folder in snapshots.committed(spark, root) for name in snapshots.folders_in(spark, folder)}


def landed_runs(spark: SparkSession, root: str) -> set[int]:
    """The runs that have been landed completely."""
    return {int(name.removeprefix("run_id=")) for name in _newest(spark, root)}


def landed_lines(spark: SparkSession, root: str, within: Sequence[str] = ()) -> DataFrame:
    """Every landed line (value, run_id and the columns of `within`, as text), each run as last landed."""
    newest = _newest(spark, root)
    if not newest:
        return spark.createDataFrame([], ", ".join(["value string", "run_id long", *[f"{c} string" for c in within]]))
    lines = spark.read.option("recursiveFileLookup", "true").text(sorted(newest.values()), lineSep="\n")
    named = {c: F.regexp_extract("_metadata.file_path", f"/{c}=([^/]*)/", 1) for c in ("run_id", *within)}
    return lines.select("value", named["run_id"].cast("long").alias("run_id"), *[named[c].alias(c) for c in within])


def landed_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines landed per run, read back from the files."""
    return landed_lines(spark, root).groupBy("run_id").agg(F.count(F.lit(1)).alias("records"))
