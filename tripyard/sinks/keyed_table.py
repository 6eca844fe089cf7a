"""A keyed table kept as a base snapshot plus small per-batch deltas.

A merge that replaces a row wholesale does not depend on the stored row, so a
batch only has to write its own rows: delta `v` holds the rows batch `v`
replaces or inserts. The current table is the newest version of every key
over the base and the deltas after it. Rows of a later load are newer. Within one
load, and among the batches of a stream that follow it, the rows' place in the
source decides, kept in internal columns: files may be read out of order, and a batch
may be written twice. So several datasets, each with run numbers of its own, can share
a table. A version's leading digits are its load's number. Compaction folds the deltas into a new
base (named by the last delta it includes), so reads stay one aggregate over a
bounded number of deltas, and a batch costs its own size instead of the table's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripyard.operators.staging import latest_per_key
from tripyard.sinks import snapshots


LOAD = "_load"
BATCHES = 1_000_000  # versions of one load


class KeyedTable:
    def __init__(self, root: str, key: str, schema: StructType, place: tuple[str, ...] = ()):
        """`place` names the internal columns that order a key's versions within a load; rows without them are oldest."""
        self.place = [LOAD, *place]
        self.root = root.rstrip("/")
        self.key = key
        self.schema = schema

    @property
    def base_root(self) -> str:
        return f"{self.root}/base"

    @property
    def delta_root(self) -> str:
        return f"{self.root}/delta"

    def _base(
        self, spark: SparkSession, initial: DataFrame | None, upto: int | None = None
    ) -> tuple[int, DataFrame]:
        bases = [b for b in snapshots.committed(spark, self.base_root) if upto is None or b[0] <= upto]
        if bases:
            return bases[-1][0], spark.read.parquet(bases[-1][1])
        if initial is not None:
            return 0, initial.select(*self.schema.names)
        return 0, spark.createDataFrame([], self.schema)

    def _deltas(self, spark: SparkSession, after: int, upto: int | None = None) -> list[tuple[int, str]]:
        return [(v, f) for v, f in snapshots.committed(spark, self.delta_root)
                if v > after and (upto is None or v <= upto)]

    def read(
        self, spark: SparkSession, initial: DataFrame | None = None, upto: int | None = None,
        keys: DataFrame | None = None, with_place: bool = False, since: int | None = None, where: Column | None = None,
    ) -> DataFrame:
        """The table: per key, the row of the newest delta holding it, else the base row.

        `upto` reads the table as of that version (deltas up to it); `keys`, a
        frame with the key column, restricts the read to those keys before the
        versions are compared. `since` keeps
        rows that came after that version, `where` rows that meet a condition; of the base
        then only such rows are compared, and those whose key a delta holds.
        """
        fields = [*self.place, *self.schema.names] if with_place else self.schema.names
        version, base = self._base(spark, initial, upto)
        deltas = self._deltas(spark, version, upto)

        def restrict(df: DataFrame) -> DataFrame:
            # An inner join takes all parts at once, as the comparison of versions needs them. A semi join
            # would be planned part by part, and Spark can't always put such parts together again.
            return df if keys is None else df.join(keys.select(self.key).distinct(), self.key)

        def wanted(df: DataFrame) -> DataFrame:
            df = df if where is None else df.where(where)
            return (df if since is None else df.where(F.col("_v") > since)).select(*fields)

        if not deltas:
            return wanted(restrict(self._placed(base, version)))
        if where is not None:
            held = spark.read.parquet(*[f for _, f in deltas]).select(self.key).distinct()
            others = base.where(~F.coalesce(where, F.lit(False))).join(held, self.key, "left_semi")
            base = base.where(where).unionByName(others)
        tagged = self._placed(base, version)
        for v, folder in deltas:
            tagged = tagged.unionByName(self._placed(spark.read.parquet(folder), v))
        order = [*self.place, "_v", *[c for c in ("ingested_at",) if c in self.schema.names]]
        return wanted(latest_per_key(restrict(tagged), order, key=self.key, fields=["_v", *self.place, *self.schema.names]))

    def _placed(self, rows: DataFrame, version: int) -> DataFrame:
        place = [F.col(c) if c in rows.columns else F.lit(None).cast("long").alias(c) for c in self.place]
        return rows.select(F.lit(version).alias("_v"), *place, *self.schema.names)

    def version(self, spark: SparkSession) -> int:
        """The version the table is at; 0 when nothing has been written."""
        found = [snapshots.latest(spark, root) for root in (self.base_root, self.delta_root)]
        return max((last[0] for last in found if last), default=0)

    def add_delta(self, rows: DataFrame, new_load: bool = True) -> str:
        """Write the rows one load, or one batch of a stream, replaces or inserts; returns their folder."""
        last = self.version(rows.sparkSession)
        version = (last // BATCHES + 1) * BATCHES if new_load else last + 1
        place = [c for c in self.place if c in rows.columns]
        return snapshots.write(rows.select(F.lit(version // BATCHES).cast("long").alias(LOAD), *place, *self.schema.names), self.delta_root, version)

    def changed_keys(self, spark: SparkSession, after: int, upto: int) -> DataFrame:
        """The distinct keys that the deltas after version `after`, up to `upto`, hold."""
        folders = [f for _, f in self._deltas(spark, after, upto)]
        rows = spark.read.parquet(*folders) if folders else spark.createDataFrame([], self.schema)
        return rows.select(self.key).distinct()

    def pending_deltas(self, spark: SparkSession) -> int:
        last = snapshots.latest(spark, self.base_root)
        return len(self._deltas(spark, 0 if last is None else last[0]))

    def compact(self, spark: SparkSession, initial: DataFrame | None = None) -> None:
        """Fold every committed delta into a new base snapshot."""
        deltas = snapshots.committed(spark, self.delta_root)
        if not deltas:
            return
        snapshots.write(self.read(spark, initial, with_place=True), self.base_root, deltas[-1][0])
