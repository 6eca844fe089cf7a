"""Quality checks on landed records: contract violations, profiles, versions, variants, repeats.

All of them read distinct records (copies stored twice by a retried page write
count once) and type fields by the staging rules, so a field is reported here
exactly when staging would null it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripyard import schemas
from tripyard.functions.coercion import has_key, typed_field, wall_clock
from tripyard.operators.staging import distinct_records
from tripyard.sources.json_lines import is_json_object

TYPED_FIELDS = schemas.TIME_FIELDS + schemas.NUMERIC_FIELDS


def _unparseable(field: str) -> Column:
    """The text is present and not 'NaN', yet types to NULL."""
    c = F.col(field)
    return c.isNotNull() & (c != "NaN") & typed_field(field).isNull()


def violations(records: DataFrame) -> DataFrame:
    """One row per (record, column, reason): missing_key, unparseable or too_long."""
    recs = distinct_records(records)
    checks = [F.when(~has_key(F.col("trip_id")), F.struct(F.lit("trip_id").alias("column_name"),
                                                         F.lit("missing_key").alias("reason")))]
    for f in schemas.SOURCE_FIELDS:
        if f in TYPED_FIELDS:
            checks.append(F.when(_unparseable(f), F.struct(F.lit(f).alias("column_name"),
                                                           F.lit("unparseable").alias("reason"))))
    for f, limit in schemas.TEXT_LIMITS.items():
        checks.append(F.when(F.char_length(F.col(f)) > limit, F.struct(F.lit(f).alias("column_name"),
                                                                       F.lit("too_long").alias("reason"))))
    found = recs.select(*schemas.RECORD_KEY, F.explode(F.array_compact(F.array(*checks))).alias("v"))
    return found.select(*schemas.RECORD_KEY, "v.column_name", "v.reason")


def split_valid(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct records with no violation, violations with reasons)."""
    bad = violations(records)
    valid = distinct_records(records).join(bad.select(*schemas.RECORD_KEY).distinct(), schemas.RECORD_KEY, "left_anti")
    return valid, bad


def column_profile(records: DataFrame) -> DataFrame:
    """Per source column: distinct records, NULLs, empty text, 'NaN' and other untypable text."""
    recs = distinct_records(records)
    aggs = [F.count(F.lit(1)).alias("records")]
    for f in schemas.SOURCE_FIELDS:
        c = F.col(f)
        aggs += [
            F.count(F.when(c.isNull(), 1)).alias(f"{f}__null"),
            F.count(F.when(c == "", 1)).alias(f"{f}__empty"),
            F.count(F.when(c == "NaN", 1)).alias(f"{f}__nan"),
            (F.count(F.when((c != "") & (c != "NaN") & typed_field(f).isNull(), 1))
             if f in TYPED_FIELDS else F.lit(0).cast("long")).alias(f"{f}__bad"),
        ]
    wide = recs.agg(*aggs)
    rows = F.explode(F.array(*[
        F.struct(F.lit(f).alias("column_name"), F.col("records"), F.col(f"{f}__null").alias("null_count"),
                 F.col(f"{f}__empty").alias("empty_count"), F.col(f"{f}__nan").alias("nan_count"),
                 F.col(f"{f}__bad").alias("unparseable_count"))
        for f in schemas.SOURCE_FIELDS
    ])).alias("p")
    return wide.select(rows).select("p.*")


def trip_versions(records: DataFrame) -> DataFrame:
    """Per trip id held by at least two distinct records: versions, runs, changed columns, moves.

    Records are typed first and then meet once, by trip id; copies, versions and
    trips are told apart where they lie.
    """
    order = ["run_id", "page_offset", "row_in_page", "page_id"]
    values = [f for f in schemas.SOURCE_FIELDS if f != "trip_id"]
    typed = records.where(has_key(F.col("trip_id"))).select("trip_id", *order, *[typed_field(f).alias(f) for f in values])
    recs = distinct_records(typed.repartition("trip_id"), ["trip_id", *schemas.RECORD_KEY])
    place = F.struct(*order)
    versions = recs.groupBy("trip_id", *values).agg(F.count(F.lit(1)).alias("n"), F.min(place).alias("low"), F.max(place).alias("high"))
    content, date = F.struct(*values), F.to_date("trip_start_timestamp")
    g = versions.groupBy("trip_id").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("versions"),
        F.min("low.run_id").alias("first_run"),
        F.max("high.run_id").alias("last_run"),
        F.min(F.struct("low", content.alias("c"))).alias("_first"),
        F.max(F.struct("high", content.alias("c"))).alias("_last"),
        F.coalesce(F.min(date) < F.max(date), F.lit(False)).alias("moved"),
    ).where(F.col("records") >= 2)
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"_first.c.{f}").eqNullSafe(F.col(f"_last.c.{f}")), F.lit(f)) for f in sorted(values)
    ]))
    return g.select("trip_id", "records", "versions", "first_run", "last_run",
                    changed.alias("changed_columns"), "moved")


def normal_label(c: Column) -> Column:
    """Trimmed, inner white space collapsed to one space, lowercased; accents kept."""
    return F.lower(F.regexp_replace(F.regexp_replace(c, r"^\s+|\s+$", ""), r"\s+", " "))


def label_variants(records: DataFrame, columns: tuple[str, ...] = ("payment_type", "company")) -> DataFrame:
    """Exact labels that share a normal form with another label, with their record counts."""
    recs = distinct_records(records)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variant")) for c in columns
    ])).alias("p")
    labels = recs.select(pairs).select("p.*").where(F.col("variant").isNotNull())
    counted = labels.groupBy("column_name", "variant").agg(F.count(F.lit(1)).alias("records"))
    counted = counted.withColumn("normalized", normal_label(F.col("variant")))
    per_form = Window.partitionBy("column_name", "normalized")
    return counted.withColumn("_n", F.count(F.lit(1)).over(per_form)).where(F.col("_n") >= 2).select(
        "column_name", "normalized", "variant", "records"
    )


def repeated_landings(records: DataFrame) -> DataFrame:
    """Positions (page_id, row_in_page) stored more than once, with the number of copies."""
    return records.groupBy(*schemas.RECORD_KEY).agg(
        F.max("run_id").alias("run_id"), F.max("trip_id").alias("trip_id"), F.count(F.lit(1)).alias("copies")
    ).where(F.col("copies") > 1)


def minutes_between(a: Column, b: Column) -> Column:
    """Whole minutes from a to b between two wall-clock timestamps, floored; negative when b is earlier."""
    return F.floor(F.timestamp_diff("MICROSECOND", a, b) / 60_000_000).cast("long")


def arrival_delay(records: DataFrame) -> DataFrame:
    """Records per whole days from trip start to fetch (floored), with distinct trips."""
    recs = distinct_records(records).select("trip_id", "fetched_at", wall_clock(F.col("trip_start_timestamp")).alias("s"))
    recs = recs.where(F.col("s").isNotNull())
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("s"), F.col("fetched_at")) / 86_400_000_000).cast("int")
    return recs.groupBy(days.alias("delay_days")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(has_key(F.col("trip_id")), F.col("trip_id"))).alias("trips"),
    )


def approx_distinct_trips(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per start date: exact record count and a HyperLogLog estimate of distinct trip ids."""
    rows = records.select("trip_id", F.to_date(wall_clock(F.col("trip_start_timestamp"))).alias("dt"))
    rows = rows.where(F.col("dt").isNotNull() & has_key(F.col("trip_id")))
    return rows.groupBy("dt").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("trip_id", rsd).alias("approx_trips"),
    )


def extra_fields(records: DataFrame, lines: DataFrame) -> DataFrame:
    """Unexpected top-level fields per source and how many records or lines hold each."""
    rec_keys = distinct_records(records).select(
        F.lit("trip_records").alias("source"), F.when(is_json_object("extra_fields"), F.array_distinct(F.json_object_keys("extra_fields"))).alias("k")
    )
    expected = F.array(*[F.lit(f) for f in schemas.SOURCE_FIELDS])
    line_keys = lines.where(is_json_object("line")).select(
        F.lit("trip_lines").alias("source"),
        F.array_except(F.array_distinct(F.json_object_keys("line")), expected).alias("k"),
    )
    keys = rec_keys.unionByName(line_keys).where(F.col("k").isNotNull())
    return keys.select("source", F.explode("k").alias("field_name")).groupBy("source", "field_name").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
