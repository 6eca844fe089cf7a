"""Reading and loading from a paged trip service that the test makes up."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.builders import empty_staging
from tripyard import schemas
from tripyard.plans import jobs, service
from tripyard.sinks import landing, snapshots
from tripyard.sources import paged_rest

FIRST, LAST = ("2024-01-01T00:00:00", None), ("2024-01-31T00:00:00", None)
NOW = dt.datetime(2024, 2, 1, 6)


class MadeUpService:
    """Holds record texts in order of start and trip id; `arriving` are added after each page."""

    def __init__(self, records, arriving=()):
        self.records, self.arriving = list(records), list(arriving)

    @staticmethod
    def _place(key):
        return key[0], key[1] is None, key[1] or ""

    def _range(self, after, upto):
        found = [r for r in self.records if self._place(after) < self._place(paged_rest.record_key(r)) <= self._place(upto)]
        return sorted(found, key=lambda r: self._place(paged_rest.record_key(r)))

    def count(self, after, upto):
        return len(self._range(after, upto))

    def page(self, after, upto, offset, limit):
        found = self._range(after, upto)[offset : offset + limit]
        if self.arriving and limit > 1:
            self.records.append(self.arriving.pop())
        return found


def _record(trip_id, day, **more):
    return json.dumps({"trip_id": trip_id, "trip_start_timestamp": f"2024-01-{day:02d}T08:00:00", **more})


def test_slices_are_even_when_most_trips_start_at_one_moment():
    held = MadeUpService([_record(f"t{i:03d}", 5) for i in range(90)] + [_record(f"u{i}", 2 + i) for i in range(7)])
    ranges = paged_rest.equal_slices(held, FIRST, LAST, 8)
    assert [held.count(*r) for r in ranges] == [13, 12, 12, 12, 12, 12, 12, 12]
    read = [r for low, high in ranges for r in paged_rest.read_range(held, low, high, 5)]
    assert Counter(read) == Counter(held.records)
    assert paged_rest.equal_slices(MadeUpService([]), FIRST, LAST, 8) == []


def test_pages_miss_and_repeat_nothing_while_records_arrive():
    there = [_record(f"t{i:02d}", 1 + i % 9) for i in range(40)]
    arriving = [_record(f"s{i:02d}", 1 + i % 9) for i in range(12)]
    read = Counter(paged_rest.read_range(MadeUpService(there, arriving), FIRST, LAST, 4))
    assert all(read[r] == 1 for r in there) and max(read.values()) == 1


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_records_without_an_id_may_span_pages(size):
    held = MadeUpService([_record(None, 3)] * 5 + [_record("a", 3), _record("b", 4), _record(None, 4, fare="1")])
    assert Counter(paged_rest.read_range(held, FIRST, LAST, size)) == Counter(held.records)


def test_record_texts_come_back_as_sent():
    texts = ['{"fare": 12.50, "trip_id":"a\\u00e9]"}', '{"x":{"y":[1.0]} ,"a":null}', "{}"]
    assert paged_rest.split_records("[" + "\n,".join(texts) + "]\n") == texts
    assert paged_rest.split_records("[]") == [] and paged_rest.split_records('[{"a":\n1}]') == ['{"a": 1}']


def test_range_filter_quotes_values():
    where = paged_rest.range_filter(("2024-01-01T00:00:00", "o'x"), ("2024-01-02T00:00:00", None))
    assert where == (
        "(trip_start_timestamp > '2024-01-01T00:00:00' OR (trip_start_timestamp = '2024-01-01T00:00:00' AND (trip_id > 'o''x' OR trip_id IS NULL)))"
        " AND trip_start_timestamp <= '2024-01-02T00:00:00'"
    )


class Frames:
    """A service for loads; counts how often its records are fetched."""

    def __init__(self, spark, records):
        self.spark, self.texts, self.fetched = spark, records, 0

    def newest_start(self):
        return max((dt.datetime.fromisoformat(paged_rest.record_key(r)[0]) for r in self.texts), default=None)

    def records(self, after, upto):
        self.fetched += 1
        inside = [(1, r) for r in self.texts if after.isoformat() < paged_rest.record_key(r)[0] <= upto.isoformat()]
        return self.spark.createDataFrame(inside, "slice int, record string")


def _load(spark, held, root):
    state = spark.createDataFrame([("trips", dt.datetime(2024, 1, 3), None, None, None)], schemas.STATE_SCHEMA)
    tables = jobs.Tables(str(root))
    staging = service.service_load(spark, held, tables, "trips", F.lit(NOW), empty_staging(spark), state)
    return {r["trip_id"]: str(r["fare"]) for r in staging.collect()}, [tuple(r) for r in snapshots.read(spark, tables.state).collect()]


def test_a_stopped_service_load_stages_from_its_archive(spark, tmp_path, monkeypatch):
    """It stops before staging is written, then before the watermark is; neither repeat fetches again."""
    held = Frames(spark, [_record("old", 3 - 1, fare=1.5), _record("a", 4, fare=12.50), _record("b", 5, fare="3"), _record(None, 6)])
    clean = _load(spark, held, tmp_path / "clean")
    assert clean == ({"a": "12.50", "b": "3.00"}, [("trips", dt.datetime(2024, 1, 6, 8), NOW, "ok", None)])
    write, left = snapshots.write, [0]

    def failing(*args, **kwargs):
        left[0] -= 1
        if left[0] == 0:
            raise RuntimeError("stopped")
        return write(*args, **kwargs)

    held.fetched = 0
    monkeypatch.setattr(snapshots, "write", failing)
    for stop_at in (1, 2):
        left[0] = stop_at
        with pytest.raises(RuntimeError, match="stopped"):
            _load(spark, held, tmp_path / "again")
    assert _load(spark, held, tmp_path / "again") == clean and held.fetched == 1
    held.texts.append(_record("c", 9, fare="4"))
    assert _load(spark, held, tmp_path / "again")[0] == {"a": "12.50", "b": "3.00", "c": "4.00"} and held.fetched == 2


def test_archiving_a_run_again_replaces_it(spark, tmp_path):
    root, bound = str(tmp_path / "archive"), dt.datetime(2024, 1, 3)
    texts = ['{"trip_start_timestamp":"2024-01-05T08:00:00", "fare":12.50,"n":{"x":[1.0]}}', '{"fare":12.5,"trip_start_timestamp":"2024-01-05T08:00:00"}\r']
    held = Frames(spark, [texts[0], texts[0], texts[1]])
    for run in (1, 1, 2):
        service.archive_service(held, root, run, bound, held.newest_start())
    got = {tuple(r) for r in service.archived_records(spark, root).collect()}
    assert got == {("2024-01-03", texts[0], 4), ("2024-01-03", texts[1], 2)}
    assert landing.landed_runs(spark, root) == {1, 2}


def test_even_slices_are_archived_without_a_shuffle(spark, tmp_path, monkeypatch):
    """Lines stay in their partitions, and long ones are divided into files that several tasks can read."""
    monkeypatch.setattr(landing, "FILE_LINES", 10)
    lines = spark.range(0, 60, 1, 2).selectExpr("7 AS run_id", "cast(id AS string) AS value")
    root = str(tmp_path / "archive")
    folder = landing.land(lines, root, balanced=True)
    files = [f for _, _, names in os.walk(folder) for f in names if f.startswith("part-") and f.endswith(".gz")]
    assert len(files) == 6 and len({f[:10] for f in files}) == 2
    assert sorted(int(r["value"]) for r in landing.landed_lines(spark, root).collect()) == list(range(60))
