"""Parallel reads of a paged trip service (Socrata-style `$where`, `$order`, `$limit`, `$offset`).

Records are ordered by start, then trip id, and read in slices of equal count, one input
partition each. The slices' borders are single records, so even trips that all start at
one moment are spread. Inside a slice each page continues after the last record read,
not at an offset: records that the service gains meanwhile push none aside. Every record
arrives as the exact text the service sent.

A service is anything with the methods of `HttpTripService`. Option `service` names an
importable `module:factory` that makes one from the options; without it the records
come from `<base_url>/resource/<dataset>.json` over HTTPS, with an optional app token,
which is sent as a header and never logged or landed.
"""

from __future__ import annotations

import datetime as dt
import importlib
import json
import re
import time
import urllib.parse
import urllib.request
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGE_SIZE = 10000  # rows per request
HTTP_TIMEOUT = 90  # seconds per request
SLICES = 8

Key = tuple[str, str | None]  # a record's start and trip id; a missing id comes last, so (start, None) ends a moment


def split_records(page: str) -> list[str]:
    """The text of each object of a JSON array, character for character but for line breaks between tokens."""
    decoder, at, out = json.JSONDecoder(), page.index("[") + 1, []
    while start := re.compile(r"[\s,]*(?=\{)").match(page, at):
        _, at = decoder.raw_decode(page, start.end())
        out.append(page[start.end() : at].replace("\r\n", " ").replace("\n", " "))
    return out


def record_key(record: str) -> Key:
    """A record's place in the order of the service; the start's zone is dropped, as in staging."""
    fields = json.loads(record)
    return dt.datetime.fromisoformat(fields["trip_start_timestamp"]).replace(tzinfo=None).isoformat(), fields.get("trip_id")


def _quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def range_filter(after: Key, upto: Key) -> str:
    """SoQL for the records behind `after`, up to and including `upto`."""
    (low, low_id), (high, high_id) = after, upto
    start = "trip_start_timestamp"
    lower, upper = f"{start} > {_quoted(low)}", f"{start} <= {_quoted(high)}"
    if low_id is not None:
        lower = f"({lower} OR ({start} = {_quoted(low)} AND (trip_id > {_quoted(low_id)} OR trip_id IS NULL)))"
    if high_id is not None:
        upper = f"({start} < {_quoted(high)} OR ({start} = {_quoted(high)} AND trip_id <= {_quoted(high_id)}))"
    return f"{lower} AND {upper}"


class HttpTripService:
    """The service over HTTPS; failed requests are repeated with growing pauses."""

    def __init__(self, options: dict, retries: int = 3):
        self.url = f"{options['base_url'].rstrip('/')}/resource/{options['dataset']}.json"
        self.headers = {"X-App-Token": options["app_token"]} if options.get("app_token") else {}
        self.timeout, self.retries = int(options.get("timeout", HTTP_TIMEOUT)), retries

    def _get(self, params: dict) -> str:
        request = urllib.request.Request(f"{self.url}?{urllib.parse.urlencode(params)}", headers=self.headers)
        for attempt in range(self.retries + 1):
            try:
                with urllib.request.urlopen(request, timeout=self.timeout) as r:
                    return r.read().decode("utf-8")
            except OSError:
                if attempt == self.retries:
                    raise
                time.sleep(2**attempt)
        raise AssertionError("the last attempt returns or raises")

    def newest_start(self) -> str | None:
        """The newest start of all records, NULL when there is none."""
        rows = json.loads(self._get({"$select": "max(trip_start_timestamp) as mx"}))
        return rows[0].get("mx") if rows else None

    def count(self, after: Key, upto: Key) -> int:
        """Records behind `after`, up to and including `upto`."""
        return int(json.loads(self._get({"$select": "count(*) as n", "$where": range_filter(after, upto)}))[0]["n"])

    def page(self, after: Key, upto: Key, offset: int, limit: int) -> list[str]:
        """The texts of such records in order, from `offset` on, at most `limit`."""
        order = {"$order": "trip_start_timestamp, trip_id", "$limit": limit, "$offset": offset}
        return split_records(self._get({"$where": range_filter(after, upto), **order}))


def open_service(options: dict):
    """The service that the options describe."""
    if spec := options.get("service"):
        module, _, name = spec.partition(":")
        return getattr(importlib.import_module(module), name)(options)
    return HttpTripService(options)


def equal_slices(service, after: Key, upto: Key, slices: int) -> list[tuple[Key, Key]]:
    """(after, upto) of up to `slices` ranges that hold equally many records."""
    n = service.count(after, upto)
    borders = [after]
    for i in range(1, min(slices, n)):
        border = record_key(service.page(after, upto, -(-i * n // slices) - 1, 1)[0])
        if border != borders[-1]:
            borders.append(border)
    return list(zip(borders, [*borders[1:], upto])) if n else []


def read_range(service, after: Key, upto: Key, page_size: int = PAGE_SIZE) -> Iterator[str]:
    """Every record of a range once, page by page.

    Records that share start and id (only those without an id can) may be cut by a page's
    end. The next page then begins with the first of them and skips those already read.
    """
    skip = 0
    while page := service.page(after, upto, skip, page_size):
        yield from page
        last, same = record_key(page[-1]), 1
        while same < len(page) and record_key(page[-1 - same]) == last:
            same += 1
        if same == len(page):
            skip += same
        else:
            after, skip = record_key(page[-1 - same]), same


class Slice(InputPartition):
    def __init__(self, number: int, after: Key, upto: Key):
        self.number, self.after, self.upto = number, after, upto


class TripServiceReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = options

    def partitions(self) -> list[Slice]:
        after, upto = (self.options["after"], None), (self.options["upto"], None)
        ranges = equal_slices(open_service(self.options), after, upto, int(self.options.get("slices", SLICES)))
        return [Slice(i, *r) for i, r in enumerate(ranges, 1)] or [Slice(1, upto, upto)]

    def read(self, partition: Slice) -> Iterator[tuple]:
        size = int(self.options.get("page_size", PAGE_SIZE))
        for record in read_range(open_service(self.options), partition.after, partition.upto, size):
            yield partition.number, record


class TripServiceSource(DataSource):
    """`spark.read.format("trip_service")`: slice (from 1, rising with the start) and record (its text).

    Options: after (exclusive start), upto (inclusive start), slices, page_size, and
    either service (`module:factory`) or dataset and base_url with an optional app_token.
    """

    @classmethod
    def name(cls) -> str:
        return "trip_service"

    def schema(self) -> str:
        return "slice int, record string"

    def reader(self, schema) -> TripServiceReader:
        return TripServiceReader(dict(self.options))


class TripService:
    """A paged trip service as loads use it: its newest start, and its records as a DataFrame."""

    def __init__(self, spark: SparkSession, **options: str):
        self.spark, self.options = spark, options
        spark.dataSource.register(TripServiceSource)

    def newest_start(self) -> dt.datetime | None:
        text = open_service(self.options).newest_start()
        return dt.datetime.fromisoformat(text).replace(tzinfo=None) if text else None

    def records(self, after: dt.datetime, upto: dt.datetime) -> DataFrame:
        """slice and record of every record that starts after `after`, up to and including `upto`."""
        reader = self.spark.read.format("trip_service").options(**self.options)
        return reader.options(after=after.isoformat(), upto=upto.isoformat()).load()
