"""A Spark data source that looks up a range of keys over HTTP.

    spark.dataSource.register(KeyRangeSource)
    calls = (spark.read.format("key_range").option("url", "https://host/employees")
             .option("start", 1).option("end", 10_000).option("partitions", 16).load())

The range is cut into as many partitions as asked for, each fetched by a task of
its own with one GET ``<url>?id=<key>`` per key and attempt. Rows are a call log,
which ``sources.http`` decodes. As every action on it calls the service again,
land it before using it more than once.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from starforge.sources.http import CALL_SCHEMA, Transport, call_with_retries, urllib_transport


@dataclass
class KeyRange(InputPartition):
    """Keys ``start`` to ``end - 1``, fetched by one task."""

    number: int
    start: int
    end: int


class KeyRangeSource(DataSource):
    """Format ``key_range``; a subclass may bring another name and transport.

    Options: ``url``, ``start``, ``end`` (not included), ``partitions`` (8),
    ``attempts`` (3), ``timeout`` and ``backoff`` in seconds (10 and 0.5),
    ``concurrency`` per task (4) and ``until_ok`` (false): whether to try again
    after every status but 200.
    """

    transport: Transport = staticmethod(urllib_transport)

    @classmethod
    def name(cls) -> str:
        return "key_range"

    def schema(self) -> str:
        return f"call_id bigint, {CALL_SCHEMA}"

    def reader(self, schema) -> DataSourceReader:
        missing = [name for name in ("url", "start", "end") if name not in self.options]
        if missing:
            raise ValueError(f"{self.name()} needs the options {', '.join(missing)}")
        return KeyRangeReader(dict(self.options), self.transport)


class KeyRangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str], transport: Transport):
        self.options = options
        self.transport = transport

    def partitions(self) -> list[KeyRange]:
        start, end, wanted = int(self.options["start"]), int(self.options["end"]), int(self.options.get("partitions", 8))
        count = max(1, min(wanted, end - start))
        cuts = [start + (max(end, start) - start) * k // count for k in range(count + 1)]
        return [KeyRange(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]

    def read(self, partition: KeyRange) -> Iterator[tuple]:
        get = self.options.get
        until_ok = str(get("until_ok", "false")).lower() == "true"
        limits = float(get("timeout", 10)), int(get("attempts", 3)), float(get("backoff", 0.5)), until_ok

        def look_up(key: int) -> list[tuple]:
            return [(key, *outcome) for outcome in call_with_retries(f"{self.options['url']}?id={key}", self.transport, *limits)]

        call_id = partition.number << 33
        with ThreadPoolExecutor(max_workers=int(get("concurrency", 4))) as pool:
            for calls in pool.map(look_up, range(partition.start, partition.end)):
                for call in calls:
                    yield (call_id, *call)
                    call_id += 1
