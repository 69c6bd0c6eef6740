"""Incremental loads: append only what was recorded since the last load.

The load remembers the greatest recording time it has landed. A run takes the
rows recorded after it, by calendar date, oldest first. Each job writes the rows
of all pending dates, or of some, into a folder of its own and only then commits: it appends the folder's name and the greatest recording time
in it to a small commit log. Readers read exactly the committed folders.
Consequences:

* rows that arrive later on a day already begun are taken by the next run, for
  the mark is a time and not a date;
* nothing recorded up to the mark is taken again, so nothing is applied twice;
* a job that stopped half-way left a folder that no commit names; it is never
  read, and a restart needs no cleanup.

Recording times are compared in the column's own type, so the session's time
zone does not matter for times without a zone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starforge.plans.warehouse import FolderStore

BatchHook = Callable[[list[dt.date]], None]

LOG_SCHEMA = "batch string, recorded_to string"


class IncrementalLoad:
    """Load ``source`` into ``store``'s ``table`` batch by batch.

    ``transform`` turns a batch of source rows into the rows to append (the
    identity for a landing, the fact build for the fact).
    """

    def __init__(
        self,
        store: FolderStore,
        table: str,
        recorded_at: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.store = store
        self.table = table
        self.log_table = f"{table}__commits"
        self.recorded_at = recorded_at
        self.transform = transform or (lambda df: df)

    def _log(self) -> DataFrame | None:
        return self.store.read(self.log_table) if self.store.exists(self.log_table) else None

    def recorded_to(self) -> str | None:
        """The greatest recording time landed so far, as text that sorts by time."""
        log = self._log()
        return None if log is None else log.agg(F.max("recorded_to")).first()[0]

    def _newer(self, source: DataFrame) -> DataFrame:
        """Rows recorded after the mark; the predicate reaches the scan."""
        mark = self.recorded_to()
        return source if mark is None else source.where(F.col(self.recorded_at) > self._time(source, mark))

    def _time(self, source: DataFrame, text: str) -> Column:
        return F.lit(text).cast(source.schema[self.recorded_at].dataType)

    def pending_dates(self, source: DataFrame) -> list[dt.date]:
        """Dates with rows recorded after the mark, oldest first."""
        dates = self._newer(source).select(F.to_date(self.recorded_at).alias("d")).distinct().collect()
        return sorted(r[0] for r in dates if r[0] is not None)

    def _of_dates(self, rows: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
        when = F.col(self.recorded_at)
        return rows.where(
            (when >= self._time(rows, f"{first} 00:00:00")) & (when < self._time(rows, f"{last + dt.timedelta(days=1)} 00:00:00"))
        )

    def run(self, source: DataFrame, days_per_job: int | None = None, after_write: BatchHook | None = None, max_jobs: int | None = None) -> int:
        """Apply every pending batch; returns the number of dates committed.

        One job takes all pending dates, or ``days_per_job`` of them. ``after_write``
        is called after a job's data is written and before it is committed (for
        monitoring); ``max_jobs`` stops early, as a scheduler's time budget would.
        """
        spark, when = source.sparkSession, F.col(self.recorded_at)
        newer, pending, applied = self._newer(source), self.pending_dates(source), 0
        step = days_per_job or max(1, len(pending))
        for i in range(0, len(pending), step):
            if max_jobs is not None and i // step >= max_jobs:
                break
            dates = pending[i : i + step]
            # The mark is that of the rows as they are written: rows that reach the
            # source later are newer and stay for the next run.
            taken = Observation()
            mark = F.date_format(F.max(when), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("mark")
            rows = self._of_dates(newer, dates[0], dates[-1]).observe(taken, mark)
            batch = f"b_{dates[0]:%Y%m%d}_{dates[-1]:%Y%m%d}_{uuid.uuid4().hex[:12]}"
            self.transform(rows).write.format(self.store.format).save(f"{self.store.location(self.table)}/{batch}")
            if after_write is not None:
                after_write(dates)
            self.store.write(spark.createDataFrame([(batch, taken.get["mark"])], LOG_SCHEMA), self.log_table, "append")
            applied += len(dates)
        return applied

    def read(self) -> DataFrame:
        """The committed rows of every batch."""
        log = self._log()
        if log is None:
            raise LookupError(f"nothing has been loaded into {self.table} yet")
        root = self.store.location(self.table)
        folders = sorted(r[0] for r in log.select("batch").distinct().collect())
        return self.store.spark.read.format(self.store.format).load([f"{root}/{b}" for b in folders])
