"""Joins of events with spans of time, without comparing every event with every span.

Time is cut into bins of equal width. A span is repeated for each bin that it
touches, an event lies in one, and they meet by an ordinary equi-join on the
bin. A key with very many events is thus spread over its bins.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_EPOCH = dt.datetime(1970, 1, 1)


def _bin(time: Column, width: dt.timedelta) -> Column:
    seconds = F.timestamp_diff("SECOND", F.lit(_EPOCH).cast("timestamp_ntz"), time.cast("timestamp_ntz"))
    return F.floor(seconds / int(width.total_seconds()))


def join_spans(
    events: DataFrame, time: str, spans: DataFrame, start: str, end: str, width: dt.timedelta, on: Sequence[str] = (), how: str = "inner"
) -> DataFrame:
    """Join events with the spans that hold their time, both ends included.

    ``on`` names columns that must also be equal. ``width`` should be near the
    length of a typical span. With ``how="left"`` events in no span stay, too.
    """
    keys = [F.col(c).alias(f"__{c}") for c in on]
    others = [c for c in spans.columns if c not in on]
    touched = F.explode(F.sequence(_bin(F.col(start), width), _bin(F.col(end), width)))
    binned = spans.where(F.col(start) <= F.col(end)).select(*others, *keys, touched.alias("__span_bin"))
    same = [F.col(c) == F.col(f"__{c}") for c in on]
    held = F.col(time).between(F.col(start), F.col(end)) & (F.col("__bin") == F.col("__span_bin"))
    for equal in same:
        held = held & equal
    joined = events.withColumn("__bin", _bin(F.col(time), width)).join(binned, held, how)
    return joined.drop("__bin", "__span_bin", *[f"__{c}" for c in on])


def join_latest(
    events: DataFrame, time: str, states: DataFrame, since: str, on: str, tie: str, width: dt.timedelta = dt.timedelta(days=30)
) -> DataFrame:
    """Give each event the latest state of its key that began at or before it.

    Of states that began together, the one with the greatest ``tie`` counts.
    Events without such a state, or without a key, stay with NULLs.
    """
    last = events.agg(F.max(time)).first()[0]
    by_time = Window.partitionBy(on).orderBy(since, tie)
    ends = F.lead(since).over(by_time) - F.expr("interval 1 microsecond")
    open_end = F.greatest(F.lit(last).cast("timestamp_ntz"), F.col(since))
    spans = states.withColumn("__until", F.coalesce(ends, open_end))
    return join_spans(events, time, spans, since, "__until", width, on=[on], how="left").drop("__until")


def outages(failures: DataFrame, time: str, gap: dt.timedelta) -> DataFrame:
    """(started_at, ended_at) of each run of failures with no more than ``gap`` between two of them.

    Runs are first found within each hour; only these meet to be joined across hours.
    """
    run = F.session_window(time, f"{int(gap.total_seconds())} seconds")
    hourly = failures.groupBy(F.date_trunc("hour", time).alias("hour"), run).agg(F.min(time).alias("first"), F.max(time).alias("last"))
    in_order = Window.orderBy("first")
    apart = F.coalesce(F.col("first") > F.lag("last").over(in_order) + F.lit(gap), F.lit(True))
    numbered = hourly.select("first", "last", apart.cast("int").alias("new")).withColumn("run", F.sum("new").over(in_order))
    return numbered.groupBy("run").agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at")).drop("run")
