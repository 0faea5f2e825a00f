"""Small helpers the operators share: report times and total orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_time(now) -> Column:
    """A timestamp Column from None (current time), a Column, a datetime or ISO text.

    Text and naive datetimes are read as UTC.
    """
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if isinstance(now, dt.datetime):
        if now.tzinfo is None:
            now = now.replace(tzinfo=dt.timezone.utc)
        return F.lit(now)
    raise TypeError(f"cannot use {now!r} as a time")


def since(ts: str, now, interval: str) -> Column:
    """Rows strictly newer than ``now - interval``, with no upper bound."""
    return F.col(ts) > as_time(now) - F.expr(f"INTERVAL {interval}")


def desc_last(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc_first(*cols: str) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def top(df, k: int | None, *order: Column):
    """The first ``k`` rows in ``order``, which Spark plans as TakeOrderedAndProject; all rows, unsorted, for None."""
    return df if k is None else df.orderBy(*order).limit(k)
