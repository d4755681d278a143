"""Partition pruning and predicate pushdown for looking up a batch in a large table without a full scan."""

from collections.abc import Collection, Iterable, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playledger.functions.times import DAY, micros, utc_date

# Maximum number of ranges in a filter. Beyond that, the smallest gaps between spans are scanned as well.
MAX_RANGES = 32


class TimeSpan(NamedTuple):
    """A time range within one UTC date, from `first` to `last` inclusive, in epoch microseconds."""

    day: date
    first: int
    last: int


def time_spans(rows: DataFrame, time: str) -> list[TimeSpan]:
    """Return the time range the rows cover on each date. Collects one row per date, regardless of input size."""
    epoch_micros = F.unix_micros(time)
    spans = rows.groupBy(utc_date(time).alias("day")).agg(
        F.min(epoch_micros), F.max(epoch_micros)
    )
    return sorted(TimeSpan(*span) for span in spans.filter("day is not null").collect())


def dates_to_spans(days: Iterable[date]) -> list[TimeSpan]:
    """Return a full-day span for each UTC date."""
    starts = {day: micros(day - date(1970, 1, 1)) for day in days}
    return sorted(
        TimeSpan(day, start, start + micros(DAY) - 1) for day, start in starts.items()
    )


def build_time_filter(time: str, spans: Collection[TimeSpan]) -> Column:
    """Build a filter covering all the spans. It compares the raw column, so it is pushed down to the Parquet scan."""
    if not spans:
        return F.lit(False)
    spans = sorted(spans)
    gaps = {i: spans[i].first - spans[i - 1].last for i in range(1, len(spans))}
    splits = sorted(
        i
        for i in sorted(gaps, key=gaps.get, reverse=True)[: MAX_RANGES - 1]
        if gaps[i] > 1
    )
    ranges = (
        (spans[start].first, spans[end - 1].last)
        for start, end in zip([0, *splits], [*splits, len(spans)])
    )
    clauses = (
        f"{time} >= timestamp_micros({first}) and {time} <= timestamp_micros({last})"
        for first, last in ranges
    )
    return F.expr(" or ".join(clauses))


def build_date_filter(column: str, days: Iterable[date]) -> Column:
    """Build a filter for the given dates, which prunes partitions if `column` is the table's partition column."""
    date_literals = "".join(f", date '{day}'" for day in days)
    return F.expr(f"{column} in (null{date_literals})")


def find_matching_stored_rows(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    time: str,
    spans: list[TimeSpan],
) -> DataFrame:
    """Return the stored rows whose key is in the batch, given the batch's `time_spans`. `key` must determine `time`.

    An anti-join or outer join cannot broadcast its left side. This semi-join can broadcast the batch, so a small
    batch avoids shuffling any stored rows.
    """
    return stored.filter(build_time_filter(time, spans)).join(
        batch, list(key), "left_semi"
    )
