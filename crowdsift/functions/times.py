"""Timestamp, window and lookback helpers. All use UTC regardless of the session time zone."""

from __future__ import annotations

import calendar
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    try_add,
    try_multiply,
    unix_micros,
    unix_seconds,
    when,
)

from crowdsift.functions.text import ColumnOrName, column

MICROS_PER_SECOND = 1_000_000
MINUTE = 60
FIVE_MINUTES = 300
HOUR = 3_600
DAY = 86_400
# Minimum and maximum epoch seconds for the years 1 to 9999.
FIRST_SECOND = -62_135_596_800
LAST_SECOND = 253_402_300_799

# Reports take an explicit as-of time so that runs are reproducible. This is the default when the
# caller does not provide one.
DEFAULT_AS_OF = datetime(2024, 2, 1, 0, 45, tzinfo=UTC)
MAX_REPORT_HOURS = 168

_EPOCH = datetime.fromtimestamp(0, UTC)
_ISO_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def to_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime) -> Column:
    """Create a UTC timestamp literal."""
    return lit(to_utc(dt))


def before(dt: datetime, *, months: int = 0, days: int = 0, hours: int = 0) -> datetime:
    """Subtract an interval from a datetime, clamping the day to the end of the target month."""
    dt = to_utc(dt)
    year, month_index = divmod(dt.year * 12 + dt.month - 1 - months, 12)
    day = min(dt.day, calendar.monthrange(year, month_index + 1)[1])
    return dt.replace(year, month_index + 1, day) - timedelta(days=days, hours=hours)


@dataclass(frozen=True)
class TimeRange:
    """A time range with inclusive bounds. A bound of ``None`` means unbounded."""

    start: datetime | None = None
    end: datetime | None = None

    @classmethod
    def last(
        cls, as_of: datetime, *, months: int = 0, days: int = 0, hours: int = 0
    ) -> TimeRange:
        """Create a lookback range of the given duration, ending at ``as_of``."""
        return cls(before(as_of, months=months, days=days, hours=hours), as_of)

    def covers(self, ts: ColumnOrName) -> Column:
        """Check whether ``ts`` is within the range. Supports Parquet predicate pushdown."""
        in_range = lit(True)
        if self.start:
            in_range &= column(ts) >= timestamp_literal(self.start)
        if self.end:
            in_range &= column(ts) <= timestamp_literal(self.end)
        return in_range


ALL_TIME = TimeRange()


def get_report_range(as_of: datetime, hours: int) -> TimeRange:
    """Return the time range for an on-demand report. The maximum lookback is one week."""
    if not 1 <= hours <= MAX_REPORT_HOURS:
        raise ValueError(f"hours must be from 1 to {MAX_REPORT_HOURS}, not {hours}")
    return TimeRange.last(as_of, hours=hours)


def get_window_range(start: datetime | None, end: datetime | None) -> TimeRange:
    """Return the time range covering all five-minute windows that begin in ``[start, end)``."""

    def ceil_to_window(dt: datetime) -> datetime:
        return to_utc(dt) + (_EPOCH - to_utc(dt)) % timedelta(seconds=FIVE_MINUTES)

    return TimeRange(
        start and ceil_to_window(start),
        end and ceil_to_window(end) - timedelta.resolution,
    )


def floor_time(ts: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp down to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros - pmod(micros, lit(seconds * MICROS_PER_SECOND)))


def ceil_time(ts: ColumnOrName, seconds: int) -> Column:
    """Round a timestamp up to a multiple of ``seconds`` since the epoch."""
    micros = unix_micros(ts)
    return timestamp_micros(micros + pmod(-micros, lit(seconds * MICROS_PER_SECOND)))


def add_seconds(ts: ColumnOrName, seconds: Column | int) -> Column:
    """Add whole seconds to a timestamp; null on overflow."""
    offset_micros = try_multiply(lit(seconds).cast("bigint"), lit(MICROS_PER_SECOND))
    return timestamp_micros(try_add(unix_micros(ts), offset_micros))


def window_start(seconds: int = FIVE_MINUTES) -> Column:
    """Return the start of the tumbling window containing ``ts``, aliased as ``window_start``."""
    return floor_time("ts", seconds).alias("window_start")


def utc_day(ts: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def parse_iso(text: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DDThh:mm:ss`` with optional fractional seconds and offset; null if invalid."""
    text = column(text)
    with_offset = when(text.rlike(rf"{_ISO_TIME_PATTERN}{_ISO_ZONE_PATTERN}\z"), text)
    with_offset = with_offset.when(
        text.rlike(rf"{_ISO_TIME_PATTERN}\z"), concat(text, lit("Z"))
    )
    return with_offset.try_cast("timestamp")


def stamped_id(identifier: ColumnOrName, ts: ColumnOrName) -> Column:
    """Build ``<id>_<epoch seconds>``, stripping trailing zeros after the first decimal place."""
    seconds = unix_micros(ts).cast("decimal(19,0)") * lit(Decimal("0.000001"))
    return concat(
        identifier, lit("_"), regexp_replace(seconds.cast("string"), "0{1,5}$", "")
    )
