"""Date parsing and calendar expressions (all JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
# Exactly four digits, dash, two digits, dash, two digits: no padding, time or sign.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_lenient(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """Text to date; any text that is not exactly ``fmt`` naming a real day gives null."""
    c = _col(c)
    parsed = F.try_to_date(c, fmt)
    if fmt == ISO_DATE:
        return F.when(c.rlike(_ISO_DATE_TEXT), parsed)
    return parsed


def parse_date_strict(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """Text to date; a text that :func:`parse_date_lenient` makes null stops the job with that text. Null passes."""
    c = _col(c)
    parsed = parse_date_lenient(c, fmt)
    wrong = F.raise_error(F.concat(F.lit(f"not a date in the form {fmt}: '"), c, F.lit("'"))).cast("date")
    return F.when(c.isNull() | parsed.isNotNull(), parsed).otherwise(wrong)


def is_strict_date(c: Column | str, fmt: str = ISO_DATE) -> Column:
    """True when the text parses exactly as ``fmt``; false otherwise, also for null."""
    return F.coalesce(parse_date_lenient(c, fmt).isNotNull(), F.lit(False))


def weekday_monday0(d: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(d))


def weekend_flag(d: Column | str) -> Column:
    """1 on Saturday and Sunday, else 0."""
    return F.when(weekday_monday0(d) >= 5, 1).otherwise(0)


def month_end_flag(d: Column | str) -> Column:
    """1 on the last calendar day of a month, else 0."""
    d = _col(d)
    return F.when(d == F.last_day(d), 1).otherwise(0)


def quarter_one_hot(d: Column | str, prefix: str = "season_q") -> dict[str, Column]:
    """Four 0/1 indicators of the quarter; no level is dropped."""
    q = F.quarter(_col(d))
    return {f"{prefix}{i}": F.when(q == i, 1).otherwise(0) for i in range(1, 5)}


def calendar_parts(df: DataFrame, date: str = "date") -> DataFrame:
    """Add year, month, day, day_of_week, quarter, weekend, month-end and quarter flags."""
    d = F.col(date)
    cols = {
        "year": F.year(d),
        "month": F.month(d),
        "day": F.dayofmonth(d),
        "day_of_week": weekday_monday0(d),
        "quarter": F.quarter(d),
        "is_weekend": weekend_flag(d),
        "is_month_end": month_end_flag(d),
    }
    cols.update(quarter_one_hot(d))
    return df.withColumns(cols)


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch at 00:00 UTC of the timestamp's day."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)) * F.lit(MICROS_PER_DAY)


def utc_hour_start_micros(ts: Column | str) -> Column:
    """Microseconds since the epoch at the start of the timestamp's UTC hour."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR)


def utc_month(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_day(ts), "month")
