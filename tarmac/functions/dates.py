"""Calendar dates and clock times from the number fields of raw extract rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac.functions.numbers import lenient_int


def flight_date(year: str = "Year", month: str = "Month", day: str = "DayofMonth") -> Column:
    """The date that three text fields give; null if they are no numbers or no calendar date."""
    return F.format_string("%04d-%02d-%02d", *[lenient_int(c) for c in (year, month, day)]).try_cast("date")


def minute_of_day(clock: str) -> Column:
    """Minutes since midnight of an ``hhmm`` text, 0 to 2400; null if it is no such time."""
    time = lenient_int(clock)
    return F.when((time >= 0) & (time <= 2400) & (time % 100 < 60), F.floor(time / 100) * 60 + time % 100)
