"""Calendar expressions: parsing travel days, study weeks, weekdays and cycles.

All are built-in Spark column expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridership.functions.columns import as_column

# Year-first layouts accepted for a day: 2020-3-2, 2020/3/2 and 20200302.
DAY_PATTERNS = ("yyyy-M-d", "yyyy/M/d", "yyyyMMdd")

# Short English weekday labels, Sunday first, as numbered by dayofweek (Sunday = 1).
WEEKDAY_LABELS = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")


def parse_day(text: Column | str) -> Column:
    """Year-first text to a date; the text is cut at its first blank (a trailing time is
    ignored). Impossible dates such as 2020-02-30, and junk, give null instead of an error."""
    cut = F.substring_index(as_column(text), " ", 1)
    # Fast path for the common zero-padded yyyy-MM-dd shape: the built-in cast parses it
    # without a formatter and gives null for impossible dates, as the patterns do.
    iso = (
        (F.length(cut) == 10)
        & (F.substring(cut, 5, 1) == "-")
        & (F.substring(cut, 8, 1) == "-")
        & F.substring(cut, 1, 1).between("0", "9")
    )
    return F.when(iso, cut.try_cast("date")).otherwise(F.coalesce(*[F.try_to_date(cut, p) for p in DAY_PATTERNS]))


def week_of_year(day: Column | str) -> Column:
    """Seven-day blocks counted from 1 January: days 1-7 are week 1, day 365 is week 53.
    This is not the ISO week."""
    return (F.floor((F.dayofyear(as_column(day)) - 1) / 7) + 1).cast("int")


def weekday(day: Column | str) -> Column:
    """Weekday number with Sunday = 1 and Saturday = 7."""
    return F.dayofweek(as_column(day))


def weekday_label(day: Column | str) -> Column:
    """Short English weekday label of a day, 'Sun' to 'Sat'."""
    return weekday_label_of(weekday(day))


def weekday_label_of(dow: Column | str) -> Column:
    """Short English label of a weekday number (Sunday = 1)."""
    return F.element_at(F.array(*[F.lit(x) for x in WEEKDAY_LABELS]), as_column(dow))


def year_cycle(day: Column | str, first_cycle_year: int) -> Column:
    """Cycle of a current-period day: 1 in ``first_cycle_year``, 2 in any other year."""
    d = as_column(day)
    return F.when(F.year(d) == first_cycle_year, F.lit(1)).when(d.isNotNull(), F.lit(2))


def match_key(cycle: Column | str, week: Column | str, dow: Column | str) -> Column:
    """Unpadded key such as '1-9-2' (cycle, week, weekday) pairing current and baseline days."""
    from ridership.functions.text import paste

    return paste("-", cycle, week, dow)


def month_label(day: Column | str) -> Column:
    """Month and year of a day in English, e.g. 'Mar 2020'."""
    return F.date_format(as_column(day), "MMM yyyy")


def month_start(day: Column | str) -> Column:
    """First day of the month of a day; null for a null day."""
    return F.trunc(as_column(day), "month")


def days_since_epoch(day: Column | str) -> Column:
    """Days since 1970-01-01, for numeric summaries of dates."""
    return F.unix_date(as_column(day))
