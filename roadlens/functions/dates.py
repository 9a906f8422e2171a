"""Date and clock-time expressions for report dates and HHMM times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year, one or two digits for month and day, optionally followed by a
# clock time such as "12:00:00 AM".
MDY_PATTERN = (
    r"^(\d{1,2})/(\d{1,2})/(\d{4})"
    r"(?:\s+\d{1,2}:\d{2}(?::\d{2})?\s*(?:[AaPp][Mm])?)?$"
)
# ISO year-month-day, two digits for month and day.
ISO_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
# The date of a month/day/year text; \z because $ also matches before a final line break.
_MDY_DATE = MDY_PATTERN.replace(r"(\d{1,2})/(\d{1,2})/(\d{4})", r"(\d{1,2}/\d{1,2}/\d{4})").removesuffix("$") + r"\z"

# Hours counted as rush hours: 07:00-09:59 and 16:00-18:59.
RUSH_HOURS = (7, 8, 9, 16, 17, 18)

# Weekday names, Monday first, for day_of_week 1..7.
WEEKDAY_NAMES = ("Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday")


def parse_report_date(c: Column) -> Column:
    """Read a typed report date as a DATE.

    Accepts M/D/YYYY (optionally with a trailing clock time) and YYYY-MM-DD.
    Impossible dates such as 02/30/2019 and any other text give NULL.

    One ``regexp_extract`` takes the date out of month/day/year text; text with slashes in
    any other shape gives no date. A strict ``try_to_date`` validates the calendar date.
    """
    return F.when(
        c.contains("/"), F.try_to_date(F.regexp_extract(c, _MDY_DATE, 1), "M/d/yyyy")
    ).when(c.rlike(ISO_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def hour_from_hhmm(hhmm: Column, date: Column | None = None) -> Column:
    """Hour of day from an HHMM clock time, clipped to 0-23.

    Minutes are not checked. A missing time gives hour 0 when ``date`` is set
    (the report is dated but untimed) and NULL otherwise.
    """
    clipped = F.least(F.greatest(F.floor(hhmm / 100), F.lit(0)), F.lit(23)).cast("int")
    if date is None:
        return F.when(hhmm.isNotNull(), clipped)
    return F.when(hhmm.isNotNull(), clipped).when(date.isNotNull(), F.lit(0))


def weekday_monday_first(d: Column) -> Column:
    """ISO weekday: Monday = 1 ... Sunday = 7."""
    return (F.weekday(d) + 1).cast("int")


def weekday_sunday_first(d: Column) -> Column:
    """Weekday with Sunday = 1 ... Saturday = 7."""
    return F.dayofweek(d).cast("int")


def weekday_name(day_of_week_monday_first: Column) -> Column:
    """Full English weekday name for a Monday-first weekday number."""
    name = F.when(day_of_week_monday_first == 1, WEEKDAY_NAMES[0])
    for number, label in enumerate(WEEKDAY_NAMES[1:], start=2):
        name = name.when(day_of_week_monday_first == number, label)
    return name


def rush_flag(hour: Column) -> Column:
    """1 for rush hours, else 0; a NULL hour gives 0."""
    return F.when(hour.isin(*RUSH_HOURS), 1).otherwise(0).cast("int")


def month_label(year: Column, month: Column) -> Column:
    """YYYY-MM label, e.g. 2019-03."""
    return F.concat(F.lpad(year.cast("string"), 4, "0"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def hour_label(hour: Column) -> Column:
    """HH:00 label, e.g. 07:00."""
    return F.concat(F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))
