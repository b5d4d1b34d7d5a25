"""Strict date parsing and calendar period arithmetic. Invalid dates parse to null."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
FREQUENCIES = ("week", *MONTHS_PER_PERIOD)

_DATE_FIELD_PATTERNS = {
    "d": "[0-9]{1,2}",
    "M": "[0-9]{1,2}",
    "yyyy": "(?!0000)[0-9]{4}",
}


def date_from_key(column: str) -> Column:
    """Convert an eight-digit ``yyyymmdd`` date key to a date."""
    key = f"`{column}`"
    year = f"int({key} div 10000)"
    month = f"int({key} div 100 % 100)"
    day = f"int({key} % 100)"
    return F.expr(f"""CASE
          WHEN {key} < 10000101 OR {key} > 99991231 OR {month} = 0 OR {month} > 12 OR {day} = 0 THEN NULL
          WHEN {day} <= 28 OR {day} <= day(last_day(make_date({year}, {month}, 1)))
            THEN make_date({year}, {month}, {day})
        END""")


def date_from_text(column: str, date_formats: Sequence[str]) -> Column:
    """Parse a date string that matches one of ``date_formats``, such as ``d-M-yyyy`` or ``M/d/yyyy``.

    Zero padding is optional and input is not trimmed. The fields are reordered and cast because ``to_date`` with
    a format also accepts signs and longer years, and depends on the session time zone.
    """

    def build_when_clause(date_format: str) -> str:
        separator = re.search(r"\W", date_format)[0]
        fields = date_format.split(separator)
        pattern = re.escape(separator).join(
            _DATE_FIELD_PATTERNS[field] for field in fields
        )
        year_month_day = ", ".join(
            f"substring_index(substring_index(`{column}`, '{separator}', {fields.index(field) + 1}), '{separator}', -1)"
            for field in ("yyyy", "M", "d")
        )
        return rf"WHEN `{column}` RLIKE r'\A{pattern}\z' THEN TRY_CAST(concat_ws('-', {year_month_day}) AS DATE)"

    return F.expr(f"CASE {' '.join(map(build_when_clause, date_formats))} END")


def week_end(date: Column | str, last_day: str = "Sat") -> Column:
    """Return the first ``last_day`` on or after ``date``. Retail weeks run from Sunday to Saturday."""
    return F.next_day(F.date_sub(date, 1), last_day)


def period_end(date: Column | str, frequency: str) -> Column:
    """Return the last day of the calendar week (Monday to Sunday), month, quarter or year containing ``date``."""
    if frequency == "week":
        return week_end(date, "Sun")
    return F.last_day(
        F.add_months(F.trunc(date, frequency), MONTHS_PER_PERIOD[frequency] - 1)
    )


def periods_between(start: Column | str, end: Column | str, frequency: str) -> Column:
    """Return the number of periods between two period end dates."""
    if frequency == "week":
        return (F.datediff(end, start) / 7).cast("int")
    return (F.months_between(end, start) / MONTHS_PER_PERIOD[frequency]).cast("int")


def add_periods(end: Column | str, n_periods: Column, frequency: str) -> Column:
    """Return the period end date ``n_periods`` periods after ``end``."""
    if frequency == "week":
        return F.date_add(end, n_periods * 7)
    return F.last_day(F.add_months(end, n_periods * MONTHS_PER_PERIOD[frequency]))
