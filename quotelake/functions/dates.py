"""Date keys and calendar arithmetic, independent of the session time zone."""

from datetime import date

from quotelake.domain import UNKNOWN_KEY

_VALID_MONTH = r"\A[0-9]{4}-(0[1-9]|1[0-2])\z"


def date_key(date_expr: str) -> str:
    """Return the yyyymmdd key of a date or timestamp, or ``UNKNOWN_KEY`` if null."""
    return f"coalesce(year({date_expr}) * 10000 + month({date_expr}) * 100 + day({date_expr}), {UNKNOWN_KEY})"


def year_key(date_expr: str) -> str:
    """Return the year of a date or timestamp, or ``UNKNOWN_KEY`` if null."""
    return f"coalesce(year({date_expr}), {UNKNOWN_KEY})"


def year_month(date_expr: str) -> str:
    """Format a date or timestamp as yyyy-MM."""
    return f"concat(lpad(year({date_expr}), 4, '0'), '-', lpad(month({date_expr}), 2, '0'))"


def month_and_day(date_expr: str) -> str:
    """Return the month and day as a sortable MMdd integer for year-to-date comparisons."""
    return f"(month({date_expr}) * 100 + day({date_expr}))"


def days_between(start: str, end: str) -> str:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return f"datediff(CAST({end} AS DATE), CAST({start} AS DATE))"


def seconds_between(start: str, end: str) -> str:
    """Return the whole seconds elapsed from ``start`` to a later ``end``."""
    return f"CAST({end} - {start} AS BIGINT)"


def years_before(date_expr: str, years: int | str) -> str:
    """Subtract ``years`` from a date; 29 February becomes the 28th in non-leap years."""
    return f"add_months({date_expr}, -12 * {years})"


def month_number(date_expr: str) -> str:
    """Return a month index counted from year 0, so that consecutive months differ by one."""
    return f"(year({date_expr}) * 12 + month({date_expr}) - 1)"


def month_number_of(day: date) -> int:
    """Compute :func:`month_number` for a Python date."""
    return day.year * 12 + day.month - 1


def month_start(month_index: str) -> str:
    """Return the first day of the month for a :func:`month_number` index."""
    return f"make_date({month_index} DIV 12, {month_index} % 12 + 1, 1)"


def parse_year_month(text: str) -> str:
    """Parse a strict yyyy-MM string to the first day of that month. Invalid input returns null."""
    return f"IF({text} RLIKE r'{_VALID_MONTH}', try_cast(concat({text}, '-01') AS DATE), NULL)"
