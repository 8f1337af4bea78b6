"""The calendar dimension."""

from pyspark.sql import DataFrame, SparkSession

from quotelake.domain import CALENDAR_END, CALENDAR_START, UNKNOWN_KEY
from quotelake.functions.columns import literal, map_codes, aliased_exprs
from quotelake.functions.dates import date_key, month_and_day, year_month, years_before
from quotelake.plans.current import business_date
from quotelake.plans.members import UNKNOWN_LABEL, append_special_members
from quotelake.plans.silver import Silver

# Portuguese weekday names (Monday first) and month names.
DAY_NAMES = ("Segunda", "Terça", "Quarta", "Quinta", "Sexta", "Sábado", "Domingo")
MONTH_NAMES = (
    "Janeiro",
    "Fevereiro",
    "Março",
    "Abril",
    "Maio",
    "Junho",
    "Julho",
    "Agosto",
    "Setembro",
    "Outubro",
    "Novembro",
    "Dezembro",
)
INVALID_DATE = "Data inválida"

DAY_COUNT = (CALENDAR_END - CALENDAR_START).days + 1


def calendar_days(spark: SparkSession) -> DataFrame:
    """Generate one ``calendar_date`` row per day in the calendar range."""
    days = spark.range(0, DAY_COUNT, numPartitions=1)
    return days.selectExpr(
        f"date_add({literal(CALENDAR_START)}, CAST(id AS INT)) AS calendar_date"
    )


def dim_calendar(silver: Silver) -> DataFrame:
    """Build one row per day, with labels, prior-year date keys, and flags relative to the business date.

    ``is_comparable`` flags the days of every year up to the business date's month and day, for
    year-to-date comparisons with earlier years. Week labels combine the calendar year with the
    ISO week, so 1 January 2021 is '2021-W53'.
    """
    quotes = silver.quotes()
    day = "calendar_date"
    half_year = f"IF(month({day}) > 6, 2, 1)"
    month_name = map_codes(f"month({day})", dict(enumerate(MONTH_NAMES, 1)))
    days = calendar_days(quotes.sparkSession).withColumn("today", business_date(quotes))
    calendar = days.select(
        *aliased_exprs(
            date_key=date_key(day),
            calendar_date=day,
            year_no=f"year({day})",
            month_no=f"month({day})",
            day_no=f"day({day})",
            quarter_no=f"quarter({day})",
            half_no=half_year,
            iso_week=f"weekofyear({day})",
            iso_weekday=f"weekday({day}) + 1",
            day_of_year=f"dayofyear({day})",
            day_name=map_codes(f"weekday({day})", dict(enumerate(DAY_NAMES))),
            month_name=month_name,
            month_short=f"left({month_name}, 3)",
            year_month=year_month(day),
            year_quarter=f"format_string('%d-T%d', year({day}), quarter({day}))",
            year_half=f"format_string('%d-S%d', year({day}), {half_year})",
            year_week=f"format_string('%d-W%02d', year({day}), weekofyear({day}))",
            is_workday=f"weekday({day}) < 5",
            is_weekend=f"weekday({day}) >= 5",
            prior_year_key=date_key(years_before(day, 1)),
            two_years_key=date_key(years_before(day, 2)),
            is_elapsed=f"{day} <= today",
            is_current_month=f"last_day({day}) = last_day(today)",
            is_current_year=f"year({day}) = year(today)",
            is_comparable=f"{month_and_day(day)} <= {month_and_day('today')}",
        )
    )
    defaults_by_type = {"int": UNKNOWN_KEY, "string": UNKNOWN_LABEL, "boolean": False}
    unknown_member = {
        name: defaults_by_type.get(dtype) for name, dtype in calendar.dtypes
    }
    return append_special_members(
        calendar,
        unknown_member | {"day_name": INVALID_DATE, "month_name": INVALID_DATE},
    )
