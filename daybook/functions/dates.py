"""Date and timestamp parsing, and fiscal calendar helpers."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    concat_ws,
    substring_index,
    translate,
    trim,
    trunc,
    try_to_date,
    when,
    year,
)

from daybook.functions.missing import ColumnOrName, as_column
from daybook.period import FISCAL_YEAR_FIRST_MONTH, Period

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()

_MONTH = "|".join([r"\d\d?", *MONTH_NAMES, *[name[:3] for name in MONTH_NAMES]])
_YEAR = r"(?!0000)\d{4}"

_COMMON_DATE_PATTERN = r"^\d\d?/\d\d?/[12]\d{3}\z"
_ANY_DATE_PATTERN = (
    rf"(?i)^ *(?:\d\d?[-/. ](?:{_MONTH})[-/. ](?:{_YEAR}|\d\d)|\d{{4}}{_YEAR}) *\z"
)
_ANY_DATE_FORMAT = "[d/[MMMM][MMM][M]/[yyyy][yy]][ddMMyyyy]"

# Two-digit years 69-99 mean 19xx, but Spark parses all two-digit years as 20xx.
_LAST_CENTURY = r"\D(?:69|[7-9]\d) *\z"
_MONTHS_PER_CENTURY = 1200

_TIMESTAMP = rf"^{_YEAR}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def day_first_date(text: ColumnOrName) -> Column:
    """Parse day-first dates such as ``5/7/2015``, ``05.07.15``, ``5-JUL-15`` or ``05072015``.

    Unsupported formats and invalid dates return null. About 90% of values use the first format,
    so a fast path reorders and casts them, which is three times as fast as the formatter.
    """
    text = as_column(text)
    year_first = concat_ws(
        "-",
        substring_index(text, "/", -1),
        substring_index(substring_index(text, "/", 2), "/", -1),
        substring_index(text, "/", 1),
    )
    parsed_date = try_to_date(translate(trim(text), "-. ", "///"), _ANY_DATE_FORMAT)
    century_shift = text.rlike(_LAST_CENTURY).cast("int") * -_MONTHS_PER_CENTURY
    return when(text.rlike(_COMMON_DATE_PATTERN), year_first.try_cast("date")).when(
        text.rlike(_ANY_DATE_PATTERN), add_months(parsed_date, century_shift)
    )


def year_first_timestamp(text: ColumnOrName) -> Column:
    """Parse ``yyyy-mm-dd hh:mm:ss`` as ``timestamp_ntz``, returning null for any other format."""
    text = as_column(text)
    return when(text.rlike(_TIMESTAMP), text.try_cast("timestamp_ntz"))


def fiscal_year(date_col: ColumnOrName) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return year(add_months(date_col, 1 - FISCAL_YEAR_FIRST_MONTH))


def month_start(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def classify_by_period(date_col: ColumnOrName, period: Period) -> Column:
    """Label a date as ``before``, ``during`` or ``after`` the period, preserving nulls."""
    date_col = as_column(date_col)
    return (
        when(date_col < period.start, "before")
        .when(date_col < period.end, "during")
        .when(date_col.isNotNull(), "after")
    )
