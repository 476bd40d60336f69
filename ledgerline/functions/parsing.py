"""Column expressions that turn raw order-export text into typed values.

Every function here returns a built-in Spark ``Column``: parsing stays inside
whole-stage code generation and never calls Python per row.  Malformed text
gives null rather than an error, so one bad value cannot fail a scan, and the
functions behave the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer written as ASCII digits with an optional sign; spaces may surround it.
INTEGER_TEXT = r"^ *[+-]?[0-9]+ *\z"
# A plain decimal number (no exponent, no NaN or infinity); spaces may surround it.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"
# A whole day-first date: one- or two-digit day and month, four-digit year.
DAY_FIRST_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
# The same, capturing day, month and year.
DAY_FIRST_PARTS = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"
# A year-month-day date with a four-digit year.
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# Characters removed around a country before it is looked up.
COUNTRY_TRIM_CHARS = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_integer(c: Column | str) -> Column:
    """Integer value of ``c``, or null unless the text is one whole integer.

    ``'12.0'``, ``'2,5'``, ``'NaN'`` and non-ASCII numerals are all null, and so
    is a value that overflows ``int``.
    """
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.btrim(c, F.lit(" ")).try_cast("int"))


def parse_decimal(c: Column | str) -> Column:
    """Double value of decimal text such as ``'12.50'`` or ``'-3.0'``, else null."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), F.btrim(c, F.lit(" ")).try_cast("double"))


def parse_day_first_date(c: Column | str) -> Column:
    """Date of a whole ``d/M/yyyy`` text; impossible dates such as 31/02 are null.

    Once the shape is checked, the parts are reordered to year-month-day and
    cast, which validates the calendar without a per-row date formatter.
    """
    c = _col(c)
    as_iso = F.regexp_replace(c, DAY_FIRST_PARTS, "$3-$2-$1")
    return F.when(c.rlike(DAY_FIRST_TEXT), as_iso.try_cast("date"))


def parse_iso_prefix_date(c: Column | str) -> Column:
    """Date read from the first ten characters as year-month-day, else null."""
    prefix = F.substring(_col(c), 1, 10)
    return F.when(prefix.rlike(ISO_DATE_TEXT), prefix.try_cast("date"))


def parse_mixed_date(c: Column | str) -> Column:
    """Invoice date under the mixed-format rule.

    Text containing ``/`` must wholly be a day-first date; any other text is
    read from its first ten characters as year-month-day.  There is no fallback
    from one format to the other, so ``'03/04/2026 10:00'`` is null.
    """
    c = _col(c)
    return F.when(c.contains("/"), parse_day_first_date(c)).otherwise(parse_iso_prefix_date(c))


def date_format_label(c: Column | str) -> Column:
    """Label of the format an invoice date text is written in.

    ``blank`` (null or empty), ``day_first``, ``iso`` or ``invalid``.
    """
    c = _col(c)
    return (
        F.when(c.isNull() | (c == ""), F.lit("blank"))
        .when(c.contains("/") & parse_day_first_date(c).isNotNull(), F.lit("day_first"))
        .when(~c.contains("/") & parse_iso_prefix_date(c).isNotNull(), F.lit("iso"))
        .otherwise(F.lit("invalid"))
    )


def country_lookup_key(c: Column | str) -> Column:
    """Country text with surrounding spaces, tabs, CR and LF removed, upper-cased."""
    return F.upper(F.btrim(_col(c), F.lit(COUNTRY_TRIM_CHARS)))


def is_return(quantity: Column | str, invoiceno: Column | str) -> Column:
    """A line is a return when its quantity is negative or its invoice starts with ``C``."""
    return (_col(quantity) < 0) | _col(invoiceno).startswith("C")


def date_key(d: Column | str) -> Column:
    """The date as the integer ``yyyymmdd``; 2025-03-07 gives 20250307."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = _col(k)
    return F.make_date(F.floor(k / 10000).cast("int"), (F.floor(k / 100) % 100).cast("int"), (k % 100).cast("int"))


def year_from_key(k: Column | str) -> Column:
    return F.floor(_col(k) / 10000).cast("int")


def month_from_key(k: Column | str) -> Column:
    return (F.floor(_col(k) / 100) % 100).cast("int")


def round_half_up(c: Column | str, digits: int) -> Column:
    """Round to ``digits`` decimals, halves away from zero, as a double.

    The value goes through a decimal first so that binary noise such as
    ``2.675`` being stored as ``2.67499..`` does not decide the rounding.
    """
    return F.round(_col(c).cast("decimal(38,12)"), digits).cast("double")


def percent(numerator: Column | str, denominator: Column | str, digits: int | None = 1) -> Column:
    """``100 * numerator / denominator``, null when the denominator is 0 or null."""
    value = F.try_divide(_col(numerator).cast("double") * 100.0, _col(denominator).cast("double"))
    return value if digits is None else round_half_up(value, digits)


# Money is summed as an exact decimal so that a total does not depend on the
# order in which partitions are combined.  The scale keeps fractions of cents.
MONEY_TYPE = "decimal(28,6)"


def money(c: Column | str) -> Column:
    """An amount as an exact decimal, ready to be summed; null where it is too large for one."""
    return _col(c).try_cast(MONEY_TYPE)


def money_sum(c: Column | str) -> Column:
    """Exact sum of amounts, as a decimal; cast to double when presenting it."""
    return F.sum(money(c))


def as_double(c: Column | str) -> Column:
    return _col(c).cast("double")
