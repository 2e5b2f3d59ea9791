"""Reading numbers and dates out of all-text columns, without UDFs.

Every loaded cell is text. The report reads two of them as numbers: the order
total (unreadable counts as 0) and the customer age (unreadable is unknown).
All expressions are built-in Spark functions, so they run inside whole-stage
code generation and never raise on dirty input, ANSI mode or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal numeral: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent. Matched after removing outer spaces.
NUMERAL_REGEX = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"

# Exact decimal arithmetic keeps sums independent of partitioning and order.
# Values round to 6 places; numerals of 1e32 or more do not fit and read as
# unreadable.
VALUE_TYPE = "decimal(38,6)"

# Order dates are exported as day/month/two-digit year, meaning 20yy.
ORDER_DATE_REGEX = r"^[0-9]{2}/[0-9]{2}/[0-9]{2}$"
ORDER_DATE_FORMAT = "dd/MM/yy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_numeral(c: Column | str) -> Column:
    """True when the text, outer spaces removed, is a decimal numeral; NULL for NULL."""
    return F.trim(_col(c)).rlike(NUMERAL_REGEX)


def numeral_or_null(c: Column | str) -> Column:
    """The text read as an exact decimal, or NULL when it is not a numeral."""
    trimmed = F.trim(_col(c))
    return F.when(trimmed.rlike(NUMERAL_REGEX), trimmed.try_cast(VALUE_TYPE))


def number_or_default(c: Column | str, default: int | float | str = 0) -> Column:
    """Lenient numeric read: NULL or unreadable text counts as ``default``.

    ``'1,234'``, ``'$5'``, ``'NaN'``, ``'12d'`` and ``'0x10'`` are unreadable;
    separators are never stripped, since that would change totals.
    """
    return F.coalesce(numeral_or_null(c), F.lit(default).cast(VALUE_TYPE))


def number_as_double(c: Column | str, default: float = 0.0) -> Column:
    """As :func:`number_or_default`, over the whole range of a double; for single values, not for sums."""
    trimmed = F.trim(_col(c))
    return F.coalesce(F.when(trimmed.rlike(NUMERAL_REGEX), trimmed.try_cast("double")), F.lit(default))


def int_or_null(c: Column | str) -> Column:
    """Whole years: the numeral truncated toward zero, NULL when unreadable.

    ``'17.9'`` gives 17 and ``'-0.5'`` gives 0; values outside the 64-bit range
    give NULL. The digits before the point are read by themselves, so a long
    fraction never rounds up; numerals with an exponent go through a decimal of 18 places.
    """
    trimmed = F.trim(_col(c))
    whole = F.regexp_extract(trimmed, r"^([+-]?[0-9]*)", 1)
    plain = F.when(whole.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))
    return (F.when(~trimmed.rlike(NUMERAL_REGEX), F.lit(None).cast("bigint"))
            .when(trimmed.rlike("[eE]"), trimmed.try_cast("decimal(38,18)").try_cast("bigint"))
            .otherwise(plain))


def order_date(c: Column | str) -> Column:
    """A real ``dd/MM/yy`` date, NULL for any other text."""
    text = _col(c)
    return F.when(text.rlike(ORDER_DATE_REGEX), F.try_to_date(text, ORDER_DATE_FORMAT))


def order_month(c: Column | str) -> Column:
    """First day of the month of a ``dd/MM/yy`` date, NULL for any other text."""
    return F.trunc(order_date(c), "month")


def blank_to_null(c: Column | str) -> Column:
    """The empty string becomes NULL; everything else, spaces included, is kept."""
    return F.nullif(_col(c), F.lit(""))


def folded(c: Column | str) -> Column:
    """Outer spaces removed and lower-cased, to group spelling variants."""
    return F.lower(F.trim(_col(c)))
