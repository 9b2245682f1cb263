"""Parsing of numbers and times from raw text, without depending on ANSI mode.

Raw flow fields and sentiment labels are text. These expressions accept what a
person would call a number and turn everything else into NULL, using
``try_cast`` so that the result is the same whether or not the session runs in
ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain integers: optional sign, decimal digits.
INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Decimal numbers with an optional fraction and exponent ("1.7", ".5", "1e3").
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Decimal numbers plus the special values NaN and infinity, any letter case.
FLOAT_TEXT = r"^[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))$"
DIGITS_TEXT = r"^[0-9]+$"
# Text that begins with a date; a time alone would otherwise take today's date.
DATED_TEXT = r"^[0-9]{4}-[0-9]"
WHITE_SPACE = " \t\n\r\x0b\x0c\u00a0"
# Seconds from 1970 to the end of the year 9999.
LAST_SECOND = 253402300799


def trimmed(c: Column) -> Column:
    """The text without white space at its ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def bigint_from_text(c: Column) -> Column:
    """Trimmed decimal text to bigint, truncating toward zero ('1.7' -> 1, '1e3' -> 1000).

    Conversion is exact within 64 bits; fractions count to 18 places. Anything else ('-', '0x0c2e', 'n/a', blanks, values beyond 64 bits)
    becomes NULL.
    """
    t = trimmed(c)
    # Most numbers have no white space to trim, which takes longer than their conversion.
    plain, exact = (F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint")) for text in (c, t))
    truncated = F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(38,18)").try_cast("bigint"))
    return F.coalesce(plain, exact, truncated)


def int_from_text(c: Column) -> Column:
    """As :func:`bigint_from_text`, narrowed to a 32-bit int (NULL when out of range)."""
    return bigint_from_text(c).try_cast("int")


def double_from_text(c: Column) -> Column:
    """Trimmed decimal text (or NaN / infinity) to double; NULL when unparsable."""
    # As for integers, text that needs no trimming comes first.
    return F.coalesce(*[F.when(text.rlike(FLOAT_TEXT), text.try_cast("double")) for text in (c, trimmed(c))])


def timestamp_from_text(c: Column) -> Column:
    """All-digit text as epoch seconds (UTC); other text as an ISO date-time; else NULL."""
    t = trimmed(c)
    seconds = t.try_cast("bigint")
    from_seconds = F.timestamp_seconds(F.when(seconds <= LAST_SECOND, seconds))
    return F.when(t.rlike(DIGITS_TEXT), from_seconds).when(t.rlike(DATED_TEXT), t.try_cast("timestamp"))


def sentiment_class(c: Column) -> Column:
    """Sentiment label text read as a number: -1, 0 or 1 as int, NULL when invalid.

    The trimmed text is converted to double, so '1.0' is 1 and ' 0' is 0;
    'neutral', '', '2' and '1.5' are invalid.
    """
    v = double_from_text(c)
    return F.when(v.isin(-1.0, 0.0, 1.0), v.cast("int"))
