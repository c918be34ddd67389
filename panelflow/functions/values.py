"""Parsing and arithmetic expressions for text-typed panel values.

Everything here returns a ``Column`` made only of Spark built-ins, so it stays
inside whole-stage code generation and never raises under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent, surrounded by optional
# white space.  Hex floats, 'Infinity', 'NaN' and Java's '1.5d' suffixes are
# deliberately not numbers here even though a plain cast would accept them.
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c) -> Column:
    """Text (or a JSON number token) to double.

    Blank, 'NaN', 'n/a' and any other non-decimal text give NULL.  Values that
    are already numeric are passed through with NaN turned into NULL.
    """
    c = _col(c)
    text = c.cast("string")
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def is_bad_number_text(c) -> Column:
    """A cell that is present but neither a number, 'NaN' (any case) nor blank."""
    c = _col(c)
    t = F.trim(c)
    return (
        c.isNotNull()
        & ~c.rlike(DECIMAL_PATTERN)
        & (F.lower(t) != "nan")
        & (F.regexp_replace(c, r"\s", "") != "")
    )


def whole_number(c) -> Column:
    """Text such as '123' or '123.0' to bigint, rounding half away from zero."""
    return F.round(parse_number(c), 0).try_cast("bigint")


def iso_date(c) -> Column:
    """Strict ISO 'YYYY-MM-DD' text to date; anything else (or an impossible day) is NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def round_half_even(c, digits: int) -> Column:
    """Round the binary value like NumPy: rint(x * 10^d) / 10^d."""
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def ratio(numerator, denominator, digits: int = 5) -> Column:
    """numerator / denominator rounded to ``digits`` places.

    A non-zero value over zero gives 0 (the infinity is replaced), zero over
    zero and missing inputs give NULL.
    """
    a, b = _col(numerator), _col(denominator)
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when((b == 0) & (a != 0), F.lit(0.0))
        .when(b == 0, F.lit(None).cast("double"))
        .otherwise(round_half_even(a / b, digits))
    )


def is_json_object(c) -> Column:
    """True when the text is exactly one JSON object, its first key in double quotes, with no trailing content.

    ``from_json`` stops after the first value, so trailing garbage would slip
    through.  Here the text stands in two arrays: ``[text]`` must have one
    element and ``[text,1]`` two.  Trailing text that closes the first array
    early leaves the second too short, and more values make the first too long.
    """
    c = _col(c)
    alone = F.json_array_length(F.concat(F.lit("["), c, F.lit("]")))
    followed = F.json_array_length(F.concat(F.lit("["), c, F.lit(",1]")))
    return F.coalesce(c.rlike(r'^\s*\{\s*["}]') & (followed == 2) & (alone == 1), F.lit(False))


def utc_date(ts) -> Column:
    """Calendar day of a timestamp in UTC, independent of the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(micros_per_day)).cast("int"))


def utc_midnight(d) -> Column:
    """00:00 UTC of a date, as a timestamp instant."""
    micros_per_day = 86_400_000_000
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(micros_per_day))
