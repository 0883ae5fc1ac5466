"""Text cleansing expressions for purchase rows.

The replay treats text the way a PHP export tool does: ``trim`` strips a fixed set of
control characters, and both ``''`` and ``'0'`` count as blank.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends by trimming: space, tab, LF, CR, NUL and VT.
TRIM_CHARS = " \t\n\r\x00\x0b"

# White space allowed around numeric text: space, tab, LF, CR, VT and FF.
NUMERIC_SPACE = "[ \\t\\n\\r\\x0B\\f]"

# Numeric text: optional sign, digits with an optional fraction (or a bare fraction),
# optional exponent, surrounded by optional white space.
NUMERIC_PATTERN = (
    "^" + NUMERIC_SPACE + "*[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)([eE][+-]?[0-9]+)?"
    + NUMERIC_SPACE + "*\\z"
)

# ASCII dot-atom address: local atoms of letters, digits and the RFC 5322 atext symbols,
# one @, and a domain of two or more labels of letters, digits and inner hyphens.
_ATOM = "[A-Za-z0-9!#$%&'*+/=?^_`{|}~-]+"
_LABEL = "[A-Za-z0-9]([A-Za-z0-9-]*[A-Za-z0-9])?"
# The repeats are possessive: they match in a loop, so an address of any length is safe.
EMAIL_PATTERN = "^" + _ATOM + "(?:\\." + _ATOM + ")*+@" + _LABEL + "(?:\\." + _LABEL + ")++\\z"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

_MAX_DOUBLE = 1.7976931348623157e308


def strip(col: Column) -> Column:
    """Trim space, tab, LF, CR, NUL and VT from both ends."""
    return F.btrim(col, F.lit(TRIM_CHARS))


def is_blank(col: Column) -> Column:
    """True for NULL, ``''`` and ``'0'``: the values a PHP truthiness test rejects."""
    return col.isNull() | col.isin("", "0")


def present(col: Column) -> Column:
    """The value itself, or NULL when it is blank."""
    return F.when(~is_blank(col), col)


def ascii_upper(col: Column) -> Column:
    """Upper-case ASCII letters only; other characters stay as they are."""
    return F.translate(col, _LOWER, _UPPER)


def clean_currency(col: Column) -> Column:
    """Trimmed, ASCII-upper-cased currency; NULL reads as USD while ``''`` stays ``''``."""
    return F.coalesce(ascii_upper(strip(col)), F.lit("USD"))


def trimmed_or_empty(col: Column) -> Column:
    """Trimmed text with NULL read as ``''``."""
    return F.coalesce(strip(col), F.lit(""))


def clean_email(col: Column) -> Column:
    """Trimmed address when it is a valid ASCII dot-atom address, else NULL."""
    s = strip(col)
    return F.when(~is_blank(col) & s.rlike(EMAIL_PATTERN), s)


def is_numeric(col: Column) -> Column:
    return F.coalesce(col.rlike(NUMERIC_PATTERN), F.lit(False))


def numeric_value(col: Column) -> Column:
    """Finite double of numeric text, else NULL (NaN, Infinity, ``1d`` and overflow excluded)."""
    v = F.btrim(col, F.lit(" \t\n\r\x0b\x0c")).try_cast("double")
    return F.when(is_numeric(col) & v.between(-_MAX_DOUBLE, _MAX_DOUBLE), v)


def clean_amount(col: Column) -> Column:
    """Positive finite amount from numeric text, else NULL; refunds and zero drop out."""
    v = numeric_value(col)
    return F.when(v > 0, v)


def clean_phone(col: Column) -> Column:
    """``'+'`` and the ASCII digits of the text when there are at least ten, else NULL."""
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(~is_blank(col) & (F.length(digits) >= 10), F.concat(F.lit("+"), digits))
