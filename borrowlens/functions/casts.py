"""Lenient text-to-number casts that do not depend on the session's ANSI setting.

The export and the wire carry numbers as text with junk in them (``28_``, ``__10000__``,
``n/a``). A plain ``CAST`` throws on such text under ANSI mode and accepts odd forms
(``12f``, hexadecimal floats) without it, so both rules below first check the text
against an explicit grammar and only then call ``try_cast``. Everything stays a JVM
expression, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number (optional sign, digits with optional point and fraction, or a
# fraction alone, then an optional exponent), or NaN / Infinity with optional sign.
FLOAT_PATTERN = r"^[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)$"
# White space removed at both ends of a number.
SPACE = " \t\n\r\f\u000b"
# Integer text: optional sign and ASCII digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Text with a fraction that the integer rule truncates: '3.7', '-3.0', '.5', '3.'.
FRACTION_PATTERN = r"^([+-]?)([0-9]*)[.][0-9]*$"
FRACTION_WITH_DIGIT = r"[0-9]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove white space at both ends (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(SPACE))


def lenient_float(c, to: str = "float") -> Column:
    """Read text as a float: decimal numbers, NaN and Infinity; anything else is NULL.

    ``to`` is ``"float"`` (32-bit, the nearest float to the text) or ``"double"``.
    The pattern check keeps out forms a cast alone would accept ('12f', hex floats).
    """
    t = strip_space(c)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast(to))


def is_fraction_text(c) -> Column:
    """True where the integer rule would cut a fraction off the text ('3.7', '3.0')."""
    t = strip_space(c)
    return t.rlike(FRACTION_PATTERN) & t.rlike(FRACTION_WITH_DIGIT)


def lenient_int(c) -> Column:
    """Read text as a 32-bit int, truncating a fraction like a non-ANSI cast.

    Integer text gives its value when it fits 32 bits, else NULL. Text with a point
    keeps its sign and integer digits (0 if none): '3.7' is 3, '-3.0' is -3, '.5' is 0.
    Anything else ('1e3', 'NaN', '8_', empty) is NULL.
    """
    t = strip_space(c)
    sign = F.regexp_extract(t, FRACTION_PATTERN, 1)
    digits = F.regexp_extract(t, FRACTION_PATTERN, 2)
    truncated = F.when(digits == "", F.lit(0)).otherwise(F.concat(sign, digits).try_cast("int"))
    return (
        F.when(t.rlike(INTEGER_PATTERN), t.try_cast("int"))
        .when(t.rlike(FRACTION_PATTERN) & t.rlike(FRACTION_WITH_DIGIT), truncated)
        .otherwise(F.lit(None).cast("int"))
    )


def lenient_cast(c, to: str) -> Column:
    """Cast text to ``float``, ``double`` or ``int`` with the lenient rules above."""
    if to in ("float", "double"):
        return lenient_float(c, to)
    if to == "int":
        return lenient_int(c)
    raise ValueError(f"unsupported lenient cast target: {to}")


def integer_token(c) -> Column:
    """An integer token (optional sign, ASCII digits) as bigint; NULL otherwise."""
    t = _col(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("long"))
