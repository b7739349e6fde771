"""Fixed category codes and credit-history durations as column expressions.

Codes come from literal dictionaries, not from the data, so they are the same in
every run and for batch and stream alike. Matching is exact: case, white space and
accents matter, and anything unlisted (NULL included) takes the default.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from borrowlens.functions.casts import integer_token, strip_space


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode(c, codes: dict[str, int], default: int) -> Column:
    """Map text to its integer code; unknown text and NULL give ``default``. Never NULL."""
    lookup = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in codes.items()))
    return F.coalesce(F.try_element_at(lookup, _col(c)), F.lit(default)).cast("int")


def replace_where(c, is_bad: Column, replacement) -> Column:
    """``replacement`` where ``is_bad`` holds, unless the replacement is NULL; else the value."""
    col = _col(c)
    return F.coalesce(F.when(is_bad, replacement), col)


def is_listed(c, values) -> Column:
    """True where the text is exactly one of ``values``; NULL stays NULL."""
    return _col(c).isin(list(values))


def _to_int(total: Column) -> Column:
    return total.try_cast("int")


def history_months_positional(c) -> Column:
    """Credit history text to months by token position.

    'NA' is 0. Otherwise the text is split at every single space; with fewer than
    four tokens the result is NULL. Token 0 counts years when token 1 contains
    'Years', token 2 counts months when token 3 contains 'Months'. A used token that
    is not an integer gives NULL, so '22 Years and 1 Months' is 264 and
    '1 Year 2 Months' is 2.
    """
    text = _col(c)
    tokens = F.split(text, " ", -1)
    years = F.when(F.get(tokens, 1).contains("Years"), integer_token(F.get(tokens, 0))).otherwise(F.lit(0).cast("long"))
    months = F.when(F.get(tokens, 3).contains("Months"), integer_token(F.get(tokens, 2))).otherwise(F.lit(0).cast("long"))
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text == "NA", F.lit(0))
        .when(F.size(tokens) < 4, F.lit(None).cast("int"))
        .otherwise(_to_int(F.try_add(F.try_multiply(years, F.lit(12)), months)))
    )


YEAR_WORD = r"\bYears?\b"
MONTH_WORD = r"\bMonths?\b"
YEAR_COUNT = r"(?:^|\s)([+-]?[0-9]+)\s+Years?\b"
MONTH_COUNT = r"(?:^|\s)([+-]?[0-9]+)\s+Months?\b"


def history_months_units(c) -> Column:
    """Credit history text to months by reading each number with its unit word.

    'NA' is 0. The integer directly before 'Year'/'Years' counts years and the one
    before 'Month'/'Months' counts months; a missing unit counts 0 and words in
    between are ignored. NULL, empty text, text with neither unit, or a unit word
    without an integer before it gives NULL.
    """
    text = strip_space(c)
    has_year = text.rlike(YEAR_WORD)
    has_month = text.rlike(MONTH_WORD)
    year_text = F.regexp_extract(text, YEAR_COUNT, 1)
    month_text = F.regexp_extract(text, MONTH_COUNT, 1)
    years = F.when(has_year, integer_token(F.nullif(year_text, F.lit("")))).otherwise(F.lit(0).cast("long"))
    months = F.when(has_month, integer_token(F.nullif(month_text, F.lit("")))).otherwise(F.lit(0).cast("long"))
    return (
        F.when(text.isNull(), F.lit(None).cast("int"))
        .when(text == "NA", F.lit(0))
        .when(~(has_year | has_month), F.lit(None).cast("int"))
        .otherwise(_to_int(F.try_add(F.try_multiply(years, F.lit(12)), months)))
    )


def duration_months(c, grammar: str = "positional") -> Column:
    """Credit history text to months: ``"positional"`` (token positions) or ``"units"``."""
    readers = {"positional": history_months_positional, "units": history_months_units}
    if grammar not in readers:
        raise ValueError(f"unknown grammar: {grammar}")
    return readers[grammar](c)
