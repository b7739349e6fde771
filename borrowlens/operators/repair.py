"""Whole-table repair of placeholder and invalid category values.

The credit preparation replaces a bad value with the value of the *last* row of the
whole table in age order: every bad row gets the same donor, it is not a forward
fill. An unpartitioned window would do this by moving every row into one task, so
the donor is found instead with one ``max`` aggregate over (order key, value)
structs, which is partially aggregated on every executor, and it returns to the
plan as a literal.

The order is the age (NULL first, NaN after every number) and then the record id as
text, which makes the donor unique.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.casts import lenient_float
from borrowlens.functions.codes import replace_where


@dataclass(frozen=True)
class Repair:
    """How to repair one column.

    ``bad`` marks rows to replace. ``donor_filter`` limits donor rows (None: any row).
    """

    column: str
    bad: Column
    donor_filter: Column | None


def order_key(age: str = "age", record_id: str = spec.ID, age_is_text: bool = False) -> Column:
    """(age, id) struct: ascending with NULL age first, NaN after every number."""
    a = lenient_float(F.col(age)) if age_is_text else F.col(age)
    return F.struct(a.alias("age"), F.col(record_id).alias("id"))


def occupation_is_bad(c: str = "occupation") -> Column:
    """True where the occupation is exactly the placeholder."""
    return F.col(c) == F.lit(spec.OCCUPATION_SENTINEL)


def behaviour_is_bad(c: str = "payment_behaviour") -> Column:
    """True where the payment behaviour is present but not one of the six valid values."""
    return F.col(c).isNotNull() & ~F.col(c).isin(spec.VALID_PAYMENT_BEHAVIOURS)


def sentinel_repair(c: str = "occupation", ignore_nulls: bool = True, valid_donor: bool = False) -> Repair:
    """Repair of the occupation placeholder; the donor may be any non-NULL, any or only a valid value."""
    donor = F.col(c).isin(spec.VALID_OCCUPATIONS) if valid_donor else (F.col(c).isNotNull() if ignore_nulls else None)
    return Repair(c, occupation_is_bad(c), donor)


def invalid_repair(c: str = "payment_behaviour", ignore_nulls: bool = True, valid_donor: bool = False) -> Repair:
    """Repair of invalid payment behaviours; the donor may be any non-NULL, any or only a valid value."""
    donor = F.col(c).isin(spec.VALID_PAYMENT_BEHAVIOURS) if valid_donor else (F.col(c).isNotNull() if ignore_nulls else None)
    return Repair(c, behaviour_is_bad(c), donor)


def donors(df: DataFrame, repairs: list[Repair], order: Column) -> dict[str, object]:
    """{column: donor value} from one aggregate: the last donor row in ``order``."""
    aggs = []
    for i, r in enumerate(repairs):
        entry = F.struct(order.alias("o"), F.col(r.column).alias("v"))
        if r.donor_filter is not None:
            entry = F.when(r.donor_filter, entry)
        aggs.append(F.max(entry).alias(f"d{i}"))
    row = df.agg(*aggs).collect()[0]
    return {r.column: (row[f"d{i}"]["v"] if row[f"d{i}"] is not None else None) for i, r in enumerate(repairs)}


def replace_bad(df: DataFrame, repairs: list[Repair], found: dict[str, object]) -> DataFrame:
    """Replace bad values by their column's donor in ``found``; nothing changes where it is NULL."""
    updates = {r.column: replace_where(r.column, r.bad, F.lit(found[r.column])) for r in repairs if found.get(r.column) is not None}
    return df.withColumns(updates) if updates else df


def repair(df: DataFrame, repairs: list[Repair], order: Column) -> DataFrame:
    """Replace bad values by their column's donor; nothing changes where the donor is NULL."""
    return replace_bad(df, repairs, donors(df, repairs, order))


def category_repairs(ignore_nulls: bool = True, valid_donor: bool = False) -> list[Repair]:
    """The credit preparation's repairs: occupation, then payment behaviour."""
    return [sentinel_repair(ignore_nulls=ignore_nulls, valid_donor=valid_donor), invalid_repair(ignore_nulls=ignore_nulls, valid_donor=valid_donor)]


def repair_categories(
    df: DataFrame,
    order: Column,
    ignore_nulls: bool = True,
    valid_donor: bool = False,
    second_pass: bool = False,
) -> DataFrame:
    """Repair occupation and payment behaviour as the credit preparation does.

    ``second_pass`` repeats the repair taking the very last row's value even when
    NULL; after the first pass it changes nothing, so preparation leaves it out.
    """
    out = repair(df, category_repairs(ignore_nulls, valid_donor), order)
    if second_pass:
        out = repair(out, category_repairs(ignore_nulls=False), order)
    return out


def repair_sentinel(
    df: DataFrame, col: str, sentinel: str, order: Column, ignore_nulls: bool = True, valid=None
) -> DataFrame:
    """Rows equal to ``sentinel`` take the last row's value in ``order``.

    The donor is the last non-NULL value (``ignore_nulls``), the last value of all, or,
    when ``valid`` lists the valid values, the last valid one.
    """
    donor = F.col(col).isin(list(valid)) if valid is not None else (F.col(col).isNotNull() if ignore_nulls else None)
    return repair(df, [Repair(col, F.col(col) == F.lit(sentinel), donor)], order)


def repair_invalid(
    df: DataFrame, col: str, valid, order: Column, ignore_nulls: bool = True, valid_donor: bool = False
) -> DataFrame:
    """Non-NULL values outside ``valid`` take the last row's value in ``order``; NULL stays."""
    valid = list(valid)
    bad = F.col(col).isNotNull() & ~F.col(col).isin(valid)
    donor = F.col(col).isin(valid) if valid_donor else (F.col(col).isNotNull() if ignore_nulls else None)
    return repair(df, [Repair(col, bad, donor)], order)
