"""Reference SQL (DuckDB dialect) for the raw borrower jobs.

Each constant states what one job returns, written independently of the Spark code
so that tests can compare the two over the same tables (registered as views under
their table names). Shared fragments (the lenient casts, the code lists) are spelled
out once below and expanded into the statements.
"""

from __future__ import annotations

from borrowlens import spec

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
FLOAT_RE = "[+-]?(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|Infinity)"


def lenient_float_sql(expr: str, to: str = "FLOAT") -> str:
    """SQL for the lenient float rule."""
    t = f"trim({expr}, {WS})"
    return f"(CASE WHEN regexp_full_match({t}, '{FLOAT_RE}') THEN TRY_CAST({t} AS {to}) END)"


def lenient_int_sql(expr: str) -> str:
    """SQL for the lenient, truncating int rule."""
    t = f"trim({expr}, {WS})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) "
        f"WHEN regexp_full_match({t}, '[+-]?([0-9]+[.][0-9]*|[.][0-9]+)') THEN "
        f"(CASE WHEN regexp_extract({t}, '^[+-]?([0-9]*)', 1) = '' THEN 0 "
        f"ELSE TRY_CAST(regexp_extract({t}, '^([+-]?[0-9]*)', 1) AS INTEGER) END) END)"
    )


def _codes_case(expr: str, codes: dict, default: int) -> str:
    whens = " ".join(f"WHEN {expr} = '{k}' THEN {v}" for k, v in codes.items())
    return f"(CASE {whens} ELSE {default} END)"


def _in_list(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


def _int_token(expr: str) -> str:
    return f"(CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN TRY_CAST({expr} AS BIGINT) END)"


def history_positional_sql(expr: str) -> str:
    """SQL for the positional credit-history reading."""
    parts = f"string_split({expr}, ' ')"
    years = f"(CASE WHEN contains({parts}[2], 'Years') THEN {_int_token(f'{parts}[1]')} ELSE 0 END)"
    months = f"(CASE WHEN contains({parts}[4], 'Months') THEN {_int_token(f'{parts}[3]')} ELSE 0 END)"
    return (
        f"(CASE WHEN {expr} IS NULL THEN NULL WHEN {expr} = 'NA' THEN 0 "
        f"WHEN len({parts}) < 4 THEN NULL ELSE TRY_CAST({years} * 12 + {months} AS INTEGER) END)"
    )


def history_units_sql(expr: str) -> str:
    """SQL for the unit-word credit-history reading."""
    t = f"trim({expr}, {WS})"
    has_y = f"regexp_matches({t}, '\\bYears?\\b')"
    has_m = f"regexp_matches({t}, '\\bMonths?\\b')"
    y_txt = f"nullif(regexp_extract({t}, '(?:^|\\s)([+-]?[0-9]+)\\s+Years?\\b', 1), '')"
    m_txt = f"nullif(regexp_extract({t}, '(?:^|\\s)([+-]?[0-9]+)\\s+Months?\\b', 1), '')"
    years = f"(CASE WHEN {has_y} THEN TRY_CAST({y_txt} AS BIGINT) ELSE 0 END)"
    months = f"(CASE WHEN {has_m} THEN TRY_CAST({m_txt} AS BIGINT) ELSE 0 END)"
    return (
        f"(CASE WHEN {t} IS NULL THEN NULL WHEN {t} = 'NA' THEN 0 "
        f"WHEN NOT ({has_y} OR {has_m}) THEN NULL ELSE TRY_CAST({years} * 12 + {months} AS INTEGER) END)"
    )


OCCUPATION_CASE = _codes_case("occupation", spec.OCCUPATION_CODES, spec.OCCUPATION_DEFAULT)
MIN_PAYMENT_CASE = _codes_case("payment_of_min_amount", spec.MIN_PAYMENT_CODES, spec.MIN_PAYMENT_DEFAULT)
BEHAVIOUR_CASE = _codes_case("payment_behaviour", spec.PAYMENT_BEHAVIOUR_CODES, spec.PAYMENT_BEHAVIOUR_DEFAULT)
CREDIT_SCORE_CASE = _codes_case("credit_score", spec.CREDIT_SCORE_CODES, spec.CREDIT_SCORE_DEFAULT)

KEPT = spec.KEPT_COLUMNS
DIRTY = spec.DIRTY_NUMBER_COLUMNS
NUMERIC = spec.NUMERIC_COLUMNS

CAST_RECORDS = (
    "SELECT id, "
    + ", ".join(f"{lenient_float_sql(c)} AS {c}" if c in DIRTY else c for c in spec.RAW_COLUMNS if c != "id")
    + " FROM borrower_records"
)

DROP_IDENTITY_COLUMNS_SQL = f"SELECT {', '.join(KEPT)} FROM borrower_records"

COERCE_DIRTY_NUMBERS_SQL = (
    "SELECT id, " + ", ".join(f"{lenient_float_sql(c)} AS {c}" for c in DIRTY) + " FROM borrower_records"
)

WITHIN_RANGE_SQL = f"""
SELECT id, annual_income FROM (SELECT id, {lenient_float_sql('annual_income')} AS annual_income FROM borrower_records)
WHERE annual_income >= CAST(10000 AS FLOAT) AND annual_income <= CAST(150000 AS FLOAT) AND NOT isnan(annual_income)
"""

ENCODE_OCCUPATION_SQL = f"SELECT id, CAST({OCCUPATION_CASE} AS INTEGER) AS occupation_numeric FROM borrower_records"
ENCODE_MIN_PAYMENT_SQL = f"SELECT id, CAST({MIN_PAYMENT_CASE} AS INTEGER) AS payment_of_min_amount_numeric FROM borrower_records"
ENCODE_PAYMENT_BEHAVIOUR_SQL = f"SELECT id, CAST({BEHAVIOUR_CASE} AS INTEGER) AS payment_behaviour_numeric FROM borrower_records"
ENCODE_CREDIT_SCORE_SQL = f"SELECT id, CAST({CREDIT_SCORE_CASE} AS INTEGER) AS credit_score_numeric FROM borrower_records"


def _dictionary_code(column: str, name: str) -> str:
    return (
        f"COALESCE((SELECT min(d.code) FROM code_dictionary d WHERE d.dictionary = '{name}' AND d.code_text = r.{column}), "
        f"(SELECT min(d.code) FROM code_dictionary d WHERE d.dictionary = '{name}' AND d.code_text IS NULL))"
    )


ENCODE_WITH_CODE_TABLE_SQL = (
    "SELECT r.id, "
    + ", ".join(f"CAST({_dictionary_code(src, name)} AS INTEGER) AS {dst}" for src, dst, _c, _d, name in spec.ENCODINGS)
    + " FROM borrower_records r"
)

CREDIT_HISTORY_MONTHS_SQL = f"SELECT id, {history_positional_sql('credit_history_age')} AS credit_history_age_numeric FROM borrower_records"
CREDIT_HISTORY_MONTHS_UNITS_SQL = f"SELECT id, {history_units_sql('credit_history_age')} AS months FROM borrower_records"

TEXT_OR_INT = [
    "age", "occupation", "annual_income", "num_bank_accounts", "num_credit_card", "interest_rate", "num_of_loan",
    "delay_from_due_date", "num_of_delayed_payment", "changed_credit_limit", "outstanding_debt", "credit_history_age",
    "payment_of_min_amount", "amount_invested_monthly", "payment_behaviour", "monthly_balance", "credit_score",
]
_RAW_TYPES = {f.name: f.dataType.simpleString() for f in spec.RAW_SCHEMA.fields}


def _counts_union(cols) -> str:
    parts = []
    for c in cols:
        num = f"CAST({c} AS DOUBLE)" if _RAW_TYPES[c] != "string" else "CAST(NULL AS DOUBLE)"
        parts.append(f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, {num} AS num, count(*) AS n FROM borrower_records GROUP BY ALL")
    return " UNION ALL ".join(parts)


VALUE_COUNTS_SQL = f"SELECT column_name, value, n FROM ({_counts_union(TEXT_OR_INT)})"

_RANKED = (
    "SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, (value IS NULL), num ASC NULLS FIRST, value ASC) AS value_rank "
    "FROM ({counts})"
)

COLUMN_MODES_SQL = (
    "SELECT column_name, value AS mode, n FROM (" + _RANKED.format(counts=_counts_union(KEPT)) + ") WHERE value_rank = 1"
)

COLUMN_MODES_IGNORE_NULLS_SQL = (
    "SELECT k.column_name, m.value AS mode, COALESCE(m.n, 0) AS n FROM (SELECT DISTINCT column_name FROM ("
    + _counts_union(KEPT)
    + ")) k LEFT JOIN ("
    + _RANKED.format(counts="SELECT * FROM (" + _counts_union(KEPT) + ") WHERE value IS NOT NULL")
    + ") m ON m.column_name = k.column_name AND m.value_rank = 1"
)

TOP_VALUES_SQL = (
    "SELECT column_name, CAST(value_rank AS INTEGER) AS value_rank, value, n FROM ("
    + _RANKED.format(counts=_counts_union(TEXT_OR_INT))
    + ") WHERE value_rank <= 3"
)


def _mode_value(c: str) -> str:
    ranked = _RANKED.format(counts=_counts_union([c]))
    if _RAW_TYPES[c] == "string":
        return f"(SELECT value FROM ({ranked}) WHERE value_rank = 1)"
    return f"(SELECT CAST(num AS {_duck_type(c)}) FROM ({ranked}) WHERE value_rank = 1)"


def _duck_type(c: str) -> str:
    return {"int": "INTEGER", "double": "DOUBLE", "string": "VARCHAR"}[_RAW_TYPES[c]]


IMPUTE_MODE_SQL = "SELECT id, " + ", ".join(f"COALESCE({c}, {_mode_value(c)}) AS {c}" for c in KEPT) + " FROM borrower_records"


def _exact_quartile(source: str, c: str, p: float) -> str:
    """Value at 1-based rank ceil(p*n) among non-NULL, non-NaN values of ``c``."""
    return (
        f"(SELECT v FROM (SELECT v, row_number() OVER (ORDER BY v) AS r, count(*) OVER () AS n FROM "
        f"(SELECT CAST({c} AS DOUBLE) AS v FROM {source} WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))) "
        f"WHERE r = CAST(ceil({p} * n) AS BIGINT))"
    )


def _non_missing_count(source: str, c: str) -> str:
    return f"(SELECT count(*) FROM {source} WHERE {c} IS NOT NULL AND NOT isnan(CAST({c} AS DOUBLE)))"


EXACT_QUARTILES_SQL = f"WITH cast_records AS ({CAST_RECORDS}) " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_non_missing_count('cast_records', c)} AS n_values, "
    f"{_exact_quartile('cast_records', c, 0.25)} AS q1, {_exact_quartile('cast_records', c, 0.75)} AS q3"
    for c in NUMERIC
)


def _fenced(source: str, c: str) -> str:
    q1 = _exact_quartile(source, c, 0.25)
    q3 = _exact_quartile(source, c, 0.75)
    v = f"CAST({c} AS DOUBLE)"
    return f"{v} >= {q1} - 1.5 * ({q3} - {q1}) AND {v} <= {q3} + 1.5 * ({q3} - {q1}) AND NOT isnan({v})"


CLASS_COUNTS_AFTER_INCOME_FENCE_SQL = f"""
WITH cast_records AS (SELECT {lenient_float_sql('annual_income')} AS annual_income, CAST({CREDIT_SCORE_CASE} AS INTEGER) AS credit_score_numeric FROM borrower_records)
SELECT credit_score_numeric, count(*) AS n FROM cast_records WHERE {_fenced('cast_records', 'annual_income')} GROUP BY credit_score_numeric
"""

_OUTLIER_COLUMNS = "id, " + ", ".join(NUMERIC)


def _sequential_fences_sql() -> str:
    ctes = [f"s0 AS MATERIALIZED (SELECT {_OUTLIER_COLUMNS} FROM ({CAST_RECORDS}))"]
    for i, c in enumerate(NUMERIC):
        ctes.append(f"s{i + 1} AS MATERIALIZED (SELECT * FROM s{i} WHERE {_fenced(f's{i}', c)})")
    return "WITH " + ", ".join(ctes) + f" SELECT * FROM s{len(NUMERIC)}"


REMOVE_OUTLIERS_EXACT_SQL = _sequential_fences_sql()

REMOVE_OUTLIERS_SINGLE_PASS_SQL = (
    f"WITH s0 AS MATERIALIZED (SELECT {_OUTLIER_COLUMNS} FROM ({CAST_RECORDS})) SELECT * FROM s0 WHERE "
    + " AND ".join(f"({_fenced('s0', c)})" for c in NUMERIC)
)

_ORDER = f"{lenient_float_sql('age')} ASC NULLS FIRST, id ASC"
_OCC_BAD = f"occupation = '{spec.OCCUPATION_SENTINEL}'"
_PB_BAD = f"(payment_behaviour IS NOT NULL AND payment_behaviour NOT IN {_in_list(spec.VALID_PAYMENT_BEHAVIOURS)})"


def _last(column: str, where: str) -> str:
    # NaN sorts after every number in DuckDB, as in the repair order.
    return f"(SELECT {column} FROM borrower_records WHERE {where} ORDER BY {_ORDER} DESC LIMIT 1)".replace(
        "ASC NULLS FIRST, id ASC DESC", "DESC NULLS LAST, id DESC"
    )


_OCC_DONOR = _last("occupation", "occupation IS NOT NULL")
_PB_DONOR = _last("payment_behaviour", "payment_behaviour IS NOT NULL")

REPAIR_OCCUPATION_SQL = f"SELECT id, CASE WHEN {_OCC_BAD} THEN COALESCE({_OCC_DONOR}, occupation) ELSE occupation END AS occupation FROM borrower_records"
REPAIR_PAYMENT_BEHAVIOUR_SQL = f"SELECT id, CASE WHEN {_PB_BAD} THEN COALESCE({_PB_DONOR}, payment_behaviour) ELSE payment_behaviour END AS payment_behaviour FROM borrower_records"
REPAIR_LAST_ROW_SQL = (
    f"SELECT id, CASE WHEN {_OCC_BAD} THEN COALESCE({_OCC_DONOR}, occupation) ELSE occupation END AS occupation, "
    f"CASE WHEN {_PB_BAD} THEN COALESCE({_PB_DONOR}, payment_behaviour) ELSE payment_behaviour END AS payment_behaviour FROM borrower_records"
)
_OCC_VALID_DONOR = _last("occupation", f"occupation IN {_in_list(spec.VALID_OCCUPATIONS)}")
_PB_VALID_DONOR = _last("payment_behaviour", f"payment_behaviour IN {_in_list(spec.VALID_PAYMENT_BEHAVIOURS)}")
REPAIR_WITH_VALID_DONOR_SQL = (
    f"SELECT id, CASE WHEN {_OCC_BAD} THEN COALESCE({_OCC_VALID_DONOR}, occupation) ELSE occupation END AS occupation, "
    f"CASE WHEN {_PB_BAD} THEN COALESCE({_PB_VALID_DONOR}, payment_behaviour) ELSE payment_behaviour END AS payment_behaviour FROM borrower_records"
)

NUMERIC_COLUMNS_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"({i}, '{c}', '{t}')"
    for i, (c, t) in enumerate(
        (c, "float" if c in DIRTY else _RAW_TYPES[c]) for c in spec.RAW_COLUMNS if c in KEPT and (c in DIRTY or _RAW_TYPES[c] != "string")
    )
) + ") AS t(position, column_name, data_type)"


def _prepared_with_exact_fences_sql() -> str:
    """The whole preparation with exact quartiles: fill, cast, fence, repair, encode."""
    filled = "SELECT id, " + ", ".join(f"COALESCE({c}, {_mode_value(c)}) AS {c}" for c in KEPT) + " FROM borrower_records"
    cast = "SELECT id, " + ", ".join(f"{lenient_float_sql(c)} AS {c}" if c in DIRTY else c for c in KEPT) + " FROM filled"
    ctes = [f"filled AS MATERIALIZED ({filled})", f"s0 AS MATERIALIZED ({cast})"]
    for i, c in enumerate(NUMERIC):
        ctes.append(f"s{i + 1} AS MATERIALIZED (SELECT * FROM s{i} WHERE {_fenced(f's{i}', c)})")
    last = f"s{len(NUMERIC)}"
    order = "age DESC NULLS LAST, id DESC"
    occ_donor = f"(SELECT occupation FROM {last} WHERE occupation IS NOT NULL ORDER BY {order} LIMIT 1)"
    pb_donor = f"(SELECT payment_behaviour FROM {last} WHERE payment_behaviour IS NOT NULL ORDER BY {order} LIMIT 1)"
    ctes.append(
        f"repaired AS (SELECT * REPLACE ("
        f"CASE WHEN {_OCC_BAD} THEN COALESCE({occ_donor}, occupation) ELSE occupation END AS occupation, "
        f"CASE WHEN {_PB_BAD} THEN COALESCE({pb_donor}, payment_behaviour) ELSE payment_behaviour END AS payment_behaviour"
        f") FROM {last})"
    )
    encoded = {
        "occupation_numeric": f"CAST({OCCUPATION_CASE} AS INTEGER)",
        "credit_history_age_numeric": history_positional_sql("credit_history_age"),
        "payment_of_min_amount_numeric": f"CAST({MIN_PAYMENT_CASE} AS INTEGER)",
        "payment_behaviour_numeric": f"CAST({BEHAVIOUR_CASE} AS INTEGER)",
        "credit_score_numeric": f"CAST({CREDIT_SCORE_CASE} AS INTEGER)",
    }
    cols = ["id"] + [encoded.get(c, c) + (f" AS {c}" if c in encoded else "") for c in spec.FEATURES + [spec.LABEL]]
    return (
        "WITH " + ", ".join(ctes) + " SELECT " + ", ".join(cols) + " FROM repaired WHERE "
        + history_positional_sql("credit_history_age") + " IS NOT NULL"
    )


PREPARED_WITH_EXACT_FENCES_SQL = _prepared_with_exact_fences_sql()
