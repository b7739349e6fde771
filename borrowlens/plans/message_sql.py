"""Reference SQL (DuckDB dialect) for the request, quality and prediction-table jobs."""

from __future__ import annotations

from borrowlens import spec
from borrowlens.plans.borrower_sql import (
    CREDIT_SCORE_CASE,
    OCCUPATION_CASE,
    WS,
    _in_list,
    history_positional_sql,
    lenient_float_sql,
    lenient_int_sql,
)


def _wire_cast(c: str) -> str:
    return lenient_int_sql(c) if spec.SCORING_TYPES[c] == "int" else lenient_float_sql(c)


def _zero(c: str) -> str:
    if spec.SCORING_TYPES[c] == "int":
        return f"COALESCE({c}, 0)"
    return f"CAST(CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END AS FLOAT)"


DECODE_WIRE_FEATURES_SQL = "SELECT id, " + ", ".join(f"{_wire_cast(c)} AS {c}" for c in spec.FEATURES) + " FROM score_requests"

FILL_MISSING_ZERO_SQL = (
    "SELECT id, " + ", ".join(f"{_zero(c)} AS {c}" for c in spec.FEATURES) + f" FROM ({DECODE_WIRE_FEATURES_SQL})"
)


def _failure_row(c: str) -> str:
    t = f"trim({c}, {WS})"
    value = _wire_cast(c)
    empty = f"({c} IS NULL OR {t} = '')"
    nan = f"isnan({value})" if spec.SCORING_TYPES[c] == "float" else "FALSE"
    if spec.SCORING_TYPES[c] == "int":
        truncated = f"count(*) FILTER (WHERE regexp_full_match({t}, '[+-]?([0-9]+[.][0-9]*|[.][0-9]+)') AND {value} IS NOT NULL)"
    else:
        truncated = "CAST(0 AS BIGINT)"
    return (
        f"SELECT '{c}' AS feature, count(*) AS n_rows, count(*) FILTER (WHERE {empty}) AS n_empty, "
        f"count(*) FILTER (WHERE NOT {empty} AND {value} IS NULL) AS n_failed, "
        f"count(*) FILTER (WHERE {nan}) AS n_nan, {truncated} AS n_truncated FROM score_requests"
    )


REQUEST_CAST_FAILURES_SQL = " UNION ALL ".join(_failure_row(c) for c in spec.FEATURES)


def _unusable(c: str) -> str | None:
    if c in spec.DIRTY_NUMBER_COLUMNS:
        return f"({c} IS NOT NULL AND {lenient_float_sql(c)} IS NULL)"
    if c == "occupation":
        return f"(occupation IS NOT NULL AND occupation NOT IN {_in_list(spec.VALID_OCCUPATIONS)})"
    if c == "payment_behaviour":
        return f"(payment_behaviour IS NOT NULL AND payment_behaviour NOT IN {_in_list(spec.VALID_PAYMENT_BEHAVIOURS)})"
    if c == "credit_history_age":
        return f"(credit_history_age IS NOT NULL AND {history_positional_sql('credit_history_age')} IS NULL)"
    return None


def _profile_row(c: str) -> str:
    bad = _unusable(c)
    unparseable = f"count(*) FILTER (WHERE {bad})" if bad else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
        f"count(DISTINCT CAST({c} AS VARCHAR)) AS n_distinct, {unparseable} AS n_unparseable FROM borrower_records"
    )


RAW_QUALITY_PROFILE_SQL = " UNION ALL ".join(_profile_row(c) for c in spec.RAW_COLUMNS)

JUNK_VALUE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, count(*) AS n FROM borrower_records WHERE {_unusable(c)} GROUP BY {c}"
    for c in spec.DIRTY_NUMBER_COLUMNS + ["occupation", "payment_behaviour"]
)

_REASONS = (
    "["
    + ", ".join(
        [f"CASE WHEN {_unusable(c)} THEN '{c}:unparseable' END" for c in spec.DIRTY_NUMBER_COLUMNS]
        + [
            f"CASE WHEN occupation = '{spec.OCCUPATION_SENTINEL}' THEN 'occupation:sentinel' END",
            f"CASE WHEN occupation IS NOT NULL AND occupation <> '{spec.OCCUPATION_SENTINEL}' AND occupation NOT IN {_in_list(spec.VALID_OCCUPATIONS)} THEN 'occupation:unknown' END",
            f"CASE WHEN {_unusable('payment_behaviour')} THEN 'payment_behaviour:invalid' END",
            f"CASE WHEN {_unusable('credit_history_age')} THEN 'credit_history_age:unparseable' END",
            f"CASE WHEN credit_score IS NULL OR credit_score NOT IN {_in_list(spec.CREDIT_SCORE_CODES)} THEN 'credit_score:unknown' END",
        ]
    )
    + "]"
)

VALIDATE_RAW_RECORDS_SQL = (
    "SELECT id, reasons FROM (SELECT id, list_sort(list_distinct(list_filter("
    + _REASONS
    + ", lambda x: x IS NOT NULL))) AS reasons FROM borrower_records) WHERE len(reasons) > 0"
)

LABEL_MIX_BY_OCCUPATION_SQL = f"""
WITH coded AS (SELECT CAST({OCCUPATION_CASE} AS INTEGER) AS occupation_numeric, CAST({CREDIT_SCORE_CASE} AS INTEGER) AS credit_score_numeric FROM borrower_records),
counts AS (SELECT occupation_numeric, credit_score_numeric, count(*) AS n FROM coded GROUP BY ALL)
SELECT occupation_numeric, credit_score_numeric, n, n / sum(n) OVER (PARTITION BY occupation_numeric) AS share FROM counts
"""

PREDICTION_CLASS_MIX_SQL = """
SELECT prediction, count(*) AS n, count(*) / (SELECT count(*) FROM prediction_history) AS share,
       avg(probability[CAST(prediction AS INTEGER) + 1]) AS mean_probability
FROM prediction_history GROUP BY prediction
"""

_WIDENED = "[" + ", ".join(f"CAST({c} AS DOUBLE)" for c in spec.FEATURES) + "]"

VALIDATE_PREDICTION_TABLE_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE id IS NULL) AS n_null_id,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM prediction_history)) AS n_repeated,
       count(*) FILTER (WHERE COALESCE(len(features) <> 20 OR len(raw_prediction) <> 4 OR len(probability) <> 4, TRUE)) AS n_bad_length,
       count(*) FILTER (WHERE COALESCE(list_min(probability) < 0 OR abs(list_sum(probability) - 1) > 1e-6, TRUE)) AS n_bad_probability,
       count(*) FILTER (WHERE COALESCE(prediction <> list_position(probability, list_max(probability)) - 1, TRUE)) AS n_bad_prediction,
       count(*) FILTER (WHERE COALESCE(features <> {_WIDENED}, TRUE)) AS n_feature_mismatch
FROM prediction_history
"""

DEDUPE_PREDICTIONS_SQL = "SELECT DISTINCT * FROM prediction_history"

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset, count(*) AS n_messages,
       max(msg_offset) - min(msg_offset) + 1 - count(DISTINCT msg_offset) AS n_missing
FROM scoring_messages GROUP BY topic, partition_id
"""

PREDICTION_TABLE_GROWTH_SQL = """
SELECT run_id, started_at AT TIME ZONE 'UTC' AS started_at, message_day, COALESCE(rows_appended, 0) AS rows_appended
FROM (SELECT run_id, MIN(started_at) AS started_at FROM scoring_runs GROUP BY run_id)
LEFT JOIN (
    SELECT run_id, CAST(msg_ts AT TIME ZONE 'UTC' AS DATE) AS message_day, COUNT(*) AS rows_appended
    FROM scoring_runs r JOIN scoring_messages m ON r.partition_id = m.partition_id AND m.msg_offset BETWEEN r.first_offset AND r.last_offset
    GROUP BY ALL
) USING (run_id)
"""
