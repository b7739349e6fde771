"""Request, quality and prediction-table jobs against their reference SQL."""

from __future__ import annotations

import pytest

from borrowlens.plans import customer_queries as c
from borrowlens.plans import message_queries as q
from borrowlens.plans import message_sql as sql
from tests.conftest import assert_same_rows, duck, table_dir

CASES = [
    (q.decode_wire_features, sql.DECODE_WIRE_FEATURES_SQL),
    (q.fill_missing_zero_query, sql.FILL_MISSING_ZERO_SQL),
    (q.request_cast_failures, sql.REQUEST_CAST_FAILURES_SQL),
    (q.raw_quality_profile, sql.RAW_QUALITY_PROFILE_SQL),
    (q.junk_value_report, sql.JUNK_VALUE_REPORT_SQL),
    (q.validate_raw_records, sql.VALIDATE_RAW_RECORDS_SQL),
    (q.label_mix_by_occupation, sql.LABEL_MIX_BY_OCCUPATION_SQL),
    (q.prediction_class_mix, sql.PREDICTION_CLASS_MIX_SQL),
    (q.validate_prediction_table, sql.VALIDATE_PREDICTION_TABLE_SQL),
    (q.dedupe_predictions, sql.DEDUPE_PREDICTIONS_SQL),
    (q.prediction_table_growth, sql.PREDICTION_TABLE_GROWTH_SQL),
    (c.borrower_profiles, c.BORROWER_PROFILES_SQL),
    (c.credit_class_migration, c.CREDIT_CLASS_MIGRATION_SQL),
    (c.loan_type_risk, c.LOAN_TYPE_RISK_SQL),
    (q.topic_partition_offsets, sql.TOPIC_PARTITION_OFFSETS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference):
    path = table_dir(folder)
    assert_same_rows(job(spark, path), duck(path), reference)
