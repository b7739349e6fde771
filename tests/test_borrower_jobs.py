"""Raw-table jobs against their reference SQL, on the small tables and the odd ones."""

from __future__ import annotations

import pytest

from borrowlens.plans import borrower_queries as q
from borrowlens.plans import borrower_sql as sql
from tests.conftest import assert_same_rows, duck, table_dir

CASES = [
    (q.drop_identity_columns, sql.DROP_IDENTITY_COLUMNS_SQL, ()),
    (q.coerce_dirty_numbers_query, sql.COERCE_DIRTY_NUMBERS_SQL, ()),
    (q.numeric_columns_query, sql.NUMERIC_COLUMNS_SQL, ()),
    (q.within_range, sql.WITHIN_RANGE_SQL, ()),
    (q.encode_occupation, sql.ENCODE_OCCUPATION_SQL, ()),
    (q.encode_min_payment, sql.ENCODE_MIN_PAYMENT_SQL, ()),
    (q.encode_payment_behaviour, sql.ENCODE_PAYMENT_BEHAVIOUR_SQL, ()),
    (q.encode_credit_score, sql.ENCODE_CREDIT_SCORE_SQL, ()),
    (q.encode_with_code_table, sql.ENCODE_WITH_CODE_TABLE_SQL, ()),
    (q.credit_history_months, sql.CREDIT_HISTORY_MONTHS_SQL, ()),
    (q.credit_history_months_units, sql.CREDIT_HISTORY_MONTHS_UNITS_SQL, ()),
    (q.value_counts_query, sql.VALUE_COUNTS_SQL, ()),
    (q.column_modes_query, sql.COLUMN_MODES_SQL, ("mode",)),
    (q.column_modes_ignore_nulls, sql.COLUMN_MODES_IGNORE_NULLS_SQL, ("mode",)),
    (q.top_values_query, sql.TOP_VALUES_SQL, ()),
    (q.impute_mode_query, sql.IMPUTE_MODE_SQL, ()),
    (q.exact_quartiles_query, sql.EXACT_QUARTILES_SQL, ()),
    (q.class_counts_after_income_fence, sql.CLASS_COUNTS_AFTER_INCOME_FENCE_SQL, ()),
    (q.remove_outliers_exact, sql.REMOVE_OUTLIERS_EXACT_SQL, ()),
    (q.remove_outliers_single_pass, sql.REMOVE_OUTLIERS_SINGLE_PASS_SQL, ()),
    (q.repair_occupation, sql.REPAIR_OCCUPATION_SQL, ()),
    (q.repair_payment_behaviour, sql.REPAIR_PAYMENT_BEHAVIOUR_SQL, ()),
    (q.repair_last_row, sql.REPAIR_LAST_ROW_SQL, ()),
    (q.repair_with_valid_donor, sql.REPAIR_WITH_VALID_DONOR_SQL, ()),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,reference,numeric_text", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_reference_sql(spark, folder, job, reference, numeric_text):
    path = table_dir(folder)
    assert_same_rows(job(spark, path), duck(path), reference, numeric_text)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_preparation_with_exact_fences_matches_reference_sql(spark, folder):
    from borrowlens.plans.prepare import prepare
    from borrowlens.sources.tables import borrower_records

    from borrowlens.plans.preparation_queries import prepare_with_exact_fences

    path = table_dir(folder)
    prepared = prepare(borrower_records(spark, path), keep_id=True, method="exact")
    assert_same_rows(prepared, duck(path), sql.PREPARED_WITH_EXACT_FENCES_SQL)
    assert_same_rows(prepare_with_exact_fences(spark, path), duck(path), sql.PREPARED_WITH_EXACT_FENCES_SQL)
