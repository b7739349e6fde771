"""Borrower-specific names, types, dictionaries and feature order.

Everything the operators need to know about the borrower credit data lives here,
so the operators themselves stay generic ``DataFrame -> DataFrame`` functions.
Column names are the lower-case field names of the stored tables; the wire format
(JSON messages, CSV headers) uses the project's mixed-case spelling, kept in
``WIRE_NAMES``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of the raw monthly export, in stored order, with their stored types.
RAW_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("age", T.StringType()),
        T.StructField("ssn", T.StringType()),
        T.StructField("occupation", T.StringType()),
        T.StructField("annual_income", T.StringType()),
        T.StructField("monthly_inhand_salary", T.DoubleType()),
        T.StructField("num_bank_accounts", T.IntegerType()),
        T.StructField("num_credit_card", T.IntegerType()),
        T.StructField("interest_rate", T.IntegerType()),
        T.StructField("num_of_loan", T.StringType()),
        T.StructField("type_of_loan", T.StringType()),
        T.StructField("delay_from_due_date", T.IntegerType()),
        T.StructField("num_of_delayed_payment", T.StringType()),
        T.StructField("changed_credit_limit", T.StringType()),
        T.StructField("num_credit_inquiries", T.DoubleType()),
        T.StructField("credit_mix", T.StringType()),
        T.StructField("outstanding_debt", T.StringType()),
        T.StructField("credit_utilization_ratio", T.DoubleType()),
        T.StructField("credit_history_age", T.StringType()),
        T.StructField("payment_of_min_amount", T.StringType()),
        T.StructField("total_emi_per_month", T.DoubleType()),
        T.StructField("amount_invested_monthly", T.StringType()),
        T.StructField("payment_behaviour", T.StringType()),
        T.StructField("monthly_balance", T.StringType()),
        T.StructField("credit_score", T.StringType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]

# Identifying or unused columns removed before any statistics.
DROPPED_COLUMNS = ["id", "customer_id", "month", "name", "ssn", "type_of_loan", "credit_mix"]
# The record id is kept through preparation only to break ordering ties.
ID = "id"
KEPT_COLUMNS = [c for c in RAW_COLUMNS if c not in DROPPED_COLUMNS]

# Numbers stored as dirty text; cast leniently to 32-bit float.
DIRTY_NUMBER_COLUMNS = [
    "age",
    "annual_income",
    "num_of_loan",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "outstanding_debt",
    "amount_invested_monthly",
    "monthly_balance",
]

# The 16 numeric columns fenced for outliers, in the order the fences are applied.
NUMERIC_COLUMNS = [
    "age",
    "annual_income",
    "monthly_inhand_salary",
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "num_of_loan",
    "delay_from_due_date",
    "num_of_delayed_payment",
    "changed_credit_limit",
    "num_credit_inquiries",
    "outstanding_debt",
    "credit_utilization_ratio",
    "total_emi_per_month",
    "amount_invested_monthly",
    "monthly_balance",
]

# Model features in vector order, then the label.
FEATURES = NUMERIC_COLUMNS + [
    "occupation_numeric",
    "credit_history_age_numeric",
    "payment_of_min_amount_numeric",
    "payment_behaviour_numeric",
]
LABEL = "credit_score_numeric"

# Feature types when decoded from the wire for scoring.
SCORING_INT_FEATURES = [
    "num_bank_accounts",
    "num_credit_card",
    "interest_rate",
    "delay_from_due_date",
    "occupation_numeric",
    "credit_history_age_numeric",
    "payment_of_min_amount_numeric",
    "payment_behaviour_numeric",
]
SCORING_TYPES = {c: ("int" if c in SCORING_INT_FEATURES else "float") for c in FEATURES}

# Feature types of the prepared table (raw doubles stay double).
PREPARED_TYPES = {
    **{c: "float" for c in DIRTY_NUMBER_COLUMNS},
    "monthly_inhand_salary": "double",
    "num_credit_inquiries": "double",
    "credit_utilization_ratio": "double",
    "total_emi_per_month": "double",
    "num_bank_accounts": "int",
    "num_credit_card": "int",
    "interest_rate": "int",
    "delay_from_due_date": "int",
    "occupation_numeric": "int",
    "credit_history_age_numeric": "int",
    "payment_of_min_amount_numeric": "int",
    "payment_behaviour_numeric": "int",
}

# Wire spelling of the message and CSV fields, keyed by table column name.
WIRE_NAMES = {
    "id": "ID",
    "customer_id": "Customer_ID",
    "month": "Month",
    "name": "Name",
    "age": "Age",
    "ssn": "SSN",
    "occupation": "Occupation",
    "annual_income": "Annual_Income",
    "monthly_inhand_salary": "Monthly_Inhand_Salary",
    "num_bank_accounts": "Num_Bank_Accounts",
    "num_credit_card": "Num_Credit_Card",
    "interest_rate": "Interest_Rate",
    "num_of_loan": "Num_of_Loan",
    "type_of_loan": "Type_of_Loan",
    "delay_from_due_date": "Delay_from_due_date",
    "num_of_delayed_payment": "Num_of_Delayed_Payment",
    "changed_credit_limit": "Changed_Credit_Limit",
    "num_credit_inquiries": "Num_Credit_Inquiries",
    "credit_mix": "Credit_Mix",
    "outstanding_debt": "Outstanding_Debt",
    "credit_utilization_ratio": "Credit_Utilization_Ratio",
    "credit_history_age": "Credit_History_Age",
    "payment_of_min_amount": "Payment_of_Min_Amount",
    "total_emi_per_month": "Total_EMI_per_month",
    "amount_invested_monthly": "Amount_invested_monthly",
    "payment_behaviour": "Payment_Behaviour",
    "monthly_balance": "Monthly_Balance",
    "credit_score": "Credit_Score",
    "occupation_numeric": "Occupation_Numeric",
    "credit_history_age_numeric": "Credit_History_Age_Numeric",
    "payment_of_min_amount_numeric": "Payment_of_Min_Amount_Numeric",
    "payment_behaviour_numeric": "Payment_Behaviour_Numeric",
}

# Fields of one scoring message: the record id and the 20 encoded features.
MESSAGE_FIELDS = [ID] + FEATURES

# Category codes. Matching is exact (case, white space and accents matter);
# anything not listed takes the default.
OCCUPATION_CODES = {
    "Scientist": 1,
    "Media_Manager": 2,
    "Musician": 3,
    "Lawyer": 4,
    "Teacher": 5,
    "Developer": 6,
    "Writer": 7,
    "Architect": 8,
    "Mechanic": 9,
    "Entrepreneur": 10,
    "Journalist": 11,
    "Doctor": 12,
    "Engineer": 13,
    "Accountant": 14,
    "Manager": 15,
}
OCCUPATION_DEFAULT = -1

MIN_PAYMENT_CODES = {"Yes": 1, "No": 2, "NM": 3}
MIN_PAYMENT_DEFAULT = 0

PAYMENT_BEHAVIOUR_CODES = {
    "High_spent_Small_value_payments": 1,
    "High_spent_Medium_value_payments": 2,
    "High_spent_Large_value_payments": 3,
    "Low_spent_Small_value_payments": 4,
    "Low_spent_Medium_value_payments": 5,
    "Low_spent_Large_value_payments": 6,
}
PAYMENT_BEHAVIOUR_DEFAULT = 0

CREDIT_SCORE_CODES = {"Good": 1, "Standard": 2, "Poor": 3}
CREDIT_SCORE_DEFAULT = 0

# Placeholder the export writes for an unknown occupation.
OCCUPATION_SENTINEL = "_______"
VALID_OCCUPATIONS = list(OCCUPATION_CODES)
VALID_PAYMENT_BEHAVIOURS = list(PAYMENT_BEHAVIOUR_CODES)

# (source column, encoded column, codes, default, code_dictionary name)
ENCODINGS = [
    ("occupation", "occupation_numeric", OCCUPATION_CODES, OCCUPATION_DEFAULT, "occupation"),
    ("payment_of_min_amount", "payment_of_min_amount_numeric", MIN_PAYMENT_CODES, MIN_PAYMENT_DEFAULT, "min_payment"),
    ("payment_behaviour", "payment_behaviour_numeric", PAYMENT_BEHAVIOUR_CODES, PAYMENT_BEHAVIOUR_DEFAULT, "payment_behaviour"),
    ("credit_score", "credit_score_numeric", CREDIT_SCORE_CODES, CREDIT_SCORE_DEFAULT, "credit_score"),
]

# Random forest settings of the credit model.
FOREST_PARAMS = dict(
    numTrees=20,
    maxDepth=5,
    maxBins=32,
    impurity="gini",
    featureSubsetStrategy="sqrt",
    bootstrap=True,
    subsamplingRate=1.0,
    minInstancesPerNode=1,
    minInfoGain=0.0,
)
FOREST_SEED = 20240611
NUM_CLASSES = 4

# Columns of the prediction table, in order: the id, the 20 typed features, the model outputs.
MODEL_COLUMNS = ["features", "raw_prediction", "probability", "prediction"]
PREDICTION_COLUMNS = [ID] + FEATURES + MODEL_COLUMNS

# Quantile settings of outlier removal.
QUANTILE_RELATIVE_ERROR = 0.01
IQR_MULTIPLIER = 1.5
