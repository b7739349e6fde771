"""Named jobs about single applicants: scores of new records, their reasons, forecasts, and the monthly retraining."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.functions.codes import encode
from borrowlens.operators.cleaning import clean_records, load_cleaning
from borrowlens.operators.customers import MONTHS, monthly_records
from borrowlens.operators.explain import explain
from borrowlens.operators.model import load_model, score, train
from borrowlens.operators.requests import model_ready
from borrowlens.operators.retraining import retrain
from borrowlens.plans.model_queries import model_path
from borrowlens.plans.prepare import prepare_job
from borrowlens.plans.preparation_queries import intake_records
from borrowlens.session import fresh_dir, stored
from borrowlens.sources.tables import borrower_records, score_requests


def score_raw_intake(spark: SparkSession, folder: str) -> DataFrame:
    """A score for every record of the CSV intake files, cleaned with the statistics saved with the model."""
    path, line = model_path(spark, folder), ("file_name", "line_no", spec.ID)
    rows = clean_records(intake_records(spark, folder), load_cleaning(spark, path), keep=line)
    return score(rows, load_model(path)).select(*line, *spec.FEATURES, "probability", "prediction")


def explain_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How much each feature raised or lowered every applicant's probability of being Poor."""
    explained = explain(model_ready(score_requests(spark, folder)), model_path(spark, folder), spec.CREDIT_SCORE_CODES["Poor"])
    return explained.select(spec.ID, F.col("class_probability").alias("probability_poor"), "base", "contributions", "reasons")


def forecast_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's credit class in the month after the latest one, forecast from their record of that month.

    The forest learns from all earlier records whose customer has a class in the month after,
    so the export must hold two consecutive months of one customer at least.
    """
    cleaning = load_cleaning(spark, model_path(spark, folder))
    # Under another name, today's class is neither filled nor encoded.
    records = monthly_records(borrower_records(spark, folder)).withColumnRenamed("credit_score", "current_score")
    rows = stored(clean_records(records, cleaning, keep=("customer_id", "month", "month_number", "current_score", "next_class")), "monthly_features")
    known = rows.where("next_class IS NOT NULL").withColumn(spec.LABEL, encode("next_class", spec.CREDIT_SCORE_CODES, spec.CREDIT_SCORE_DEFAULT))
    latest = rows.where(F.col("month_number") == F.lit(rows.agg(F.max("month_number")).first()[0]))
    return score(latest, train(known)).select("customer_id", "month", "current_score", "probability", "prediction")


def retrain_monthly(spark: SparkSession, folder: str, registry: str | None = None) -> DataFrame:
    """Month by month, a forest fitted on all earlier rows challenges the one in service on the month's own rows.

    ``registry`` keeps the models put into service; by default it is a new folder, apart from
    the model that the scoring jobs use.
    """
    registry = registry or fresh_dir(spark, "model_registry")
    prepared = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared_by_month"), keep=("month",), show=0)
    counts = dict(map(tuple, prepared.where(F.col("month").isin(MONTHS)).groupBy("month").count().collect()))
    months = [m for m in MONTHS if m in counts]
    rows, earlier_rows = [], 0
    for i, month in enumerate(months):
        if i:
            result = retrain(prepared.where(F.col("month").isin(months[:i])), prepared.where(F.col("month") == month), registry)
            rows.append((month, earlier_rows, *result))
        earlier_rows += counts[month]
    return spark.createDataFrame(rows, "month string, train_rows bigint, scored_rows bigint, service_accuracy double, new_accuracy double, promoted boolean")
