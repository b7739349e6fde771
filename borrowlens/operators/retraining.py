"""The model in service, and new models that have to beat it on fresh records.

A registry is a folder with every model that was ever put into service and a table of
promotions. The last complete promotion counts, so a crash never leaves a half-written model
in service.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.model import load_model, save_model, score, train

PROMOTIONS_SCHEMA = "number bigint, model string"


class Challenge(NamedTuple):
    """How the model in service, if any, and a new one did on the same rows."""

    scored_rows: int
    service_accuracy: float | None
    new_accuracy: float | None
    promoted: bool


def last_promotion(spark: SparkSession, registry: str) -> tuple[int, str | None]:
    """(number of promotions, folder of the model in service)."""
    try:
        last = spark.read.schema(PROMOTIONS_SCHEMA).parquet(f"{registry}/promotions").agg(F.max(F.struct("number", "model")).alias("last")).first()["last"]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        last = None
    return (last.number, last.model) if last else (0, None)


def promote(spark: SparkSession, model: PipelineModel, registry: str) -> str:
    """Save a model in a folder of its own, then name it as the one in service."""
    path = save_model(model, f"{registry}/models/{uuid.uuid4().hex}")
    number = last_promotion(spark, registry)[0] + 1
    spark.createDataFrame([(number, path)], PROMOTIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{registry}/promotions")
    return path


def accuracies(rows: DataFrame, models: list[PipelineModel]) -> tuple[int, list[float | None]]:
    """(number of rows, each model's share of right predictions), in one pass over prepared rows."""
    hits = [f"hit_{i}" for i in range(len(models))]
    for i, (model, hit) in enumerate(zip(models, hits)):
        right = (F.col("prediction") == F.col(spec.LABEL)).cast("double").alias(hit)
        rows = score(rows, model).select(*spec.FEATURES, spec.LABEL, *hits[:i], right)
    n, *shares = rows.agg(F.count(F.lit(1)), *map(F.avg, hits)).first()
    return n, shares


def retrain(earlier: DataFrame, fresh: DataFrame, registry: str) -> Challenge:
    """Fit a forest on the earlier rows and put it into service if it beats the one there on fresh rows.

    Without a model in service the new one takes its place; an equal one doesn't.
    """
    spark = earlier.sparkSession
    new, (_number, path) = train(earlier), last_promotion(spark, registry)
    n, (new_accuracy, *others) = accuracies(fresh, [new, load_model(path)] if path else [new])
    service_accuracy = others[0] if others else None
    promoted = path is None or (n > 0 and new_accuracy > service_accuracy)
    if promoted:
        promote(spark, new, registry)
    return Challenge(n, service_accuracy, new_accuracy, promoted)
