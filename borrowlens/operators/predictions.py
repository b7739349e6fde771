"""Reports over the stored prediction table.

The table may hold repeated rows left by restarted scoring runs; it is checked
against the laws of the scoring job (vector lengths, probabilities, arg-max
prediction, features equal to the feature columns).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borrowlens import spec

PROBABILITY_TOLERANCE = 1e-6


def class_mix(df: DataFrame) -> DataFrame:
    """(prediction, n, share, mean_probability) per predicted class.

    mean_probability averages probability[prediction] (0-based) over the class's rows.
    """
    conf = F.try_element_at(F.col("probability"), (F.col("prediction").cast("int") + 1))
    per_class = df.groupBy("prediction").agg(F.count(F.lit(1)).alias("n"), F.avg(conf).alias("mean_probability"))
    total = F.sum("n").over(Window.partitionBy())  # over one row per class
    return per_class.select("prediction", "n", (F.col("n") / total).alias("share"), "mean_probability")


def _argmax(arr) -> F.Column:
    """0-based index of the first largest element."""
    return F.array_position(arr, F.array_max(arr)) - 1


def invariant_checks(df: DataFrame) -> dict[str, F.Column]:
    """Boolean per law; NULL lists count as broken."""
    feats, raw, prob = F.col("features"), F.col("raw_prediction"), F.col("probability")
    widened = F.array(*[F.col(c).cast("double") for c in spec.FEATURES])
    prob_sum = F.aggregate(prob, F.lit(0.0), lambda acc, x: acc + x)
    return {
        "bad_length": F.coalesce((F.size(feats) != 20) | (F.size(raw) != 4) | (F.size(prob) != 4), F.lit(True))
        | feats.isNull() | raw.isNull() | prob.isNull(),
        "bad_probability": F.coalesce(
            F.exists(prob, lambda x: x < 0) | (F.abs(prob_sum - 1.0) > PROBABILITY_TOLERANCE), F.lit(True)
        ),
        "bad_prediction": F.coalesce(F.col("prediction") != _argmax(prob).cast("double"), F.lit(True)),
        "feature_mismatch": F.coalesce(feats != widened, F.lit(True)),
    }


def validate_table(df: DataFrame) -> DataFrame:
    """One row of counts: rows, NULL ids, repeats and rows breaking each law.

    Rows are grouped once on all columns: the group sizes give the repeats, and the
    per-row laws (equal for equal rows) are weighted by them, so one shuffle
    serves every count.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    checks = invariant_checks(groups)
    weighted = {k: F.sum(F.when(v, F.col("copies")).otherwise(0)) for k, v in checks.items()}
    return groups.agg(
        F.sum("copies").cast("long").alias("n_rows"),
        F.sum(F.when(F.col(spec.ID).isNull(), F.col("copies")).otherwise(0)).cast("long").alias("n_null_id"),
        F.sum(F.col("copies") - 1).cast("long").alias("n_repeated"),
        weighted["bad_length"].cast("long").alias("n_bad_length"),
        weighted["bad_probability"].cast("long").alias("n_bad_probability"),
        weighted["bad_prediction"].cast("long").alias("n_bad_prediction"),
        weighted["feature_mismatch"].cast("long").alias("n_feature_mismatch"),
    ).select(*[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in [
        "n_rows", "n_null_id", "n_repeated", "n_bad_length", "n_bad_probability", "n_bad_prediction", "n_feature_mismatch"
    ]])
