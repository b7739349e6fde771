"""Named model jobs: train and save the forest, check it, score batches, measure accuracy.

The forest is trained on the prepared table and saved under the shared checkpoint
folder. Within one application a folder's model is trained once and then loaded by
every job that scores with it, as the scoring service loads the saved model.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.cleaning import Cleaning, save_cleaning
from borrowlens.operators.model import alike_together, assembler, forest, load_model, save_model, score, train, training_summary, with_classes
from borrowlens.operators.requests import model_ready, score_rows
from borrowlens.operators.risk_bands import risk_bands
from borrowlens.plans.prepare import prepare_and_learn, prepare_job
from borrowlens.plans.preparation_queries import prepare_csv_files
from borrowlens.session import fresh_dir, stored
from borrowlens.sources.csv_files import read_csv_lines
from borrowlens.sources.predictions import append_predictions, read_predictions
from borrowlens.sources.tables import borrower_records, score_requests

TUNING_FOLDS = 3
_TRAINED: dict[tuple[str, str], str] = {}


def model_path(spark: SparkSession, folder: str) -> str:
    """Where the forest trained on ``folder``'s export is saved; trains it if this application has not yet."""
    key = (spark.sparkContext.applicationId, folder)
    if key not in _TRAINED:
        train_credit_model(spark, folder)
    return _TRAINED[key]


def train_job(spark: SparkSession, prepared: DataFrame, path: str, cleaning: Cleaning | None = None) -> tuple[PipelineModel, DataFrame]:
    """Fit the forest on every prepared row, save it (overwrite) and summarise it.

    ``cleaning`` is what the preparation learned; it is saved with the forest.
    """
    model = train(prepared)
    save_model(model, path)
    if cleaning:
        save_cleaning(spark, cleaning, path)
    return model, training_summary(model, prepared)


def train_credit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the export (writing the prepared table), train and save the forest.

    Returns one row: num_trees, num_features, num_classes, max_depth_used,
    training_rows, training_accuracy.
    """
    prepared, cleaning = prepare_and_learn(borrower_records(spark, folder))
    path = fresh_dir(spark, "credit_forest")
    _model, summary = train_job(spark, stored(prepared, "prepared"), path, cleaning)
    _TRAINED[(spark.sparkContext.applicationId, folder)] = path  # scoring jobs switch once it is complete
    return summary


def credit_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved forest for ``folder``, trained first if this application has not yet."""
    return load_model(model_path(spark, folder))


def prepare_and_train(spark: SparkSession, folder: str) -> DataFrame:
    """Preparation and training in one job, with no intermediate CSV file.

    The forest gets a folder of its own; scoring jobs go on with ``train_credit_model``'s.
    """
    prepared = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared"), show=0)
    _model, summary = train_job(spark, prepared, fresh_dir(spark, "prepare_and_train"))
    return summary


def train_from_csv_files(spark: SparkSession, files: str) -> DataFrame:
    """From a folder of raw CSV files to a saved forest, with a CSV hand-off in between.

    One row: files, parsed records and malformed lines, then the forest's summary.
    """
    run = fresh_dir(spark, "train_from_csv")
    prepared, records, malformed = prepare_csv_files(spark, files, f"{run}/prepared_csv")
    _model, summary = train_job(spark, prepared, f"{run}/model")
    _lines, headers = read_csv_lines(spark, files)
    return summary.select(
        F.lit(headers.count()).cast("long").alias("n_files"),
        F.lit(records.count()).cast("long").alias("n_records"),
        F.lit(malformed.count()).cast("long").alias("n_malformed"),
        "training_rows", "num_trees", "num_features", "num_classes", "training_accuracy",
    )


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score the request file with the model in memory and with a saved-and-loaded copy."""
    prepared = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared"), show=0)
    path = fresh_dir(spark, "model_roundtrip")
    model = train(prepared)
    save_model(model, path)
    reloaded = load_model(path)
    rows = model_ready(score_requests(spark, folder))
    # Both models score the same row in one pass: no join, no shuffle.
    first = score(rows, model).select(
        spec.ID, *spec.FEATURES, F.col("prediction").alias("first_prediction"), F.col("probability").alias("first_probability")
    )
    both = score(first, reloaded)
    return both.select(
        spec.ID,
        F.col("first_prediction").alias("prediction"),
        F.col("first_probability").alias("probability"),
        F.col("prediction").alias("reloaded_prediction"),
        F.col("probability").alias("reloaded_probability"),
    )


def score_prepared_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Score the prepared rows (with ids) with the trained forest."""
    model = credit_model(spark, folder)
    rows = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared_with_ids"), keep_id=True, show=0)
    return score(rows, model).select(spec.ID, spec.LABEL, "raw_prediction", "probability", "prediction")


def id_remainder(divisor: int, id_col: str = spec.ID) -> F.Column:
    """The id, read as hexadecimal after its 0x prefix, modulo ``divisor``; NULL for other ids."""
    digits = F.regexp_extract(F.col(id_col), r"^0[xX]([0-9a-fA-F]+)$", 1)
    value = F.conv(F.nullif(digits, F.lit("")), 16, 10).cast("decimal(38,0)")
    return F.pmod(value, F.lit(divisor)).cast("int")


def tune_credit_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Mean accuracy of each forest size and depth over three folds; the best is fitted on all rows.

    The chosen forest is saved in a folder of its own; scoring jobs keep their model.
    """
    rows = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared_with_ids"), keep_id=True, show=0)
    rows = stored(alike_together(rows), "tuning_rows")
    rows = with_classes(rows.withColumn("fold", F.coalesce(id_remainder(TUNING_FOLDS), F.lit(0))))
    # Each row's node is remembered from level to level: the same forests, without a walk from the root each time.
    classifier = forest(cacheNodeIds=True, checkpointInterval=-1)
    grid = ParamGridBuilder().addGrid(classifier.numTrees, [20, 50]).addGrid(classifier.maxDepth, [5, 10]).build()
    # The validator keeps the first of equally good settings.
    grid.sort(key=lambda setting: (setting[classifier.numTrees], setting[classifier.maxDepth]))
    validator = CrossValidator(
        estimator=Pipeline(stages=[assembler(), classifier]),
        estimatorParamMaps=grid,
        evaluator=MulticlassClassificationEvaluator(labelCol=spec.LABEL, metricName="accuracy"),
        numFolds=TUNING_FOLDS,
        foldCol="fold",
    )
    tuned = validator.fit(rows)
    save_model(tuned.bestModel, fresh_dir(spark, "tuned_credit_forest"))
    accuracies, n = [float(a) for a in tuned.avgMetrics], rows.count()
    return spark.createDataFrame(
        [
            (setting[classifier.numTrees], setting[classifier.maxDepth], n, accuracy, i == accuracies.index(max(accuracies)))
            for i, (setting, accuracy) in enumerate(zip(grid, accuracies))
        ],
        "num_trees int, max_depth int, scored_rows bigint, mean_accuracy double, selected boolean",
    )


def holdout_flag(id_col: str = spec.ID) -> F.Column:
    """True when the id, read as hexadecimal after its 0x prefix, is divisible by 5."""
    return F.coalesce(id_remainder(5, id_col) == 0, F.lit(False))


def _holdout_fit(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, PipelineModel]:
    """(training rows, held-out rows, forest fitted on the training rows)."""
    rows = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared_with_ids"), keep_id=True, show=0)
    rows = rows.withColumn("holdout", holdout_flag())
    train_rows = rows.filter(~F.col("holdout"))
    holdout = rows.filter(F.col("holdout"))
    return train_rows, holdout, train(train_rows)


def evaluate_holdout_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Accuracy on held-out rows against always guessing the holdout's commonest label."""
    train_rows, holdout, model = _holdout_fit(spark, folder)
    scored = score(holdout, model)
    acc = scored.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("prediction") == F.col(spec.LABEL).cast("double")).cast("double")).alias("accuracy"),
    ).collect()[0]
    top = holdout.groupBy(spec.LABEL).agg(F.count(F.lit(1)).alias("n")).agg(F.max("n").alias("n")).collect()[0]["n"] or 0
    n_train = train_rows.count()
    n_hold = acc["holdout_rows"]
    majority = (top / n_hold) if n_hold else None
    return spark.createDataFrame(
        [(n_train, n_hold, acc["accuracy"], majority)],
        "train_rows bigint, holdout_rows bigint, accuracy double, majority_share double",
    )


def holdout_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """(credit_score_numeric, prediction, n): true against predicted class on held-out rows."""
    _train_rows, holdout, model = _holdout_fit(spark, folder)
    return score(holdout, model).groupBy(spec.LABEL, "prediction").agg(F.count(F.lit(1)).alias("n"))


def risk_decile_table(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows in ten bands of falling risk, with the share of Poor borrowers that each captures."""
    _train_rows, holdout, model = _holdout_fit(spark, folder)
    poor = spec.CREDIT_SCORE_CODES["Poor"]
    return risk_bands(score(holdout, model).select(spec.ID, F.get("probability", F.lit(poor)).alias("risk"), (F.col(spec.LABEL) == poor).alias("poor")))


def label_vs_prediction_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    """Per occupation code and credit class: share of rows with that label and share predicted.

    (occupation_numeric, credit_class, n, label_share, predicted_share) over the prepared
    rows scored by the trained forest; a class far more often predicted than true in one
    occupation shows where the model leans on that code.
    """
    model = credit_model(spark, folder)
    rows = prepare_job(spark, borrower_records(spark, folder), fresh_dir(spark, "prepared"), show=0)
    scored = score(rows, model).select(
        "occupation_numeric", F.col(spec.LABEL).alias("label"), F.col("prediction").cast("int").alias("predicted")
    )
    # One scoring pass; the (code, label, prediction) counts are at most codes x 4 x 4
    # rows, so they are brought back once and the marginals are taken from them.
    counts = scored.groupBy("occupation_numeric", "label", "predicted").agg(F.count(F.lit(1)).alias("n"))
    counts = spark.createDataFrame(counts.collect(), counts.schema)
    labels = counts.groupBy("occupation_numeric", F.col("label").alias("credit_class")).agg(F.sum("n").alias("n_label"))
    predicted = counts.groupBy("occupation_numeric", F.col("predicted").alias("credit_class")).agg(F.sum("n").alias("n_predicted"))
    totals = counts.groupBy("occupation_numeric").agg(F.sum("n").alias("n"))
    mix = labels.join(predicted, ["occupation_numeric", "credit_class"], "full").join(totals, "occupation_numeric")
    return mix.select(
        "occupation_numeric",
        "credit_class",
        "n",
        (F.coalesce("n_label", F.lit(0)) / F.col("n")).alias("label_share"),
        (F.coalesce("n_predicted", F.lit(0)) / F.col("n")).alias("predicted_share"),
    )


def forest_feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """(position, feature, importance) of the trained credit forest; importances sum to 1."""
    importances = credit_model(spark, folder).stages[-1].featureImportances.toArray()
    rows = [(i, name, float(importances[i])) for i, name in enumerate(spec.FEATURES)]
    return spark.createDataFrame(rows, "position int, feature string, importance double")


def predict_score_requests(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Backfill: score the whole request file and append the rows to a prediction table."""
    model = credit_model(spark, folder)
    table = table or fresh_dir(spark, "prediction_table")
    append_predictions(score_rows(model_ready(score_requests(spark, folder)), model), table)
    return read_predictions(spark, table)
