"""The credit model: feature vector, random forest, save, load and scoring.

Training and scoring are Spark ML: the assembler and the forest form one
``PipelineModel``, fitted by MLlib's distributed tree learner and applied with
``transform``, the same call for batch and stream. Vector outputs are turned into
``array<double>`` columns with the JVM-side ``vector_to_array`` so that tables and
reports hold plain arrays.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens import spec

VECTOR = "features"


def assembler(features=spec.FEATURES, handle_invalid: str = "error") -> VectorAssembler:
    """Gather the features, in order, into one vector; NULL or NaN is an error by default."""
    return VectorAssembler(inputCols=list(features), outputCol=VECTOR, handleInvalid=handle_invalid)


def assemble(df: DataFrame, features=spec.FEATURES) -> DataFrame:
    """Add ``features`` as array<double>, the given columns widened in order."""
    return assembler(features).transform(df).withColumn(VECTOR, vector_to_array(F.col(VECTOR)))


def forest(label: str = spec.LABEL, seed: int = spec.FOREST_SEED, **params) -> RandomForestClassifier:
    """Multiclass random forest with the credit model's settings (overridable)."""
    settings = {**spec.FOREST_PARAMS, **params}
    return RandomForestClassifier(featuresCol=VECTOR, labelCol=label, seed=seed, **settings)


def with_classes(df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """Declare the label with all its classes, so that one without rows keeps its place in the probabilities."""
    classes = {"ml_attr": {"name": label, "type": "nominal", "vals": [str(i) for i in range(spec.NUM_CLASSES)]}}
    return df.withMetadata(label, classes)


def train(df: DataFrame, features=spec.FEATURES, label: str = spec.LABEL, seed: int = spec.FOREST_SEED, **params) -> PipelineModel:
    """Fit assembler and forest as one pipeline on every row of ``df``."""
    return Pipeline(stages=[assembler(features), forest(label, seed, **params)]).fit(with_classes(df, label))


def alike_together(df: DataFrame, features=spec.FEATURES, label: str = spec.LABEL, depth: int = 10) -> DataFrame:
    """The same rows, ordered within each partition by the leaf that they reach in one decision tree.

    Neighbours then take much the same way through every tree of a forest. Large forests
    are fitted faster on such rows, as the nodes in use stay in the processor's cache.
    """
    tree = DecisionTreeClassifier(featuresCol=VECTOR, labelCol=label, maxDepth=depth, leafCol="leaf", seed=spec.FOREST_SEED)
    placed = Pipeline(stages=[assembler(features), tree]).fit(with_classes(df, label)).transform(df)
    return placed.sortWithinPartitions("leaf").select(*df.columns)


def save_model(model: PipelineModel, path: str) -> str:
    """Save the pipeline (feature order included), replacing what is there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline (assembler and forest)."""
    return PipelineModel.load(path)


def score(df: DataFrame, model: PipelineModel) -> DataFrame:
    """Append features, raw_prediction, probability (arrays) and prediction (double).

    raw_prediction sums the trees' class distributions, probability normalises it
    and prediction is the lowest index of the largest value.
    """
    out = model.transform(df)
    return out.withColumns(
        {
            VECTOR: vector_to_array(F.col(VECTOR)),
            "raw_prediction": vector_to_array(F.col("rawPrediction")),
            "probability": vector_to_array(F.col("probability")),
            "prediction": F.col("prediction").cast("double"),
        }
    ).drop("rawPrediction")


def forest_stage(model: PipelineModel):
    """The fitted forest of a credit pipeline."""
    return model.stages[-1]


def training_summary(model: PipelineModel, df: DataFrame, label: str = spec.LABEL) -> DataFrame:
    """One row describing a fitted forest and its accuracy on ``df``.

    (num_trees, num_features, num_classes, max_depth_used, training_rows, training_accuracy)
    """
    rf = forest_stage(model)
    depth = max((t.depth for t in rf.trees), default=0)
    stats = score(df, model).agg(
        F.count(F.lit(1)).alias("training_rows"),
        F.avg((F.col("prediction") == F.col(label).cast("double")).cast("double")).alias("training_accuracy"),
    )
    return stats.select(
        F.lit(rf.getNumTrees).cast("int").alias("num_trees"),
        F.lit(rf.numFeatures).cast("int").alias("num_features"),
        F.lit(rf.numClasses).cast("int").alias("num_classes"),
        F.lit(depth).cast("int").alias("max_depth_used"),
        F.col("training_rows").cast("long"),
        F.col("training_accuracy").cast("double"),
    )
