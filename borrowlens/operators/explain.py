"""Reasons for a forest's scores: what each feature added to the probability of one class.

A tree's node has a share: how much of its training rows is of the class. On a row's way
down, every step adds the change of the share to the feature that the step looks at. The
sum over a leaf's path is fixed when the forest is trained, so a row only looks up the
leaves it ends in, one in each tree.
"""

from __future__ import annotations

from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens import spec
from borrowlens.operators.model import forest_stage, load_model, score


def leaf_contributions(spark: SparkSession, model: PipelineModel, path: str, class_index: int) -> tuple[float, list[np.ndarray]]:
    """(mean share of the roots, one array (leaf, feature) for each tree) of the forest saved at ``path``.

    The nodes' class counts are those of the tree's bootstrap sample. Their number is bounded
    by the forest's trees and depth.
    """
    saved = spark.read.parquet(f"{path}/stages/*_{forest_stage(model).uid}/data")
    nodes = saved.select("treeID", "nodeData.*").orderBy("treeID", "id").collect()
    roots, trees = [], []
    for _tree, members in groupby(nodes, key=lambda n: n.treeID):
        members = list(members)
        share = {n.id: n.impurityStats[class_index] / sum(n.impurityStats) for n in members}
        added, leaves = {0: np.zeros(forest_stage(model).numFeatures)}, []
        for node in members:  # parents come before children, and leaves from left to right
            if node.leftChild < 0:
                leaves.append(added[node.id])
            else:
                for child in (node.leftChild, node.rightChild):
                    added[child] = added[node.id].copy()
                    added[child][node.split.featureIndex] += share[child] - share[node.id]
        roots.append(share[0])
        trees.append(np.array(leaves))
    return float(np.mean(roots)), trees


def explain(df: DataFrame, path: str, class_index: int, features=spec.FEATURES) -> DataFrame:
    """Add ``class_probability``, ``base``, ``contributions`` and ``reasons`` to typed feature rows.

    ``base`` and the contributions sum to the probability that the forest saved at ``path``
    gives the class. ``reasons`` names the features that raised it, the strongest first.
    """
    model = load_model(path)
    base, trees = leaf_contributions(df.sparkSession, model, path, class_index)
    forest_stage(model).setLeafCol("leaves")

    @F.pandas_udf("array<double>")
    def contributions(leaves: pd.Series) -> pd.Series:
        ends = np.array(leaves.tolist(), int).reshape(-1, len(trees))
        total = np.zeros((len(ends), len(features)))
        for tree, table in enumerate(trees):
            total += table[ends[:, tree]]
        return pd.Series(list(total / len(trees)))

    names = F.array(*map(F.lit, features))
    ranked = F.array_sort(F.transform("contributions", lambda value, place: F.struct((-value).alias("lowered"), place.alias("place"))))
    reasons = F.transform(F.filter(ranked, lambda r: r["lowered"] < 0), lambda r: F.get(names, r["place"]))
    scored = score(df, model).withColumn("contributions", contributions(vector_to_array("leaves")))
    return scored.select(*df.columns, F.get("probability", F.lit(class_index)).alias("class_probability"), F.lit(base).alias("base"), "contributions", reasons.alias("reasons"))
