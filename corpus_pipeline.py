"""From a raw corpus to packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and returns a DataFrame. Its result is stored and
read again as the next stage's ``docs``. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from borrowlens.llm import exact_dedup, near_dedup, queries, toxicity
from borrowlens.llm.common import stored


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier doesn't reject; it learns from the folder's labels."""
    score = "_".join(["toxicity", *docs.columns])  # longer than any column of the table
    scored = toxicity.score(docs, queries.toxicity_model(spark, folder), into=score)
    return scored.where(F.col(score) < toxicity.TOXIC_SCORE).select(docs.columns)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.without_exact_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.without_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The remaining documents' token ids, each piece with its sequence of 4,096 and its offset there."""
    return queries.packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
