"""Exact duplicates: groups of documents with identical texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from borrowlens.llm.common import text_or_empty


def exact_duplicates(docs: DataFrame, stays: str = "smallest") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256), one row for each document.

    Texts are grouped by a 128-bit hash together with the text itself: the hash finds the
    group, and the aggregation compares the bytes of texts that share it, so a collision
    never merges two texts. Copies are merged before the exchange, one row a task at most.
    ``stays`` says whether the smallest or the largest id of a group stays. The way back
    from groups to documents carries hashes only.

    A null text counts as empty. Null ids never stay unless all ids of the group are null.
    Ids are taken as unique: rows that repeat the id and the text of the row that stays are
    that same document and are all marked as kept. Other columns are ignored.
    """
    stay = {"smallest": F.min, "largest": F.max}[stays]
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("content_hash", F.unhex(F.md5("text")))
    sha256 = F.sha2("text", 256).alias("text_sha256")
    groups = texts.groupBy("content_hash", "text").agg(stay("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")).select("content_hash", sha256, "keep_id", "group_size")
    members = texts.select("doc_id", "content_hash", sha256)
    return members.join(groups, ["content_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_exact_duplicates(docs: DataFrame, stays: str = "smallest") -> DataFrame:
    """The documents that stay, with all their columns; a null id stays if its whole group has none."""
    kept = exact_duplicates(docs.select("doc_id", "text"), stays).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    same = docs["doc_id"].eqNullSafe(kept["kept_id"]) & (F.sha2(F.coalesce(docs["text"], F.lit("")), 256) == kept["text_sha256"])
    return docs.join(kept, same, "left_semi")


#: Every document with the id that stays for its text (the largest), over the table ``documents``.
EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""
