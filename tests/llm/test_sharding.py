"""Shard boundaries beside and inside of groups of equal texts."""

from collections import defaultdict

from pyspark.sql import functions as F

from borrowlens.llm import sharding


def _shards_by_text(spark, docs, shards):
    placed = sharding.shard_documents(docs, shards).join(docs, "doc_id").select("text", "shard", "size").collect()
    found, sizes = defaultdict(set), defaultdict(int)
    for text, shard, size in placed:
        found[text].add(shard)
        sizes[shard] += size
    return found, sizes


def test_only_a_group_of_copies_that_is_too_large_is_divided(spark):
    """Small groups whose texts have nearly the hash of a large group's stay whole."""
    texts = spark.range(3_000_000).select(F.format_string("%020d", "id").alias("text"))
    cell = F.shiftrightunsigned(F.xxhash64("text"), 64 - sharding.CELL_BITS)
    alike = [r.text for r in texts.where(cell == 12_345).orderBy("text").collect()]
    assert len(alike) > 20
    hot, *small = alike
    # Ids of the copies of one text lie far apart.
    rows = [(i * len(small) + n, text) for n, text in enumerate(small) for i in range(3)]
    rows += [(-i * 1_000_003, hot) for i in range(1, 6001)]
    found, sizes = _shards_by_text(spark, spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert {text for text, shards in found.items() if len(shards) > 1} == {hot}
    assert found[hot] == {0, 1, 2, 3}
    share = sum(sizes.values()) / 4
    assert all(abs(size - share) <= 0.004 * share + 21 for size in sizes.values())


def test_one_document_or_none(spark):
    """A single document goes to one shard; an empty table gives an empty result."""
    docs = spark.createDataFrame([((1 << 63) - 1, "a")], "doc_id long, text string")
    assert [(r.doc_id, r["size"], r.slot) for r in sharding.shard_documents(docs).collect()] == [((1 << 63) - 1, 2, 0)]
    assert sharding.shard_documents(docs.limit(0)).count() == 0
