"""The decile table of a credit scorecard: how well scores rank borrowers by risk."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from borrowlens.session import stored


def risk_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """Cut rows (id, risk, poor) into bands of equal size, riskiest first, and describe each.

    Rows are ranked by falling risk, ties by id; sizes differ by one at most, larger bands
    first. One range exchange sorts them, and the sizes of its partitions turn places in a
    partition into ranks, so no task holds all rows. ``captured_poor`` is the share of all
    Poor rows in this or a riskier band, ``separation`` how far it is ahead of the same share
    of all other rows; a share of no rows is NULL.
    """
    order = [F.desc("risk"), F.asc("id")]
    placed = scored.select("id", "risk", "poor").repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = stored(placed, "risk_order").withColumn("part", F.shiftright("place", 33)).withColumn("place", F.col("place").bitwiseAND((1 << 33) - 1))
    sizes = rows.groupBy("part").count().orderBy("part").collect()
    ends = list(accumulate(r["count"] for r in sizes))
    starts = rows.sparkSession.createDataFrame([(r.part, end - r["count"]) for r, end in zip(sizes, ends)], "part long, start long")
    small, larger = divmod(ends[-1] if ends else 0, bands)
    rank, in_larger = F.col("start") + F.col("place"), larger * (small + 1)
    band = F.when(rank < in_larger, F.floor(rank / (small + 1))).otherwise(larger + F.floor((rank - in_larger) / max(small, 1)))
    described = rows.join(F.broadcast(starts), "part").groupBy((band + 1).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("n"), F.min("risk").alias("min_risk"), F.max("risk").alias("max_risk"), F.avg("risk").alias("mean_risk"), F.count_if("poor").alias("n_poor")
    )
    # At most one row per band from here on.
    so_far, all_bands = Window.orderBy("band").rowsBetween(Window.unboundedPreceding, 0), Window.partitionBy()
    share = lambda c: F.try_divide(F.sum(c).over(so_far), F.sum(c).over(all_bands))
    return described.select("*", (F.col("n_poor") / F.col("n")).alias("poor_share"), share(F.col("n_poor")).alias("captured_poor")).withColumn(
        "separation", F.col("captured_poor") - share(F.col("n") - F.col("n_poor"))
    )
