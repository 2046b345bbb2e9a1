"""Exact weighted medians whose groups may hold any number of rows.

Instead of sorting a group, its values are cut into ranges whose weights are summed.
The range in which half the weight is reached is cut again, until it holds one value.
A task keeps one row for each range, whatever the size of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import cut_lineage

#: ranges that a group is cut into at a time
RANGES = 256


def weighted_median(rows: DataFrame, keys: Sequence[str], value: str, weight: str, out: str = "median") -> DataFrame:
    """(``keys``, ``out``): the least value that half the weight of its group does not exceed.

    Where values up to one carry exactly half, the mean of it and the next.  ``weight``
    holds whole numbers, so sums do not hang on the order of rows; rows with a
    null value or without positive weight do not count."""
    keys = list(keys)
    rows = cut_lineage(rows.where(F.col(value).isNotNull() & (F.col(weight) > 0)).groupBy(*keys, F.col(value).alias("v")).agg(
        F.sum(F.col(weight).cast("decimal(38,0)")).alias("w")))
    total = F.sum("w").alias("total")
    open_ranges = rows.groupBy(*keys).agg(F.min("v").alias("low"), F.max("v").alias("high"), F.lit(0).cast("decimal(38,0)").alias("under"), total)
    running = Window.partitionBy(*keys).orderBy("range")
    found = None
    while True:
        # the lowest value falls in the first range and the highest in the last, so every cut narrows
        place = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * RANGES)
        inside = rows.join(open_ranges, keys).where("v between low and high").withColumn("range", F.when(F.col("high") > F.col("low"), F.least(place, F.lit(RANGES - 1))).otherwise(0))
        ranges = inside.groupBy(*keys, "range").agg(F.min("v").alias("low"), F.max("v").alias("high"), F.sum("w").alias("w"), F.first("under").alias("under"), F.first("total").alias("total"))
        ranges = ranges.withColumn("upto", F.col("under") + F.sum("w").over(running)).where("2 * upto >= total and 2 * (upto - w) < total")
        ranges = cut_lineage(ranges.select(*keys, "low", "high", (F.col("upto") - F.col("w")).alias("under"), "total", "upto"))
        single = ranges.where("low = high").select(*keys, F.col("low").alias("v"), (2 * F.col("upto") == F.col("total")).alias("half"))
        found = single if found is None else found.union(single)
        open_ranges = ranges.where("low < high").drop("upto")
        if open_ranges.isEmpty():
            break
    after = rows.join(found.where("half").select(*keys, F.col("v").alias("_v")), keys).where("v > _v").groupBy(*keys).agg(F.min("v").alias("next"))
    return found.join(after, keys, "left").select(*keys, ((F.col("v") + F.coalesce("next", "v")) / 2).alias(out))
