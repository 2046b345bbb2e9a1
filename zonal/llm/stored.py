"""Intermediate tables written to the shared folder, and row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonal.session import run_dir

#: monotonically_increasing_id counts rows in the lower bits, partitions above them
_ROW_BITS = 33


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written once and read back, so that a lost executor recomputes nothing before it."""
    path = f"{run_dir(rows.sparkSession, name)}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def numbered(rows: DataFrame, order: Column, out: str) -> DataFrame:
    """``rows`` with their place, from 0, in the order of ``order``; no task sees more than its range."""
    ranges = rows.repartitionByRange(order).sortWithinPartitions(order)
    placed = stored(ranges.withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", _ROW_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"))  # a row for each partition
    starts = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    place = F.col("_start") + F.col("_at") - F.shiftleft("_part", _ROW_BITS)
    return placed.withColumn("_part", part).join(starts, "_part").withColumn(out, place).drop("_part", "_start", "_at")
