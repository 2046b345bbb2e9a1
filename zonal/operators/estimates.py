"""Current tract-year estimates from landed rows.

Rows are keyed by geoid = state || county || tract and year.  The current row
of a key is the one with the latest ``loaded_at``, then the largest
``batch_id``; rows equal in both are identical copies, so the choice is
deterministic and idempotent: merging any batch again, or in any order,
yields the same current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.text import compose_geoid, parse_estimate

CURRENT_COLUMNS = ["geoid", "year", "estimate_text", "value", "loaded_at", "batch_id"]


def keyed_estimates(estimates: DataFrame) -> DataFrame:
    """Landed rows with their key and parsed value."""
    return estimates.select(
        compose_geoid().alias("geoid"),
        "year",
        "state",
        "county",
        "tract",
        F.col("B25064_001E").alias("estimate_text"),
        "loaded_at",
        "batch_id",
    )


def pick_current(keyed: DataFrame) -> DataFrame:
    """One row per (geoid, year): the largest (loaded_at, batch_id).

    An aggregate with a partial (map-side) phase, so repeated and revised rows
    collapse before the shuffle; the key spreads over tracts, so a county
    holding a large share of rows does not concentrate in one task.
    """
    latest = keyed.groupBy("geoid", "year").agg(
        F.max(
            F.struct("loaded_at", "batch_id", "estimate_text", "state", "county", "tract")
        ).alias("c")
    )
    return latest.select(
        "geoid",
        "year",
        F.col("c.estimate_text").alias("estimate_text"),
        F.col("c.loaded_at").alias("loaded_at"),
        F.col("c.batch_id").alias("batch_id"),
        F.col("c.state").alias("state"),
        F.col("c.county").alias("county"),
        F.col("c.tract").alias("tract"),
    )


def current_estimates(estimates: DataFrame, years: tuple[int, int] | None = None) -> DataFrame:
    """Current rows with ``value`` parsed; optionally restricted to a year range
    (the filter is applied before the aggregate and reaches the scan)."""
    src = estimates
    if years is not None:
        src = src.where(F.col("year").between(years[0], years[1]))
    cur = pick_current(keyed_estimates(src))
    return cur.withColumn("value", parse_estimate("estimate_text"))


def merge_current(target: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: current rows of ``target`` and ``incoming`` together.

    Both sides carry the current-table columns.  Because the winner is a max
    over (loaded_at, batch_id), the merge is commutative and idempotent.
    """
    cols = ["geoid", "year", "estimate_text", "loaded_at", "batch_id"]
    both = target.select(*cols).unionByName(incoming.select(*cols))
    latest = both.groupBy("geoid", "year").agg(
        F.max(F.struct("loaded_at", "batch_id", "estimate_text")).alias("c")
    )
    return latest.select(
        "geoid",
        "year",
        F.col("c.estimate_text").alias("estimate_text"),
        parse_estimate(F.col("c.estimate_text")).alias("value"),
        F.col("c.loaded_at").alias("loaded_at"),
        F.col("c.batch_id").alias("batch_id"),
    )
