"""Tract-to-zone rollups: crosswalk, zone-year medians, constant prices, wide panels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonal.functions.stats import exact_quantiles
from zonal.operators import spatial
from zonal.operators.panel import pivot_years
from zonal.operators.prices import attach_factor, rebase, round_half_even

ZONE = ["nta_code", "nta_name"]


def zone_crosswalk(tracts: DataFrame, zones: DataFrame, named_only: bool = True) -> DataFrame:
    """Distinct (GEOID, nta_code, nta_name) where the tract lies in the zone.

    With ``named_only`` zones whose code or name is null hold nothing (they
    still appear in the map, with null measures)."""
    m = spatial.within_matches(tracts, zones)
    if named_only:
        m = m.where(F.col("nta_code").isNotNull() & F.col("nta_name").isNotNull())
    return m


def attach_zones(values: DataFrame, crosswalk: DataFrame, key: str = "geoid", how: str = "inner") -> DataFrame:
    """Join tract-level rows to zones; each row repeats once per zone holding
    its tract.  ``how='left'`` keeps rows without a zone (null zone).  Null
    keys never match."""
    cw = crosswalk.select(F.col("GEOID").alias("_gid"), *ZONE)
    if how == "left":
        cw = cw.where(F.col("nta_code").isNotNull())
    joined = values.join(cw, F.col(key) == F.col("_gid"), how)
    return joined.drop("_gid")


def zone_year_medians(
    rows: DataFrame, value: str, out: str = "median", count_col: str | None = None, values_col: str | None = None
) -> DataFrame:
    """Exact median of ``value`` per (nta_code, nta_name, year)."""
    return exact_quantiles(rows, ZONE + ["year"], value, {out: 0.5}, count_col=count_col, values_col=values_col)


def restate(df: DataFrame, factors: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out`` = value * cpi(base) / cpi(year); a year missing from the
    index fails the job."""
    withf = attach_factor(df, factors)
    return withf.withColumn(out, rebase(value)).drop("_factor")


def zone_wide(
    df: DataFrame,
    value: str,
    prefix: str = "rent_",
    years: Sequence[int] | None = None,
    rounded: bool = False,
    keys: Sequence[str] = ZONE,
) -> DataFrame:
    """Drop null values, pivot years into ``<prefix><year>`` (mean per cell),
    optionally rounding half to even."""
    wide = pivot_years(df.where(F.col(value).isNotNull()), list(keys), value, prefix, years=years, agg=F.avg)
    if rounded:
        wide = wide.select(
            *keys, *[round_half_even(c).alias(c) for c in wide.columns if c.startswith(prefix)]
        )
    return wide


def attach_to_zones(zones: DataFrame, wide: DataFrame, keys: Sequence[str] = ZONE) -> DataFrame:
    """One row per distinct zone (code, name), with its wide measures or nulls.

    Zones with a null name match no wide row (the rollup drops them) and keep
    null measures."""
    distinct_zones = zones.dropDuplicates(list(keys))
    return distinct_zones.join(wide, list(keys), "left")
