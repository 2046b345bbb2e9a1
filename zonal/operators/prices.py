"""Price index validation, lookup and restatement in base-year prices.

Only the base year and the years in the data are looked at and broadcast; once
validation has shown that none of them is repeated, that is one row per year.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHECKS = ("duplicate_year", "bad_value", "missing_base", "missing_year")


def needed_rows(index: DataFrame, base_year: int, data_years: Iterable[int] | DataFrame) -> DataFrame:
    """The index rows of the base year and of ``data_years``."""
    if isinstance(data_years, DataFrame):
        wanted = data_years.select(F.col("year").cast("int").alias("year")).distinct()
        return index.join(wanted, "year", "left_semi").union(
            index.where(F.col("year") == base_year).join(wanted, "year", "left_anti"))
    return index.where(F.col("year").isin([int(base_year), *map(int, data_years)]))


def _years_array(df: DataFrame, check: str) -> DataFrame:
    """One row (check, passed, years): offending years ascending, null last."""
    agg = df.agg(
        F.array_sort(F.collect_set("year")).alias("_set"),
        F.max(F.col("year").isNull().cast("int")).alias("_has_null"),
    )
    years = F.when(
        F.col("_has_null") == 1, F.concat(F.col("_set"), F.array(F.lit(None).cast("int")))
    ).otherwise(F.col("_set"))
    return agg.select(
        F.lit(check).alias("check"),
        (F.size(years) == 0).alias("passed"),
        years.cast("array<int>").alias("years"),
    )


def price_index_checks(index: DataFrame, base_year: int, data_years: Iterable[int] | DataFrame) -> DataFrame:
    """Validation report: one row per check with the offending years."""
    spark = index.sparkSession
    dup = index.where(F.col("year").isNotNull()).groupBy("year").count().where(F.col("count") > 1)
    bad = index.where(
        F.col("year").isNull() | F.col("cpi").isNull() | F.isnan("cpi") | (F.col("cpi") <= 0)
    ).select("year")
    present = index.where(F.col("year").isNotNull()).select("year").distinct()
    base = spark.createDataFrame([(int(base_year),)], "year int")
    missing_base = base.join(present, "year", "left_anti")
    if isinstance(data_years, DataFrame):
        wanted = data_years.select(F.col("year").cast("int").alias("year")).where(F.col("year").isNotNull()).distinct()
    else:
        wanted = spark.createDataFrame([(int(y),) for y in sorted(set(data_years))], "year int")
    missing = wanted.join(present, "year", "left_anti")
    parts = [
        _years_array(dup.select("year"), "duplicate_year"),
        _years_array(bad, "bad_value"),
        _years_array(missing_base, "missing_base"),
        _years_array(missing, "missing_year"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_price_index(
    index: DataFrame,
    base_year: int,
    data_years: Iterable[int] | DataFrame,
    checks: Iterable[str] = CHECKS,
) -> None:
    """Raise ValueError when the index cannot restate the given years.

    Rows of other years are not looked at.  This is an eager action over the
    index, meant to run before any survey data is read, so a bad index fails
    the job up front.
    """
    wanted = set(checks)
    report = price_index_checks(needed_rows(index, base_year, data_years), base_year, data_years).collect()
    failures = [f"{r['check']}: {r['years']}" for r in report if r["check"] in wanted and not r["passed"]]
    if failures:
        raise ValueError("price index rejected (base year %d): %s" % (base_year, "; ".join(failures)))


def price_factors(index: DataFrame, base_year: int, data_years: Iterable[int] | DataFrame) -> DataFrame:
    """(year, cpi, factor) with factor = cpi(base_year) / cpi(year), for the years needed.

    Assumes a validated index: the base row is unique, so the cross join
    with it yields one row per index year.
    """
    index = needed_rows(index, base_year, data_years)
    base = index.where(F.col("year") == F.lit(base_year)).select(F.col("cpi").alias("_base_cpi"))
    return (
        index.where(F.col("year").isNotNull())
        .crossJoin(F.broadcast(base))
        .select("year", "cpi", (F.col("_base_cpi") / F.col("cpi")).alias("factor"))
    )


def attach_factor(df: DataFrame, factors: DataFrame, year_col: str = "year") -> DataFrame:
    """Left-join the broadcast factor table on year; a year without a factor
    fails the job when its row is evaluated (never silently null)."""
    f = F.broadcast(factors.select(F.col("year").alias("_fyear"), F.col("factor").alias("_factor")))
    joined = df.join(f, F.col(year_col) == F.col("_fyear"), "left")
    guarded = F.when(
        F.col("_factor").isNull(),
        F.raise_error(F.concat(F.lit("price index has no value for year "), F.col(year_col).cast("string"))),
    ).otherwise(F.col("_factor"))
    return joined.withColumn("_factor", guarded).drop("_fyear")


def rebase(value: Column | str, factor: Column | str = "_factor") -> Column:
    """value * (cpi(base) / cpi(year)); null stays null."""
    value = F.col(value) if isinstance(value, str) else value
    factor = F.col(factor) if isinstance(factor, str) else factor
    return value * factor


def round_half_even(c: Column | str) -> Column:
    """Whole-number rounding with ties to even, kept as double."""
    c = F.col(c) if isinstance(c, str) else c
    return F.bround(c, 0).cast("double")
