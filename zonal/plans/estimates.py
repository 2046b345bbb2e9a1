"""Jobs over the landed flat estimate rows (no geometry)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.stats import exact_quantiles
from zonal.functions.text import (
    compose_geoid,
    county_pairs_filter,
    estimate_category,
    is_no_estimate,
    parse_estimate,
)
from zonal.operators.breaks import series_breaks
from zonal.operators.estimates import CURRENT_COLUMNS, current_estimates
from zonal.operators.panel import pivot_years
from zonal.operators.prices import (
    attach_factor,
    price_factors,
    price_index_checks,
    rebase,
    round_half_even,
    validate_price_index,
)
from zonal.plans.params import DEFAULT, RunParams
from zonal.session import cut_lineage, ship_package
from zonal.sources.tables import read_estimates, read_price_index


def estimates_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Current value of every tract-year, all years and states."""
    return current_estimates(read_estimates(spark, folder)).select(*CURRENT_COLUMNS)


def estimate_text_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct estimate text with its parsed value, category and count.

    Counting happens first, so the parser runs once per distinct text."""
    counts = read_estimates(spark, folder).groupBy(F.col("B25064_001E").alias("estimate_text")).agg(
        F.count(F.lit(1)).alias("rows")
    )
    valued = counts.withColumn("value", parse_estimate("estimate_text"))
    return valued.select(
        "estimate_text", "value", estimate_category("estimate_text", "value").alias("category"), "rows"
    )


def estimate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The eleven-character tract key of every landed row."""
    return read_estimates(spark, folder).select(compose_geoid().alias("geoid"), "year", "batch_id")


def target_county_rows(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Landed rows of the target (state, county) pairs, matched as exact text."""
    return read_estimates(spark, folder).where(county_pairs_filter("state", "county", params.county_pairs))


def sentinel_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per county and year: usable, no-estimate, missing and invalid current values."""
    cur = current_estimates(read_estimates(spark, folder))
    usable = F.col("value").isNotNull() & ~is_no_estimate("value")
    return cur.groupBy("state", "county", "year").agg(
        F.count(F.lit(1)).alias("tracts"),
        F.count(F.when(usable, 1)).alias("usable"),
        F.count(F.when(is_no_estimate("value"), 1)).alias("no_estimate"),
        F.count(F.when(F.col("estimate_text").isNull(), 1)).alias("missing"),
        F.count(F.when(F.col("estimate_text").isNotNull() & F.col("value").isNull(), 1)).alias("invalid"),
    )


def county_year_median(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Exact median of current tract values per county and year."""
    cur = current_estimates(read_estimates(spark, folder), params.years)
    return exact_quantiles(cur, ["state", "county", "year"], "value", {"median": 0.5}, values_col="n_values")


def late_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per survey year: late rows, exact repeats and revised tract keys."""
    est = read_estimates(spark, folder)
    # one row per distinct landed row with its multiplicity
    distinct_rows = est.groupBy(*est.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy("year", "state", "county", "tract").agg(
        F.sum("_copies").alias("_rows"),
        F.sum(F.col("_copies") - 1).alias("_repeats"),
        (F.countDistinct("B25064_001E") + F.max(F.col("B25064_001E").isNull().cast("int"))).alias("_texts"),
        F.min("loaded_at").alias("_first"),
    )
    per_year = per_key.groupBy("year").agg(
        F.sum("_rows").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.min("_first").alias("release"),
        F.sum("_repeats").alias("repeated_rows"),
        F.count(F.when(F.col("_texts") > 1, 1)).alias("revised_keys"),
    )
    # one row per survey year: a bounded table, safe to broadcast
    release = F.broadcast(per_year.select(F.col("year").alias("_y"), F.col("release").alias("_release")))
    late = (
        distinct_rows.join(release, F.col("year") == F.col("_y"))
        .where(F.col("loaded_at") > F.col("_release") + F.expr("INTERVAL 365 DAYS"))
        .groupBy("year")
        .agg(F.sum("_copies").alias("late_rows"))
    )
    return per_year.join(late, "year", "left").select(
        "year",
        F.col("rows").cast("long").alias("rows"),
        "keys",
        "release",
        F.coalesce("late_rows", F.lit(0)).cast("long").alias("late_rows"),
        F.col("repeated_rows").cast("long").alias("repeated_rows"),
        "revised_keys",
    )


def _factors(spark: SparkSession, folder: str, params: RunParams, data_years=None) -> DataFrame:
    index = read_price_index(spark, folder)
    years = data_years if data_years is not None else params.year_list
    validate_price_index(index, params.base_year, years)
    return price_factors(index, params.base_year, years)


def index_lookup(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Price factor to the base year for every survey year in the data."""
    years = (
        read_estimates(spark, folder)
        .where(F.col("year").between(params.first_year, params.last_year))
        .select("year")
        .distinct()
    )
    index = read_price_index(spark, folder)
    validate_price_index(index, params.base_year, years, checks=("duplicate_year", "missing_base", "missing_year"))
    factors = price_factors(index, params.base_year, years)
    return years.join(F.broadcast(factors), "year", "left").select("year", "cpi", "factor")


def price_index_check(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """The validation report itself: one row per check."""
    return price_index_checks(read_price_index(spark, folder), params.base_year, params.year_list)


def tract_constant_prices(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every current tract value in base-year prices, rounded half to even."""
    factors = _factors(spark, folder, params)
    cur = current_estimates(read_estimates(spark, folder), params.years)
    withf = attach_factor(cur, factors)
    base = rebase("value")
    return withf.select(
        "geoid",
        "year",
        "value",
        base.alias("value_base"),
        round_half_even(base).alias("rounded"),
    )


def tract_wide_panel(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """One row per tract, one column v_<year> per survey year with data."""
    cur = current_estimates(read_estimates(spark, folder), params.years).where(F.col("value").isNotNull())
    return pivot_years(cur, ["geoid"], "value", prefix="v_", agg=F.first)


def tract_panel_completeness(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Per tract: usable years, first and last usable year, and gaps between."""
    cur = current_estimates(read_estimates(spark, folder), params.years)
    usable_year = F.when(F.col("value").isNotNull() & (F.col("value") >= 0), F.col("year"))
    agg = cur.groupBy("geoid").agg(
        F.countDistinct(usable_year).alias("years"),
        F.min(usable_year).alias("first_year"),
        F.max(usable_year).alias("last_year"),
    )
    gaps = F.coalesce(F.col("last_year") - F.col("first_year") + 1 - F.col("years"), F.lit(0))
    return agg.select(
        "geoid", F.col("years").cast("int").alias("years"), "first_year", "last_year", gaps.cast("int").alias("gaps")
    )


def rent_distribution(spark: SparkSession, folder: str, params: RunParams = DEFAULT, band: float = 250.0) -> DataFrame:
    """Histogram of usable tract values in base-year prices, per year."""
    factors = _factors(spark, folder, params)
    cur = current_estimates(read_estimates(spark, folder), params.years).where(F.col("value") >= 0)
    withf = attach_factor(cur, factors)
    start = (F.floor(rebase("value") / F.lit(band)) * F.lit(band)).cast("double")
    return withf.groupBy("year", start.alias("band_start")).agg(F.count(F.lit(1)).alias("tracts"))


def approx_distinct_tracts(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct tracts per county and year; exact row counts."""
    est = read_estimates(spark, folder)
    return est.groupBy("state", "county", "year").agg(
        F.approx_count_distinct("tract", rsd).alias("tracts"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_county_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per county and year.

    ``percentile_approx`` keeps a bounded sketch per group (relative rank
    error 1/accuracy), so a county holding a large share of all rows costs no
    more memory than a small one."""
    cur = current_estimates(read_estimates(spark, folder)).where(F.col("value").isNotNull())
    agg = cur.groupBy("state", "county", "year").agg(
        F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy).alias("_q"),
        F.count(F.lit(1)).alias("n"),
    )
    return agg.select(
        "state", "county", "year",
        F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"),
        "n",
    )


def impute_missing_estimates(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """A complete tract-by-year panel for maps.

    Every tract with current rows gets every survey year of the run.  A
    usable value (a number that is not a no-estimate code) is kept as
    observed.  A gap is filled from the same tract's other years: linear
    interpolation between the nearest usable years before and after, or the
    nearest usable year when only one side exists.  A tract with no usable
    year at all takes the median of its touching neighbour tracts' values
    for that year (observed or filled from time).  ``method`` says which
    rule produced ``imputed``; it is null when nothing could fill the gap.
    """
    from pyspark.sql import Window

    from zonal.operators import spatial
    from zonal.session import ship_package
    from zonal.sources.tables import read_tracts

    ship_package(spark)
    cur = current_estimates(read_estimates(spark, folder), params.years)
    usable = F.when(F.col("value").isNotNull() & ~is_no_estimate("value") & (F.col("value") >= 0), F.col("value"))
    years = spark.range(params.first_year, params.last_year + 1).select(F.col("id").cast("int").alias("year"))
    tracts = cur.select("geoid").distinct()
    grid = tracts.crossJoin(F.broadcast(years))  # years: at most the run's year span
    panel = grid.join(cur.select("geoid", "year", "value", usable.alias("_u")), ["geoid", "year"], "left")

    # per tract: a window over at most the run's years
    w = Window.partitionBy("geoid").orderBy("year")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    after = w.rowsBetween(1, Window.unboundedFollowing)
    yr = F.when(F.col("_u").isNotNull(), F.col("year"))
    filled = panel.select(
        "geoid", "year", "value", "_u",
        F.last("_u", ignorenulls=True).over(before).alias("_pv"),
        F.last(yr, ignorenulls=True).over(before).alias("_py"),
        F.first("_u", ignorenulls=True).over(after).alias("_nv"),
        F.first(yr, ignorenulls=True).over(after).alias("_ny"),
    )
    interp = F.col("_pv") + (F.col("_nv") - F.col("_pv")) * (F.col("year") - F.col("_py")) / (F.col("_ny") - F.col("_py"))
    temporal = filled.select(
        "geoid", "year", "value",
        F.when(F.col("_u").isNotNull(), F.col("_u"))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), interp)
        .otherwise(F.coalesce("_pv", "_nv")).alias("_t"),
        F.when(F.col("_u").isNotNull(), F.lit("observed"))
        .when(F.col("_pv").isNotNull() & F.col("_nv").isNotNull(), F.lit("interpolated"))
        .when(F.col("_pv").isNotNull() | F.col("_nv").isNotNull(), F.lit("carried")).alias("_m"),
    )
    temporal = cut_lineage(temporal)
    empty_tracts = temporal.where(F.col("_t").isNull()).select("geoid", "year")
    neighbours = spatial.touching_pairs(read_tracts(spark, folder).select("GEOID", "geometry"),
                                        of=empty_tracts.select(F.col("geoid").alias("GEOID")))
    from_neighbours = (
        empty_tracts.join(neighbours.withColumnRenamed("GEOID", "_gid"), F.col("geoid") == F.col("_gid"))
        .join(
            temporal.where(F.col("_t").isNotNull()).select(F.col("geoid").alias("neighbour"), "year", F.col("_t").alias("_nt")),
            ["neighbour", "year"],
        )
        .groupBy("geoid", "year")
        .agg(F.percentile("_nt", F.lit(0.5)).alias("_s"))
    )
    out = temporal.join(from_neighbours, ["geoid", "year"], "left")
    return out.select(
        "geoid",
        "year",
        "value",
        F.coalesce("_t", "_s").alias("imputed"),
        F.when(F.col("_m").isNotNull(), F.col("_m")).when(F.col("_s").isNotNull(), F.lit("neighbours")).alias("method"),
    )


def rent_breaks(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Years in which a tract's rent in base-year prices suddenly leaves its line, and by how much."""
    ship_package(spark)
    usable = current_estimates(read_estimates(spark, folder), params.years).where("value > 0")
    priced = attach_factor(usable, _factors(spark, folder, params)).select("geoid", "year", F.log(rebase("value")).alias("value"))
    return series_breaks(priced, "geoid")
