"""Zone rollup jobs: the whole map flow and its stages, and zone analytics
over the current landed estimates."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonal.functions.crs import to_degrees
from zonal.functions.geometry import is_empty, standard_geojson
from zonal.operators import rollup, spatial
from zonal.operators.estimates import current_estimates
from zonal.operators.export import standard_feature, write_lines
from zonal.operators.history import runs, value_changes, zone_medians_by_day
from zonal.operators.prices import price_factors, round_half_even, validate_price_index
from zonal.plans.boundaries import load_units
from zonal.plans.params import DEFAULT, RunParams
from zonal.session import cut_lineage, run_dir, ship_package
from zonal.sources import responses as R
from zonal.sources.tables import (
    CROSSWALK,
    OBSERVATIONS,
    REJECTS,
    read_estimates,
    read_price_index,
    read_responses,
    read_tracts,
    read_zones,
)

ZONE = rollup.ZONE


# ------------------------------------------------------------------ map flow


@dataclass
class MapRun:
    """Every stage of one run of the map flow (all lazily readable)."""

    observations: DataFrame
    rejects: DataFrame
    units: DataFrame
    zones: DataFrame
    crosswalk: DataFrame
    zone_years: DataFrame
    adjusted: DataFrame
    wide: DataFrame
    features: DataFrame
    output: str

    def stage_counts(self) -> DataFrame:
        """Row counts of every stage, as one small table."""
        unmapped = self.observations.join(
            self.crosswalk.where(F.col("nta_code").isNotNull()).select(F.col("GEOID").alias("geoid")).distinct(),
            "geoid",
            "left_anti",
        )
        stages = [
            ("observations", self.observations),
            ("units", self.units),
            ("zones", self.zones),
            ("crosswalk", self.crosswalk),
            ("unmapped_observations", unmapped),
            ("zone_years", self.zone_years),
            ("features", self.features),
            ("failed_responses", self.rejects),
        ]
        parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("stage"), "rows") for name, df in stages]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def zone_price_map_run(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    all_states: bool = False,
    output: str | None = None,
    zones: DataFrame | None = None,
    index: DataFrame | None = None,
    slack: float = 0.0,
) -> MapRun:
    """Survey responses and boundaries to one map feature per zone.

    1. validate the price index for the run's years and base year (before
       any response is read);
    2. decode responses of the years (and state) into observations, written
       partitioned by year; failed responses go to a rejects table;
       (``index`` replaces the folder's price_index table, e.g. a CSV read
       with ``zonal.sources.tables.read_price_index_csv``; ``zones`` replaces
       the zone layer and may come in state-plane feet: give ``slack`` then, the
       share of a tract that may lie outside its zone, as projected borders bend)
    3. units = tract boundaries of the target counties (all with
       ``all_states``); crosswalk = spatial join to the zones, written once;
    4. exact zone-year medians, restated in base-year prices, pivoted;
    5. joined to every distinct zone, rounded half to even, written as
       line-delimited GeoJSON features; stage counts written alongside.
    """
    ship_package(spark)
    out = output or run_dir(spark, "zone_price_map")
    index = index if index is not None else read_price_index(spark, folder)
    validate_price_index(index, params.base_year, params.year_list)
    factors = price_factors(index, params.base_year, params.year_list)

    resp = R.scoped(read_responses(spark, folder), params.years, None if all_states else params.state)
    obs = R.observations(resp, None if all_states else params.counties, params.null_values)
    obs.write.partitionBy("year").parquet(f"{out}/observations")
    rej = R.rejects(resp)
    rej.write.parquet(f"{out}/rejects")
    observations = spark.read.schema(OBSERVATIONS).parquet(f"{out}/observations").select("geoid", "year", "B25064_001E")
    rejects = spark.read.schema(REJECTS).parquet(f"{out}/rejects")

    units = read_tracts(spark, folder).select("GEOID", "geometry") if all_states else load_units(spark, folder, params)
    zone_table = read_zones(spark, folder) if zones is None else zones.withColumn("geometry", to_degrees("geometry"))
    spatial.spatial_join_within(units, zone_table, slack=slack).write.parquet(f"{out}/crosswalk")
    crosswalk = spark.read.schema(CROSSWALK).parquet(f"{out}/crosswalk")

    named = crosswalk.where(F.col("nta_code").isNotNull() & F.col("nta_name").isNotNull())
    zone_years = rollup.zone_year_medians(
        rollup.attach_zones(observations, named), "B25064_001E", out="B25064_001E"
    )
    adjusted = rollup.restate(zone_years, factors, "B25064_001E", "rent_adj")
    wide = rollup.zone_wide(adjusted, "rent_adj")  # materialises its input once
    rent_cols = [c for c in wide.columns if c.startswith("rent_")]
    joined = rollup.attach_to_zones(zone_table, wide)
    features = cut_lineage(
        joined.select(*ZONE, *[round_half_even(c).alias(c) for c in rent_cols], "geometry")
    )
    write_lines(features.select(standard_feature(ZONE + rent_cols).alias("feature")), "feature", f"{out}/features")
    run = MapRun(observations, rejects, units, zone_table, crosswalk, zone_years, adjusted, wide, features, out)
    run.stage_counts().write.parquet(f"{out}/stage_counts")
    return run


def _map_rows(run: MapRun) -> DataFrame:
    rent_cols = [c for c in run.features.columns if c.startswith("rent_")]
    return run.features.select(*ZONE, *rent_cols, standard_geojson("geometry").alias("geometry"))


def zone_price_map(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """The map flow for one state's target counties; returns the written features' rows."""
    return _map_rows(zone_price_map_run(spark, folder, params))


def all_states_zone_price_map(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """The map flow over every state, county and zone."""
    return _map_rows(zone_price_map_run(spark, folder, params, all_states=True))


def stage_counts(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Row counts at each stage of the map flow."""
    run = zone_price_map_run(spark, folder, params)
    return spark.read.schema("stage string, rows bigint").parquet(f"{run.output}/stage_counts")


def load_flow_observations(spark: SparkSession, folder: str, params: RunParams) -> DataFrame:
    resp = R.scoped(read_responses(spark, folder), params.years, params.state)
    return R.observations(resp, params.counties, params.null_values)


def attach_zone(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Observations with their zones through the crosswalk; unmatched rows keep null zones."""
    ship_package(spark)
    obs = load_flow_observations(spark, folder, params)
    cw = spatial.spatial_join_within(load_units(spark, folder, params), read_zones(spark, folder))
    return rollup.attach_zones(obs, cw, how="left").select("geoid", "year", "B25064_001E", *ZONE)


def rollup_to_zones(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Exact zone-year median of the observations."""
    ship_package(spark)
    obs = load_flow_observations(spark, folder, params)
    cw = spatial.spatial_join_within(load_units(spark, folder, params), read_zones(spark, folder))
    named = cw.where(F.col("nta_code").isNotNull() & F.col("nta_name").isNotNull())
    return rollup.zone_year_medians(rollup.attach_zones(obs, named), "B25064_001E", out="B25064_001E")


def constant_prices(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Zone-year medians restated in base-year prices (index validated first)."""
    index = read_price_index(spark, folder)
    validate_price_index(index, params.base_year, params.year_list)
    med = rollup_to_zones(spark, folder, params)
    return rollup.restate(med, price_factors(index, params.base_year, params.year_list), "B25064_001E", "rent_adj")


def wide_panel(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Constant-price zone medians, one column per year (unrounded)."""
    return rollup.zone_wide(constant_prices(spark, folder, params), "rent_adj")


def export_features(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Wide panel joined to zone geometry, rounded, written as GeoJSON lines."""
    return zone_price_map(spark, folder, params)


def identity_zone_price_map(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Every target tract is its own zone (code = GEOID, name = 'Tract ' + GEOID)."""
    out = run_dir(spark, "identity_zone_price_map")
    index = read_price_index(spark, folder)
    validate_price_index(index, params.base_year, params.year_list)
    factors = price_factors(index, params.base_year, params.year_list)
    units = load_units(spark, folder, params).where(~is_empty("geometry"))
    zones = units.dropDuplicates(["GEOID"]).select(
        F.col("GEOID").alias("nta_code"),
        F.concat(F.lit("Tract "), F.col("GEOID")).alias("nta_name"),
        "geometry",
        "GEOID",
    )
    crosswalk = zones.select("GEOID", *ZONE)
    obs = load_flow_observations(spark, folder, params)
    med = rollup.zone_year_medians(rollup.attach_zones(obs, crosswalk), "B25064_001E", out="B25064_001E")
    adjusted = rollup.restate(med, factors, "B25064_001E", "rent_adj")
    wide = rollup.zone_wide(adjusted, "rent_adj", years=params.year_list, rounded=True)
    rent_cols = [c for c in wide.columns if c.startswith("rent_")]
    features = cut_lineage(rollup.attach_to_zones(zones.drop("GEOID"), wide))
    write_lines(features.select(standard_feature(ZONE + rent_cols).alias("feature")), "feature", f"{out}/features")
    counts = [
        ("observations", obs),
        ("units", units),
        ("zones", zones),
        ("zone_years", med),
        ("features", features),
    ]
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("stage"), "rows") for n, df in counts]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    report.write.parquet(f"{out}/stage_counts")
    return features.select(*ZONE, *rent_cols)


# ----------------------------------------------- analytics on current estimates


def estimate_crosswalk(
    spark: SparkSession, folder: str, named_only: bool = True, crosswalk: DataFrame | None = None
) -> DataFrame:
    """Distinct (GEOID, zone) containment over all tracts and zones.

    ``crosswalk`` reuses a stored result of ``rollup.zone_crosswalk(tracts,
    zones, named_only=False)`` (boundaries change rarely) instead of running
    the spatial join again."""
    if crosswalk is None:
        ship_package(spark)
        crosswalk = rollup.zone_crosswalk(read_tracts(spark, folder), read_zones(spark, folder), named_only=False)
    if named_only:
        crosswalk = crosswalk.where(F.col("nta_code").isNotNull() & F.col("nta_name").isNotNull())
    return crosswalk


def current_in_zones(
    spark: SparkSession,
    folder: str,
    years: tuple[int, int] | None,
    named_only: bool = True,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Current tract rows, once per distinct zone holding the tract."""
    cur = current_estimates(read_estimates(spark, folder), years)
    return rollup.attach_zones(cur, estimate_crosswalk(spark, folder, named_only, crosswalk))


def zone_median(spark: SparkSession, folder: str, crosswalk: DataFrame | None = None) -> DataFrame:
    """Exact median current value per zone and year, all landed years."""
    rows = current_in_zones(spark, folder, None, crosswalk=crosswalk)
    return rollup.zone_year_medians(rows, "value", count_col="n", values_col="n_values").select(
        *ZONE, "year", "median", F.col("n").cast("long").alias("n"), "n_values"
    )


def zone_base_medians(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """m(zone, year): exact zone median of current values in base-year prices, unrounded."""
    index = read_price_index(spark, folder)
    validate_price_index(index, params.base_year, params.year_list)
    rows = current_in_zones(spark, folder, params.years, crosswalk=crosswalk)
    med = rollup.zone_year_medians(rows, "value", out="_median")
    return rollup.restate(med, price_factors(index, params.base_year, params.year_list), "_median", "median_base").drop("_median")


def estimates_zone_price_map(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Constant-price zone map from the landed flat rows, one row per distinct zone."""
    m = zone_base_medians(spark, folder, params, crosswalk=crosswalk)
    wide = rollup.zone_wide(m, "median_base", years=params.year_list, rounded=True)
    zones = read_zones(spark, folder).select(*ZONE)
    return rollup.attach_to_zones(zones, wide)


def zone_rent_history(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Every rent that the constant-price zone map would have shown on a past day, with its first and last day.

    Boundaries and price index are today's on all days; only the landed estimates differ."""
    ship_package(spark)
    index = read_price_index(spark, folder)
    validate_price_index(index, params.base_year, params.year_list)
    changes = value_changes(read_estimates(spark, folder).where(F.col("year").between(*params.years)))
    medians = zone_medians_by_day(changes, estimate_crosswalk(spark, folder, crosswalk=crosswalk))
    priced = rollup.restate(medians, price_factors(index, params.base_year, params.year_list), "median", "rent")
    return runs(priced.withColumn("rent", round_half_even("rent")), [*ZONE, "year"], "rent")


def delivered_zone_price_map(spark: SparkSession, folder: str, layer: DataFrame, params: RunParams = DEFAULT,
                             slack: float = 0.001) -> DataFrame:
    """Constant-price zone map for a zone layer in any known coordinate system.

    Tracts belong to a zone when at most ``slack`` of their area lies outside it.
    Features are written as GeoJSON lines in degrees and returned as rows, all
    years present."""
    ship_package(spark)
    layer = cut_lineage(layer.dropDuplicates(ZONE).withColumn("geometry", to_degrees("geometry")))
    crosswalk = spatial.within_matches(read_tracts(spark, folder), layer, slack=slack)
    wide = rollup.zone_wide(zone_base_medians(spark, folder, params, crosswalk), "median_base", years=params.year_list, rounded=True)
    features = cut_lineage(rollup.attach_to_zones(layer, wide))
    rents = [c for c in wide.columns if c.startswith("rent_")]
    write_lines(features.select(standard_feature(ZONE + rents).alias("feature")), "feature", f"{run_dir(spark, 'delivered_zone_price_map')}/features")
    return features.select(*ZONE, *rents, standard_geojson("geometry").alias("geometry"))


def zone_year_change(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Year-over-year change of each zone's constant-price median."""
    m = zone_base_medians(spark, folder, params, crosswalk=crosswalk)
    m = cut_lineage(m.where(F.col("median_base").isNotNull()))
    prev = m.select(*ZONE, (F.col("year") + 1).alias("year"), F.col("median_base").alias("prev"))
    cur = m.where(F.col("year").between(params.first_year + 1, params.last_year))
    out = cur.join(prev, ZONE + ["year"], "left")
    change = F.when(F.col("prev") > 0, F.col("median_base") / F.col("prev") - 1)
    return out.select(*ZONE, "year", "median_base", "prev", change.alias("change"))


def top_zones_by_growth(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    top: int = 10,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """The zones whose constant-price median grew most between the first and last year."""
    m = zone_base_medians(spark, folder, params, crosswalk=crosswalk)
    first = m.where(F.col("year") == params.first_year).select(*ZONE, F.col("median_base").alias("_a"))
    last = m.where(F.col("year") == params.last_year).select(*ZONE, F.col("median_base").alias("_b"))
    cand = first.join(last, ZONE).where((F.col("_a") > 0) & (F.col("_b") > 0))
    growth = cand.select(*ZONE, (F.col("_b") / F.col("_a") - 1).alias("growth"))
    # distributed top-k (TakeOrderedAndProject); only ``top`` rows are ranked
    best = growth.orderBy(F.desc("growth"), F.asc("nta_code"), F.asc("nta_name")).limit(top)
    w = Window.orderBy(F.desc("growth"), F.asc("nta_code"), F.asc("nta_name"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), *ZONE, "growth")


def zone_rank_by_year(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Dense rank of zones within each year by constant-price median, highest first.

    The rank is computed in value buckets per year (see
    ``zonal.operators.ranking``), so a year's zones do not meet in one task."""
    from zonal.operators.ranking import dense_rank_desc

    m = zone_base_medians(spark, folder, params, crosswalk=crosswalk)
    m = cut_lineage(m.where(F.col("median_base").isNotNull()))
    ranked = dense_rank_desc(m, ["year"], "median_base")
    per_year = m.groupBy("year").agg(F.count(F.lit(1)).alias("zones"))
    return ranked.join(per_year, "year").select("year", *ZONE, "median_base", "rank", "zones")


def zone_rent_trend(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Least-squares line of each zone's constant-price median over the years."""
    m = zone_base_medians(spark, folder, params, crosswalk=crosswalk).where(F.col("median_base").isNotNull())
    x = (F.col("year") - F.lit(params.first_year)).cast("double")
    agg = m.groupBy(*ZONE).agg(
        F.count(F.lit(1)).alias("years"),
        F.regr_slope(F.col("median_base"), x).alias("slope"),
        F.regr_intercept(F.col("median_base"), x).alias("intercept"),
    )
    return agg.where(F.col("years") >= 2).select(*ZONE, F.col("years").cast("int").alias("years"), "slope", "intercept")


def zone_quartiles(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Exact quartiles of current tract values per zone and year."""
    rows = current_in_zones(spark, folder, params.years, crosswalk=crosswalk).where(F.col("value").isNotNull())
    from zonal.functions.stats import exact_quantiles

    return exact_quantiles(rows, ZONE + ["year"], "value", {"q1": 0.25, "q2": 0.5, "q3": 0.75})


def approx_zone_median(
    spark: SparkSession,
    folder: str,
    accuracy: int = 10_000,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Approximate zone-year median with a bounded sketch per group; exact n."""
    rows = current_in_zones(spark, folder, None, crosswalk=crosswalk).where(F.col("value").isNotNull())
    return rows.groupBy(*ZONE, "year").agg(
        F.percentile_approx("value", 0.5, accuracy).alias("median"), F.count(F.lit(1)).alias("n")
    )


def rollup_levels(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """Exact medians at state, county and zone level in one aggregate."""
    from zonal.functions.stats import exact_quantiles

    cur = current_estimates(read_estimates(spark, folder), params.years)
    cw = estimate_crosswalk(spark, folder, named_only=False, crosswalk=crosswalk)
    cw = cw.select(F.col("GEOID").alias("_gid"), "nta_code").distinct()
    by_state = cur.select(F.lit("state").alias("level"), F.col("state").alias("id"), "year", "value")
    by_county = cur.select(F.lit("county").alias("level"), F.concat("state", "county").alias("id"), "year", "value")
    by_zone = cur.join(cw, F.col("geoid") == F.col("_gid")).select(
        F.lit("zone").alias("level"), F.col("nta_code").alias("id"), "year", "value"
    )
    long = by_state.unionByName(by_county).unionByName(by_zone)
    return exact_quantiles(long, ["level", "id", "year"], "value", {"median": 0.5}, values_col="n_values")


def unmatched_observations(spark: SparkSession, folder: str, crosswalk: DataFrame | None = None) -> DataFrame:
    """Per year: current rows lost to a missing boundary or to no containing zone."""
    cur = current_estimates(read_estimates(spark, folder))
    tracts = read_tracts(spark, folder)
    has_boundary = tracts.select(F.col("GEOID").alias("_b")).distinct()
    in_zone = estimate_crosswalk(spark, folder, named_only=False, crosswalk=crosswalk)
    in_zone = in_zone.select(F.col("GEOID").alias("_z")).distinct()
    flagged = cur.join(has_boundary, F.col("geoid") == F.col("_b"), "left").join(
        in_zone, F.col("geoid") == F.col("_z"), "left"
    )
    no_b = F.col("_b").isNull()
    no_z = F.col("_b").isNotNull() & F.col("_z").isNull()
    return flagged.groupBy("year").agg(
        F.count(F.lit(1)).alias("observations"),
        F.count(F.when(no_b, 1)).alias("no_boundary"),
        F.count(F.when(no_z, 1)).alias("no_zone"),
        F.count(F.when(F.col("_z").isNotNull(), 1)).alias("mapped"),
    )


def zone_coverage(
    spark: SparkSession,
    folder: str,
    params: RunParams = DEFAULT,
    crosswalk: DataFrame | None = None,
) -> DataFrame:
    """How much data stands behind each zone-year median: tracts the zone
    holds, tracts with a current row that year, and those whose current value
    is usable (a number, not a no-estimate code); share = usable / held."""
    from zonal.functions.text import is_no_estimate

    crosswalk = estimate_crosswalk(spark, folder, crosswalk=crosswalk)
    held = crosswalk.groupBy(*ZONE).agg(F.countDistinct("GEOID").alias("tracts"))
    cur = current_estimates(read_estimates(spark, folder), params.years)
    rows = rollup.attach_zones(cur, crosswalk)
    usable = F.col("value").isNotNull() & ~is_no_estimate("value")
    per_year = rows.groupBy(*ZONE, "year").agg(
        F.count(F.lit(1)).alias("reported"), F.count(F.when(usable, 1)).alias("usable")
    )
    return per_year.join(held, ZONE).select(
        *ZONE, "year", "tracts", "reported", "usable", (F.col("usable") / F.col("tracts")).alias("share")
    )
