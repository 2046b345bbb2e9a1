"""Jobs over the tract and zone boundary layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.functions.crs import forward_xy, to_state_plane
from zonal.functions.geometry import as_geometry, bbox, has_parts, is_empty, n_vertices, ring_problems, with_srid
from zonal.functions.text import compose_geoid
from zonal.operators import spatial
from zonal.operators.borders import outlines
from zonal.operators.nearest import nearest
from zonal.operators.repair import repair
from zonal.operators.simplify import simplify
from zonal.plans.params import DEFAULT, RunParams
from zonal.session import cut_lineage, run_dir, ship_package
from zonal.sources.shapefile import shapefile_scan, zip_members
from zonal.sources.tables import read_tracts, read_zones

ZONE = ["nta_code", "nta_name"]


def load_units(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Tract boundaries of the target counties as unit geometries (NAD83, srid 4269)."""
    tracts = read_tracts(spark, folder)
    sel = (F.col("STATEFP") == F.lit(params.state)) & F.col("COUNTYFP").isin(*params.counties)
    return tracts.where(sel).select("GEOID", with_srid("geometry", 4269).alias("geometry"))


def spatial_join_within(spark: SparkSession, folder: str) -> DataFrame:
    """Every tract with each zone wholly containing it (null zone when none)."""
    ship_package(spark)
    return spatial.spatial_join_within(read_tracts(spark, folder), read_zones(spark, folder))


def build_crosswalk(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Target-county tracts to every zone holding them; unmapped tracts keep a null zone."""
    ship_package(spark)
    return spatial.spatial_join_within(load_units(spark, folder, params), read_zones(spark, folder))


def polygon_within(spark: SparkSession, folder: str) -> DataFrame:
    """Containment decision for every tract-zone pair whose boxes meet."""
    ship_package(spark)
    rel = spatial.containment_pairs(read_tracts(spark, folder), read_zones(spark, folder), mode="intersects")
    return rel.select("GEOID", *ZONE, "within")


def units_in_no_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts with a boundary that no zone holds, with the zones they overlap."""
    ship_package(spark)
    rel = spatial.containment_pairs(read_tracts(spark, folder), read_zones(spark, folder), mode="intersects")
    per_tract = rel.groupBy("GEOID").agg(
        F.max(F.col("within").cast("int")).alias("_in"),
        F.countDistinct(F.when(F.col("meets"), F.col("nta_code"))).alias("overlapping_zones"),
    )
    tracts = read_tracts(spark, folder).where(~is_empty("geometry")).select("GEOID").distinct()
    out = tracts.join(per_tract, "GEOID", "left").where(F.coalesce(F.col("_in"), F.lit(0)) == 0)
    return out.select("GEOID", F.coalesce("overlapping_zones", F.lit(0)).cast("long").alias("overlapping_zones"))


def units_in_many_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts lying wholly inside zones of two or more distinct codes."""
    ship_package(spark)
    m = spatial.within_matches(read_tracts(spark, folder), read_zones(spark, folder))
    agg = m.groupBy("GEOID").agg(F.array_sort(F.collect_set("nta_code")).alias("zones"))
    return agg.select("GEOID", "zones", F.size("zones").alias("n_zones")).where(F.col("n_zones") >= 2)


def empty_zones(spark: SparkSession, folder: str) -> DataFrame:
    """Zones holding no tract at all (including zones without geometry)."""
    ship_package(spark)
    zones = read_zones(spark, folder)
    m = spatial.within_matches(read_tracts(spark, folder), zones).select(*ZONE).distinct()
    distinct_zones = zones.groupBy(*ZONE).agg(F.max((~has_parts("geometry")).cast("int")).alias("_null"))
    # null-safe anti join: zone names may be null
    cond = (distinct_zones["nta_code"].eqNullSafe(m["nta_code"])) & (distinct_zones["nta_name"].eqNullSafe(m["nta_name"]))
    out = distinct_zones.join(m, cond, "left_anti")
    return out.select(*ZONE, (F.col("_null") == 1).alias("null_geometry"))


def land_area_by_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Land and water area and tract count of each zone over the tracts it holds."""
    ship_package(spark)
    tracts = read_tracts(spark, folder)
    m = spatial.within_matches(tracts, read_zones(spark, folder))
    areas = tracts.select("GEOID", "ALAND", "AWATER").dropDuplicates(["GEOID"])
    return (
        m.join(areas, "GEOID")
        .groupBy(*ZONE)
        .agg(
            F.countDistinct("GEOID").alias("tracts"),
            F.sum("ALAND").cast("long").alias("aland"),
            F.sum("AWATER").cast("long").alias("awater"),
        )
    )


def _interior_points(tracts: DataFrame) -> DataFrame:
    return tracts.select(
        "GEOID",
        F.col("INTPTLON").try_cast("double").alias("x"),
        F.col("INTPTLAT").try_cast("double").alias("y"),
    ).dropDuplicates(["GEOID"])


def interior_point_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts to zones by their published interior point (boundary inside, holes outside)."""
    ship_package(spark)
    tracts = read_tracts(spark, folder)
    m = spatial.point_zone_matches(_interior_points(tracts), read_zones(spark, folder))
    keys = tracts.select("GEOID").distinct()
    return keys.join(m, "GEOID", "left").select("GEOID", *ZONE).distinct()


def crosswalk_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Tracts whose containing-zone codes differ from their interior-point zone codes."""
    ship_package(spark)
    tracts = read_tracts(spark, folder)
    zones = read_zones(spark, folder)
    a = spatial.within_matches(tracts, zones).groupBy("GEOID").agg(
        F.array_sort(F.collect_set("nta_code")).alias("within_zones")
    )
    b = spatial.point_zone_matches(_interior_points(tracts), zones).groupBy("GEOID").agg(
        F.array_sort(F.collect_set("nta_code")).alias("point_zones")
    )
    keys = tracts.select("GEOID").distinct()
    empty = F.array().cast("array<string>")
    out = keys.join(a, "GEOID", "left").join(b, "GEOID", "left").select(
        "GEOID",
        F.coalesce("within_zones", empty).alias("within_zones"),
        F.coalesce("point_zones", empty).alias("point_zones"),
    )
    return out.where(F.col("within_zones") != F.col("point_zones"))


def tract_extents(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box and vertex count of each tract boundary."""
    tracts = read_tracts(spark, folder)
    ok = F.col("geometry").isNotNull() & (F.coalesce(n_vertices("geometry"), F.lit(0)) > 0)
    ext = tracts.where(ok).select("GEOID", bbox("geometry").alias("_bb"), n_vertices("geometry").alias("n_vertices"))
    # copies share a GEOID; dedupe the small extent rows, not the geometry
    return ext.select("GEOID", "_bb.xmin", "_bb.ymin", "_bb.xmax", "_bb.ymax", "n_vertices").dropDuplicates(["GEOID"])


def boundary_problems(tracts: DataFrame, zones: DataFrame) -> DataFrame:
    """(layer, id, problems) for tract and zone rows with any problem."""

    def geom_problems(g: str):
        null = F.when(F.col(g).isNull(), F.array(F.lit("null_geometry")))
        empty = F.when(F.col(g).isNotNull() & ~has_parts(g), F.array(F.lit("empty_geometry")))
        return F.concat(
            F.coalesce(null, F.array().cast("array<string>")),
            F.coalesce(empty, F.array().cast("array<string>")),
            ring_problems(g),
        )

    t_rows = tracts.select(
        "GEOID",
        F.concat(
            geom_problems("geometry"),
            F.when(~F.col("GEOID").eqNullSafe(compose_geoid("STATEFP", "COUNTYFP", "TRACTCE")), F.array(F.lit("code_mismatch"))).otherwise(
                F.array().cast("array<string>")
            ),
        ).alias("_p"),
    )
    t = t_rows.groupBy(F.col("GEOID").alias("id")).agg(
        F.flatten(F.collect_list("_p")).alias("_p"), F.count(F.lit(1)).alias("_rows")
    )
    t = t.select(
        F.lit("tract").alias("layer"),
        "id",
        F.concat("_p", F.when(F.col("_rows") > 1, F.array(F.lit("repeated_row"))).otherwise(F.array().cast("array<string>"))).alias("_p"),
    )
    z_rows = zones.select("nta_code", "nta_name", geom_problems("geometry").alias("_p"))
    per_name = z_rows.groupBy("nta_code", "nta_name").agg(
        F.flatten(F.collect_list("_p")).alias("_p"), F.count(F.lit(1)).alias("_rows")
    )
    z = per_name.groupBy(F.col("nta_code").alias("id")).agg(
        F.flatten(F.collect_list("_p")).alias("_p"),
        F.max("_rows").alias("_rows"),
        F.countDistinct("nta_name").alias("_names"),
    )
    none = F.array().cast("array<string>")
    z = z.select(
        F.lit("zone").alias("layer"),
        "id",
        F.concat(
            "_p",
            F.when(F.col("_rows") > 1, F.array(F.lit("repeated_row"))).otherwise(none),
            F.when(F.col("_names") > 1, F.array(F.lit("name_conflict"))).otherwise(none),
        ).alias("_p"),
    )
    both = t.unionByName(z)
    return both.select("layer", "id", F.array_sort(F.array_distinct("_p")).alias("problems")).where(F.size("problems") > 0)


def boundary_quality(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Problem report for both layers; rows with problems are also written to
    a quarantine table (parquet, partitioned by layer)."""
    tracts = read_tracts(spark, folder)
    zones = read_zones(spark, folder)
    report = boundary_problems(tracts, zones)
    target = quarantine or run_dir(spark, "boundary_quarantine")
    bad_t = tracts.join(report.where("layer = 'tract'").select(F.col("id").alias("GEOID"), "problems"), "GEOID", "left_semi")
    bad_z = zones.join(report.where("layer = 'zone'").select(F.col("id").alias("nta_code")), "nta_code", "left_semi")
    bad_t.write.parquet(f"{target}/tract")
    bad_z.write.parquet(f"{target}/zone")
    return report


def reproject_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Every tract boundary in state-plane feet (EPSG:2263)."""
    return read_tracts(spark, folder).select("GEOID", to_state_plane("geometry").alias("geometry"))


def reproject_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Tract boundaries projected to state-plane feet and back to degrees
    (srid 4326): the round trip of every tract."""
    from zonal.functions.crs import to_wgs84

    return reproject_forward(spark, folder).select("GEOID", to_wgs84("geometry").alias("geometry"))


def tract_features(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Every distinct tract boundary as a GeoJSON feature line; written as
    line-delimited text files and returned as (GEOID, feature)."""
    from zonal.operators.export import standard_feature, write_lines

    tracts = read_tracts(spark, folder).dropDuplicates(["GEOID"])
    out = tracts.select("GEOID", standard_feature(["GEOID", "NAME", "ALAND", "AWATER"]).alias("feature"))
    target = f"{output or run_dir(spark, 'tract_features')}/features"
    write_lines(out, "feature", target)
    return spark.read.text(target).select(
        F.get_json_object("value", "$.properties.GEOID").alias("GEOID"), F.col("value").alias("feature")
    )


def county_feature_collections(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """One GeoJSON FeatureCollection per county, written one file per county.

    A collection is a single JSON document, so each county's features meet
    in one task; counties are bounded in size by census design."""
    from zonal.operators.export import collections, standard_feature

    tracts = read_tracts(spark, folder).dropDuplicates(["GEOID"])
    feats = tracts.select("STATEFP", "COUNTYFP", standard_feature(["GEOID", "NAME"]).alias("feature"))
    coll = collections(feats, ["STATEFP", "COUNTYFP"])
    target = output or run_dir(spark, "county_collections")
    # the table keeps codes as text columns; only the files are laid out per county
    coll.write.parquet(f"{target}/table")
    written = spark.read.schema("STATEFP string, COUNTYFP string, features bigint, collection string").parquet(
        f"{target}/table"
    )
    written.select("STATEFP", "COUNTYFP", "collection").repartition("STATEFP", "COUNTYFP").write.partitionBy("STATEFP", "COUNTYFP").text(f"{target}/geojson")
    return written.select("STATEFP", "COUNTYFP", F.col("features").cast("long").alias("features"), "collection")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("archive_id long, archive string, content binary").parquet(f"{folder}/boundary_archives.parquet")


def archive_members(spark: SparkSession, folder: str) -> DataFrame:
    """Every file inside the landed boundary archives, with its size."""
    ship_package(spark)
    return zip_members(read_archives(spark, folder)).select("archive", "member", F.length("content").cast("long").alias("bytes"))


def archived_tracts(spark: SparkSession, folder: str) -> DataFrame:
    """Tract boundaries of the earlier layer, decoded from the landed archives."""
    ship_package(spark)
    return shapefile_scan(read_archives(spark, folder)).dropDuplicates(["GEOID"])


def county_outlines(spark: SparkSession, folder: str) -> DataFrame:
    """Outline of every county: the union of its tracts, with their number, area and perimeter in degrees."""
    ship_package(spark)
    county = ["STATEFP", "COUNTYFP"]
    tracts = read_tracts(spark, folder).where(~is_empty("geometry")).select(*county, "GEOID", "geometry")
    counts = tracts.groupBy(*county).agg(F.countDistinct("GEOID").alias("tracts"))
    return outlines(tracts, county, "GEOID").join(counts, county).select(*county, "tracts", "area", "perimeter", as_geometry("coords").alias("geometry"))


def simplified_tract_map(spark: SparkSession, folder: str, tolerance: float = 0.00005) -> DataFrame:
    """Both tract layers with as few vertices as their borders need; neighbours keep a common border."""
    ship_package(spark)
    current = read_tracts(spark, folder).select(F.lit("current").alias("layer"), "GEOID", "geometry")
    earlier = archived_tracts(spark, folder).select(F.lit("earlier").alias("layer"), "GEOID", "geometry")
    tracts = cut_lineage(current.unionByName(earlier).where(~is_empty("geometry")).dropDuplicates(["layer", "GEOID"]))
    lighter = simplify(tracts, ["layer", "GEOID"], ["layer"], tolerance).withColumn("lighter", as_geometry("coords"))
    return tracts.join(lighter, ["layer", "GEOID"]).select(
        "layer", "GEOID", n_vertices("geometry").alias("vertices_before"), n_vertices("lighter").alias("vertices"), F.col("lighter").alias("geometry"))


def nearest_zone(spark: SparkSession, folder: str, tie: float = 0.01) -> DataFrame:
    """The nearest zone of every tract that lies in none, by the tract's published point, in US survey feet.

    Zones at most ``tie`` feet farther than the nearest have a row each."""
    ship_package(spark)
    tracts, zones = read_tracts(spark, folder), read_zones(spark, folder)
    lost = _interior_points(tracts).join(spatial.within_matches(tracts, zones), "GEOID", "left_anti")
    x, y = forward_xy(F.col("x"), F.col("y"))
    points = lost.select("GEOID", x.alias("x"), y.alias("y"))
    projected = cut_lineage(zones.where(~is_empty("geometry")).dropDuplicates(ZONE).select(*ZONE, to_state_plane("geometry").alias("geometry")))
    return nearest(points, projected, "GEOID", ZONE, tie)


def repaired_layer(spark: SparkSession, tracts: DataFrame) -> DataFrame:
    """Every tract of a layer with its true shape, whether it was faulty, and its area in square degrees."""
    ship_package(spark)
    # spread first: copies then meet without another shuffle, and every core gets shapes
    present = tracts.where(~is_empty("geometry")).repartition(spatial.refine_partitions(tracts), "GEOID").dropDuplicates(["GEOID"])
    return repair(present, ["GEOID"]).select("GEOID", "faulty", "area", as_geometry("coords").alias("geometry"))
