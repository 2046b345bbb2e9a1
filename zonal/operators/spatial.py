"""Distributed joins of polygons with polygons and points.

Plan shape (filter and refine):

1. Only ids and bounding boxes take part in the search.  A shape's own grid
   level is ``k = ceil(log2(max(width, height)))``, where its box covers at most
   2 x 2 cells of side ``2**k``.  A pair meets at the level of its larger shape,
   so no shape is ever cut into cells finer than itself, however much sizes
   differ.
2. For pairs where the zone's box holds the unit's, the unit has one cell at
   each level: that of its box's lower-left corner.  For boxes that only meet, a
   pair is kept in the cell that holds the lower-left corner of what they share.
3. Polygons are fetched by id for the pairs that remain, and travel once for a
   neighbourhood of zones or a block of pairs in it.  They are compared in Arrow
   batches by the kernels in ``zonal.operators.containment`` and ``zonal.operators.overlap``.

The joins are ordinary equi-joins on the cell or the ids; for those on cells Spark
chooses broadcast or sort-merge from runtime sizes and splits skewed cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonal.functions.geometry import bbox, is_empty
from zonal.operators.containment import all_rings, edges_of, intersects, locate, relate
from zonal.operators.overlap import areas
from zonal.session import cut_lineage, default_parallelism

# Smallest grid level: cells of 2**-60 units; degenerate (zero-extent) boxes
# use it instead of log2(0).
_MIN_LEVEL = -60

CELL = ["_lvl", "_cx", "_cy"]

#: pairs that share one copy of a polygon
BLOCK = 200
#: zones meet their units together with others in a square of 2**NEIGHBOURHOOD times their size
NEIGHBOURHOOD = 3
#: pairs whose polygons a task decodes at once
DECODED = 500


def prepare(df: DataFrame, ids: Sequence[str], geom: str = "geometry", prefix: str = "") -> DataFrame:
    """Distinct ids with their bounding box, written once; null and empty
    geometry (which lies in nothing and holds nothing) is left out."""
    present = df.where(F.coalesce(F.size(F.col(geom).getField("coords")), F.lit(0)) > 0).where(~is_empty(geom))
    boxed = present.select(*ids, bbox(geom).alias("_bb"))
    corners = [F.col(f"_bb.{k}").alias(f"{prefix}{k}") for k in ("xmin", "ymin", "xmax", "ymax")]
    return cut_lineage(boxed.select(*ids, *corners).distinct())


def _level(prefix: str) -> Column:
    ext = F.greatest(F.col(f"{prefix}xmax") - F.col(f"{prefix}xmin"), F.col(f"{prefix}ymax") - F.col(f"{prefix}ymin"))
    return F.greatest(F.ceil(F.log2(ext)).cast("int"), F.lit(_MIN_LEVEL))


def _cell(value: Column, level: Column) -> Column:
    return F.floor(value / F.pow(F.lit(2.0), level.cast("double"))).cast("long")


def _explode_cells(df: DataFrame, prefix: str) -> DataFrame:
    lvl = F.col("_lvl")
    return (
        df.withColumn("_cx", F.explode(F.sequence(_cell(F.col(f"{prefix}xmin"), lvl), _cell(F.col(f"{prefix}xmax"), lvl))))
        .withColumn("_cy", F.explode(F.sequence(_cell(F.col(f"{prefix}ymin"), lvl), _cell(F.col(f"{prefix}ymax"), lvl))))
    )


def _own_cells(df: DataFrame, prefix: str) -> DataFrame:
    return _explode_cells(df.withColumn("_lvl", _level(prefix)), prefix)


def _at_levels_of(df: DataFrame, prefix: str, other: DataFrame, other_prefix: str, from_own: int) -> DataFrame:
    """``df`` once for each level in use by ``other`` that is at least its own plus ``from_own``."""
    levels = F.broadcast(other.select(_level(other_prefix).alias("_lvl")).distinct())  # at most ~1100 values
    return df.crossJoin(levels).where(F.col("_lvl") >= _level(prefix) + from_own)


def candidate_pairs(units: DataFrame, zones: DataFrame, mode: str = "contains") -> DataFrame:
    """Pairs whose boxes nest (``contains``: zone box holds unit box) or meet
    (``intersects``: closed boxes intersect).  Inputs come from ``prepare``
    with prefixes ``u_`` and ``z_``."""
    if mode == "contains":
        # a containing zone is at least as large as the unit
        corner = _at_levels_of(units, "u_", zones, "z_", 0).withColumn(
            "_cx", _cell(F.col("u_xmin"), F.col("_lvl"))).withColumn("_cy", _cell(F.col("u_ymin"), F.col("_lvl")))
        nested = (
            (F.col("z_xmin") <= F.col("u_xmin"))
            & (F.col("z_ymin") <= F.col("u_ymin"))
            & (F.col("z_xmax") >= F.col("u_xmax"))
            & (F.col("z_ymax") >= F.col("u_ymax"))
        )
        return corner.join(_own_cells(zones, "z_"), CELL).where(nested)
    if mode == "intersects":
        larger_zone = _explode_cells(_at_levels_of(units, "u_", zones, "z_", 0), "u_").join(_own_cells(zones, "z_"), CELL)
        larger_unit = _own_cells(units, "u_").join(_explode_cells(_at_levels_of(zones, "z_", units, "u_", 1), "z_"), CELL)
        meet = (
            (F.col("z_xmin") <= F.col("u_xmax"))
            & (F.col("u_xmin") <= F.col("z_xmax"))
            & (F.col("z_ymin") <= F.col("u_ymax"))
            & (F.col("u_ymin") <= F.col("z_ymax"))
        )
        once = (_cell(F.greatest("u_xmin", "z_xmin"), F.col("_lvl")) == F.col("_cx")) & (
            _cell(F.greatest("u_ymin", "z_ymin"), F.col("_lvl")) == F.col("_cy")
        )
        return larger_zone.unionByName(larger_unit).where(meet & once)
    raise ValueError(f"unknown mode {mode!r}")


# ---------------------------------------------------------------- Arrow side


def decode_coords(coords: pa.Array) -> list:
    """Arrow list<list<list<list<double>>>> to per-row lists of parts of
    (n, 2) ring arrays (None for null), without Python objects per vertex."""
    if isinstance(coords, pa.ChunkedArray):
        coords = coords.combine_chunks()
    n = len(coords)
    valid = coords.is_valid().to_numpy(zero_copy_only=False)
    p_off = coords.offsets.to_numpy()
    parts = coords.values
    r_off = parts.offsets.to_numpy()
    rings = parts.values
    v_off = rings.offsets.to_numpy()
    verts = rings.values
    d_off = verts.offsets.to_numpy()
    vals = verts.values.to_numpy(zero_copy_only=False).astype(np.float64)
    starts = d_off[:-1]
    if vals.shape[0]:
        xy = np.column_stack([vals[np.minimum(starts, vals.shape[0] - 1)], vals[np.minimum(starts + 1, vals.shape[0] - 1)]])
    else:
        xy = np.zeros((0, 2))
    out = []
    for i in range(n):
        if not valid[i]:
            out.append(None)
            continue
        geom = []
        for p in range(p_off[i], p_off[i + 1]):
            geom.append([xy[v_off[r] : v_off[r + 1]] for r in range(r_off[p], r_off[p + 1])])
        out.append(geom)
    return out


def packed(coords: Column) -> Column:
    """A polygon as the flat lists of its x and y, the points of each ring and the rings of each part.

    Shuffled rows spend over half of their bytes on the frames of small arrays; this form has four arrays whatever the
    number of points."""
    def flat(lists: Column) -> Column:
        return F.flatten(F.filter(lists, lambda a: a.isNotNull()))

    def sizes(lists: Column) -> Column:
        return F.transform(lists, lambda a: F.when(a.isNull(), 0).otherwise(F.size(a)))

    points = flat(flat(coords))
    x, y = F.transform(points, lambda p: F.get(p, F.lit(0))), F.transform(points, lambda p: F.get(p, F.lit(1)))
    return F.struct(x.alias("x"), y.alias("y"), sizes(flat(coords)).alias("points"), sizes(coords).alias("rings"))


def unpack(shapes: pa.StructArray) -> list:
    """Polygons from :func:`packed`, in the form of :func:`decode_coords`."""
    def cut(items, lengths: np.ndarray) -> list:
        ends = np.cumsum(lengths)
        return [items[end - n:end] for end, n in zip(ends.tolist(), lengths.tolist())]

    x, y, points, rings = (shapes.field(name) for name in ("x", "y", "points", "rings"))
    xy = np.column_stack([c.flatten().to_numpy(zero_copy_only=False) for c in (x, y)])
    parts = cut(cut(xy, points.flatten().to_numpy(zero_copy_only=False)), rings.flatten().to_numpy(zero_copy_only=False))
    return cut(parts, rings.value_lengths().to_numpy(zero_copy_only=False))


def refine_partitions(df: DataFrame) -> int:
    """Partitions for the Python refinement step: enough to keep every core
    busy.  An explicit count, so adaptive execution does not coalesce this
    CPU-heavy (but byte-light) stage into a few tasks."""
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(2 * default_parallelism(spark), shuffle)


def with_shapes(pairs: DataFrame, layer: DataFrame, ids: Sequence[str], name: str) -> DataFrame:
    """``pairs`` with the :func:`packed` polygon of the ``layer`` row that has the same ids."""
    shapes = layer.where(~is_empty("geometry")).select(
        *[F.col(c).alias(f"_{name}_{c}") for c in ids], packed(F.col("geometry.coords")).alias(name))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{name}_{c}")) for c in ids])
    # pairs are the light side, so they are hashed and no polygon is sorted
    return shapes.join(pairs.hint("shuffle_hash"), same).drop(*[f"_{name}_{c}" for c in ids])


def compare(pairs: DataFrame, ids: Sequence[str], first: Sequence[str], layer: DataFrame, layer_ids: Sequence[str], results: str,
            kernel: Callable) -> DataFrame:
    """``ids`` and the ``results`` (a schema) of ``kernel`` for every pair, in Arrow batches.

    The kernel gets a row's ``first`` columns and the polygon that ``layer`` has for its ``layer_ids``, a
    list of parts of ring arrays.  Rows repeated with the same ids are copies, so one of each stays.

    A polygon of ``layer`` travels once for a block of up to ``BLOCK`` pairs and meets them
    where they are compared, so that one with many pairs is neither sent with each nor left to one task.
    """
    pairs = cut_lineage(pairs.select(*ids, *first))
    placed = _in_blocks(pairs, F.struct(*layer_ids), ids)
    shapes = with_shapes(placed.select("_at", *layer_ids).distinct(), layer, layer_ids, "_second").select("_at", "_second")
    tasks = refine_partitions(pairs)
    met = placed.repartition(tasks, "_at").join(shapes.repartition(tasks, "_at").hint("shuffle_hash"), "_at")
    return _measure(met.select(*ids, *first, "_second"), ids, results, kernel)


def _in_blocks(pairs: DataFrame, place: Column, by: Sequence[str], size: int = BLOCK) -> DataFrame:
    """``pairs`` with ``_at``: their ``place`` and, within it, one of its blocks of some ``size`` pairs; rows that agree in ``by`` stay together."""
    placed = pairs.withColumn("_of", place)
    blocks = placed.groupBy("_of").agg(F.ceil(F.count("*") / size).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64(*by), F.col("_blocks")).cast("int")
    return placed.join(blocks, "_of").withColumn("_at", F.struct("_of", block.alias("block"))).drop("_of", "_blocks")


def _measure(met: DataFrame, ids: Sequence[str], results: str, kernel: Callable) -> DataFrame:
    """``ids`` and the ``results`` of ``kernel`` over the other columns of every row; :func:`packed` polygons reach it unpacked."""
    found = T.StructType.fromDDL(results)
    names = [*ids, *found.names]
    given = [c for c in met.columns if c not in ids]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, DECODED):
                b = whole.take(pa.array(range(at, min(at + DECODED, whole.num_rows))))
                inputs = [unpack(b.column(c)) if pa.types.is_struct(b.column(c).type) else b.column(c).to_pylist() for c in given]
                rows = [kernel(*row) for row in zip(*inputs)]
                yield pa.RecordBatch.from_arrays([b.column(c) for c in ids] + [pa.array([row[i] for row in rows]) for i in range(len(found))], names=names)

    return met.mapInArrow(run, T.StructType([met.schema[c] for c in ids] + found.fields)).dropDuplicates(list(ids))


def _compare_layers(units, zones, unit_ids, zone_ids, mode, results, kernel) -> DataFrame:
    """Unit ids, zone ids and the ``results`` of ``kernel`` for every pair of polygons whose boxes nest or meet.

    Zones that lie close together are met in one place, so that a unit's polygon travels once for all of them."""
    near = candidate_pairs(prepare(units, unit_ids, prefix="u_"), prepare(zones, zone_ids, prefix="z_"), mode)
    level = _level("z_") + NEIGHBOURHOOD
    place = F.struct(level.alias("level"), _cell(F.col("z_xmin"), level).alias("x"), _cell(F.col("z_ymin"), level).alias("y"))
    pairs = cut_lineage(near.select(*unit_ids, *zone_ids, place.alias("_place")))
    placed = _in_blocks(pairs, F.col("_place"), unit_ids, 10 * BLOCK)
    of_zone = F.struct(*zone_ids)
    first = with_shapes(placed.groupBy(*unit_ids, "_at").agg(F.collect_list(of_zone).alias("_zones")), units, unit_ids, "_first")
    second = with_shapes(placed.select("_at", *zone_ids).distinct(), zones, zone_ids, "_second")
    tasks = refine_partitions(pairs)
    met = first.repartition(tasks, "_at").join(second.repartition(tasks, "_at").hint("shuffle_hash"), "_at").where(F.array_contains("_zones", of_zone))
    return _measure(met.select(*unit_ids, *zone_ids, "_first", "_second"), [*unit_ids, *zone_ids], results, kernel)


def containment_pairs(
    units: DataFrame,
    zones: DataFrame,
    unit_ids: Sequence[str] = ("GEOID",),
    zone_ids: Sequence[str] = ("nta_code", "nta_name"),
    mode: str = "contains",
) -> DataFrame:
    """(unit ids, zone ids, within, meets) for candidate pairs of distinct
    units and zones with non-empty geometry."""
    return _compare_layers(units, zones, unit_ids, zone_ids, mode, "within boolean, meets boolean", relate)


def shared_areas(
    units: DataFrame,
    zones: DataFrame,
    unit_ids: Sequence[str] = ("GEOID",),
    zone_ids: Sequence[str] = ("nta_code", "nta_name"),
) -> DataFrame:
    """(unit ids, zone ids, common, unit_area, zone_area) for distinct units and
    zones that have area in common; plane areas, holes left out."""
    found = _compare_layers(units, zones, unit_ids, zone_ids, "intersects",
                            "common double, unit_area double, zone_area double", areas)
    return found.where("common > 0")


def within_matches(units: DataFrame, zones: DataFrame, unit_ids=("GEOID",), zone_ids=("nta_code", "nta_name"),
                   slack: float = 0.0) -> DataFrame:
    """Distinct (unit ids, zone ids) where the unit lies within the zone.

    With ``slack``, up to that share of the unit's area may lie outside: borders
    that came through a projection no longer fall exactly on each other."""
    if slack > 0:
        rel = shared_areas(units, zones, unit_ids, zone_ids)
        return rel.where(F.col("common") >= (1 - slack) * F.col("unit_area")).select(*unit_ids, *zone_ids)
    rel = containment_pairs(units, zones, unit_ids, zone_ids, "contains")
    return rel.where("within").select(*unit_ids, *zone_ids)


def spatial_join_within(
    units: DataFrame,
    zones: DataFrame,
    unit_ids=("GEOID",),
    zone_ids=("nta_code", "nta_name"),
    slack: float = 0.0,
) -> DataFrame:
    """Left spatial join: every distinct unit with each zone that wholly
    contains it; a unit in no zone (or without geometry) gets null zone ids."""
    matches = within_matches(units, zones, unit_ids, zone_ids, slack)
    keys = units.select(*unit_ids).distinct()
    return keys.join(matches, list(unit_ids), "left").select(*unit_ids, *zone_ids)


def _holds_point(x: float, y: float, polygon: list) -> tuple[bool]:
    return (bool(locate([x], [y], edges_of(all_rings(polygon)))[0] >= 0),)


def point_zone_matches(
    points: DataFrame,
    zones: DataFrame,
    point_ids=("GEOID",),
    zone_ids=("nta_code", "nta_name"),
    x: str = "x",
    y: str = "y",
) -> DataFrame:
    """(point ids, zone ids) where the zone contains the point, boundary
    included and holes excluded."""
    corners = [F.col(c).alias(name) for name, c in (("u_xmin", x), ("u_ymin", y), ("u_xmax", x), ("u_ymax", y))]
    p = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*point_ids, *corners)
    ids = [*point_ids, *zone_ids]
    near = candidate_pairs(p, prepare(zones, zone_ids, prefix="z_"))
    return compare(near, ids, ["u_xmin", "u_ymin"], zones, zone_ids, "inside boolean", _holds_point).where("inside").select(*ids)


def _touch(a: list, b: list) -> tuple[bool]:
    return (intersects(a, b),)


def touching_pairs(units: DataFrame, unit_id: str = "GEOID", of: DataFrame | None = None) -> DataFrame:
    """(id, neighbour) for distinct units whose closed boundaries meet
    (shared edges or corners); each unordered pair appears in both orders.

    ``of`` holds the ids whose neighbours are wanted, if not all."""
    wanted = units if of is None else units.join(of.select(unit_id).distinct(), unit_id, "left_semi")
    others = units.withColumnRenamed(unit_id, "neighbour")
    found = _compare_layers(wanted, others, [unit_id], ["neighbour"], "intersects", "touch boolean", _touch)
    return found.where(F.col("touch") & (F.col(unit_id) != F.col("neighbour"))).select(unit_id, "neighbour")
