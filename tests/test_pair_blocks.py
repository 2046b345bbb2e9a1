"""Polygons on their way to the tasks that compare them."""

from __future__ import annotations

import contextlib
import io
import re
from unittest import mock

from pyspark.sql import functions as F

from builders import box
from zonal.operators import spatial
from zonal.session import ship_package


def _layers(spark):
    units = spark.createDataFrame([(f"{i:03d}", box(i % 20, i // 20, i % 20 + 1, i // 20 + 1)) for i in range(400)], "GEOID string, geometry struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>")
    zones = spark.createDataFrame([("big", None, box(0, 0, 20, 20)), ("half", "Half", box(0, 0, 10, 20))], "nta_code string, nta_name string, geometry struct<kind:string,srid:int,coords:array<array<array<array<double>>>>>")
    return units, zones


def test_a_polygon_with_many_pairs_meets_all_of_them(spark):
    ship_package(spark)
    found = spatial.within_matches(*_layers(spark)).collect()
    assert len({r["GEOID"] for r in found if r["nta_code"] == "big"}) == 400 > spatial.BLOCK
    assert len(found) == 600


def test_no_shuffle_carries_both_polygons_of_a_pair(spark):
    ship_package(spark)
    with contextlib.redirect_stdout(io.StringIO()) as shown:
        spatial.containment_pairs(*_layers(spark)).explain("formatted")
    nodes = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", shown.getvalue())
    polygons = [len(re.findall(r"\b(?:u_coords|z_coords|_first|_second)#", node)) for node in nodes]
    assert polygons and max(polygons) == 1


def test_polygons_travel_as_flat_lists_and_come_back_whole(spark):
    square, hole = [[0.0, 0.0], [4.0, 0.0], [4.0, 4.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 2.0], [2.0, 1.0], [1.0, 1.0]]
    shapes = [[[square, hole], [square]], [[hole]], [[square], [], None]]
    rows = spark.createDataFrame([(i, s) for i, s in enumerate(shapes)], "n int, coords array<array<array<array<double>>>>")
    flat = rows.orderBy("n").select(spatial.packed(F.col("coords")).alias("shape"))
    assert not re.search("array<array|array<struct", flat.schema["shape"].dataType.simpleString())
    found = spatial.unpack(flat.toArrow()["shape"].combine_chunks())
    assert [[[ring.tolist() for ring in part] for part in shape] for shape in found] == [[part or [] for part in shape] for shape in shapes]


def test_a_polygon_travels_once_for_zones_that_lie_together(spark):
    ship_package(spark)
    units, _ = _layers(spark)
    zones = units.withColumnRenamed("GEOID", "nta_code").withColumn("nta_name", F.lit(None).cast("string"))
    sent = []
    with_shapes = spatial.with_shapes

    def counted(pairs, *rest):
        sent.append(pairs.count())
        return with_shapes(pairs, *rest)

    with mock.patch.object(spatial, "with_shapes", counted):
        found = spatial.containment_pairs(units, zones, mode="intersects")
    assert found.count() == 58 * 58  # each box meets itself and up to eight others
    assert max(sent) < 2 * 400
