"""Boundary checks on hand-made broken rows (made up for the test)."""

from __future__ import annotations

from builders import box, tract_row, write_tables

from zonal.plans.boundaries import boundary_quality, tract_extents


def test_problems_are_found(spark, tmp_path):
    folder = str(tmp_path / "q")
    good = box(0, 0, 1, 1)
    clockwise = ("Polygon", 4269, [[[[0.0, 0.0], [0.0, 1.0], [1.0, 1.0], [1.0, 0.0], [0.0, 0.0]]]])
    unclosed = ("Polygon", 4269, [[[[0.0, 0.0], [1.0, 0.0], [1.0, 1.0], [0.0, 1.0]]]])
    short = ("Polygon", 4269, [[[[0.0, 0.0], [1.0, 0.0], [0.0, 0.0]]]])
    ccw_hole = ("Polygon", 4269, [[box(0, 0, 4, 4)[2][0][0], [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]]])
    mismatch = list(tract_row("17031000006", good))
    mismatch[3] = "17031999999"
    write_tables(
        spark,
        folder,
        tract_boundaries=[
            tract_row("17031000001", good),
            tract_row("17031000002", clockwise),
            tract_row("17031000003", unclosed),
            tract_row("17031000004", None),
            tract_row("17031000005", ("Polygon", 4269, [])),
            tuple(mismatch),
            tract_row("17031000007", short),
            tract_row("17031000008", ccw_hole),
            tract_row("17031000009", good),
            tract_row("17031000009", good),
        ],
        zone_boundaries=[("Z1", "One", good), ("Z1", "one", good), ("Z2", "Two", good), ("Z2", "Two", good), ("Z3", None, None)],
    )
    got = {(r["layer"], r["id"]): r["problems"] for r in boundary_quality(spark, folder, str(tmp_path / "quarantine")).collect()}
    assert got == {
        ("tract", "17031000002"): ["shell_clockwise"],
        ("tract", "17031000003"): ["unclosed_ring"],
        ("tract", "17031000004"): ["null_geometry"],
        ("tract", "17031000005"): ["empty_geometry"],
        ("tract", "17031999999"): ["code_mismatch"],
        ("tract", "17031000007"): ["short_ring"],
        ("tract", "17031000008"): ["hole_counterclockwise"],
        ("tract", "17031000009"): ["repeated_row"],
        ("zone", "Z1"): ["name_conflict"],
        ("zone", "Z2"): ["repeated_row"],
        ("zone", "Z3"): ["null_geometry"],
    }
    quarantined = spark.read.parquet(str(tmp_path / "quarantine" / "tract")).select("GEOID").distinct().count()
    assert quarantined == 8
    ext = {r["GEOID"]: r for r in tract_extents(spark, folder).collect()}
    assert "17031000004" not in ext and "17031000005" not in ext
    assert (ext["17031000008"]["xmax"], ext["17031000008"]["n_vertices"]) == (4.0, 10)
