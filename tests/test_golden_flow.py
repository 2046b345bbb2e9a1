"""The whole map flow on a worked example small enough to check by hand."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from builders import CPI, body, box, tract_row, write_tables

from zonal.plans.params import RunParams
from zonal.plans.zones import zone_price_map_run

PARAMS = RunParams(state="36", counties=("005", "047", "061", "081", "085"))

# tract, box, value 2009, value 2023 (made-up values)
TRACTS = [
    ("36005000100", (0, 0, 2, 2), "1000", "1500"),  # shares the zone border
    ("36005000200", (3, 3, 4, 4), "1200", "1501"),  # even count, rounding tie
    ("36005000300", (5, 5, 6, 6), None, "N/A"),  # missing and bad text
    ("36047000100", (11, 1, 12, 2), "-666666666", "2000"),  # no-estimate code
    ("36047000200", (9, 1, 11, 2), "9000", "9000"),  # straddles two zones
    ("36005999900", None, "9000", "9000"),  # no boundary
    ("36001000100", (21, 1, 22, 2), "9000", "9000"),  # county not targeted
]
ZONES = [("Z1", "Zone one", box(0, 0, 10, 10)), ("Z2", "Zone two", box(10, 0, 20, 10)), ("Z3", "Zone three", box(20, 0, 30, 10))]


def _responses(extra=()):
    t = dt.datetime(2024, 1, 1)
    rows = []
    for i, (year, col) in enumerate([(2009, 2), (2023, 3)]):
        url = f"https://example.test/{year}?in=state:36"
        rows.append((i, year, "36", url, 200, "application/json", t, body([(r[0], r[col]) for r in TRACTS])))
    return rows + list(extra)


@pytest.fixture()
def golden(spark, tmp_path):
    folder = str(tmp_path / "tables")
    write_tables(
        spark,
        folder,
        survey_responses=_responses(
            [(9, 2015, "36", "https://example.test/2015?in=state:36", 404, "text/html", dt.datetime(2024, 1, 2), "<html>missing</html>")]
        ),
        tract_boundaries=[tract_row(g, box(*b) if b else None) for g, b, _, _ in TRACTS if g != "36005999900"],
        zone_boundaries=ZONES,
        price_index=[(y, v) for y, v in CPI.items()],
    )
    return folder


def test_golden_values(spark, golden, tmp_path):
    run = zone_price_map_run(spark, golden, PARAMS, output=str(tmp_path / "out"))
    got = {r["nta_code"]: r.asDict() for r in run.features.collect()}
    assert set(got) == {"Z1", "Z2", "Z3"}
    # only years with data get a column (the 404 year drops out)
    assert [c for c in run.features.columns if c.startswith("rent_")] == ["rent_2009", "rent_2023"]
    assert got["Z1"]["rent_2009"] == 1564.0  # 1100 * 305.109 / 214.537
    assert got["Z1"]["rent_2023"] == 1500.0  # 1500.5 rounds to even
    assert got["Z2"]["rent_2009"] == -948116175.0  # the no-estimate code is a number
    assert got["Z2"]["rent_2023"] == 2000.0
    assert got["Z3"]["rent_2009"] is None and got["Z3"]["rent_2023"] is None
    counts = {r["stage"]: r["rows"] for r in run.stage_counts().collect()}
    assert counts["failed_responses"] == 1
    assert counts["features"] == 3


def test_null_values_option_nulls_sentinels(spark, golden, tmp_path):
    params = RunParams(state="36", counties=PARAMS.counties, null_values=(-666666666,))
    run = zone_price_map_run(spark, golden, params, output=str(tmp_path / "out"))
    got = {r["nta_code"]: r.asDict() for r in run.features.collect()}
    assert got["Z2"]["rent_2009"] is None


def test_geojson_keeps_null_properties(spark, golden, tmp_path):
    out = str(tmp_path / "out")
    zone_price_map_run(spark, golden, PARAMS, output=out)
    lines = []
    for root, _, files in os.walk(f"{out}/features"):
        for f in files:
            if f.startswith("part-"):
                with open(os.path.join(root, f)) as fh:
                    lines += [json.loads(x) for x in fh if x.strip()]
    by_code = {f["properties"]["nta_code"]: f for f in lines}
    assert by_code["Z3"]["properties"] == {"nta_code": "Z3", "nta_name": "Zone three", "rent_2009": None, "rent_2023": None}
    assert by_code["Z1"]["geometry"]["type"] == "Polygon"


def test_year_missing_from_index_fails_before_reading(spark, golden, tmp_path):
    params = RunParams(state="36", counties=PARAMS.counties, last_year=2024)
    with pytest.raises(ValueError, match="missing_year"):
        zone_price_map_run(spark, golden, params, output=str(tmp_path / "out"))


def test_missing_base_year_fails(spark, golden, tmp_path):
    params = RunParams(state="36", counties=PARAMS.counties, base_year=2024)
    with pytest.raises(ValueError, match="missing_base"):
        zone_price_map_run(spark, golden, params, output=str(tmp_path / "out"))


def test_html_body_with_status_200_fails(spark, tmp_path):
    folder = str(tmp_path / "bad")
    write_tables(
        spark,
        folder,
        survey_responses=_responses([(7, 2010, "36", "https://example.test/2010", 200, "text/html", dt.datetime(2024, 1, 1), "<html>oops</html>")]),
        tract_boundaries=[tract_row("36005000100", box(0, 0, 2, 2))],
        zone_boundaries=ZONES,
        price_index=list(CPI.items()),
    )
    with pytest.raises(Exception, match="malformed survey response body"):
        zone_price_map_run(spark, folder, PARAMS, output=str(tmp_path / "out"))


def test_index_from_csv_binds_columns_by_name(spark, golden, tmp_path):
    from zonal.sources.tables import read_price_index_csv

    path = tmp_path / "cpi.csv"
    # columns in the other order: binding by position would swap them
    path.write_text("cpi,year\n" + "".join(f"{v},{y}\n" for y, v in CPI.items()))
    index = read_price_index_csv(spark, str(path))
    assert {r["year"]: r["cpi"] for r in index.collect()} == CPI
    run = zone_price_map_run(spark, golden, PARAMS, output=str(tmp_path / "out"), index=index)
    assert {r["nta_code"]: r["rent_2009"] for r in run.features.collect()}["Z1"] == 1564.0


def test_identity_zones(spark, golden):
    from zonal.plans.zones import identity_zone_price_map

    rows = {r["nta_code"]: r.asDict() for r in identity_zone_price_map(spark, golden, PARAMS).collect()}
    # target-county tracts with a boundary, each its own zone
    assert set(rows) == {"36005000100", "36005000200", "36005000300", "36047000100", "36047000200"}
    assert rows["36005000100"]["nta_name"] == "Tract 36005000100"
    factor = CPI[2025] / CPI[2009]
    assert rows["36005000100"]["rent_2009"] == round(1000 * factor)  # Python rounds half to even too
    assert rows["36005000200"]["rent_2023"] == 1501.0
    assert rows["36005000300"]["rent_2009"] is None and rows["36005000300"]["rent_2023"] is None
    assert rows["36047000200"]["rent_2009"] == round(9000 * factor)  # straddling tracts are their own zone here
