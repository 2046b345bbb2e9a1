"""Filling gaps from a tract's other years and from touching tracts (made-up rows)."""

from __future__ import annotations

import datetime as dt

from builders import CPI, box, tract_row, write_tables

from zonal.plans.estimates import impute_missing_estimates
from zonal.plans.params import RunParams


def _est(geoid, year, text):
    return (f"Tract {geoid}", text, geoid[:2], geoid[2:5], geoid[5:], year, dt.datetime(2021, 1, 1), 1)


def test_time_then_neighbour_fill(spark, tmp_path):
    folder = str(tmp_path / "t")
    rows = [
        _est("17031000001", 2009, "100"), _est("17031000001", 2010, None), _est("17031000001", 2011, "300"),
        _est("17031000002", 2009, "-666666666"), _est("17031000002", 2010, "N/A"), _est("17031000002", 2011, None),
        _est("17031000003", 2009, "500"), _est("17031000003", 2010, "600"), _est("17031000003", 2011, "700"),
        _est("17031000004", 2009, "1000"),  # far away: not a neighbour of tract 2
    ]
    write_tables(
        spark, folder,
        survey_estimates=rows,
        tract_boundaries=[
            tract_row("17031000001", box(0, 0, 1, 1)),
            tract_row("17031000002", box(1, 0, 2, 1)),
            tract_row("17031000003", box(2, 0, 3, 1)),
            tract_row("17031000004", box(9, 9, 10, 10)),
        ],
        price_index=list(CPI.items()),
    )
    params = RunParams(first_year=2009, last_year=2011)
    got = {(r["geoid"], r["year"]): (r["imputed"], r["method"]) for r in impute_missing_estimates(spark, folder, params).collect()}
    assert got[("17031000001", 2010)] == (200.0, "interpolated")
    assert got[("17031000004", 2011)] == (1000.0, "carried")
    # tract 2 has no usable year: median of tracts 1 and 3 in the same year
    assert got[("17031000002", 2009)] == (300.0, "neighbours")
    assert got[("17031000002", 2010)] == (400.0, "neighbours")
    assert got[("17031000003", 2011)] == (700.0, "observed")
    assert len(got) == 12
