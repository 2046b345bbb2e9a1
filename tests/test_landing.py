"""Tables that grow between runs, tables of many part files, and jobs that stop
half-way (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import body, box, tract_row, write_tables
from zonal.plans.responses import source_reconciliation


def _estimate(tract, text, day, batch, year=2019):
    return ("Tract", text, "17", "031", tract, year, dt.datetime(2020, 12, 1, 2) + dt.timedelta(days=day), batch)


def _response(rows, year=2019):
    return (1, year, "17", "u1", 200, "application/json", dt.datetime(2021, 1, 1), body(rows))


@pytest.fixture
def folder(spark, tmp_path):
    return write_tables(
        spark, str(tmp_path / "tables"),
        survey_estimates=[_estimate("000100", "100", 0, 1)],
        survey_responses=[_response([("17031000100", "100")])],
        tract_boundaries=[tract_row("17031000100", box(0, 0, 1, 1))],
        zone_boundaries=[("Z1", "West", box(0, 0, 2, 1))])


def test_reconciliation_lists_values_that_the_landed_rows_lack(spark, tmp_path):
    folder = write_tables(
        spark, str(tmp_path),
        survey_estimates=[_estimate("000100", "100", 0, 1), _estimate("000200", "N/A", 0, 1), _estimate("000300", None, 0, 1)],
        survey_responses=[_response([("17031000100", "100"), ("17031000200", "250"), ("17031000300", None), ("17031000400", "7")])])
    got = sorted((r["geoid"], r["response_values"], r["current_value"]) for r in source_reconciliation(spark, folder).collect())
    assert got == [("17031000200", [250.0], None), ("17031000400", [7.0], None)]
