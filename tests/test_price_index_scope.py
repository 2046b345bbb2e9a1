"""Only the needed years of a price index matter (made-up values)."""

from __future__ import annotations

import datetime as dt

import pytest
from builders import write_tables

from zonal.plans.estimates import index_lookup

ROW = ("Tract", "900", "17", "031", "000100", 2010, dt.datetime(2011, 1, 1), 1)


def test_other_years_may_repeat_and_be_many(spark, tmp_path):
    index = [(2010, 100.0), (2025, 150.0), (1990, 50.0), (1990, 51.0)] + [(y, 1.0) for y in range(3000, 15_000)]
    folder = write_tables(spark, str(tmp_path), survey_estimates=[ROW], price_index=index)
    assert [tuple(r) for r in index_lookup(spark, folder).collect()] == [(2010, 100.0, 1.5)]


@pytest.mark.parametrize("index", [[(2010, 100.0), (2010, 100.0), (2025, 150.0)], [(2025, 150.0)], [(2010, 100.0)]])
def test_needed_years_must_stand_once(spark, tmp_path, index):
    folder = write_tables(spark, str(tmp_path), survey_estimates=[ROW], price_index=index)
    with pytest.raises(ValueError, match="price index"):
        index_lookup(spark, folder)
