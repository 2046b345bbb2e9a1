"""Zone analytics against reference SQL, given the same tract-zone crosswalk."""

from __future__ import annotations

import duckdb
import pytest
from conftest import normalized, spark_rows

from zonal.operators import spatial
from zonal.plans import zones as Z
from zonal.sources.tables import read_tracts, read_zones

JOBS = {
    "zone_median": Z.zone_median,
    "zone_quartiles": Z.zone_quartiles,
    "zone_year_change": Z.zone_year_change,
    "zone_rent_trend": Z.zone_rent_trend,
    "top_zones_by_growth": Z.top_zones_by_growth,
    "zone_rank_by_year": Z.zone_rank_by_year,
    "rollup_to_zones": Z.rollup_to_zones,
    "constant_prices": Z.constant_prices,
    "rollup_levels": Z.rollup_levels,
    "unmatched_observations": Z.unmatched_observations,
    "estimates_zone_price_map": Z.estimates_zone_price_map,
    "zone_coverage": Z.zone_coverage,
    "wide_panel": Z.wide_panel,
}
NEEDS_INDEX = {
    "zone_year_change", "zone_rent_trend", "top_zones_by_growth", "zone_rank_by_year", "constant_prices",
    "estimates_zone_price_map", "wide_panel",
}


@pytest.fixture(scope="module", params=["small", "odd"])
def setup(request, spark, tmp_path_factory):
    folder = request.getfixturevalue(request.param)
    path = str(tmp_path_factory.mktemp("crosswalk") / "cw.parquet")
    spatial.within_matches(read_tracts(spark, folder), read_zones(spark, folder)).toPandas().to_parquet(path)
    return request.param, folder, path


def _duck(sql: str, folder: str, crosswalk: str) -> list:
    con = duckdb.connect()
    for t in ["survey_estimates", "survey_responses", "price_index", "tract_boundaries", "zone_boundaries"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    con.execute(f"CREATE VIEW crosswalk AS SELECT * FROM read_parquet('{crosswalk}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return normalized(rows)


def test_a_stored_crosswalk_gives_the_same_results(spark, small):
    from zonal.operators import rollup

    stored = rollup.zone_crosswalk(read_tracts(spark, small), read_zones(spark, small), named_only=False).cache()
    for job in (Z.zone_median, Z.rollup_levels, Z.zone_coverage):
        assert spark_rows(job(spark, small, crosswalk=stored)) == spark_rows(job(spark, small))
