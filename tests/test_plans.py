"""Plan shape checks: rollups stay in the JVM and filters reach the scans."""

from __future__ import annotations

from pyspark.sql import functions as F

from zonal.operators import rollup
from zonal.operators.estimates import current_estimates
from zonal.operators.prices import price_factors
from zonal.sources.tables import read_estimates, read_price_index, read_responses
from zonal.sources import responses as R

PYTHON_NODES = ("MapInArrow", "ArrowEvalPython", "BatchEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


def test_rollup_and_restatement_have_no_python(spark, small):
    cur = current_estimates(read_estimates(spark, small), (2009, 2023))
    crosswalk = spark.createDataFrame([("17031000001", "Z", "Zone")], "GEOID string, nta_code string, nta_name string")
    med = rollup.zone_year_medians(rollup.attach_zones(cur, crosswalk), "value", out="m")
    restated = rollup.restate(med, price_factors(read_price_index(spark, small), 2025, range(2009, 2024)), "m", "m_base")
    wide = restated.groupBy("nta_code", "nta_name").pivot("year", [2009, 2010]).agg(F.avg("m_base"))
    plan = _plan(wide)
    assert not any(node in plan for node in PYTHON_NODES)


def test_year_and_state_filters_reach_the_scans(spark, small):
    plan = _plan(current_estimates(read_estimates(spark, small), (2009, 2023)))
    assert "PushedFilters: [IsNotNull(year), GreaterThanOrEqual(year,2009), LessThanOrEqual(year,2023)]" in plan
    resp = R.scoped(read_responses(spark, small), (2009, 2023), "17")
    plan = _plan(R.observations(resp, ["031"]))
    assert "EqualTo(state,17)" in plan and "GreaterThanOrEqual(year,2009)" in plan and "EqualTo(http_status,200)" in plan
