"""Past zone medians against medians taken anew on every day."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

import pytest
from builders import CPI

from zonal.plans.zones import estimates_zone_price_map, zone_rent_history
from zonal.session import cut_lineage
from zonal.sources.tables import SCHEMAS, SURVEY_ESTIMATES, read_estimates

DAY = dt.date(2021, 3, 1)
ZONES = {"A": ["000001", "000002", "000003"], "B": ["000003", "000004"], "C": ["000005"]}


def _rents(rows, zone, day):
    """The 2023 rent of ``zone`` from loads up to ``day``; its factor is 1."""
    latest = {}
    for text, tract, at, batch in sorted(rows, key=lambda r: r[2:]):
        if at.date() <= day:
            latest[tract] = text
    found = [float(latest[t]) for t in ZONES[zone] if latest.get(t)]
    return float(round(median(found))) if found else None


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    """Made-up loads at random moments, with repeats, revisions and values taken back."""
    pick = random.Random(5)
    rows = [(pick.choice(["100", "101", "250", "400", None]), f"00000{pick.randint(1, 4)}",
             dt.datetime.combine(DAY, dt.time(), dt.UTC) + dt.timedelta(hours=pick.randint(0, 600)), batch) for batch in range(60)]
    landed = [("", text, "17", "031", tract, 2023, at, batch) for text, tract, at, batch in rows] + [("", None, "17", "031", "000005", 2023, rows[0][2], 1)]
    folder = str(tmp_path_factory.mktemp("history"))
    spark.createDataFrame(landed + landed[:20], SURVEY_ESTIMATES).write.parquet(f"{folder}/survey_estimates.parquet")
    spark.createDataFrame(list(CPI.items()), SCHEMAS["price_index"]).write.parquet(f"{folder}/price_index.parquet")
    crosswalk = spark.createDataFrame([("17031" + t, z, z) for z, ts in ZONES.items() for t in ts], "GEOID string, nta_code string, nta_name string")
    return rows, zone_rent_history(spark, folder, crosswalk=crosswalk).collect()


def test_every_day_has_the_rent_of_its_loads(history):
    rows, got = history
    for zone in ZONES:
        runs = sorted((r for r in got if r["nta_code"] == zone), key=lambda r: r["valid_from"])
        for day in (DAY + dt.timedelta(days=d) for d in range(-1, 30)):
            shown = [r["rent"] for r in runs if r["valid_from"] <= day and (r["valid_to"] is None or day <= r["valid_to"])]
            assert (shown or [None]) == [_rents(rows, zone, day)]
        assert all((b["valid_from"] - a["valid_to"]).days == 1 and a["rent"] != b["rent"] for a, b in zip(runs, runs[1:]))
        assert (zone == "C") == (not runs)


def test_open_runs_hold_todays_map(spark, small):
    today = {(r["nta_code"], r["nta_name"], y): r[f"rent_{y}"] for r in estimates_zone_price_map(spark, small).collect() for y in range(2009, 2024)}
    rows = cut_lineage(zone_rent_history(spark, small)).collect()
    last = {(r["nta_code"], r["nta_name"], r["year"]): r["rent"] for r in rows if r["valid_to"] is None}
    assert last and last == {k: today[k] for k in last}
    assert all(v is None for k, v in today.items() if k not in last)
    assert min(r["valid_from"] for r in rows) >= read_estimates(spark, small).selectExpr("min(to_date(loaded_at))").first()[0]
