"""Small hand-made tables for tests; rows are made up, the price index is the published one."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession

from zonal.sources.tables import SCHEMAS

# A consumer price index for 2009-2023 plus a provisional 2025 value.
CPI = {
    2009: 214.537, 2010: 218.056, 2011: 224.939, 2012: 229.594, 2013: 232.957,
    2014: 236.736, 2015: 237.017, 2016: 240.007, 2017: 245.120, 2018: 251.107,
    2019: 255.657, 2020: 258.811, 2021: 270.970, 2022: 292.655, 2023: 305.109,
    2025: 305.109,
}


def box(x0, y0, x1, y1):
    """Polygon geometry struct of an axis-aligned box (counter-clockwise shell)."""
    x0, y0, x1, y1 = (float(v) for v in (x0, y0, x1, y1))
    ring = [[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]
    return ("Polygon", 4269, [[ring]])


def tract_row(geoid, geometry):
    return (geoid[:2], geoid[2:5], geoid[5:], geoid, geoid[5:], "Census Tract " + geoid[5:], "G5020", "S",
            1000, 0, "+0.0", "+0.0", geometry)


def body(rows, header=("NAME", "B25064_001E", "state", "county", "tract")):
    out = [list(header)]
    for geoid, value in rows:
        rec = {"NAME": f"Tract {geoid}", "B25064_001E": value, "state": geoid[:2], "county": geoid[2:5],
               "tract": geoid[5:]}
        out.append([rec[h] for h in header])
    return json.dumps(out)


def write_tables(spark: SparkSession, folder: str, **tables) -> str:
    """Write the given rows as the named landed tables under ``folder``."""
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )
    return folder
