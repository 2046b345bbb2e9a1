"""zonal: roll yearly small-area survey measures up to larger zones on Spark.

The library loads landed survey responses and estimate rows, tract and zone
boundary layers and a price index; assigns tracts to zones with a distributed
polygon-containment join; computes exact zone-year medians; restates them in
base-year prices; pivots years into columns and exports map-ready GeoJSON.

Every operator is a DataFrame -> DataFrame (or Column -> Column) function.
Sub-packages:

* ``sources``   - declared schemas and readers for the landed tables, response
                  decoding, archive and shapefile scans.
* ``functions`` - column expressions: estimate parsing, tract keys, geometry
                  helpers, map projection, exact quantiles.
* ``operators`` - current-row selection, price index checks, containment and
                  the spatial join, zone rollups, pivots, GeoJSON export.
* ``plans``     - whole jobs that read a folder of tables and return a result.
* ``streaming`` - Structured Streaming versions of the ingest and upsert jobs.
"""
