"""GeoJSON features and collections as text, written by Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.geometry import standard_geojson

# Keep null properties in the written JSON instead of dropping the key.
JSON_OPTIONS = {"ignoreNullFields": "false"}


def standard_feature(properties: Sequence[str], geom: str = "geometry") -> Column:
    """JSON text of a GeoJSON Feature with the given property columns; null
    properties and null geometry are written as JSON null."""
    shown = F.to_json(F.struct(*[F.col(p) for p in properties]), JSON_OPTIONS)
    return F.concat(F.lit('{"type":"Feature","properties":'), shown, F.lit(',"geometry":'),
                    F.coalesce(standard_geojson(geom), F.lit("null")), F.lit("}"))


def write_lines(df: DataFrame, column: str, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write one text line per row (line-delimited GeoJSON) to ``path``, which must not exist."""
    w = df.select(*partition_by, column).write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.text(path)


def collections(df: DataFrame, keys: Sequence[str], feature_col: str = "feature") -> DataFrame:
    """One FeatureCollection text per group of ``keys`` (feature order open)."""
    grouped = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("features"), F.collect_list(feature_col).alias("_f")
    )
    text = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.concat_ws(",", "_f"), F.lit("]}"))
    return grouped.select(*keys, "features", text.alias("collection"))
