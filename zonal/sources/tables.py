"""Declared schemas and readers for the landed tables.

Every table is read with an explicit schema: codes with leading zeros stay
text and nothing depends on inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

GEOMETRY = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("srid", T.IntegerType()),
        T.StructField(
            "coords",
            T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType())))),
        ),
    ]
)

SURVEY_RESPONSES = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

SURVEY_ESTIMATES = T.StructType(
    [
        T.StructField("NAME", T.StringType()),
        T.StructField("B25064_001E", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("tract", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

TRACT_BOUNDARIES = T.StructType(
    [
        T.StructField("STATEFP", T.StringType()),
        T.StructField("COUNTYFP", T.StringType()),
        T.StructField("TRACTCE", T.StringType()),
        T.StructField("GEOID", T.StringType()),
        T.StructField("NAME", T.StringType()),
        T.StructField("NAMELSAD", T.StringType()),
        T.StructField("MTFCC", T.StringType()),
        T.StructField("FUNCSTAT", T.StringType()),
        T.StructField("ALAND", T.LongType()),
        T.StructField("AWATER", T.LongType()),
        T.StructField("INTPTLAT", T.StringType()),
        T.StructField("INTPTLON", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

ZONE_BOUNDARIES = T.StructType(
    [
        T.StructField("nta_code", T.StringType()),
        T.StructField("nta_name", T.StringType()),
        T.StructField("geometry", GEOMETRY),
    ]
)

PRICE_INDEX = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("cpi", T.DoubleType()),
    ]
)

# Tables the jobs write and read back.
OBSERVATIONS = T.StructType(
    [
        T.StructField("geoid", T.StringType()),
        T.StructField("B25064_001E", T.DoubleType()),
        T.StructField("year", T.IntegerType()),
    ]
)
REJECTS = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body_head", T.StringType()),
    ]
)
CROSSWALK = T.StructType(
    [
        T.StructField("GEOID", T.StringType()),
        T.StructField("nta_code", T.StringType()),
        T.StructField("nta_name", T.StringType()),
    ]
)

SCHEMAS = {
    "survey_responses": SURVEY_RESPONSES,
    "survey_estimates": SURVEY_ESTIMATES,
    "tract_boundaries": TRACT_BOUNDARIES,
    "zone_boundaries": ZONE_BOUNDARIES,
    "price_index": PRICE_INDEX,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one landed table from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def read_responses(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_responses")


def read_estimates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "survey_estimates")


def read_tracts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tract_boundaries")


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "zone_boundaries")


def read_price_index(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "price_index")


def read_price_index_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed ``year,cpi`` CSV, bound by column name, not position."""
    raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
    return raw.select(
        raw["year"].try_cast("int").alias("year"),
        raw["cpi"].try_cast("double").alias("cpi"),
    )
