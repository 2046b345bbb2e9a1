"""Decoding landed survey API responses.

A successful body is a JSON array of arrays: row 0 is the header, later rows
are data.  Column order differs between responses, so every field is looked
up by name in that response's own header.  Decoding is a JVM-side
``from_json`` plus ``posexplode``; no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonal.functions.text import null_codes, parse_estimate

BODY_SCHEMA = "array<array<string>>"
EXPECTED_HEADER = ["NAME", "B25064_001E", "state", "county", "tract"]
FIELDS = ["NAME", "B25064_001E", "state", "county", "tract"]


def parsed_body(body: Column | str = "body") -> Column:
    body = F.col(body) if isinstance(body, str) else body
    return F.from_json(body, BODY_SCHEMA)


def _field(header: Column, row: Column, name: str) -> Column:
    pos = F.array_position(header, F.lit(name)).cast("int")
    return F.when(pos > 0, F.try_element_at(row, pos))


def _malformed(parsed: Column) -> Column:
    return parsed.isNull() | (F.size(parsed) < 1) | F.exists(parsed, lambda r: r.isNull())


def body_rows(responses: DataFrame, keep: Sequence[str] = ("response_id",), required: Sequence[str] = ()) -> DataFrame:
    """One row per data row of each response body, fields by header name.

    ``keep`` names response columns carried along.  A body that is not a JSON
    array of arrays, or whose header lacks a ``required`` field, fails the job
    when evaluated; the error names the response id only (never the url)."""
    parsed = responses.select(*keep, parsed_body().alias("_doc"))
    bad = _malformed(F.col("_doc"))
    for name in required:
        bad = bad | (F.array_position(F.col("_doc")[0], F.lit(name)) == 0)
    checked = parsed.withColumn(
        "_doc",
        F.when(
            bad,
            F.raise_error(
                F.concat(F.lit("malformed survey response body, response_id="), F.col("response_id").cast("string"))
            ),
        ).otherwise(F.col("_doc")),
    )
    header = F.col("_doc")[0]
    rows = checked.select(
        *keep,
        header.alias("_header"),
        F.posexplode(F.slice(F.col("_doc"), 2, F.greatest(F.size("_doc") - 1, F.lit(0)))).alias("_pos", "_row"),
    )
    return rows.select(
        *keep,
        (F.col("_pos") + 1).cast("int").alias("row_number"),
        *[_field(F.col("_header"), F.col("_row"), f).alias(f) for f in FIELDS],
    )


def observations(responses: DataFrame, counties: Sequence[str] | None = None, null_values=()) -> DataFrame:
    """(geoid, year, B25064_001E double) from successful responses.

    The key uses the body's state when its header has one, else the state
    the request asked for."""
    ok = responses.where(F.col("http_status") == 200)
    rows = body_rows(
        ok.withColumnRenamed("state", "_req_state"),
        keep=("response_id", "year", "_req_state"),
        required=("B25064_001E", "county", "tract"),
    )
    if counties is not None:
        rows = rows.where(F.col("county").isin(*counties))
    value = null_codes(parse_estimate("B25064_001E"), null_values)
    state = F.coalesce(F.col("state"), F.col("_req_state"))
    return rows.select(
        F.concat(state, F.col("county"), F.col("tract")).alias("geoid"),
        "year",
        value.alias("B25064_001E"),
    )


def rejects(responses: DataFrame) -> DataFrame:
    """Failed responses (status 400 or more) with a 500-character excerpt."""
    return responses.where(F.col("http_status") >= 400).select(
        "response_id",
        "year",
        "state",
        F.col("http_status").alias("status"),
        F.substring("body", 1, 500).alias("body_head"),
    )


def scoped(responses: DataFrame, years: tuple[int, int], state: str | None) -> DataFrame:
    """Responses of a year range and (optionally) one state; pushes down to the scan."""
    cond = F.col("year").between(years[0], years[1])
    if state is not None:
        cond = cond & (F.col("state") == F.lit(state))
    return responses.where(cond)
