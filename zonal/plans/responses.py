"""Jobs over the landed survey API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonal.operators.estimates import current_estimates
from zonal.plans.params import DEFAULT, RunParams
from zonal.session import run_dir
from zonal.sources import responses as R
from zonal.sources.api import Transport, fetch_responses
from zonal.sources.tables import OBSERVATIONS, read_estimates, read_responses


def header_json_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every data row of every successful response, fields as text by header name."""
    ok = read_responses(spark, folder).where(F.col("http_status") == 200)
    return R.body_rows(ok, keep=("response_id",))


def failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Failed responses with a body excerpt and whether a later attempt succeeded."""
    resp = read_responses(spark, folder)
    ok_last = (
        resp.where(F.col("http_status") == 200).groupBy("url").agg(F.max("fetched_at").alias("_ok_at"))
    )
    failed = resp.where(F.col("http_status") >= 400)
    return failed.join(ok_last, "url", "left").select(
        "response_id",
        "year",
        "state",
        "http_status",
        F.substring("body", 1, 500).alias("body_head"),
        F.coalesce(F.col("_ok_at") > F.col("fetched_at"), F.lit(False)).alias("recovered"),
    )


def response_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Header of each successful response and whether it matches the expected columns."""
    ok = read_responses(spark, folder).where(F.col("http_status") == 200)
    doc = R.parsed_body()
    expected = F.array(*[F.lit(c) for c in R.EXPECTED_HEADER])
    with_doc = ok.select("response_id", "year", "state", doc.alias("_doc"))
    header = F.col("_doc")[0]
    return with_doc.select(
        "response_id",
        "year",
        "state",
        header.alias("header"),
        (F.size("_doc") - 1).cast("int").alias("data_rows"),
        (F.array_sort(header) == F.array_sort(expected)).alias("same_columns"),
        (header == expected).alias("same_order"),
    )


def unfinished_requests(spark: SparkSession, folder: str, params: RunParams = DEFAULT) -> DataFrame:
    """Requests (urls) of the run's years with no successful attempt yet.

    This is the work list for a restarted ingest: requests already fetched
    successfully are not fetched again."""
    resp = read_responses(spark, folder).where(F.col("year").between(params.first_year, params.last_year))
    per_url = resp.groupBy("url").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max((F.col("http_status") == 200).cast("int")).alias("_ok"),
        F.max(F.struct("fetched_at", "response_id", "http_status", "year", "state")).alias("_last"),
    )
    return per_url.where(F.col("_ok") == 0).select(
        "url",
        F.col("_last.year").alias("year"),
        F.col("_last.state").alias("state"),
        "attempts",
        F.col("_last.http_status").alias("last_status"),
        F.col("_last.fetched_at").alias("last_fetched_at"),
    )


def fetch_unfinished(spark: SparkSession, folder: str, transport: Transport, params: RunParams = DEFAULT) -> DataFrame:
    """Responses to the requests that a stopped ingest left open, to be landed beside the others."""
    return fetch_responses(unfinished_requests(spark, folder, params), transport)


def load_observations(
    spark: SparkSession, folder: str, params: RunParams = DEFAULT, output: str | None = None
) -> DataFrame:
    """Ingest responses into the tract-year observation table.

    Writes the observations partitioned by year and a rejects table of failed
    responses, then returns the observations as written."""
    resp = R.scoped(read_responses(spark, folder), params.years, params.state)
    obs = R.observations(resp, params.counties, params.null_values)
    target = output or run_dir(spark, "observations")
    obs.write.partitionBy("year").parquet(f"{target}/observations")
    R.rejects(resp).write.parquet(f"{target}/rejects")
    written = spark.read.schema(OBSERVATIONS).parquet(f"{target}/observations")
    return written.select("geoid", "year", "B25064_001E")


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Tract-years where response values and current landed values disagree."""
    resp = read_responses(spark, folder)
    obs = R.observations(resp)
    from_resp = obs.groupBy("geoid", "year").agg(
        F.array_sort(F.collect_set("B25064_001E")).alias("response_values"),
        F.count(F.lit(1)).alias("response_rows"),
    )
    cur = current_estimates(read_estimates(spark, folder)).select(
        "geoid", "year", F.col("value").alias("current_value"), F.lit(True).alias("_has_current")
    )
    both = from_resp.join(cur, ["geoid", "year"], "full_outer")
    empty = F.array().cast("array<double>")
    values = F.coalesce("response_values", empty)
    rows = F.coalesce("response_rows", F.lit(0)).cast("long")
    has_cur = F.coalesce("_has_current", F.lit(False))
    agree = (
        (rows >= 1)
        & has_cur
        & (
            ((F.size(values) == 1) & values[0].eqNullSafe(F.col("current_value")))
            | ((F.size(values) == 0) & F.col("current_value").isNull())
        )
    )
    return both.where(~agree).select(
        "geoid", "year", values.alias("response_values"), rows.alias("response_rows"), "current_value"
    )
