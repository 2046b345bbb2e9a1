"""Fetching survey API responses as a partitioned Spark source.

``request_manifest`` lists one request per survey year and state;
``fetch_responses`` spreads the manifest over tasks (the partition count caps
concurrent requests) and calls a transport for each request inside Arrow
batches, yielding rows shaped like the landed ``survey_responses`` table.

The transport is injectable: ``http_transport`` does real HTTPS requests
with certificate verification and a timeout; tests pass a fake.  The API key
lives only inside the transport's closure: it is never a column, and errors
name the request url without it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# (url) -> (http_status, content_type, body)
Transport = Callable[[str], tuple[int, str, str]]

FETCHED = T.StructType(
    [
        T.StructField("year", T.IntegerType()),
        T.StructField("state", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("http_status", T.IntegerType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)


def request_manifest(
    spark: SparkSession,
    first_year: int,
    last_year: int,
    states: Sequence[str],
    url_template: str,
    variables: Sequence[str] = ("NAME", "B25064_001E"),
    geography: str = "tract:*",
) -> DataFrame:
    """One row per (year, state) with its request url (no credentials).

    ``url_template`` holds ``{year}`` for the dataset path, e.g.
    ``https://host/data/{year}/five-year``."""
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    st = spark.createDataFrame([(s,) for s in states], "state string")
    base = F.replace(F.lit(url_template), F.lit("{year}"), F.col("year").cast("string"))
    query = F.concat(
        F.lit("?get="), F.lit(",".join(variables)), F.lit("&for="), F.lit(geography), F.lit("&in=state:"), F.col("state")
    )
    return years.crossJoin(st).select("year", "state", F.concat(base, query).alias("url"))


def http_transport(api_key: str | None = None, timeout: float = 60.0) -> Transport:
    """HTTPS GET with certificate verification; the key is added here only."""

    def get(url: str) -> tuple[int, str, str]:
        import urllib.error
        import urllib.request

        full = url + (f"&key={api_key}" if api_key else "")
        try:
            with urllib.request.urlopen(full, timeout=timeout) as r:
                return r.status, r.headers.get("Content-Type", ""), r.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as e:
            return e.code, e.headers.get("Content-Type", "") if e.headers else "", e.read().decode("utf-8", "replace")
        except Exception as e:  # connection errors and timeouts: report without the key
            raise RuntimeError(f"request failed for {url}: {type(e).__name__}") from None

    return get


def _fetch(transport: Transport):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            out = {k: [] for k in FETCHED.names}
            for year, state, url in zip(*(b.column(c).to_pylist() for c in ("year", "state", "url"))):
                status, ctype, body = transport(url)
                out["year"].append(year)
                out["state"].append(state)
                out["url"].append(url)
                out["http_status"].append(int(status))
                out["content_type"].append(ctype)
                out["fetched_at"].append(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
                out["body"].append(body)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema(
                    [("year", pa.int32()), ("state", pa.string()), ("url", pa.string()), ("http_status", pa.int32()),
                     ("content_type", pa.string()), ("fetched_at", pa.timestamp("us")), ("body", pa.string())]
                ),
            )

    return run


def fetch_responses(manifest: DataFrame, transport: Transport, concurrency: int = 8) -> DataFrame:
    """Fetch every manifest request; ``concurrency`` tasks run at once at most.

    Rows carry a ``response_id`` derived from the url and fetch time.  Persist
    or write the result before further use so later actions do not fetch
    again."""
    fetched = manifest.repartition(concurrency).mapInArrow(_fetch(transport), FETCHED)
    return fetched.select(F.xxhash64("url", "fetched_at").alias("response_id"), *FETCHED.names)
