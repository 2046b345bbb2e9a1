"""Fetching through an injected transport (no network; responses made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from builders import write_tables

from zonal.plans.responses import fetch_unfinished
from zonal.sources import responses as R
from zonal.sources.api import fetch_responses, http_transport, request_manifest


def test_manifest_and_fetch(spark):
    def fake_transport(url: str):
        # made-up API behaviour: 2010 is missing, other years answer with one tract
        if "/2010/" in url:
            return 404, "text/html", "<html>not found</html>"
        state = url.rsplit("state:", 1)[1]
        header = ["B25064_001E", "NAME", "state", "county", "tract"]
        return 200, "application/json", json.dumps([header, ["1000", "x", state, "031", "000100"]])

    m = request_manifest(spark, 2009, 2011, ["17", "04"], "https://api.example.test/data/{year}/five-year")
    urls = sorted(r["url"] for r in m.collect())
    assert len(urls) == 6 and urls[0].startswith("https://api.example.test/data/2009/five-year?get=NAME,B25064_001E&for=tract:*&in=state:")
    fetched = fetch_responses(m, fake_transport, concurrency=3).cache()
    assert fetched.where("http_status = 404").count() == 2
    obs = R.observations(fetched, counties=["031"]).collect()
    assert sorted((r["geoid"], r["year"]) for r in obs) == [
        ("04031000100", 2009), ("04031000100", 2011), ("17031000100", 2009), ("17031000100", 2011)
    ]


def test_restart_fetches_only_what_is_open(spark, tmp_path):
    at = dt.datetime(2024, 1, 1)
    # made-up attempts: one request failed twice, one was answered at the second attempt
    rows = [(1, 2010, "17", "u/open", 500, "text/html", at, "busy"), (2, 2010, "17", "u/open", 404, "text/html", at, "gone"),
            (3, 2010, "17", "u/done", 500, "text/html", at, "busy"), (4, 2010, "17", "u/done", 200, "application/json", at, "[]")]
    folder = write_tables(spark, str(tmp_path), survey_responses=rows)
    got = fetch_unfinished(spark, folder, lambda url: (200, "application/json", f"[{len(url)}]")).collect()
    assert [(r["url"], r["year"], r["state"], r["http_status"], r["body"]) for r in got] == [("u/open", 2010, "17", 200, "[6]")]


def test_key_never_in_errors():
    # a made-up key, not a real credential
    t = http_transport(api_key="made-up-secret", timeout=0.01)
    with pytest.raises(RuntimeError) as err:
        t("unknown-scheme://nowhere/data?x=1")  # fails before any connection
    assert "made-up-secret" not in str(err.value)
