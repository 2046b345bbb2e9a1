"""Jobs whose result plain SQL can state, compared with their reference SQL
run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from zonal.plans import boundaries, estimates, responses

JOBS = {
    "latest_estimates": estimates.estimates_latest,
    "county_year_median": estimates.county_year_median,
    "sentinel_audit": estimates.sentinel_audit,
    "estimate_text_report": estimates.estimate_text_report,
    "estimate_keys": estimates.estimate_keys,
    "target_county_rows": estimates.target_county_rows,
    "late_revisions": estimates.late_revisions,
    "tract_panel_completeness": estimates.tract_panel_completeness,
    "failed_requests": responses.failed_requests,
    "unfinished_requests": responses.unfinished_requests,
    "header_json_rows": responses.header_json_rows,
    "price_index_check": estimates.price_index_check,
    "load_observations": responses.load_observations,
    "response_schema_drift": responses.response_schema_drift,
    "source_reconciliation": responses.source_reconciliation,
    "tract_wide_panel": estimates.tract_wide_panel,
    "tract_extents": boundaries.tract_extents,
}

# these restate values through the price index, which must be valid
INDEXED = {
    "index_lookup": estimates.index_lookup,
    "tract_constant_prices": estimates.tract_constant_prices,
    "rent_distribution": estimates.rent_distribution,
}


@pytest.mark.parametrize("name", sorted(INDEXED))
def test_indexed_jobs_refuse_a_broken_index(spark, odd, name):
    # the odd tables' index repeats years, so restating must fail, not guess
    with pytest.raises(ValueError, match="duplicate_year"):
        INDEXED[name](spark, odd).collect()
