-- Current rows per year lost to a missing boundary or to no containing zone.
-- Reads the landed tables plus a view `crosswalk` (GEOID, nta_code, nta_name) of
-- tract-zone containment pairs, which SQL cannot compute itself.
WITH keyed AS (
    SELECT state || county || tract AS geoid, year, state, county, tract,
           B25064_001E AS estimate_text, loaded_at, batch_id
    FROM survey_estimates
), current_rows AS (
    SELECT * FROM keyed
    QUALIFY row_number() OVER (PARTITION BY geoid, year ORDER BY loaded_at DESC, batch_id DESC) = 1
), parsed AS (
    SELECT *, CASE WHEN regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) <> ''
                    AND NOT isinf(TRY_CAST(regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
               THEN TRY_CAST(regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
    FROM current_rows
)
SELECT year, count(*) AS observations,
  count(*) FILTER (WHERE geoid NOT IN (SELECT GEOID FROM tract_boundaries)) AS no_boundary,
  count(*) FILTER (WHERE geoid IN (SELECT GEOID FROM tract_boundaries) AND geoid NOT IN (SELECT GEOID FROM crosswalk)) AS no_zone,
  count(*) FILTER (WHERE geoid IN (SELECT GEOID FROM crosswalk)) AS mapped
FROM parsed GROUP BY year
