-- Usable, no-estimate, missing and invalid current values per county and year.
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
SELECT state, county, year, count(*) AS tracts,
  count(*) FILTER (WHERE value IS NOT NULL AND value NOT IN (-999999999, -888888888, -666666666, -555555555, -333333333, -222222222)) AS usable,
  count(*) FILTER (WHERE value IN (-999999999, -888888888, -666666666, -555555555, -333333333, -222222222)) AS no_estimate,
  count(*) FILTER (WHERE estimate_text IS NULL) AS missing,
  count(*) FILTER (WHERE estimate_text IS NOT NULL AND value IS NULL) AS invalid
FROM parsed GROUP BY state, county, year
