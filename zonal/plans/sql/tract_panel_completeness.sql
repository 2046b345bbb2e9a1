-- Usable years, first/last usable year and gaps per tract (2009-2023).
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
SELECT geoid, CAST(count(DISTINCT CASE WHEN value >= 0 THEN year END) AS INTEGER) AS years,
  min(CASE WHEN value >= 0 THEN year END) AS first_year, max(CASE WHEN value >= 0 THEN year END) AS last_year,
  CAST(coalesce(max(CASE WHEN value >= 0 THEN year END) - min(CASE WHEN value >= 0 THEN year END) + 1 - count(DISTINCT CASE WHEN value >= 0 THEN year END), 0) AS INTEGER) AS gaps
FROM parsed WHERE year BETWEEN 2009 AND 2023 GROUP BY geoid
