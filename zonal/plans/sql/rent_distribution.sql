-- Histogram of usable current values in base-year prices, bands of 250.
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
SELECT p.year, CAST(250 * floor(p.value * (b.cpi / i.cpi) / 250) AS DOUBLE) AS band_start, count(*) AS tracts
FROM parsed p JOIN price_index i ON i.year = p.year JOIN price_index b ON b.year = 2025
WHERE p.year BETWEEN 2009 AND 2023 AND p.value >= 0 GROUP BY ALL
