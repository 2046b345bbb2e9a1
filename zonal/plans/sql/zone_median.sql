-- Exact median current value per zone and year.
-- Reads the landed tables plus a view `crosswalk` (GEOID, nta_code, nta_name):
-- distinct tract-zone containment pairs, which SQL cannot compute itself.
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
), zoned AS (
    SELECT DISTINCT p.geoid, p.year, p.value, c.nta_code, c.nta_name
    FROM parsed p JOIN crosswalk c ON c.GEOID = p.geoid
    WHERE c.nta_code IS NOT NULL AND c.nta_name IS NOT NULL
)
SELECT nta_code, nta_name, year, quantile_cont(value, 0.5) AS median, count(*) AS n, count(value) AS n_values
FROM zoned GROUP BY ALL
