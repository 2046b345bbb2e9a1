-- Exact medians per year at state, county and zone level (2009-2023).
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
), cur AS (SELECT * FROM parsed WHERE year BETWEEN 2009 AND 2023),
levels AS (
    SELECT 'state' AS level, state AS id, year, value FROM cur
    UNION ALL SELECT 'county', state || county, year, value FROM cur
    UNION ALL SELECT 'zone', z.nta_code, c.year, c.value
    FROM cur c JOIN (SELECT DISTINCT GEOID, nta_code FROM crosswalk) z ON z.GEOID = c.geoid
)
SELECT level, id, year, quantile_cont(value, 0.5) AS median, count(value) AS n_values FROM levels GROUP BY ALL
