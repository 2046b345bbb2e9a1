-- Constant-price zone map from landed rows: one row per distinct zone, rent_<year>
-- rounded half to even.  Reads the landed tables plus a view `crosswalk` (GEOID,
-- nta_code, nta_name) of tract-zone containment pairs, which SQL cannot compute itself.
WITH wide AS (
    PIVOT (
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
), m AS (
    SELECT z.nta_code, z.nta_name, z.year, quantile_cont(z.value, 0.5) * (b.cpi / i.cpi) AS median_base
    FROM zoned z JOIN price_index i ON i.year = z.year JOIN price_index b ON b.year = 2025
    WHERE z.year BETWEEN 2009 AND 2023
    GROUP BY z.nta_code, z.nta_name, z.year, b.cpi, i.cpi
)
        SELECT nta_code, nta_name, 'rent_' || year AS col, round_even(median_base, 0) AS v FROM m WHERE median_base IS NOT NULL
    ) ON col USING first(v) GROUP BY nta_code, nta_name
), zones AS (
    SELECT DISTINCT nta_code, nta_name FROM zone_boundaries
)
SELECT z.nta_code, z.nta_name, w.* EXCLUDE (nta_code, nta_name)
FROM zones z LEFT JOIN wide w ON w.nta_code = z.nta_code AND w.nta_name = z.nta_name
