-- Tracts held, reported and usable per zone and year (2009-2023).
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
), zoned AS (
    SELECT DISTINCT p.geoid, p.year, p.value, c.nta_code, c.nta_name
    FROM (SELECT * FROM parsed WHERE year BETWEEN 2009 AND 2023) p JOIN crosswalk c ON c.GEOID = p.geoid
    WHERE c.nta_code IS NOT NULL AND c.nta_name IS NOT NULL
), held AS (
    SELECT nta_code, nta_name, count(DISTINCT GEOID) AS tracts FROM crosswalk
    WHERE nta_code IS NOT NULL AND nta_name IS NOT NULL GROUP BY ALL
)
SELECT z.nta_code, z.nta_name, z.year, h.tracts, count(*) AS reported,
  count(*) FILTER (WHERE z.value IS NOT NULL AND z.value NOT IN (-999999999, -888888888, -666666666, -555555555, -333333333, -222222222)) AS usable,
  count(*) FILTER (WHERE z.value IS NOT NULL AND z.value NOT IN (-999999999, -888888888, -666666666, -555555555, -333333333, -222222222)) / h.tracts AS share
FROM zoned z JOIN held h USING (nta_code, nta_name)
GROUP BY z.nta_code, z.nta_name, z.year, h.tracts
