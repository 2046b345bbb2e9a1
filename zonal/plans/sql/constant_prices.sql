-- Zone-year medians restated in base-year (2025) prices.
-- Reads survey_responses plus a view `crosswalk` (GEOID, nta_code, nta_name) of
-- tract-zone containment pairs, which SQL cannot compute itself.
WITH docs AS (
    SELECT year, state AS req_state, CAST(json(body) AS VARCHAR[][]) AS doc
    FROM survey_responses
    WHERE http_status = 200 AND year BETWEEN 2009 AND 2023 AND state = '17'
), body_rows AS (
    SELECT year, req_state, doc[1] AS header, unnest(doc[2:]) AS r FROM docs
), fields AS (
    SELECT year, coalesce(CASE WHEN list_position(header, 'state') > 0 THEN r[list_position(header, 'state')] END, req_state) AS state, CASE WHEN list_position(header, 'county') > 0 THEN r[list_position(header, 'county')] END AS county,
           CASE WHEN list_position(header, 'tract') > 0 THEN r[list_position(header, 'tract')] END AS tract, CASE WHEN list_position(header, 'B25064_001E') > 0 THEN r[list_position(header, 'B25064_001E')] END AS t
    FROM body_rows
), observations AS (
    SELECT state || county || tract AS geoid, year, CASE WHEN regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) <> '' AND NOT isinf(TRY_CAST(regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS B25064_001E
    FROM fields WHERE county IN ('031', '043', '089', '097', '111')
), zone_years AS (
    SELECT c.nta_code, c.nta_name, o.year, quantile_cont(o.B25064_001E, 0.5) AS B25064_001E
    FROM observations o JOIN crosswalk c ON c.GEOID = o.geoid
    WHERE c.nta_code IS NOT NULL AND c.nta_name IS NOT NULL
    GROUP BY c.nta_code, c.nta_name, o.year
)
SELECT z.nta_code, z.nta_name, z.year, z.B25064_001E, z.B25064_001E * (b.cpi / i.cpi) AS rent_adj
FROM zone_years z JOIN price_index i ON i.year = z.year JOIN price_index b ON b.year = 2025
