-- Tract-years where response values and current landed values disagree.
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
), docs AS (
    SELECT year, state AS req_state, CAST(json(body) AS VARCHAR[][]) AS doc FROM survey_responses WHERE http_status = 200
), body_rows AS (
    SELECT year, req_state, doc[1] AS header, unnest(doc[2:]) AS r FROM docs
), fields AS (
    SELECT year, coalesce(CASE WHEN list_position(header, 'state') > 0 THEN r[list_position(header, 'state')] END, req_state) AS st, CASE WHEN list_position(header, 'county') > 0 THEN r[list_position(header, 'county')] END AS co, CASE WHEN list_position(header, 'tract') > 0 THEN r[list_position(header, 'tract')] END AS tr,
           CASE WHEN list_position(header, 'B25064_001E') > 0 THEN r[list_position(header, 'B25064_001E')] END AS t
    FROM body_rows
), obs AS (
    SELECT st || co || tr AS geoid, year, CASE WHEN regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) <> '' AND NOT isinf(TRY_CAST(regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE)) THEN TRY_CAST(regexp_extract(t, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS v FROM fields
), resp AS (
    SELECT geoid, year, list_sort(list(DISTINCT v) FILTER (WHERE v IS NOT NULL)) AS response_values, count(*) AS response_rows
    FROM obs GROUP BY geoid, year
), both_sides AS (
    SELECT coalesce(r.geoid, c.geoid) AS geoid, coalesce(r.year, c.year) AS year,
           coalesce(r.response_values, []) AS response_values, coalesce(r.response_rows, 0) AS response_rows,
           c.value AS current_value, c.geoid IS NOT NULL AS has_current
    FROM resp r FULL OUTER JOIN parsed c ON r.geoid = c.geoid AND r.year = c.year
)
SELECT geoid, year, response_values, response_rows, current_value FROM both_sides
WHERE NOT (response_rows >= 1 AND has_current AND (
    (len(response_values) = 1 AND response_values[1] IS NOT DISTINCT FROM current_value)
    OR (len(response_values) = 0 AND current_value IS NULL)))
