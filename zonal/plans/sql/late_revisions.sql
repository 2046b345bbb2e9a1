-- Per survey year: late rows, exact repeats and revised tract keys.
WITH per_year AS (
    SELECT year, count(*) AS rows, count(DISTINCT (state, county, tract)) AS keys, min(loaded_at) AS release
    FROM survey_estimates GROUP BY year
), repeats AS (
    SELECT year, sum(c - 1) AS repeated_rows
    FROM (SELECT year, count(*) AS c FROM survey_estimates GROUP BY NAME, B25064_001E, state, county, tract, year, loaded_at, batch_id) GROUP BY year
), revised AS (
    SELECT year, count(*) FILTER (WHERE n > 1) AS revised_keys
    FROM (SELECT year, state, county, tract, count(DISTINCT coalesce(B25064_001E, chr(0) || 'null')) AS n
          FROM survey_estimates GROUP BY ALL) GROUP BY year
)
SELECT p.year, p.rows, p.keys, p.release,
  (SELECT count(*) FROM survey_estimates e WHERE e.year = p.year AND e.loaded_at > p.release + INTERVAL 365 DAY) AS late_rows,
  CAST(r.repeated_rows AS BIGINT) AS repeated_rows, v.revised_keys
FROM per_year p JOIN repeats r USING (year) JOIN revised v USING (year)
