-- Landed rows and distinct tracts per load day (UTC date) and survey year.
SELECT CAST(loaded_at AS DATE) AS load_day, year, count(*) AS rows, count(DISTINCT (state, county, tract)) AS tracts
FROM survey_estimates GROUP BY ALL
