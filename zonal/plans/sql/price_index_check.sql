-- Price index checks for base year 2025 and data years 2009-2023.
WITH dup AS (SELECT year FROM price_index WHERE year IS NOT NULL GROUP BY year HAVING count(*) > 1),
bad AS (SELECT year FROM price_index WHERE year IS NULL OR cpi IS NULL OR isnan(cpi) OR cpi <= 0),
wanted AS (SELECT CAST(range AS INTEGER) AS year FROM range(2009, 2024)),
missing AS (SELECT year FROM wanted WHERE year NOT IN (SELECT year FROM price_index WHERE year IS NOT NULL)),
base AS (SELECT 2025 AS year WHERE 2025 NOT IN (SELECT year FROM price_index WHERE year IS NOT NULL))
SELECT 'duplicate_year' AS "check", count(*) = 0 AS passed, coalesce(list_sort(list(DISTINCT year)), []) AS years FROM dup
UNION ALL SELECT 'bad_value', count(*) = 0, coalesce(list_sort(list(DISTINCT year) FILTER (WHERE year IS NOT NULL)), []) || CASE WHEN bool_or(year IS NULL) THEN [NULL] ELSE [] END FROM bad
UNION ALL SELECT 'missing_base', count(*) = 0, coalesce(list_sort(list(DISTINCT year)), []) FROM base
UNION ALL SELECT 'missing_year', count(*) = 0, coalesce(list_sort(list(DISTINCT year)), []) FROM missing
