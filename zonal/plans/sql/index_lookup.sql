-- Price factor to base year 2025 for every survey year of the landed rows in 2009-2023.
WITH y AS (SELECT DISTINCT year FROM survey_estimates WHERE year BETWEEN 2009 AND 2023)
SELECT y.year, i.cpi, b.cpi / i.cpi AS factor
FROM y LEFT JOIN price_index i ON i.year = y.year JOIN price_index b ON b.year = 2025
