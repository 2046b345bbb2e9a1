-- The tract key of every landed row.
SELECT state || county || tract AS geoid, year, batch_id FROM survey_estimates
