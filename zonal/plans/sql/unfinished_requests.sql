-- Requests (urls) of 2009-2023 with no successful attempt, and their last attempt.
WITH r AS (SELECT * FROM survey_responses WHERE year BETWEEN 2009 AND 2023),
last AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1)
SELECT l.url, l.year, l.state, (SELECT count(*) FROM r WHERE r.url = l.url) AS attempts,
  l.http_status AS last_status, l.fetched_at AS last_fetched_at
FROM last l WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.url = l.url AND r.http_status = 200)
