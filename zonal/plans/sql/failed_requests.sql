-- Failed responses with a 500-character excerpt and whether a later 200 arrived for the url.
SELECT f.response_id, f.year, f.state, f.http_status, substring(f.body, 1, 500) AS body_head,
  coalesce((SELECT max(o.fetched_at) FROM survey_responses o WHERE o.url = f.url AND o.http_status = 200) > f.fetched_at, false) AS recovered
FROM survey_responses f WHERE f.http_status >= 400
