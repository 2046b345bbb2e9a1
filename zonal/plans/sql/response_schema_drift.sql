-- Header of every successful response and whether it has the expected columns and order.
WITH d AS (
    SELECT response_id, year, state, CAST(json(body) AS VARCHAR[][]) AS doc FROM survey_responses WHERE http_status = 200
)
SELECT response_id, year, state, doc[1] AS header, CAST(len(doc) - 1 AS INTEGER) AS data_rows,
  list_sort(doc[1]) = list_sort(['NAME', 'B25064_001E', 'state', 'county', 'tract']) AS same_columns,
  doc[1] = ['NAME', 'B25064_001E', 'state', 'county', 'tract'] AS same_order
FROM d
