-- Data rows of successful response bodies, fields looked up by header name.
WITH docs AS (
    SELECT response_id, CAST(json(body) AS VARCHAR[][]) AS doc FROM survey_responses WHERE http_status = 200
), rows AS (
    SELECT response_id, doc[1] AS header, unnest(doc[2:]) AS r, generate_subscripts(doc[2:], 1) AS row_number FROM docs
)
SELECT response_id, CAST(row_number AS INTEGER) AS row_number,
  CASE WHEN list_position(header, 'NAME') > 0 THEN r[list_position(header, 'NAME')] END AS "NAME",
  CASE WHEN list_position(header, 'B25064_001E') > 0 THEN r[list_position(header, 'B25064_001E')] END AS B25064_001E,
  CASE WHEN list_position(header, 'state') > 0 THEN r[list_position(header, 'state')] END AS state,
  CASE WHEN list_position(header, 'county') > 0 THEN r[list_position(header, 'county')] END AS county,
  CASE WHEN list_position(header, 'tract') > 0 THEN r[list_position(header, 'tract')] END AS tract
FROM rows
