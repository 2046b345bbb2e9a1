-- Every distinct estimate text with its parsed value, category and row count.
WITH counts AS (
    SELECT B25064_001E AS estimate_text, count(*) AS rows FROM survey_estimates GROUP BY 1
), valued AS (
    SELECT *, CASE WHEN regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) <> ''
                    AND NOT isinf(TRY_CAST(regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE))
               THEN TRY_CAST(regexp_extract(estimate_text, '^\s*([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\s*$', 1) AS DOUBLE) END AS value
    FROM counts
)
SELECT estimate_text, value,
  CASE WHEN estimate_text IS NULL THEN 'null' WHEN value IS NULL THEN 'invalid'
       WHEN value IN (-999999999, -888888888, -666666666, -555555555, -333333333, -222222222) THEN 'no_estimate'
       ELSE 'number' END AS category,
  rows
FROM valued
