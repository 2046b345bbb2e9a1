-- Bounding box and vertex count of each tract boundary with at least one vertex.
WITH t AS (
    SELECT DISTINCT ON (GEOID) GEOID, flatten(flatten(geometry.coords)) AS v
    FROM tract_boundaries WHERE geometry IS NOT NULL
)
SELECT GEOID,
  list_min(list_transform(v, lambda p: p[1])) AS xmin, list_min(list_transform(v, lambda p: p[2])) AS ymin,
  list_max(list_transform(v, lambda p: p[1])) AS xmax, list_max(list_transform(v, lambda p: p[2])) AS ymax,
  CAST(len(v) AS BIGINT) AS n_vertices
FROM t WHERE len(v) > 0
