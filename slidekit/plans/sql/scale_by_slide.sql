, cells AS (
  SELECT f.pixel_id, f.slide_id, u.pos, u.v
  FROM frame f, LATERAL (SELECT generate_subscripts(f.features, 1) - 1 AS pos,
                                unnest(f.features) AS v) u),
scales AS (
  SELECT slide_id, pos,
         coalesce(nullif(stddev_pop(CASE WHEN NOT isnan(v) THEN v END), 0), 1) AS s
  FROM cells GROUP BY slide_id, pos)
SELECT c.pixel_id, c.slide_id, list(c.v / s.s ORDER BY c.pos) AS features
FROM cells c JOIN scales s ON c.slide_id = s.slide_id AND c.pos = s.pos
GROUP BY c.pixel_id, c.slide_id
