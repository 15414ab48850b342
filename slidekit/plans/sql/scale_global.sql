, cells AS (
  SELECT f.pixel_id, u.pos, u.v
  FROM frame f, LATERAL (SELECT generate_subscripts(f.features, 1) - 1 AS pos,
                                unnest(f.features) AS v) u),
moments AS (
  SELECT pos, avg(CASE WHEN NOT isnan(v) THEN v END) AS m,
         coalesce(nullif(stddev_pop(CASE WHEN NOT isnan(v) THEN v END), 0), 1) AS s
  FROM cells GROUP BY pos)
SELECT c.pixel_id, list((c.v - m.m) / m.s ORDER BY c.pos) AS features
FROM cells c JOIN moments m ON c.pos = m.pos
GROUP BY c.pixel_id
