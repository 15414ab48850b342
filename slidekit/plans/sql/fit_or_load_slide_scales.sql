, cur AS (SELECT * FROM spec WHERE slide_id NOT IN (SELECT slide_id FROM excl)),
cells AS (
  SELECT s.slide_id, u.pos, u.v
  FROM cur s, LATERAL (SELECT generate_subscripts(s.intensities, 1) - 1 AS pos,
                              unnest(s.intensities) AS v) u)
SELECT slide_id, CAST(pos AS INTEGER) AS pos,
       coalesce(nullif(stddev_pop(CASE WHEN NOT isnan(v) THEN v END), 0), 1) AS scale,
       count(CASE WHEN NOT isnan(v) THEN v END) AS n_values
FROM cells GROUP BY slide_id, pos
