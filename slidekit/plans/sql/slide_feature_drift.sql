, cells AS (
  SELECT f.slide_id, u.pos, CASE WHEN NOT isnan(u.v) THEN u.v END AS v
  FROM frame f, LATERAL (SELECT generate_subscripts(f.features, 1) - 1 AS pos,
                                unnest(f.features) AS v) u),
scaled AS (
  SELECT slide_id, pos, v / coalesce(nullif(stddev_pop(v) OVER (PARTITION BY slide_id, pos), 0), 1) AS v
  FROM cells),
means AS (
  SELECT slide_id, pos, count(v) AS n_values, avg(v) AS slide_mean FROM scaled GROUP BY slide_id, pos),
overall AS (SELECT pos, avg(v) AS global_mean FROM scaled GROUP BY pos),
shifts AS (SELECT m.*, global_mean, slide_mean - global_mean AS shift FROM means m JOIN overall USING (pos)),
slide_shifts AS (SELECT slide_id, avg(abs(shift)) AS slide_shift FROM shifts GROUP BY slide_id)
SELECT s.slide_id, CAST(pos AS INTEGER) AS pos, n_values, slide_mean, global_mean, shift, slide_shift,
       slide_shift > 0.5 AS flagged
FROM shifts s JOIN slide_shifts t ON s.slide_id IS NOT DISTINCT FROM t.slide_id
