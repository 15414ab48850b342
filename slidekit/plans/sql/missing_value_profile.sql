, cells AS (
  SELECT s.slide_id, u.pos, u.v
  FROM spec s, LATERAL (SELECT generate_subscripts(s.intensities, 1) - 1 AS pos,
                               unnest(s.intensities) AS v) u),
nrows AS (SELECT slide_id, count(*) AS n_rows FROM spec GROUP BY slide_id)
SELECT c.slide_id, CAST(c.pos AS INTEGER) AS pos, count(*) AS n_nan, n.n_rows
FROM cells c JOIN nrows n ON c.slide_id = n.slide_id
WHERE c.v IS NULL OR isnan(c.v)
GROUP BY c.slide_id, c.pos, n.n_rows
