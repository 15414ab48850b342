, cells AS (
  SELECT f.pixel_id, f.slide_id, f.target, u.pos, u.v
  FROM frame f, LATERAL (SELECT generate_subscripts(f.features, 1) - 1 AS pos,
                                unnest(f.features) AS v) u),
scaled AS (
  SELECT *, v / coalesce(nullif(stddev_pop(CASE WHEN NOT isnan(v) THEN v END)
                                OVER (PARTITION BY slide_id, pos), 0), 1) AS z FROM cells),
undefined AS (SELECT DISTINCT pixel_id FROM scaled WHERE z IS NULL OR isnan(z) OR z <= -1),
used AS (
  SELECT slide_id, pos, ln(1 + CASE WHEN z > -1 THEN z END) AS f, sqrt(target) AS y FROM scaled
  WHERE target IS NOT NULL AND NOT isnan(target) AND pixel_id NOT IN (SELECT pixel_id FROM undefined)),
levels AS (
  SELECT pos, slide_id, grouping(slide_id) AS whole, count(*) AS n,
         CASE WHEN count(*) > 1 AND min(f) < max(f) AND min(y) < max(y) THEN corr(f, y) END AS r
  FROM used GROUP BY GROUPING SETS ((pos), (pos, slide_id)))
SELECT CAST(p.pos AS INTEGER) AS pos, p.mz, max(CASE WHEN whole = 1 THEN n END) AS n,
       max(CASE WHEN whole = 1 THEN r END) AS pearson_r, count(CASE WHEN whole = 0 THEN r END) AS n_slides,
       avg(CASE WHEN whole = 0 THEN r END) AS mean_slide_r
FROM levels JOIN peak_axis p USING (pos)
WHERE NOT EXISTS (SELECT 1 FROM contaminant_masses c WHERE abs(c.mz - p.mz) < 0.2)
GROUP BY p.pos, p.mz
