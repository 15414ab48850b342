, m AS (SELECT mz, min(origin) AS origin FROM contaminant_masses GROUP BY mz),
ranked AS (
  SELECT p.pos, p.peak_name, p.mz, m.mz AS nearest_mz, m.origin, abs(p.mz - m.mz) AS distance,
         row_number() OVER (PARTITION BY p.pos ORDER BY abs(p.mz - m.mz), m.mz) AS rn
  FROM peak_axis p, m)
SELECT pos, peak_name, mz, nearest_mz, origin, distance, distance < 0.2 AS dropped
FROM ranked WHERE rn = 1
