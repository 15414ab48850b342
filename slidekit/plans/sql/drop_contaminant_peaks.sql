, kept AS (
  SELECT pos FROM peak_axis p
  WHERE NOT EXISTS (SELECT 1 FROM contaminant_masses c WHERE abs(p.mz - c.mz) < 0.2)),
kept_list AS (SELECT list(pos + 1 ORDER BY pos) AS idx, count(*) AS n FROM kept)
SELECT s.pixel_id,
       list_transform(k.idx, lambda i: CAST(s.intensities[i] AS DOUBLE)) AS features,
       CAST(k.n AS INTEGER) AS n_kept
FROM spec s, kept_list k
