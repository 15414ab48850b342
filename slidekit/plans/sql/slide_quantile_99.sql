SELECT slide_id, count(*) AS n, quantile_cont(density_cd8, 0.99) AS q99
FROM ann
WHERE (slide_id IS NULL OR slide_id NOT IN (SELECT slide_id FROM excl))
  AND density_cd8 IS NOT NULL AND NOT isnan(density_cd8)
GROUP BY slide_id
