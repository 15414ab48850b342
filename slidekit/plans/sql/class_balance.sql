, rows_ AS (SELECT * FROM ann
            WHERE (slide_id IS NULL OR slide_id NOT IN (SELECT slide_id FROM excl))
              AND density_cd8 IS NOT NULL AND NOT isnan(density_cd8)),
agg AS (
  SELECT slide_id, count(*) AS n,
         CAST(sum(CASE WHEN density_cd8 < 0.01 THEN 1 ELSE 0 END) AS BIGINT) AS n_below,
         CAST(sum(CASE WHEN density_cd8 > 0.01 THEN 1 ELSE 0 END) AS BIGINT) AS n_above
  FROM rows_ GROUP BY ROLLUP (slide_id))
SELECT slide_id, n, n_below, n_above, (n - n_above) / n AS alpha,
       CASE WHEN n_above > 0 THEN n_below / n_above END AS scale_pos_weight
FROM agg
