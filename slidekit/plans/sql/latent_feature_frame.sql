, lat AS (SELECT DISTINCT pixel_id, latent FROM latent_features
          WHERE latent IS NOT NULL AND len(latent) = 16)
SELECT a.pixel_id, a.slide_id, list_transform(l.latent, lambda v: CAST(v AS DOUBLE)) AS features,
       CASE WHEN a.density_cd8 > 0.01 THEN 1 ELSE 0 END AS label, a.lesion AS roi
FROM ann a JOIN lat l ON a.pixel_id = l.pixel_id
WHERE (a.slide_id IS NULL OR a.slide_id NOT IN (SELECT slide_id FROM excl))
  AND NOT list_bool_or(list_transform(l.latent, lambda v: v IS NULL OR isnan(v)))
  AND a.density_cd8 IS NOT NULL AND NOT isnan(a.density_cd8)
