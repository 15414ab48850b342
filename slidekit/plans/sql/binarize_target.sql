SELECT pixel_id,
       CASE WHEN density_cd8 IS NULL OR isnan(density_cd8) THEN NULL
            WHEN density_cd8 > 0.01 THEN 1 ELSE 0 END AS label
FROM ann
