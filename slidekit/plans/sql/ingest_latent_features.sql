, v AS (SELECT DISTINCT pixel_id, latent FROM latent_features
        WHERE pixel_id IS NOT NULL AND latent IS NOT NULL AND len(latent) = 16),
c AS (SELECT *, count(*) OVER (PARTITION BY pixel_id) AS n FROM v),
known AS (SELECT DISTINCT pixel_id FROM pixels)
SELECT c.pixel_id, c.latent,
       CAST(len(list_filter(c.latent, lambda x: x IS NULL OR isnan(x))) AS INTEGER) AS n_nan,
       c.pixel_id IN (SELECT pixel_id FROM known) AS has_pixel
FROM c WHERE n = 1
