, placed AS (
  SELECT a.*, s.patient_code, CAST(s.raster_step_um AS DOUBLE) * s.raster_step_um AS area,
         row_number() OVER (PARTITION BY a.slide_id, a.x, a.y ORDER BY a.pixel_id DESC) AS place
  FROM ann a JOIN slides s ON a.slide_id = s.slide_id
  WHERE s.slide_id NOT IN (SELECT slide_id FROM excl))
SELECT patient_code, count(DISTINCT slide_id) AS n_slides, count(*) AS n_pixels, sum(area) / 1e6 AS area_mm2,
       sum(area * density_cd8) / sum(area) AS mean_density,
       sum(CASE WHEN density_cd8 > 0.01 THEN area ELSE 0 END) / sum(area) AS high_density_share
FROM placed
WHERE place = 1 AND NOT defects AND lesion AND density_cd8 IS NOT NULL AND NOT isnan(density_cd8)
GROUP BY patient_code
