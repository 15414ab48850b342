-- Shared definitions prepended to every reference query: the current annotation per pixel,
-- the current valid spectrum per pixel, the excluded slides and the assembled frame.
WITH ann AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pixel_id ORDER BY annot_version DESC) AS rn
    FROM pixels WHERE pixel_id IS NOT NULL) WHERE rn = 1),
spec AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY pixel_id ORDER BY load_ts DESC) AS rn
    FROM spectra
    WHERE pixel_id IS NOT NULL AND slide_id IS NOT NULL AND intensities IS NOT NULL
      AND len(intensities) = (SELECT count(*) FROM peak_axis)) WHERE rn = 1),
excl AS (SELECT DISTINCT slide_id FROM slides WHERE lower(trim(qc_status)) = 'excluded'),
frame AS (
  SELECT a.pixel_id, a.slide_id, a.x, a.y,
         list_transform(s.intensities, lambda v: CAST(v AS DOUBLE)) AS features,
         a.density_cd8 AS target, a.defects AS defect, a.lesion AS roi,
         a.density_defects, a.density_lesion
  FROM ann a JOIN spec s ON a.pixel_id = s.pixel_id
  WHERE a.slide_id IS NULL OR a.slide_id NOT IN (SELECT slide_id FROM excl)),
complete AS (
  SELECT * FROM frame
  WHERE NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))),
evaluation AS (
  SELECT * FROM complete WHERE target IS NOT NULL AND NOT isnan(target))
