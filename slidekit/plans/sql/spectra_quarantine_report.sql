, known AS (SELECT DISTINCT pixel_id FROM pixels),
tagged AS (
  SELECT s.slide_id, s.pixel_id,
    CASE WHEN s.intensities IS NULL THEN 'null_array'
         WHEN len(s.intensities) <> (SELECT count(*) FROM peak_axis) THEN 'wrong_length'
         WHEN list_bool_or(list_transform(s.intensities, lambda v: v IS NULL OR isnan(v)))
           THEN 'has_nan'
         WHEN list_bool_or(list_transform(s.intensities, lambda v: v < 0)) THEN 'has_negative'
         WHEN s.pixel_id NOT IN (SELECT pixel_id FROM known) THEN 'unknown_pixel'
         ELSE 'ok' END AS reason
  FROM spectra s)
SELECT slide_id, reason, count(*) AS n_rows, count(DISTINCT pixel_id) AS n_pixels
FROM tagged GROUP BY ALL
