SELECT * FROM (
  SELECT pixel_id, slide_id, coalesce(lesion, false) AS by_flag,
         coalesce(NOT isnan(density_lesion) AND density_lesion > 0.5, false) AS by_density
  FROM ann) WHERE by_flag OR by_density
