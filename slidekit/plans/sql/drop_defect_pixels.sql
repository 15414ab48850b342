SELECT pixel_id, coalesce(NOT defects, false) AS flag_kept,
       coalesce(NOT isnan(density_defects) AND density_defects < 0.1, false) AS density_kept
FROM ann
