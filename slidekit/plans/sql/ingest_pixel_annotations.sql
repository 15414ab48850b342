, nv AS (SELECT pixel_id, count(DISTINCT annot_version) AS n FROM pixels GROUP BY pixel_id)
SELECT a.pixel_id, a.slide_id, a.x, a.y, a.density_cd8, a.density_defects, a.density_lesion,
       a.defects, a.lesion, a.annot_version, a.annotated_at, CAST(nv.n AS INTEGER) AS n_versions,
       coalesce(a.x >= 0 AND a.y >= 0
         AND (a.density_cd8 IS NULL OR isnan(a.density_cd8) OR a.density_cd8 BETWEEN 0 AND 1)
         AND (a.density_defects IS NULL OR isnan(a.density_defects) OR a.density_defects BETWEEN 0 AND 1)
         AND (a.density_lesion IS NULL OR isnan(a.density_lesion) OR a.density_lesion BETWEEN 0 AND 1),
         false) AS is_valid
FROM ann a JOIN nv ON a.pixel_id = nv.pixel_id
