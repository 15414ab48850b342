, l AS (SELECT pixel_id, min(slide_id) AS ps FROM pixels GROUP BY pixel_id),
r AS (SELECT pixel_id, min(slide_id) AS ss FROM spectra
      WHERE intensities IS NOT NULL AND len(intensities) = (SELECT count(*) FROM peak_axis)
        AND pixel_id IS NOT NULL AND slide_id IS NOT NULL
      GROUP BY pixel_id)
SELECT coalesce(l.ps, r.ss) AS slide_id,
       CAST(sum(CASE WHEN l.ps IS NOT NULL AND r.ss IS NOT NULL THEN 1 ELSE 0 END) AS BIGINT)
         AS n_matched,
       CAST(sum(CASE WHEN r.ss IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_pixels_only,
       CAST(sum(CASE WHEN l.ps IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS n_spectra_only
FROM l FULL OUTER JOIN r ON l.pixel_id = r.pixel_id
GROUP BY 1
