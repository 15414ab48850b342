, pix AS (SELECT slide_id, count(DISTINCT pixel_id) AS n_pixels, min(x) AS min_x, max(x) AS max_x,
                 min(y) AS min_y, max(y) AS max_y FROM pixels GROUP BY slide_id),
ok AS (SELECT slide_id, count(DISTINCT pixel_id) AS n_spectra FROM spectra
       WHERE intensities IS NOT NULL AND len(intensities) = (SELECT count(*) FROM peak_axis)
         AND pixel_id IS NOT NULL
       GROUP BY slide_id),
allsp AS (SELECT slide_id, min(acq_ts) AS first_acq_ts, max(acq_ts) AS last_acq_ts,
                 CAST(max(floor((epoch_us(load_ts) - epoch_us(acq_ts)) / 1000000)) AS BIGINT)
                   AS max_lag_seconds
          FROM spectra GROUP BY slide_id)
SELECT s.slide_id, lower(trim(s.qc_status)) AS qc_status_norm,
       coalesce(p.n_pixels, 0) AS n_pixels, coalesce(o.n_spectra, 0) AS n_spectra,
       p.min_x, p.max_x, p.min_y, p.max_y, a.first_acq_ts, a.last_acq_ts, a.max_lag_seconds
FROM slides s LEFT JOIN pix p ON s.slide_id = p.slide_id LEFT JOIN ok o ON s.slide_id = o.slide_id
LEFT JOIN allsp a ON s.slide_id = a.slide_id
