, v AS (SELECT DISTINCT pixel_id, slide_id, acq_ts, load_ts, intensities FROM spectra
        WHERE pixel_id IS NOT NULL AND slide_id IS NOT NULL AND intensities IS NOT NULL
          AND len(intensities) = (SELECT count(*) FROM peak_axis)),
c AS (SELECT *, count(*) OVER (PARTITION BY pixel_id) AS n_versions,
             max(load_ts) OVER (PARTITION BY pixel_id) AS mx FROM v),
top AS (SELECT *, count(*) OVER (PARTITION BY pixel_id) AS n_top FROM c WHERE load_ts = mx)
SELECT pixel_id, slide_id, acq_ts, load_ts, intensities, CAST(n_versions AS INTEGER) AS n_versions
FROM top WHERE n_top = 1
