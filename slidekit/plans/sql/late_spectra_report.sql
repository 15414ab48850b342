SELECT slide_id, CAST(acq_ts AT TIME ZONE 'UTC' AS DATE) AS acq_date, count(*) AS n_rows,
       CAST(sum(CASE WHEN epoch_us(load_ts) - epoch_us(acq_ts) > 86400000000 THEN 1 ELSE 0 END)
            AS BIGINT) AS n_late,
       CAST(max(floor((epoch_us(load_ts) - epoch_us(acq_ts)) / 1000000)) AS BIGINT)
         AS max_lag_seconds
FROM spectra GROUP BY ALL
