, listing AS (SELECT DISTINCT file_id, upper(trim(slide_id)) AS slide_id, lower(trim(kind)) AS kind,
                     path, n_bytes, listed_at FROM slide_files),
agg AS (SELECT slide_id, count(*) AS n_listings,
               max(CASE WHEN kind = 'spectra' THEN 1 ELSE 0 END) AS hs,
               max(CASE WHEN kind = 'observations' THEN 1 ELSE 0 END) AS ho
        FROM listing GROUP BY slide_id)
SELECT s.slide_id, lower(trim(s.qc_status)) AS qc_status_norm, a.n_listings
FROM slides s JOIN agg a ON s.slide_id = a.slide_id
WHERE lower(trim(s.qc_status)) IS DISTINCT FROM 'excluded' AND a.hs = 1 AND a.ho = 1
