, listing AS (SELECT DISTINCT file_id, upper(trim(slide_id)) AS slide_id, lower(trim(kind)) AS kind,
                     path, n_bytes, listed_at FROM slide_files),
kept AS (SELECT slide_id FROM slides WHERE lower(trim(qc_status)) IS DISTINCT FROM 'excluded'),
ranked AS (
  SELECT l.*, row_number() OVER (PARTITION BY l.slide_id, l.kind
                                 ORDER BY l.listed_at DESC, l.file_id DESC) AS rn
  FROM listing l JOIN kept k ON l.slide_id = k.slide_id)
SELECT slide_id, kind, path, file_id, listed_at FROM ranked WHERE rn = 1
