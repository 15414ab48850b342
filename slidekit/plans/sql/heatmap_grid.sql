, cur AS (SELECT * FROM ann WHERE slide_id IS NULL OR slide_id NOT IN (SELECT slide_id FROM excl)),
win AS (SELECT slide_id, x, y, arg_max(density_cd8, pixel_id) AS d FROM cur GROUP BY ALL),
ext AS (SELECT slide_id, max(x) AS mx, max(y) AS my FROM cur GROUP BY slide_id),
lines AS (SELECT slide_id, mx, unnest(range(0, my + 1)) AS y FROM ext),
maps AS (SELECT slide_id, y, map_from_entries(list((x, d))) AS m FROM win GROUP BY slide_id, y)
SELECT l.slide_id, CAST(l.y AS INTEGER) AS y,
       list_transform(range(0, l.mx + 1), lambda i: CAST(m.m[i] AS DOUBLE)) AS "values"
FROM lines l LEFT JOIN maps m ON l.slide_id = m.slide_id AND l.y = m.y
