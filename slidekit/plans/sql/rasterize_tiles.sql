, cur AS (SELECT * FROM ann WHERE slide_id IS NULL OR slide_id NOT IN (SELECT slide_id FROM excl)),
win AS (SELECT slide_id, x, y, arg_max(density_cd8, pixel_id) AS d FROM cur GROUP BY ALL),
t AS (SELECT slide_id, CAST(floor(y / 64) AS INTEGER) AS tile_y, CAST(floor(x / 64) AS INTEGER) AS tile_x,
             CAST((y % 64) * 64 + (x % 64) AS INTEGER) AS i, d FROM win),
m AS (SELECT slide_id, tile_y, tile_x, map_from_entries(list((i, d))) AS mm, count(*) AS n
      FROM t GROUP BY ALL)
SELECT slide_id, tile_y, tile_x,
       list_transform(range(0, 4096), lambda j: coalesce(CAST(mm[j] AS DOUBLE), 0.0)) AS label,
       list_transform(range(0, 4096), lambda j: map_contains(mm, j)) AS mask,
       CAST(n AS INTEGER) AS n_pixels
FROM m
