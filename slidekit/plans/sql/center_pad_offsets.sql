, cur AS (SELECT * FROM ann WHERE slide_id IS NULL OR slide_id NOT IN (SELECT slide_id FROM excl)),
e AS (SELECT slide_id, CAST(max(y) + 1 AS INTEGER) AS height, CAST(max(x) + 1 AS INTEGER) AS width
      FROM cur GROUP BY slide_id)
SELECT slide_id, height, width,
       CASE WHEN height <= 1024 AND width <= 1024 THEN CAST(floor((1024 - height) / 2) AS INTEGER) END AS top,
       CASE WHEN height <= 1024 AND width <= 1024 THEN CAST(1024 - height - floor((1024 - height) / 2) AS INTEGER) END AS bottom,
       CASE WHEN height <= 1024 AND width <= 1024 THEN CAST(floor((1024 - width) / 2) AS INTEGER) END AS "left",
       CASE WHEN height <= 1024 AND width <= 1024 THEN CAST(1024 - width - floor((1024 - width) / 2) AS INTEGER) END AS "right",
       NOT (height <= 1024 AND width <= 1024) AS oversized
FROM e
