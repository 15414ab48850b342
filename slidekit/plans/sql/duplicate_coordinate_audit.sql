SELECT slide_id, x, y, CAST(count(DISTINCT pixel_id) AS INTEGER) AS n_pixels,
       max(pixel_id) AS winner_pixel_id, list(DISTINCT pixel_id ORDER BY pixel_id) AS pixel_ids
FROM ann GROUP BY slide_id, x, y HAVING count(DISTINCT pixel_id) >= 2
