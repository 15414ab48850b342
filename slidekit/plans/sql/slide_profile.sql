SELECT slide_id, count(*) AS n_pixels, CAST(max(len(features)) AS INTEGER) AS n_features,
       CAST(sum(len(list_filter(features, lambda v: v IS NULL OR isnan(v)))) AS BIGINT)
         AS n_missing_cells,
       CAST(sum(CASE WHEN list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))
                THEN 1 ELSE 0 END) AS BIGINT) AS n_incomplete_rows,
       CAST(sum(CASE WHEN target IS NULL OR isnan(target) THEN 1 ELSE 0 END) AS BIGINT)
         AS n_target_missing,
       CAST(sum(CASE WHEN target = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_target_zero
FROM frame GROUP BY ROLLUP (slide_id)
