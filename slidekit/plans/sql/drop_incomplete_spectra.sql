SELECT pixel_id, slide_id, load_ts FROM spec
WHERE NOT list_bool_or(list_transform(intensities, lambda v: v IS NULL OR isnan(v)))
