SELECT pixel_id, slide_id, x, y, density_cd8, density_defects, density_lesion, defects, lesion,
       annot_version, annotated_at FROM pixels
