SELECT pixel_id, slide_id, x, y, features, target, defect, roi FROM frame
