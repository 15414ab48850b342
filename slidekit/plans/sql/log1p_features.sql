SELECT pixel_id,
       list_transform(intensities, lambda v: CASE WHEN v IS NULL THEN NULL
                                                  WHEN isnan(v) OR v <= -1 THEN 'nan'::DOUBLE
                                                  ELSE ln(1 + CAST(v AS DOUBLE)) END) AS features
FROM spec
