SELECT pixel_id,
       CASE WHEN isnan(density_cd8) THEN 'nan'::DOUBLE ELSE sqrt(density_cd8) END AS t_sqrt,
       CASE WHEN isnan(density_cd8) THEN 'nan'::DOUBLE ELSE ln(1 + density_cd8) END AS t_log,
       density_cd8 AS t_none
FROM ann
