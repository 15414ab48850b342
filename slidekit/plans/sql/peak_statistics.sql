, cells AS (
  SELECT u.pos, u.v
  FROM frame f, LATERAL (SELECT generate_subscripts(f.features, 1) - 1 AS pos,
                                unnest(f.features) AS v) u),
st AS (
  SELECT pos, count(CASE WHEN NOT isnan(v) THEN v END) AS n_values,
         CAST(sum(CASE WHEN v IS NULL OR isnan(v) THEN 1 ELSE 0 END) AS BIGINT) AS n_nan,
         CAST(sum(CASE WHEN v = 0 THEN 1 ELSE 0 END) AS BIGINT) AS n_zero,
         avg(CASE WHEN NOT isnan(v) THEN v END) AS mean,
         stddev_pop(CASE WHEN NOT isnan(v) THEN v END) AS std_pop,
         min(CASE WHEN NOT isnan(v) THEN v END) AS min_value,
         max(CASE WHEN NOT isnan(v) THEN v END) AS max_value
  FROM cells GROUP BY pos)
SELECT p.pos, p.mz, coalesce(n_values, 0) AS n_values, coalesce(n_nan, 0) AS n_nan,
       coalesce(n_zero, 0) AS n_zero, mean, std_pop, min_value, max_value
FROM peak_axis p LEFT JOIN st ON p.pos = st.pos
