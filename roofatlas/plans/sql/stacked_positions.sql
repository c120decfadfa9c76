SELECT unit_latitude AS latitude, unit_longitude AS longitude, count(*) AS n_rows,
       CAST(sum(count(*)) OVER () AS BIGINT) AS n_valid
FROM unit_scores
WHERE abs(unit_latitude) <= 90 AND abs(unit_longitude) <= 180
GROUP BY unit_latitude, unit_longitude
QUALIFY n_rows * 1000 >= n_valid
