WITH projected AS (
    SELECT carrier, score_binned, unnest([4, 8, 12]) AS zoom, (unit_longitude + 180) / 360 AS x,
           (1 - ln(tan(radians(unit_latitude)) + 1 / cos(radians(unit_latitude))) / pi()) / 2 AS y
    FROM unit_scores
    WHERE abs(unit_latitude) <= 85.0511 AND abs(unit_longitude) <= 180
)
SELECT carrier,
       zoom,
       CAST(greatest(0, least(floor(x * 2 ** zoom), 2 ** zoom - 1)) AS INT) AS tile_x,
       CAST(greatest(0, least(floor(y * 2 ** zoom), 2 ** zoom - 1)) AS INT) AS tile_y,
       count(*) AS n_points,
       count(*) FILTER (score_binned <= 1) AS n_low,
       sum(score_binned) / count(score_binned) AS mean_bin
FROM projected
GROUP BY ALL
