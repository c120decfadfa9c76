WITH competing AS (
    SELECT if(length(zcta5ce10) < 5, '0', left(zcta5ce10, 1)) AS region, gid, zcta5ce10,
           count(band) AS n_banded, count(*) FILTER (band = 1) AS n_worst
    FROM ($footprint_zone_pairs) JOIN ($footprint_score_bands) USING (footprint_id)
    GROUP BY ALL
    HAVING n_banded > 10
)
SELECT region,
       CAST(row_number() OVER (PARTITION BY region ORDER BY n_worst / n_banded DESC, n_banded DESC, gid) AS INT) AS place,
       gid,
       zcta5ce10,
       n_banded,
       n_worst / n_banded * 100 AS percentage_1,
       sum(n_worst) OVER (PARTITION BY region) / sum(n_banded) OVER (PARTITION BY region) * 100 AS region_percentage_1
FROM competing
QUALIFY place <= 10
