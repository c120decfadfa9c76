SELECT left(repeat('0', greatest(5 - length(zcta5ce10), 0)) || zcta5ce10, 2) AS prefix,
       count(*) AS n_zones,
       count(fewest_lines) AS n_done,
       count(*) FILTER (fewest_lines IS NULL) AS n_pending,
       count(*) FILTER (fewest_lines < 2) AS n_rerun
FROM zones LEFT JOIN (SELECT gid, min(n_lines) AS fewest_lines FROM ($catalogued_files) GROUP BY gid) USING (gid)
GROUP BY ALL
