SELECT file_name,
       gid,
       zipcode,
       n_lines,
       CASE WHEN gid IS NULL THEN 'stray'
            WHEN gid NOT IN (SELECT gid FROM zones) THEN 'unknown_zone'
            WHEN n_lines < 2 THEN 'empty'
            WHEN file_name NOT IN (SELECT file_name FROM ($compact_zone_files)) THEN 'damaged'
            ELSE 'ok' END AS status,
       nullif(count(gid) OVER (PARTITION BY gid), 0) AS files_for_gid
FROM ($catalogued_files)
