-- The files of a run with the gid and ZIP code in their names, null for stray files, and their number of lines.
WITH named AS (
    SELECT *, regexp_extract(file_name, '\A([0-9]{1,18})_([0-9]{1,18})\.csv\z', ['gid', 'zip']) AS name FROM zone_files
)
SELECT file_name,
       file_text,
       TRY_CAST(name.gid AS BIGINT) AS gid,
       repeat('0', greatest(5 - length(name.zip), 0)) || nullif(name.zip, '') AS zipcode,
       len(string_split(file_text, chr(10))) - if(file_text = '' OR suffix(file_text, chr(10)), 1, 0) AS n_lines
FROM named
